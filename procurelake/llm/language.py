"""Language identification in two steps: language family, then languages within it.

Both steps use one-versus-one linear support vector machines over hashed byte trigrams.
The models are fitted on a bounded sample of labelled rows; every whole text is classified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import read

DIMENSIONS = 4096
UNKNOWN = "und"
#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
}
LETTER = regex.compile(r"\p{L}")
#: Lower-cases ASCII letters and turns all other ASCII characters into spaces.
LETTERS_ONLY = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Unit vector of square-rooted trigram counts of a text's UTF-8 bytes."""
    codes = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(LETTERS_ONLY) + b" ", np.uint8)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(np.uint32)
    grams = (codes[:-2] * 7919 + codes[1:-1] * 263 + codes[2:] * 31) % DIMENSIONS
    counts = np.sqrt(np.bincount(grams, minlength=DIMENSIONS).astype(np.float32))
    return counts / max(np.linalg.norm(counts), 1e-9)


@dataclass(frozen=True)
class Separator:
    """One-versus-one linear machines between ``classes``; one column of ``weights`` for each pair."""

    classes: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> Separator:
        """Squared hinge loss, by accelerated gradient descent."""
        classes = tuple(sorted(set(labels.tolist())))
        weights, bias = [], []
        for a, b in combinations(classes, 2):
            chosen = (labels == a) | (labels == b)
            x = np.hstack([rows[chosen], np.ones((chosen.sum(), 1), np.float32)])
            y = np.where(labels[chosen] == a, 1.0, -1.0).astype(np.float32)
            share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
            w = ahead = np.zeros(x.shape[1], np.float32)
            for k in range(steps):
                short = np.maximum(0, 1 - y * (x @ ahead))
                new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (share * y * short))
                ahead, w = new + k / (k + 3) * (new - w), new
            weights.append(w[:-1])
            bias.append(w[-1])
        return cls(classes, np.array(weights, np.float32).reshape(-1, rows.shape[1]).T, np.array(bias, np.float32))

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The class with the most confidence against the others, and that confidence (0 to 1)."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-4 * (row @ self.weights + self.bias)))
        least = dict.fromkeys(self.classes, 1.0)
        total = dict.fromkeys(self.classes, 0.0)
        for (a, b), p in zip(combinations(self.classes, 2), sure.tolist()):
            for name, q in ((a, p), (b, 1 - p)):
                least[name] = min(least[name], q)
                total[name] += q
        best = max(self.classes, key=lambda name: total[name])
        return best, least[best]


@dataclass(frozen=True)
class LanguageModel:
    """A separator of families and, for each family, one of its languages."""

    families: Separator
    languages: dict[str, Separator]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 for a text that is null or has no letter."""
        if text is None or not LETTER.search(text) or not self.families.classes:
            return UNKNOWN, 0.0
        row = features(text)
        family, sure = self.families.predict(row)
        language, within = self.languages[family].predict(row)
        return language, sure * within


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def fit(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """A model from ``(doc_id, text, lang)`` rows; rows without text, letters or language teach nothing.

    About ``per_language`` rows of each language are drawn by a hash of the id, so what
    reaches the driver is bounded however large the table is.
    """
    known = labelled.filter("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(Separator((), np.zeros((DIMENSIONS, 0), np.float32), np.zeros(0, np.float32)), {})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array((features(x.as_py()).tobytes() for x in batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["lang", "row"])

    found = drawn.select("lang", "text").mapInArrow(run, "lang string, row binary").toArrow()
    labels = np.array(found["lang"].to_pylist(), dtype=object)
    rows = np.frombuffer(b"".join(found["row"].to_pylist()), np.float32).reshape(len(labels), DIMENSIONS)
    groups = np.array([family_of(x) for x in labels], dtype=object)
    return LanguageModel(Separator.fit(rows, groups),
                         {g: Separator.fit(rows[groups == g], labels[groups == g]) for g in set(groups.tolist())})


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, from its text alone.

    Null texts and texts without a letter give ``und`` with score 0; repeated rows and
    null ids are kept, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """A model from the labelled documents that are not held out."""
    return fit(docs.select("doc_id", "text", "lang").filter(~held_out()))


def language_query(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of all documents."""
    docs = read(spark, root, "documents", "doc_id", "text", "lang")
    found = identify(docs, fit_on_documents(docs))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_column: str = "text", lang_column: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has a language, all columns kept; null texts and texts without a letter go.

    ``lang_column``, if given, is set to the language found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at, to = docs.columns.index(text_column), lang_column and docs.columns.index(lang_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shared.value.predict(x.as_py())[0] for x in batch.column(at)], pa.string())
            if to is not None:
                batch = batch.set_column(to, batch.schema.field(to), found)
            yield batch.filter(pc.not_equal(found, UNKNOWN))

    return docs.mapInArrow(run, docs.schema)
