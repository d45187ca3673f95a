"""Ranked lexical search over whole documents, pruned by hashed max-sketches.

A sketch folds the impacts of a document's terms into 4,096 coordinates, each the largest of those that
hash to it.  A query looks up the coordinates of its terms, and their weighted sum is an upper
bound of the document's score.  Documents are scored exactly by falling bound, until the next
bound lies below the worst score that is still kept.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, count
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.llm.tables import read, slices, words

TOP = 10
COORDINATES = 4096
#: Queries that are searched for in one pass over the documents, and characters of their texts.
BLOCK_QUERIES, BLOCK_CHARS = 1000, 1 << 24
#: Documents that are scored before a query's bounds are looked at again.
STEP = 16
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: Terms are made of ASCII letters and digits and of all other characters above ASCII.
APART = bytes(set(range(128)) - {*UPPER, *LOWER, *b"0123456789"})
PLAIN = bytes.maketrans(UPPER + APART, LOWER + b" " * len(APART))
NO_ID = -1 << 63


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, with A-Z in lower case, a part of the text at a time."""
    return words(text.translate(PLAIN))


def _statistics(docs: DataFrame, wanted: set[bytes]) -> dict[bytes | None, int]:
    """The number of documents that hold each wanted term; under ``b""`` of those with any, under ``None`` all their terms."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = shared.value, Counter()
        for batch in batches:
            for text in batch.column(1):
                held, size = set(), 0
                for part in terms(text.as_py()):
                    held |= known.intersection(part)
                    size += len(part)
                found.update(held)
                found[b""] += size > 0
                found[None] += size
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["term", "n"])

    sums = docs.mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    return dict(zip(sums["term"].to_pylist(), sums["n"].to_pylist()))


class _Query:
    """The weighted terms of a query and the best documents so far."""

    def __init__(self, weights: dict[bytes, int]) -> None:
        self.terms = list(weights)
        self.weights = np.fromiter(weights.values(), np.int64, len(weights))
        self.places = np.fromiter(map(_place, self.terms), np.int64, len(weights))
        self.ids = self.scores = np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs to get among the best."""
        return int(self.scores[-1]) if len(self.scores) == TOP else 1

    def keep(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        best = np.lexsort([ids, -scores])[:TOP]
        self.ids, self.scores = ids[best], scores[best]


def _place(term: bytes) -> int:
    return xxhash.xxh32_intdigest(term) % COORDINATES


def _impacts(texts: list[bytes], n_docs: int, n_terms: int) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """The terms' numbers, and the impact of each (document, term) under the key ``document * terms + term``."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    found = [np.concatenate([np.fromiter(map(numbers.__getitem__, part), np.int64, len(part)) for part in terms(text)] or [[]])
             .astype(np.int64) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in found])
    keys, times = np.unique(owner * len(numbers) + np.concatenate(found), return_counts=True)
    spread = np.array([8 * (100 - 75 + 75 * len(x) * n_docs // max(1, n_terms)) for x in found], np.int64)
    return dict(numbers), keys, 1_000_000_000 * times // (1000 * times + spread[keys // max(1, len(numbers))])


def _search(queries: list[_Query], ids: np.ndarray, texts: list[bytes], n_docs: int, n_terms: int) -> None:
    """Offers the documents to every query."""
    numbers, keys, impacts = _impacts(texts, n_docs, n_terms)
    if not len(keys):
        return
    places = np.fromiter(map(_place, numbers), np.int64, len(numbers))
    sketches = np.zeros((COORDINATES, len(texts)), np.int64)
    np.maximum.at(sketches, (places[keys % len(numbers)], keys // len(numbers)), impacts)
    for query in queries:
        bounds = query.weights @ sketches[query.places]
        order = np.argsort(-bounds, kind="stable")
        known = [(numbers[t], w) for t, w in zip(query.terms, query.weights) if t in numbers]
        wanted, weights = np.array(known, np.int64).reshape(-1, 2).T
        for start in range(0, len(order), STEP):
            step = order[start:start + STEP]
            step = step[bounds[step] >= query.least()]
            if not len(step):
                break
            looked = step[:, None] * len(numbers) + wanted
            at = np.minimum(np.searchsorted(keys, looked), len(keys) - 1)
            query.keep(ids[step], np.where(keys[at] == looked, impacts[at], 0) @ weights)


def _best(docs: DataFrame, texts: list[str]) -> DataFrame:
    """``(item, doc_id, score)``: each task's best documents for each of the texts, which go by their place."""
    asked = [Counter(chain.from_iterable(terms(text.encode()))) for text in texts]
    held = _statistics(docs, set().union(*asked))
    n_docs, n_terms = held.get(b"", 0), held.get(None, 0)
    weights = [{t: k * floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) for t, k in x.items() if t in held} for x in asked]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [_Query(x) for x in shared.value]
        for batch in slices(batches):
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            _search(queries, ids, [x.as_py() for x in batch.column(1)], n_docs, n_terms)
        ids = np.concatenate([q.ids for q in queries])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries)), [len(q.ids) for q in queries]), pa.int32()),
             pa.array(ids, pa.int64(), mask=ids == NO_ID), pa.array(np.concatenate([q.scores for q in queries]), pa.int64())],
            ["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ten documents that score highest for each item.

    A document's score sums, over the item's terms with repeats, the term's weight times its saturated
    frequency in the document; rare terms weigh more, long documents need more occurrences.  Documents that
    score 0 are left out.  Equal scores go by ascending id, a null id first; repeated rows
    are documents of their own.  Null and empty texts have no terms and so no results.  Items that
    repeat both id and text count once, and empty tables give an empty result.

    Items are searched for in blocks of bounded size, each in two passes over the documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    asked = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).filter("text is not null").distinct()
    n_items, n_chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-n_items // BLOCK_QUERIES), -(-n_chars // BLOCK_CHARS))
    found = []
    for block in range(blocks):
        chosen = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if chosen:
            names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(chosen)],
                                          T.StructType([T.StructField("item", T.IntegerType()), asked.schema["item_id"]]))
            ranked = _best(rows, [row["text"] for row in chosen]).withColumn(
                "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).filter(F.col("rank") <= TOP)
            found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    none = asked.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found) if found else none


def search_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents ranked for each benchmark item."""
    return search(read(spark, root, "documents", "doc_id", "text"), read(spark, root, "benchmark", "item_id", "text"))
