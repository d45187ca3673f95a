"""Similarity digests of documents: how often hashed byte triplets occur, told by quartile.

Every run of three bytes is hashed to one of 1,024 buckets.  A digest keeps the quartile of each
bucket's count and the text's length, so small edits change few of its digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import read

BUCKETS = 1024
#: Steps of the stored length for each doubling, and what a doubling adds to the difference, up to four of them.
LENGTH_STEPS, LENGTH_WEIGHT, MOST_DOUBLINGS = 8, 0.2, 4
#: The mean difference of the quartiles of unrelated texts, where likeness ends.
UNRELATED = 1.25
#: A digest is made of so many bytes of text at a time.
PART_BYTES = 1 << 22


def digest(text: str) -> np.ndarray:
    """The length step and the quartile (0 to 3) of every bucket, as bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data) - 2, PART_BYTES):
        part = data[start:start + PART_BYTES + 2].astype(np.uint32)
        mixed = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(mixed >> np.uint32(33 - BUCKETS.bit_length()), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    step = min(255, round(LENGTH_STEPS * np.log2(len(data) + 1)))
    return np.append(step, np.searchsorted(quartiles, counts)).astype(np.uint8)


def to_hex(found: np.ndarray) -> str:
    """Two digits for the length, then one for every two buckets."""
    codes = found[1:].reshape(-1, 4)
    return (found[:1].tobytes() + (codes @ np.array([64, 16, 4, 1], np.uint8)).astype(np.uint8).tobytes()).hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """1 for equal digests, 0 for those that differ as unrelated texts do or more."""
    apart = np.abs(one.astype(np.int16) - other)
    doublings = min(MOST_DOUBLINGS, apart[0] / LENGTH_STEPS)
    return float(max(0.0, 1 - (apart[1:].mean() + LENGTH_WEIGHT * doublings) / UNRELATED))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of the following text."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _in_order(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, part, border)`` sorted by falling id within parts, parts in the same order.

    Each part ends with a copy of the next part's first row, marked ``border``; the last part with one of
    the first.  So every row finds its successor in its own task, and texts are shuffled once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 100 * parts)).first()[0]
    bounds = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<long>")
    part = F.when(F.col("doc_id").isNull(), F.size(bounds)).otherwise(F.size(F.filter(bounds, lambda x: x > F.col("doc_id"))))
    dealt = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), part.alias("part"))
    # The order of falling ids, nulls last, then by hash.
    place = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "hash")
    firsts = dealt.groupBy("part").agg(F.max(place).alias("first")).sort("part").collect()
    before = [(row["first"]["doc_id"], row["first"]["hash"], firsts[k - 1]["part"]) for k, row in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(before, "head_id long, head_hash long, before int")
    joined = dealt.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("hash") == F.col("head_hash")), "left")
    places = F.filter(F.array(F.struct("part", F.lit(False).alias("border")), F.struct(F.col("before").alias("part"), F.lit(True).alias("border"))),
                      lambda x: x["part"].isNotNull())
    return (joined.select("doc_id", "text", "hash", F.explode(places).alias("at")).select("doc_id", "text", "hash", "at.*")
            .repartitionById(parts, "part")
            .sortWithinPartitions("part", "border", F.desc_nulls_last("doc_id"), F.desc("hash")).select("doc_id", "text", "part", "border"))


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The digest of every text and of an edited copy, and their likeness.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` (likeness of
    the text's digest to the edited copy's) and ``near_next`` (to the next document's).  The edited copy has
    the last third of the characters replaced by the start of the next document, which has the next
    smaller id; the first follows the last.  Null texts count as empty, and texts below three bytes
    have no triplets.  Null ids come last, and rows that share an id follow each other by a hash of the text.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, part, border in zip(*batch.columns):
                doc_id, text, part, border = doc_id.as_py(), text.as_py(), part.as_py(), border.as_py()
                found = digest(text)
                if held and held[3] == part:
                    copy = edited(held[1], text)
                    near = digest(copy)
                    out.append({"doc_id": held[0], "n_chars": len(held[1]), "edited_sha256": sha256(copy.encode()).hexdigest(),
                                "fingerprint": to_hex(held[2]), "edited_fingerprint": to_hex(near),
                                "near_edited": likeness(held[2], near), "near_next": likeness(held[2], found)})
                held = None if border else (doc_id, text, found, part)
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return _in_order(rows).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def digests_query(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents, each compared with an edited copy and with the next document."""
    return digests(read(spark, root, "documents", "doc_id", "text"))
