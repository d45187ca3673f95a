"""Comparison of two copies of a web archive by trees of digests.

Each WARC file has a tree: records are hashed, digests of the records in a range of offsets
are hashed in order, and ranges are joined to wider ones up to the file.  Two copies are
compared from the top, and only below ranges that differ, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.session import cut_lineage

#: Widths of the ranges as powers of two, from the narrowest up: 1 MB, 64 MB, 4 GB and, for any file, the whole.
RANGE_BITS = (20, 26, 32, 63)


def record_digests(records: DataFrame) -> DataFrame:
    """``(file, offset, record_id, size, digest)`` of every place in an archive copy.

    ``records`` has ``file``, ``offset``, ``record_id`` and the record's bytes as ``record``.
    A null file or offset counts as an empty name or -1 and a null record as one of its own
    kind.  Rows with equal places share one digest, which also depends on their number.
    """
    one = F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null"))
    rows = records.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
                          "record_id", F.length("record").cast("long").alias("size"), one.alias("one"))
    return cut_lineage(rows.groupBy("file", "offset").agg(
        F.min("record_id").alias("record_id"), F.sum("size").alias("size"),
        F.sha2(F.concat_ws(",", F.count("*").cast("string"), F.min("one"), F.max("one"),
                           F.bit_xor(F.xxhash64("one")).cast("string")), 256).alias("digest")))


def _range(bits: int) -> Column:
    return F.shiftright("offset", bits) if bits < 63 else F.lit(0).cast("long")


def digest_tree(digests: DataFrame) -> list[DataFrame]:
    """The tree's levels ``(file, offset, digest)`` from the narrowest ranges up; ``offset`` is a range's first byte.

    A node has the records of one megabyte, or at most 64 nodes of the level below, except
    that the root has one for every 4 GB.
    """
    levels, below = [], digests
    for bits in RANGE_BITS:
        parts = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", "digest"))),
                                         lambda x: F.concat_ws(":", x["offset"], x["digest"])), ",")
        grouped = below.groupBy("file", _range(bits).alias("_range")).agg(F.sha2(parts, 256).alias("digest"))
        start = F.shiftleft("_range", bits) if bits < 63 else F.lit(0).cast("long")
        below = cut_lineage(grouped.select("file", start.alias("offset"), "digest"))
        levels.append(below)
    return levels


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Places whose digests differ or that only one side has, with both sides' columns."""
    a = one.select("file", "offset", F.struct(*(c for c in one.columns if c not in ("file", "offset"))).alias("one"))
    b = other.select("file", "offset", F.struct(*(c for c in other.columns if c not in ("file", "offset"))).alias("other"))
    return a.join(b, ["file", "offset"], "full").filter(~F.col("one.digest").eqNullSafe(F.col("other.digest")))


def audit(copy: DataFrame, other: DataFrame) -> DataFrame:
    """``(file, offset, record_id, size, status)`` of every record in which two archive copies differ.

    ``status`` is ``changed``, ``missing`` (only in ``copy``) or ``extra`` (only in ``other``).
    Copies that agree, empty ones included, give no rows.
    """
    digests = record_digests(copy), record_digests(other)
    levels = list(zip(*map(digest_tree, digests)))
    suspect = _differing(*levels[-1]).select("file", "offset")
    for bits, pair in zip(reversed(RANGE_BITS), [*reversed(levels[:-1]), digests]):
        parents = suspect.select("file", F.col("offset").alias("_parent"))
        start = F.shiftleft(F.shiftright("offset", bits), bits) if bits < 63 else F.lit(0).cast("long")
        inside = [x.withColumn("_parent", start).join(parents, ["file", "_parent"], "left_semi").drop("_parent") for x in pair]
        found = _differing(*inside)
        suspect = cut_lineage(found.select("file", "offset")) if pair is not digests else found
    return found.select("file", "offset", F.coalesce("one.record_id", "other.record_id").alias("record_id"),
                        F.coalesce("one.size", "other.size").alias("size"),
                        F.when(F.col("other").isNull(), "missing").when(F.col("one").isNull(), "extra").otherwise("changed").alias("status"))
