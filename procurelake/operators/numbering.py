"""Numbering, ranking and running counts that stay spread over many tasks.

A plain window partitioned by source puts a whole source in one task.  One source
may hold a third of all rows, so these helpers split every group into salt or
range buckets, aggregate a small per-bucket table, and add the bucket offsets
back.  The per-bucket tables hold one row per (group, bucket), far fewer than
the data, and Spark's runtime size check decides whether they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def _join_offsets(left: DataFrame, offsets: DataFrame, keys) -> DataFrame:
    """Inner join on ``keys`` treating null keys as equal; keeps the left key columns."""
    renamed = offsets
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, on=cond, how="inner").drop(*[f"_r_{k}" for k in keys])


def number_within_groups(df: DataFrame, group_cols, order_cols, out_col: str = "row_no",
                         salt_cols=None, buckets: int = DEFAULT_SALT_BUCKETS,
                         bucket_col: Column | None = None) -> DataFrame:
    """Adds ``out_col`` = 1, 2, ... within each group.

    Rows are ordered by their bucket first, then ``order_cols``.  When the order
    inside a group is free, the bucket is a hash of ``salt_cols``, which spreads
    a hot group over ``buckets`` tasks and keeps the numbering deterministic.
    Pass ``bucket_col``, a monotone expression of the order (for example
    ``position div 4096``), to keep a true order across the whole group.
    """
    group_cols = list(group_cols)
    if bucket_col is None:
        bucket_col = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
    tagged = df.withColumn("_bucket", bucket_col)
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))) \
        .drop("_n")
    w_local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    local = tagged.withColumn("_local", F.row_number().over(w_local))
    joined = _join_offsets(local, offsets, group_cols + ["_bucket"])
    out = joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
    return out.drop("_bucket", "_local", "_offset")


def top_n_within_groups(df: DataFrame, group_cols, order_cols, n: int, salt_cols,
                        rank_col: str = "rank", buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Keeps the first ``n`` rows of each group by ``order_cols`` and numbers them.

    First each salt bucket keeps its own first ``n``; any row among the group's
    first ``n`` is among the first ``n`` of its bucket, so the final ranking sees
    at most ``n * buckets`` rows per group however large the group is.  The
    caller breaks ties in ``order_cols`` for a deterministic result.
    """
    group_cols = list(group_cols)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]),
                                           F.lit(buckets)))
    w_local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    candidates = salted.withColumn("_lr", F.row_number().over(w_local)) \
        .filter(F.col("_lr") <= n).drop("_lr", "_salt")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return candidates.withColumn(rank_col, F.row_number().over(w).cast("bigint")) \
        .filter(F.col(rank_col) <= n)


def running_count(df: DataFrame, group_cols, order_cols, flag: Column, out_col: str,
                  bucket_width: int = 4096, inclusive: bool = False) -> DataFrame:
    """Count of flagged rows before each row (or up to and including it) in group order.

    The first of ``order_cols`` is an integer column.  Rows are range-bucketed
    on it, so a hot group is counted range by range in parallel and the ranges
    are prefixed from a small per-bucket table.
    """
    group_cols = list(group_cols)
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    tagged = df.withColumn("_flag", F.when(flag, 1).otherwise(0)) \
        .withColumn("_bucket", F.floor(F.col(order_cols[0]) / F.lit(bucket_width)))
    per_bucket = tagged.groupBy(*group_cols, "_bucket").agg(F.sum("_flag").alias("_bn"))
    w_off = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_bn").over(w_off), F.lit(0))) \
        .drop("_bn")
    frame_end = 0 if inclusive else -1
    w_local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, frame_end)
    local = tagged.withColumn("_local", F.coalesce(F.sum("_flag").over(w_local), F.lit(0)))
    joined = _join_offsets(local, offsets, group_cols + ["_bucket"])
    out = joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
    return out.drop("_flag", "_bucket", "_local", "_offset")


def previous_in_order(df: DataFrame, key_cols, ts_col: str, tie_col: str, out_col: str,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Adds ``out_col``: the ``ts_col`` of the row just before each row of its key, ordered by
    (``ts_col``, ``tie_col``); null for a key's first row.

    Rows are range-bucketed by time, so a key holding a third of all rows is
    ordered bucket by bucket in parallel; a bucket's first row takes the last
    row of the key's previous non-empty bucket from a small per-bucket table.
    """
    key_cols = list(key_cols)
    tagged = df.withColumn("_tb", F.floor(F.unix_seconds(F.col(ts_col).cast("timestamp")) / F.lit(bucket_seconds)))
    w_local = Window.partitionBy(*key_cols, "_tb").orderBy(ts_col, tie_col)
    local = tagged.withColumn("_prev_local", F.lag(ts_col).over(w_local)) \
        .withColumn("_is_first", F.row_number().over(w_local) == 1)
    last = tagged.groupBy(*key_cols, "_tb").agg(F.max(F.struct(F.col(ts_col).alias("t"), F.col(tie_col).alias("k")))
                                                .alias("_last"))
    w_b = Window.partitionBy(*key_cols).orderBy("_tb")
    prev_bucket = last.withColumn("_prev_bucket", F.lag("_last.t").over(w_b)).drop("_last")
    joined = _join_offsets(local, prev_bucket, key_cols + ["_tb"])
    out = joined.withColumn(out_col, F.when(F.col("_is_first"), F.col("_prev_bucket")).otherwise(F.col("_prev_local")))
    return out.drop("_tb", "_prev_local", "_is_first", "_prev_bucket")


def running_counts(df: DataFrame, group_cols, order_cols, flags: dict, bucket_width: int = 4096,
                   inclusive: bool = True) -> DataFrame:
    """Several running counts in one pass: ``{out_col: flag}``, each as in ``running_count``."""
    group_cols = list(group_cols)
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    names = list(flags)
    tagged = df.withColumn("_bucket", F.floor(F.col(order_cols[0]) / F.lit(bucket_width)))
    for i, n in enumerate(names):
        tagged = tagged.withColumn(f"_f{i}", F.when(flags[n], 1).otherwise(0))
    per_bucket = tagged.groupBy(*group_cols, "_bucket").agg(*[F.sum(f"_f{i}").alias(f"_b{i}")
                                                              for i in range(len(names))])
    w_off = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group_cols, "_bucket", *[F.coalesce(F.sum(f"_b{i}").over(w_off), F.lit(0))
                                                          .alias(f"_o{i}") for i in range(len(names))])
    frame_end = 0 if inclusive else -1
    w_local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, frame_end)
    local = tagged
    for i in range(len(names)):
        local = local.withColumn(f"_l{i}", F.coalesce(F.sum(f"_f{i}").over(w_local), F.lit(0)))
    joined = _join_offsets(local, offsets, group_cols + ["_bucket"])
    for i, n in enumerate(names):
        joined = joined.withColumn(n, (F.col(f"_o{i}") + F.col(f"_l{i}")).cast("bigint"))
    drop = ["_bucket"] + [f"_{p}{i}" for p in "flo" for i in range(len(names))]
    return joined.drop(*drop)
