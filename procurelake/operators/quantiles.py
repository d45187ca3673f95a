"""Exact percentiles that do not gather a whole group into one task.

Spark's exact ``percentile`` merges every value of a group in one task.  Here an
approximate pass (Greenwald-Khanna sketches, merged map-side) brackets each
wanted rank in a narrow value band; only the rows inside the band are ranked
exactly.  Groups whose band misses the rank (the sketch guarantee makes this
rare) fall back to the exact aggregate, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 100_000


def exact_percentiles(df: DataFrame, group_cols, value_col: str, quantiles: dict,
                      accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group, the linearly interpolated percentile of ``value_col`` for each
    ``{output_name: q}``; rows with a null value are ignored."""
    group_cols = list(group_cols)
    vals = df.filter(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    margin = 3.0 / accuracy
    probes = []
    for q in quantiles.values():
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    stats = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_probe"))
    result = stats.select(*group_cols, "_n")
    for i, (name, q) in enumerate(quantiles.items()):
        lo = F.when(F.lit(q - margin) <= 0, F.col("_min")).otherwise(F.col("_probe")[2 * i])
        hi = F.when(F.lit(q + margin) >= 1, F.col("_max")).otherwise(F.col("_probe")[2 * i + 1])
        h = (F.col("_n") - 1) * F.lit(q)
        bounds = stats.select(*group_cols, lo.alias("_lo"), hi.alias("_hi"),
                              F.floor(h).cast("bigint").alias("_r0"),
                              F.ceil(h).cast("bigint").alias("_r1"),
                              (h - F.floor(h)).alias("_frac"))
        picked = _pick_ranks(vals, bounds, group_cols)
        exact_fallback = _fallback(vals, picked, group_cols, q)
        value = F.coalesce(F.col("_picked"), F.col("_fallback"))
        part = _null_safe_join(_null_safe_join(bounds.select(*group_cols), picked, group_cols),
                               exact_fallback, group_cols).select(*group_cols, value.alias(name))
        result = _null_safe_join(result, part, group_cols)
    return result


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_rk_{k}" for k in keys])


def _pick_ranks(vals: DataFrame, bounds: DataFrame, group_cols) -> DataFrame:
    """Interpolated value at ranks r0/r1 found inside each group's band, or null."""
    tagged = _null_safe_join(vals, bounds, group_cols)
    below = tagged.groupBy(*group_cols).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    band = tagged.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    w = Window.partitionBy(*group_cols).orderBy("_v")
    ranked = _null_safe_join(band.withColumn("_br", F.row_number().over(w) - 1), below, group_cols) \
        .withColumn("_rank", F.col("_br") + F.col("_below"))
    agg = ranked.groupBy(*group_cols).agg(
        F.max(F.when(F.col("_rank") == F.col("_r0"), F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("_rank") == F.col("_r1"), F.col("_v"))).alias("_v1"),
        F.first("_frac").alias("_frac"))
    return agg.select(*group_cols, F.when(
        F.col("_v0").isNotNull() & F.col("_v1").isNotNull(),
        F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_frac")).alias("_picked"))


def _fallback(vals: DataFrame, picked: DataFrame, group_cols, q: float) -> DataFrame:
    """Exact aggregate for the groups whose band missed (normally none)."""
    missed = picked.filter(F.col("_picked").isNull()).select(*group_cols)
    return (_null_safe_semi(vals, missed, group_cols).groupBy(*group_cols)
            .agg(F.percentile("_v", q).alias("_fallback")))


def _null_safe_semi(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left_semi")
