"""Runs of an export: first the files, then the log of notices, last the manifest row that makes a run count.

``<out>/until=<end>/run=<id>/script_name=<source>/batch_no=<n>/`` holds one file, ``<log>`` one row for each
exported notice, and ``<log>/_runs`` the manifest: one row for each finished window.  A run that
stops early leaves no manifest row, so what it wrote is never read, and the next run takes its
window again.  Nothing is overwritten: a window whose documents have changed gets a new version.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.operators.sinks import stored_rows
from procurelake.session import cut_lineage

#: ``digest`` tells whether two runs of a window wrote the same files; the highest ``version`` of a window counts.
MANIFEST = ("run string, version int, since timestamp_ntz, until timestamp_ntz, created_time timestamp_ntz, "
            "n_files long, n_notices long, digest long")
LOG = "id string, posting_ids long, created_time timestamp_ntz, script_name string, window_end timestamp_ntz, run string"


def batch_files(feed: DataFrame, value: Column, order: str = "posting_id") -> DataFrame:
    """One row for each file: its text, made by ``value`` from the array ``documents``, and the ids of its notices."""
    docs = F.sort_array(F.collect_list(F.struct(F.col(order).alias("place"), "posting_id", "document")))
    return (feed.groupBy("until", "script_name", "batch_no").agg(docs.alias("_docs"))
            .select("until", "script_name", "batch_no", F.col("_docs.posting_id").alias("posting_ids"), F.col("_docs.document").alias("documents"))
            .select("until", "script_name", "batch_no", "posting_ids", value.alias("value")))


def finished_runs(spark: SparkSession, log_dir: str) -> DataFrame:
    """The manifest's row for the latest version of each exported window."""
    empty = spark.createDataFrame([], MANIFEST)
    rows = stored_rows(empty, f"{log_dir}/_runs")
    rows = empty if rows is None else rows
    return rows.groupBy("since", "until").agg(F.max_by(F.struct(*rows.columns), "version").alias("row")).select("row.*")


def next_start(spark: SparkSession, log_dir: str, first=None):
    """Where the next window starts: the latest end of a finished one, ``first`` if there is none."""
    last = finished_runs(spark, log_dir).agg(F.max("until")).first()[0]
    return first if last is None else last


def exported_notices(spark: SparkSession, log_dir: str) -> DataFrame:
    """The log rows of finished runs."""
    empty = spark.createDataFrame([], LOG)
    rows = stored_rows(empty, log_dir)
    runs = finished_runs(spark, log_dir).select("run", F.col("until").alias("window_end"))
    return (empty if rows is None else rows).join(runs, ["run", "window_end"], "left_semi").select(empty.columns)


def exported_files(spark: SparkSession, out_dir: str, log_dir: str) -> DataFrame:
    """``(until, run, script_name, batch_no, value)`` of the files of finished runs."""
    runs = finished_runs(spark, log_dir).filter("n_files > 0").select("run", _folder(F.col("until")).alias("until"))
    rows = spark.read.schema("value string, until string, run string, script_name string, batch_no long").option("wholetext", True).text(out_dir)
    return rows.join(runs, ["until", "run"], "left_semi").select("until", "run", "script_name", "batch_no", "value")


def _folder(until: Column) -> Column:
    return F.date_format(until, "yyyyMMddHHmmssSSSSSS")


def export_windows(files: DataFrame, windows: list[tuple], out_dir: str, log_dir: str, created=None) -> None:
    """Writes and logs the files of one or more windows, given as pairs of ``since`` (None: no bound) and ``until``.

    ``files`` comes from ``batch_files``.  A window without notices is logged too, so the next one starts at
    its end.  A window that was exported with the same files is left alone.  ``created`` is the
    time of the log rows; without it, each window's end.
    """
    spark = files.sparkSession
    files = cut_lineage(files)
    found = files.groupBy("until").agg(F.count("*").alias("n_files"), F.sum(F.size("posting_ids")).alias("n_notices"),
                                       F.bit_xor(F.xxhash64("script_name", "batch_no", "value")).alias("digest"))
    asked = spark.createDataFrame([tuple(x if x is None else str(x) for x in w) for w in windows], "since string, until string") \
        .select(*(F.col(c).cast("timestamp_ntz").alias(c) for c in ("since", "until")))
    known = finished_runs(spark, log_dir).select(F.col("since").alias("_since"), F.col("until").alias("_until"), "version", F.col("digest").alias("old"))
    run = uuid4().hex
    fresh = cut_lineage(
        asked.join(known, F.col("since").eqNullSafe(F.col("_since")) & (F.col("until") == F.col("_until")), "left")
        .join(found, "until", "left").na.fill(0, ["n_files", "n_notices", "digest"])
        .filter("version is null or digest != old")
        .select(F.lit(run).alias("run"), F.expr("coalesce(version, 0) + 1").alias("version"), "since", "until",
                F.coalesce(F.lit(created).cast("timestamp_ntz"), "until").alias("created_time"), "n_files", "n_notices", "digest"))
    if fresh.isEmpty():
        return
    chosen = files.join(fresh.select("run", "until", "created_time"), "until")
    keys = ["until", "run", "script_name", "batch_no"]
    (chosen.select("value", _folder(F.col("until")).alias("until"), *keys[1:]).repartition(*keys)
     .write.mode("append").partitionBy(*keys).text(out_dir))
    (chosen.select("until", "created_time", "script_name", "run", F.explode("posting_ids").alias("posting_ids"))
     .select(F.sha2(F.concat_ws("|", "posting_ids", "created_time", "run"), 256).alias("id"), "posting_ids", "created_time", "script_name",
             F.col("until").alias("window_end"), "run").write.mode("append").parquet(log_dir))
    fresh.coalesce(1).write.mode("append").parquet(f"{log_dir}/_runs")
