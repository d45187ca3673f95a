"""Daily scraper health: log status, run times, hand-over counts and the digest.

Logs arrive as one row per line.  Status markers are tested line by line with
``bool_or`` (no marker spans lines), and the last marker line is found with
``max_by`` on the line number, so no log is ever reassembled in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.codes import health_bucket
from procurelake.plans.reports import ACTIVE_STATUSES
from procurelake.session import cut_lineage
from procurelake.sources.inbox import elements, integer_value, parse_inbox
from procurelake.sources.store import read_table

DEFAULT_DAY = "2024-03-05"
START_MARKER = "INFO: Scraping from or greater than:"
END_MARKER = "Finished processing."
LOG_NAME = r"^(.*)-([0-9]{2})-([0-9]{2})-([0-9]{4})\.log$"
INBOX_NAME = r"^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})_.*$"
BUCKETS = ["spn", "rei", "ca", "pp", "prj", "other"]


def _status(has_no_new: Column, has_error: Column, has_next_page: Column, has_done: Column) -> Column:
    """First matching rule wins."""
    return (F.when(has_no_new, "No new record")
            .when(has_error, "Error")
            .when(has_next_page, "Next page exception")
            .when(has_done, "Done")
            .otherwise("Not Completed"))


def log_summaries(lines: DataFrame) -> DataFrame:
    """Per log file: status, start and end marker times and the line count."""
    line = F.col("line")
    start_line = F.max_by(F.when(line.contains(START_MARKER), line),
                          F.when(line.contains(START_MARKER), F.col("line_no")))
    end_line = F.max_by(F.when(line.contains(END_MARKER), line),
                        F.when(line.contains(END_MARKER), F.col("line_no")))
    g = lines.groupBy("file_name").agg(
        F.bool_or(line.contains("No new record")).alias("_nn"),
        F.bool_or(line.contains("Message:") | line.contains("No such file")).alias("_err"),
        F.bool_or(line.contains("Exception in next_page")).alias("_np"),
        F.bool_or(line.contains("Finished processing")).alias("_done"),
        start_line.alias("_start"), end_line.alias("_end"),
        F.count(F.lit(1)).alias("n_lines"))
    return g.select(
        "file_name",
        _status(F.col("_nn"), F.col("_err"), F.col("_np"), F.col("_done")).alias("log_status"),
        F.coalesce(F.substring_index("_start", ",", 1), F.lit("NA")).alias("start_time"),
        F.coalesce(F.substring_index("_end", ",", 1), F.lit("NA")).alias("end_time"),
        "n_lines")


def run_status(lines: DataFrame) -> DataFrame:
    """Status and marker times of every log file, with its source and run day."""
    s = log_summaries(lines)
    day = F.make_date(F.regexp_extract("file_name", LOG_NAME, 4).try_cast("int"),
                      F.regexp_extract("file_name", LOG_NAME, 3).try_cast("int"),
                      F.regexp_extract("file_name", LOG_NAME, 2).try_cast("int"))
    source = F.when(F.col("file_name").rlike(LOG_NAME), F.regexp_extract("file_name", LOG_NAME, 1))
    return s.select("file_name", source.alias("source"),
                    F.when(F.col("file_name").rlike(LOG_NAME), day).alias("run_day"),
                    "log_status", "start_time", "end_time", "n_lines")


RUN_STATUS_SQL = """
WITH g AS (
  SELECT file_name,
    bool_or(contains(line, 'No new record')) AS nn,
    bool_or(contains(line, 'Message:') OR contains(line, 'No such file')) AS err,
    bool_or(contains(line, 'Exception in next_page')) AS np,
    bool_or(contains(line, 'Finished processing')) AS done,
    arg_max(line, line_no) FILTER (WHERE contains(line, 'INFO: Scraping from or greater than:')) AS s,
    arg_max(line, line_no) FILTER (WHERE contains(line, 'Finished processing.')) AS e,
    count(*) AS n_lines
  FROM run_log_lines GROUP BY file_name)
SELECT file_name,
  CASE WHEN regexp_full_match(file_name, '(.*)-([0-9]{2})-([0-9]{2})-([0-9]{4})\\.log')
       THEN regexp_extract(file_name, '^(.*)-([0-9]{2})-([0-9]{2})-([0-9]{4})\\.log$', 1) END AS source,
  CASE WHEN regexp_full_match(file_name, '(.*)-([0-9]{2})-([0-9]{2})-([0-9]{4})\\.log')
       THEN try_cast(regexp_extract(file_name, '^(.*)-([0-9]{2})-([0-9]{2})-([0-9]{4})\\.log$', 4) || '-' ||
                     regexp_extract(file_name, '^(.*)-([0-9]{2})-([0-9]{2})-([0-9]{4})\\.log$', 3) || '-' ||
                     regexp_extract(file_name, '^(.*)-([0-9]{2})-([0-9]{2})-([0-9]{4})\\.log$', 2) AS DATE) END AS run_day,
  CASE WHEN nn THEN 'No new record' WHEN err THEN 'Error' WHEN np THEN 'Next page exception'
       WHEN done THEN 'Done' ELSE 'Not Completed' END AS log_status,
  coalesce(split_part(s, ',', 1), 'NA') AS start_time, coalesce(split_part(e, ',', 1), 'NA') AS end_time, n_lines
FROM g
"""


def inbox_items(inbox: DataFrame) -> DataFrame:
    """Elements of readable inbox files with their source, day and type bucket."""
    items = elements(parse_inbox(inbox))
    return items.select(
        "file_name",
        F.when(F.col("file_name").rlike(INBOX_NAME), F.regexp_extract("file_name", INBOX_NAME, 1)).alias("source"),
        F.to_date(F.when(F.col("file_name").rlike(INBOX_NAME),
                         F.regexp_extract("file_name", INBOX_NAME, 2))).alias("run_day"),
        health_bucket(integer_value("el", "notice_type")).alias("bucket"))


def _bucket_counts():
    return [F.count_if(F.col("bucket") == b).alias(b) for b in BUCKETS]


def run_counts(inbox: DataFrame) -> DataFrame:
    """Handed-over notices per source and day, in total and by type bucket."""
    parsed = parse_inbox(inbox).filter("readable")
    files = parsed.select(
        F.when(F.col("file_name").rlike(INBOX_NAME), F.regexp_extract("file_name", INBOX_NAME, 1)).alias("source"),
        F.try_to_date(F.when(F.col("file_name").rlike(INBOX_NAME),
                             F.regexp_extract("file_name", INBOX_NAME, 2))).alias("run_day"),
        "file_name").groupBy("source", "run_day").agg(F.count(F.lit(1)).alias("n_files"))
    items = inbox_items(inbox).withColumn("run_day", F.try_to_date(F.col("run_day").cast("string")))
    counts = items.groupBy("source", "run_day").agg(F.count(F.lit(1)).alias("total"), *_bucket_counts())
    joined = files.join(
        counts, files["source"].eqNullSafe(counts["source"]) & files["run_day"].eqNullSafe(counts["run_day"]),
        "left")
    return joined.select(files["source"], files["run_day"], "n_files",
                         *[F.coalesce(counts[c], F.lit(0)).cast("bigint").alias(c) for c in ["total"] + BUCKETS])


def run_health(registry: DataFrame, lines: DataFrame, inbox: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """One health row per active registered source for ``day``."""
    d = dt.date.fromisoformat(str(day))
    log_suffix = d.strftime("-%d-%m-%Y.log")
    inbox_tag = d.strftime("_%Y-%m-%d_")
    sources = registry.filter(F.col("status").isin(ACTIVE_STATUSES) & F.col("internal_code").isNotNull()) \
        .select("appsource_dataid", "internal_code")
    day_lines = lines.filter(F.col("file_name").endswith(log_suffix))
    logs = log_summaries(day_lines).withColumn(
        "_code", F.expr(f"substring(file_name, 1, length(file_name) - {len(log_suffix)})"))
    day_inbox = inbox.filter(F.col("file_name").contains(inbox_tag))
    # The source of a day file is the name before "_<day>_"; matching on it is an equi-join.
    files = day_inbox.select("file_name", F.regexp_extract(
        "file_name", "^(.*)" + inbox_tag.replace("-", "\\-"), 1).alias("internal_code"))
    items = elements(parse_inbox(day_inbox)).select(
        "file_name", health_bucket(integer_value("el", "notice_type")).alias("bucket"))
    src_files = sources.select("internal_code").distinct().join(files, "internal_code")
    file_lists = src_files.groupBy("internal_code").agg(F.sort_array(F.collect_list("file_name")).alias("json_files"))
    counts = (src_files.join(items, "file_name").groupBy("internal_code")
              .agg(F.count(F.lit(1)).alias("total"), *_bucket_counts()))
    out = (sources.join(logs, sources["internal_code"] == logs["_code"], "left")
           .join(counts, "internal_code", "left").join(file_lists, "internal_code", "left"))
    return out.select(
        "appsource_dataid", "internal_code", F.lit(d.isoformat()).cast("date").alias("visit_date"),
        F.coalesce("log_status", F.lit("Not Executed")).alias("log_status"),
        F.coalesce("start_time", F.lit("NA")).alias("start_time"),
        F.coalesce("end_time", F.lit("NA")).alias("end_time"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["total"] + BUCKETS],
        F.coalesce("json_files", F.array().cast("array<string>")).alias("json_files"))


def replace_run_summary(rows: DataFrame, summary_dir: str) -> None:
    """Replaces each (source, day) summary row, status ``to_be_checked``; reruns are idempotent.

    The summary table is partitioned by visit_date.  Only the days in ``rows`` are
    written again, with the rows that other sources have there.
    """
    rows = rows.withColumn("cross_check_status", F.lit("to_be_checked"))
    try:
        stored = rows.sparkSession.read.parquet(summary_dir)
        others = (stored.join(rows.select("visit_date").distinct(), "visit_date", "left_semi")
                  .join(rows, ["appsource_dataid", "visit_date"], "left_anti"))
        rows = cut_lineage(rows.unionByName(others))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("visit_date").parquet(summary_dir))


def health_digest(health: DataFrame) -> DataFrame:
    """Per status, the sorted distinct sources in it (bounded by the registry size)."""
    return health.groupBy("log_status").agg(
        F.sort_array(F.collect_set("internal_code")).alias("sources")).select(
        "log_status", F.size("sources").cast("bigint").alias("n_sources"), "sources")


def run_status_job(spark: SparkSession, root: str) -> DataFrame:
    return run_status(read_table(spark, root, "run_log_lines"))


def run_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return run_counts(read_table(spark, root, "notice_inbox"))


def run_health_job(spark: SparkSession, root: str) -> DataFrame:
    return run_health(read_table(spark, root, "app_sources"), read_table(spark, root, "run_log_lines"),
                      read_table(spark, root, "notice_inbox"))


def health_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return health_digest(run_health_job(spark, root))


RUN_COUNTS_SQL = """
WITH f AS (SELECT file_name, try_cast(content AS JSON) AS j FROM notice_inbox),
r AS (SELECT file_name, j,
        CASE WHEN regexp_full_match(file_name, '(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})_.*')
             THEN regexp_extract(file_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})_.*$', 1) END AS source,
        CASE WHEN regexp_full_match(file_name, '(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})_.*')
             THEN try_cast(regexp_extract(file_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})_.*$', 2) AS DATE) END AS run_day
      FROM f WHERE json_type(j) = 'ARRAY'),
files AS (SELECT source, run_day, count(*) AS n_files FROM r GROUP BY ALL),
e AS (SELECT source, run_day, unnest(from_json(j, '["json"]')) AS el FROM r),
b AS (SELECT source, run_day,
        CASE WHEN json_type(el -> 'notice_type') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(el ->> 'notice_type' AS BIGINT) END AS nt FROM e),
c AS (SELECT source, run_day, count(*) AS total,
        count(*) FILTER (WHERE nt IN (4, 9)) AS spn, count(*) FILTER (WHERE nt IN (5, 6, 8)) AS rei,
        count(*) FILTER (WHERE nt = 7) AS ca, count(*) FILTER (WHERE nt IN (2, 3)) AS pp,
        count(*) FILTER (WHERE nt = 10) AS prj,
        count(*) FILTER (WHERE nt IS NULL OR nt NOT IN (2, 3, 4, 5, 6, 7, 8, 9, 10)) AS other
      FROM b GROUP BY ALL)
SELECT files.source, files.run_day, n_files, coalesce(total, 0) AS total, coalesce(spn, 0) AS spn,
       coalesce(rei, 0) AS rei, coalesce(ca, 0) AS ca, coalesce(pp, 0) AS pp, coalesce(prj, 0) AS prj,
       coalesce(other, 0) AS other
FROM files LEFT JOIN c ON c.source IS NOT DISTINCT FROM files.source AND c.run_day IS NOT DISTINCT FROM files.run_day
"""
