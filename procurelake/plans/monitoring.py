"""Which scrapers need attention: broken fields, silent sources, and days to scrape again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions.checks import is_filled
from procurelake.operators.windowing import ts
from procurelake.plans.health import RUN_STATUS_SQL, run_status
from procurelake.plans.reports import ACTIVE_STATUSES, COVERAGE_REPORT_SQL, PLACEHOLDER_CODE, coverage_report
from procurelake.sources.store import read_table

FIELDS = ("notice_no", "notice_title", "local_title", "notice_text", "publish_date", "notice_deadline", "est_amount",
          "notice_contract_type", "type_of_procedure_actual", "category", "performance_country")
#: Name and store table of the child rows that a notice may have.
CHILDREN = {"buyer": "customer_details", "cpv": "notice_cpv_mapping", "attachment": "attachments", "lot": "lot_details"}
FAILED_RUNS = ("Error", "Next page exception", "Not Completed")


def broken_field_alerts(tender: DataFrame, children: dict[str, DataFrame], as_of="2024-07-01 00:00:00", recent: int = 30,
                        before: int = 90, min_rows: int = 10) -> DataFrame:
    """How often each source fills each field in the last ``recent`` days and in the ``before`` days before them.

    A field is broken when it is filled less than half as often as before, with at least ``min_rows`` notices in both
    spans.  ``children`` has a table for each kind of child row, which counts as a field of its own.
    """
    border = F.timestamp_add("DAY", F.lit(-recent), ts(as_of))
    crawled = tender.filter((F.col("crawled_at") < ts(as_of)) & (F.col("crawled_at") >= F.timestamp_add("DAY", F.lit(-recent - before), ts(as_of))))
    # A bit for each kind of child, so that all kinds take one shuffle and one join.
    owned = reduce(DataFrame.unionByName, (t.select("posting_id", F.lit(1 << k).alias("bit")) for k, t in enumerate(children.values())))
    owned = owned.groupBy("posting_id").agg(F.bit_or("bit").alias("owned"))
    texts = {f.name for f in tender.schema if f.dataType.typeName() == "string"}
    filled = {name: is_filled(F.col(name)) if name in texts else F.col(name).isNotNull() for name in FIELDS}
    marked = crawled.select("posting_id", "script_name", (F.col("crawled_at") >= border).alias("recent"),
                            *(c.alias(name) for name, c in filled.items())).join(owned, "posting_id", "left")
    marked = marked.withColumns({name: F.coalesce(F.col("owned").bitwiseAND(1 << k) > 0, F.lit(False)) for k, name in enumerate(children)})
    names = [*FIELDS, *children]
    counts = marked.groupBy("script_name").agg(
        F.count_if(~F.col("recent")).alias("n_before"), F.count_if("recent").alias("n_recent"),
        *(F.struct(F.count_if(~F.col("recent") & F.col(name)).alias("before"), F.count_if(F.col("recent") & F.col(name)).alias("recent")).alias(name)
          for name in names)).filter("n_before > 0 and n_recent > 0")
    each = counts.select("script_name", "n_before", "n_recent", F.inline(F.array(*(
        F.struct(F.lit(name).alias("field"), (F.col(name)["before"] / F.col("n_before")).alias("filled_before"),
                 (F.col(name)["recent"] / F.col("n_recent")).alias("filled_recent")) for name in names))))
    enough = (F.col("n_before") >= min_rows) & (F.col("n_recent") >= min_rows)
    return each.select("script_name", "field", "n_before", "n_recent", "filled_before", "filled_recent",
                       (enough & (F.col("filled_recent") < F.col("filled_before") / 2)).alias("broken"))


def source_silence_alerts(registry: DataFrame, tender: DataFrame, as_of="2024-07-01", factor: float = 4) -> DataFrame:
    """Days since each active source last published, against the median gap between its publish days.

    A source has at most one entry for each day of the calendar, so its days fit in one array.
    """
    sources = registry.filter(F.col("status").isin(ACTIVE_STATUSES) & (F.col("internal_code") != PLACEHOLDER_CODE)).select("internal_code").distinct()
    day = F.col("publish_date").cast("date")
    days = (tender.filter(F.col("is_published") & (day < F.lit(as_of).cast("date"))).groupBy(F.col("script_name").alias("internal_code"))
            .agg(F.sort_array(F.collect_set(day)).alias("days")))
    gaps = F.sort_array(F.zip_with(F.slice("days", 2, F.greatest(F.size("days") - 1, F.lit(0))), F.slice("days", 1, F.greatest(F.size("days") - 1, F.lit(0))),
                                   lambda later, earlier: F.datediff(later, earlier)))
    n = F.size("gaps")
    middle = (F.get("gaps", F.floor((n - 1) / 2).cast("int")) + F.get("gaps", F.floor(n / 2).cast("int"))) / 2
    found = sources.join(days, "internal_code", "left").withColumn("gaps", gaps)
    found = found.select("internal_code", F.coalesce(F.size("days"), F.lit(0)).cast("long").alias("n_days"), F.array_max("days").alias("last_day"),
                         F.when(n > 0, middle).alias("usual_gap"))
    silent = F.datediff(F.lit(as_of).cast("date"), "last_day")
    return found.select("internal_code", "n_days", "last_day", silent.alias("days_silent"), "usual_gap",
                        (silent > factor * F.col("usual_gap")).alias("alert"))


def backfill_plan(coverage: DataFrame, runs: DataFrame, gap: int = 3) -> DataFrame:
    """Stretches of days to scrape again: days with missed notices, and those that failed runs were to scrape.

    ``coverage`` and ``runs`` are the coverage report and the run statuses.  Days of a source at most ``gap`` apart
    belong to one stretch.
    """
    missed = coverage.filter("covered < seen").select("source", "day", (F.col("seen") - F.col("covered")).alias("n_missing"), F.lit(0).alias("n_failed"))
    failed = (runs.filter(F.col("log_status").isin(*FAILED_RUNS)).withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
              .select(F.lower("source").alias("source"), F.date_sub("run_day", F.col("back")).alias("day"),
                      F.lit(0).cast("long").alias("n_missing"), (1 - F.col("back")).alias("n_failed")))
    days = (missed.unionByName(failed).filter("day is not null").groupBy("source", "day")
            .agg(F.sum("n_missing").alias("n_missing"), F.sum("n_failed").alias("n_failed")))
    by_day = Window.partitionBy("source").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap, F.lit(True))
    stretches = days.withColumn("starts", starts).withColumn("stretch", F.count_if("starts").over(by_day))
    return stretches.groupBy("source", "stretch").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days"),
        F.sum("n_missing").alias("n_missing"), F.sum("n_failed").alias("n_failed_runs")).drop("stretch")


def broken_field_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return broken_field_alerts(read_table(spark, root, "tender"), {name: read_table(spark, root, t) for name, t in CHILDREN.items()})


def source_silence_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return source_silence_alerts(read_table(spark, root, "app_sources"), read_table(spark, root, "tender"))


def backfill_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return backfill_plan(coverage_report(read_table(spark, root, "cross_check_rows"), read_table(spark, root, "tender")),
                         run_status(read_table(spark, root, "run_log_lines")))


BROKEN_FIELD_ALERTS_SQL = r"""
WITH t AS (SELECT *, crawled_at >= TIMESTAMP '2024-06-01' AS recent FROM tender
           WHERE crawled_at < TIMESTAMP '2024-07-01' AND crawled_at >= TIMESTAMP '2024-03-03'),
texts AS (UNPIVOT (SELECT posting_id, script_name, recent, coalesce(notice_no, '') AS notice_no, coalesce(notice_title, '') AS notice_title,
                          coalesce(local_title, '') AS local_title, coalesce(notice_text, '') AS notice_text,
                          coalesce(CAST(publish_date AS VARCHAR), '') AS publish_date, coalesce(CAST(notice_deadline AS VARCHAR), '') AS notice_deadline,
                          coalesce(CAST(est_amount AS VARCHAR), '') AS est_amount, coalesce(notice_contract_type, '') AS notice_contract_type,
                          coalesce(type_of_procedure_actual, '') AS type_of_procedure_actual, coalesce(category, '') AS category,
                          coalesce(performance_country, '') AS performance_country FROM t)
          ON COLUMNS(* EXCLUDE (posting_id, script_name, recent)) INTO NAME field VALUE v),
f AS (SELECT script_name, recent, field, regexp_matches(v, '[^\s\pZ]') AS good FROM texts
      UNION ALL SELECT script_name, recent, 'buyer', posting_id IN (SELECT posting_id FROM customer_details) FROM t
      UNION ALL SELECT script_name, recent, 'cpv', posting_id IN (SELECT posting_id FROM notice_cpv_mapping) FROM t
      UNION ALL SELECT script_name, recent, 'attachment', posting_id IN (SELECT posting_id FROM attachments) FROM t
      UNION ALL SELECT script_name, recent, 'lot', posting_id IN (SELECT posting_id FROM lot_details) FROM t),
g AS (SELECT script_name, field, count(*) FILTER (NOT recent) AS n_before, count(*) FILTER (recent) AS n_recent,
             count(*) FILTER (NOT recent AND good) / count(*) FILTER (NOT recent) AS filled_before,
             count(*) FILTER (recent AND good) / count(*) FILTER (recent) AS filled_recent FROM f GROUP BY 1, 2)
SELECT *, n_before >= 10 AND n_recent >= 10 AND filled_recent < filled_before / 2 AS broken FROM g WHERE n_before > 0 AND n_recent > 0
"""

SOURCE_SILENCE_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT internal_code FROM app_sources WHERE status IN (1, 2, 4, 13, 15, 16, 17) AND internal_code <> 'NULL::character varying'),
d AS (SELECT DISTINCT script_name AS internal_code, CAST(publish_date AS DATE) AS day FROM tender WHERE is_published AND publish_date < DATE '2024-07-01'),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY internal_code ORDER BY day) AS gap FROM d),
x AS (SELECT internal_code, count(day) AS n_days, max(day) AS last_day, CAST(DATE '2024-07-01' - max(day) AS INTEGER) AS days_silent,
             median(gap) AS usual_gap FROM s LEFT JOIN g USING (internal_code) GROUP BY 1)
SELECT *, days_silent > 4 * usual_gap AS alert FROM x
"""

BACKFILL_PLAN_SQL = f"""
WITH coverage AS ({COVERAGE_REPORT_SQL}), runs AS ({RUN_STATUS_SQL}),
bad AS (SELECT lower(source) AS source, run_day FROM runs WHERE log_status IN ('Error', 'Next page exception', 'Not Completed')),
x AS (SELECT source, day, seen - covered AS missing, 0 AS failed FROM coverage WHERE covered < seen
      UNION ALL SELECT source, run_day, 0, 1 FROM bad UNION ALL SELECT source, run_day - 1, 0, 0 FROM bad),
d AS (SELECT source, day, sum(missing) AS missing, sum(failed) AS failed FROM x WHERE day IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY source ORDER BY day) <= 3 THEN 0 ELSE 1 END AS starts FROM d),
r AS (SELECT *, sum(starts) OVER (PARTITION BY source ORDER BY day) AS stretch FROM b)
SELECT source, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, CAST(sum(missing) AS BIGINT) AS n_missing,
       CAST(sum(failed) AS BIGINT) AS n_failed_runs
FROM r GROUP BY source, stretch
"""
