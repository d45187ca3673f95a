"""Operational reports over the store, the registry and the cross-check table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.codes import not_deleted
from procurelake.operators.quantiles import exact_percentiles
from procurelake.operators.windowing import on_day, ts
from procurelake.plans.client_feed import changed_notices, changed_sources, fill_type_defaults
from procurelake.sources.crosswalks import cached_crosswalks, lookup
from procurelake.sources.store import read_table

DEFAULT_DAY = "2024-03-05"
# Registry status codes of sources that are expected to run.
ACTIVE_STATUSES = [1, 2, 4, 13, 15, 16, 17]
# Registry placeholder that stands for a missing source code.
PLACEHOLDER_CODE = "NULL::character varying"


def status_names(crosswalk_table: DataFrame) -> DataFrame:
    """``(status, status_name)`` from the link-status file, integer codes only."""
    rows = lookup(crosswalk_table, "link_status_master.csv")
    return rows.filter(F.col("key").rlike(r"^-?[0-9]+$")).select(
        F.col("key").cast("int").alias("status"), F.col("value").alias("status_name"))


def source_report(tender: DataFrame, registry: DataFrame, crosswalk_table: DataFrame,
                  day=DEFAULT_DAY) -> DataFrame:
    """Published and pending notices per source updated on ``day``, labelled by registry status."""
    entries = (registry.filter(F.col("internal_code").isNotNull()
                               & (F.col("internal_code") != PLACEHOLDER_CODE))
               .join(status_names(crosswalk_table), "status")
               .select(F.col("internal_code").alias("script_name"), "status_name").distinct())
    activity = (tender.filter(on_day("update_date", day)).groupBy("script_name")
                .agg(F.count_if(F.col("is_published") == F.lit(True)).alias("published"),
                     F.count_if(F.col("is_published") == F.lit(False)).alias("pending")))
    active = activity.join(entries, "script_name", "left").select(
        "script_name", F.coalesce("status_name", F.lit("None")).alias("status_name"),
        "published", "pending")
    idle = entries.join(activity, "script_name", "left_anti").select(
        "script_name", "status_name", F.lit(0).cast("bigint").alias("published"),
        F.lit(0).cast("bigint").alias("pending"))
    return active.unionByName(idle)


SOURCE_REPORT_SQL = """
WITH names AS (SELECT CAST(trim(key) AS INTEGER) AS status, arg_min(trim(value), line_no) AS status_name
               FROM crosswalks WHERE file_name = 'link_status_master.csv' AND regexp_full_match(trim(key), '-?[0-9]+')
               GROUP BY 1),
reg AS (SELECT DISTINCT a.internal_code AS script_name, n.status_name FROM app_sources a JOIN names n ON a.status = n.status
        WHERE a.internal_code IS NOT NULL AND a.internal_code <> 'NULL::character varying'),
act AS (SELECT script_name, count(*) FILTER (WHERE is_published) AS published,
               count(*) FILTER (WHERE NOT is_published) AS pending
        FROM tender WHERE update_date >= TIMESTAMP '2024-03-05' AND update_date < TIMESTAMP '2024-03-06'
        GROUP BY script_name)
SELECT act.script_name, coalesce(reg.status_name, 'None') AS status_name, published, pending
FROM act LEFT JOIN reg ON reg.script_name = act.script_name
UNION ALL
SELECT script_name, status_name, 0, 0 FROM reg
WHERE script_name NOT IN (SELECT script_name FROM act WHERE script_name IS NOT NULL)
"""


def country_report(tender: DataFrame, customers: DataFrame, crosswalk_table: DataFrame,
                   day=DEFAULT_DAY) -> DataFrame:
    """Award and other notice-buyer pairs per buyer country for ``day``, idle countries at zero."""
    names = lookup(crosswalk_table, "countries.csv").select(
        F.col("key").alias("_key"), F.col("value").alias("_name"))
    published = tender.filter((F.col("is_published") == F.lit(True)) & on_day("update_date", day)) \
        .select("posting_id", "notice_type")
    pairs = published.join(customers.select("posting_id", "org_country"), "posting_id", "left")
    counts = pairs.groupBy("org_country").agg(
        F.count_if(F.col("notice_type").isNotNull() & (F.col("notice_type") != 7)).alias("other_count"),
        F.count_if(F.col("notice_type") == 7).alias("ca_count"))
    named = counts.join(names, counts["org_country"] == names["_key"], "left").select(
        "org_country", F.coalesce("_name", F.lit("None")).alias("country_name"), "other_count", "ca_count")
    idle = names.join(counts, names["_key"] == counts["org_country"], "left_anti").select(
        F.col("_key").alias("org_country"), F.col("_name").alias("country_name"),
        F.lit(0).cast("bigint").alias("other_count"), F.lit(0).cast("bigint").alias("ca_count"))
    return named.unionByName(idle)


COUNTRY_REPORT_SQL = """
WITH names AS (SELECT trim(key) AS k, arg_min(trim(value), line_no) AS name FROM crosswalks
               WHERE file_name = 'countries.csv' AND NOT (line_no = 1 AND trim(key) = 'iso2')
                 AND trim(key) IS NOT NULL AND trim(key) <> '' GROUP BY 1),
p AS (SELECT t.notice_type, c.org_country FROM tender t LEFT JOIN customer_details c USING (posting_id)
      WHERE t.is_published AND t.update_date >= TIMESTAMP '2024-03-05' AND t.update_date < TIMESTAMP '2024-03-06'),
g AS (SELECT org_country, count(*) FILTER (WHERE notice_type IS NOT NULL AND notice_type <> 7) AS other_count,
             count(*) FILTER (WHERE notice_type = 7) AS ca_count FROM p GROUP BY org_country)
SELECT g.org_country, coalesce(names.name, 'None') AS country_name, other_count, ca_count
FROM g LEFT JOIN names ON names.k = g.org_country
UNION ALL
SELECT k, name, 0, 0 FROM names WHERE k NOT IN (SELECT org_country FROM g WHERE org_country IS NOT NULL)
"""


def published_total(tender: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Distinct published notices updated on ``day``; one row, zero when none."""
    return tender.filter((F.col("is_published") == F.lit(True)) & on_day("update_date", day)) \
        .agg(F.count_distinct("posting_id").alias("total"))


PUBLISHED_TOTAL_SQL = """
SELECT count(DISTINCT posting_id) AS total FROM tender
WHERE is_published AND update_date >= TIMESTAMP '2024-03-05' AND update_date < TIMESTAMP '2024-03-06'
"""


def source_freshness(registry: DataFrame, tender: DataFrame, as_of="2024-07-01") -> DataFrame:
    """Last publication and crawl per active registered source, and days since the crawl."""
    codes = registry.filter(F.col("status").isin(ACTIVE_STATUSES) & F.col("internal_code").isNotNull()) \
        .select(F.col("internal_code")).distinct()
    per_source = tender.groupBy("script_name").agg(
        F.count(F.lit(1)).alias("n_notices"), F.max("publish_date").alias("last_publish"),
        F.max("crawled_at").alias("last_crawl"))
    joined = codes.join(per_source, codes["internal_code"] == per_source["script_name"], "left")
    return joined.select(
        "internal_code", F.coalesce("n_notices", F.lit(0)).cast("bigint").alias("n_notices"),
        "last_publish", "last_crawl",
        F.datediff(F.lit(as_of).cast("date"), F.to_date("last_crawl")).cast("int").alias("days_silent"))


SOURCE_FRESHNESS_SQL = """
WITH codes AS (SELECT DISTINCT internal_code FROM app_sources
               WHERE status IN (1,2,4,13,15,16,17) AND internal_code IS NOT NULL),
s AS (SELECT script_name, count(*) AS n, max(publish_date) AS lp, max(crawled_at) AS lc FROM tender GROUP BY 1)
SELECT internal_code, coalesce(n, 0) AS n_notices, lp AS last_publish, lc AS last_crawl,
       CAST(date_diff('day', CAST(lc AS DATE), DATE '2024-07-01') AS INTEGER) AS days_silent
FROM codes LEFT JOIN s ON s.script_name = codes.internal_code
"""


def crawl_latency(tender: DataFrame, late_hours: float = 240.0) -> DataFrame:
    """Hours from publication to crawl per source: count, exact median and p95, late rows, max."""
    lagged = tender.filter(F.col("publish_date").isNotNull() & F.col("crawled_at").isNotNull()).select(
        "script_name",
        ((F.unix_micros(F.col("crawled_at").cast("timestamp"))
          - F.unix_micros(F.col("publish_date").cast("timestamp"))) / F.lit(3.6e9)).alias("lag"))
    basic = lagged.groupBy("script_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("lag") > late_hours).alias("late"),
        F.max("lag").alias("max_lag"))
    pct = exact_percentiles(lagged, ["script_name"], "lag", {"p50": 0.5, "p95": 0.95}).drop("_n")
    out = basic.join(pct, basic["script_name"].eqNullSafe(pct["script_name"]), "left")
    return out.select(basic["script_name"], "n", "p50", "p95", "late", "max_lag")


CRAWL_LATENCY_SQL = """
WITH l AS (SELECT script_name, (epoch_us(crawled_at) - epoch_us(publish_date)) / 3.6e9 AS lag
           FROM tender WHERE publish_date IS NOT NULL AND crawled_at IS NOT NULL)
SELECT script_name, count(*) AS n, quantile_cont(lag, 0.5) AS p50, quantile_cont(lag, 0.95) AS p95,
       count(*) FILTER (WHERE lag > 240) AS late, max(lag) AS max_lag
FROM l GROUP BY script_name
"""


def coverage_report(cross_check: DataFrame, tender: DataFrame) -> DataFrame:
    """Per source and publish day, cross-check notices seen and how many the store holds."""
    seen = (cross_check.filter(F.col("notice_no").isNotNull())
            .groupBy(F.lower("script_name").alias("source"), "notice_no")
            .agg(F.to_date(F.min("publish_date")).alias("day")))
    stored = tender.filter(F.col("notice_no").isNotNull()).select(
        F.lower("script_name").alias("source"), "notice_no").distinct().withColumn("_held", F.lit(True))
    joined = seen.join(stored, ["source", "notice_no"], "left")
    return (joined.groupBy("source", "day")
            .agg(F.count(F.lit(1)).alias("seen"), F.count_if(F.col("_held").isNotNull()).alias("covered"))
            .withColumn("coverage", F.col("covered") / F.col("seen")))


COVERAGE_REPORT_SQL = """
WITH s AS (SELECT lower(script_name) AS source, notice_no, CAST(min(publish_date) AS DATE) AS day
           FROM cross_check_rows WHERE notice_no IS NOT NULL GROUP BY 1, 2),
t AS (SELECT DISTINCT lower(script_name) AS source, notice_no FROM tender WHERE notice_no IS NOT NULL)
SELECT s.source, s.day, count(*) AS seen, count(t.notice_no) AS covered, count(t.notice_no) / count(*) AS coverage
FROM s LEFT JOIN t ON t.source = s.source AND t.notice_no = s.notice_no GROUP BY 1, 2
"""


def duplicate_notices(tender: DataFrame) -> DataFrame:
    """Source numbers stored under several posting ids, with the id to keep."""
    keep_order = F.struct(F.col("update_date").isNotNull(), F.col("update_date"), F.col("posting_id"))
    return (tender.filter(F.col("script_name").isNotNull() & F.col("notice_no").isNotNull()
                          & (F.trim("notice_no") != ""))
            .groupBy("script_name", "notice_no")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("posting_id")).alias("posting_ids"),
                 F.max_by("posting_id", keep_order).alias("keep_id"))
            .filter(F.col("n") >= 2))


DUPLICATE_NOTICES_SQL = """
SELECT script_name, notice_no, count(*) AS n, list_sort(list(posting_id)) AS posting_ids,
       arg_max(posting_id, (update_date IS NOT NULL, update_date, posting_id)) AS keep_id
FROM tender WHERE script_name IS NOT NULL AND notice_no IS NOT NULL AND trim(notice_no) <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def missing_notices(cross_check: DataFrame, tender: DataFrame, prefix: str = "es_",
                    since="2024-03-01 00:00:00") -> DataFrame:
    """Cross-check notices of sources with ``prefix`` that the store lacks (anti-join)."""
    p = prefix.lower()
    seen = cross_check.filter(F.lower("script_name").startswith(p) & (F.col("publish_date") >= ts(since))
                              & F.col("notice_no").isNotNull()).select("notice_no", "notice_type").distinct()
    stored = tender.filter(F.lower("script_name").startswith(p) & (F.col("update_date") >= ts(since))
                           & F.col("notice_no").isNotNull()).select("notice_no")
    return seen.join(stored, "notice_no", "left_anti").withColumn("method_name", F.lit(None).cast("string"))


MISSING_NOTICES_SQL = """
SELECT DISTINCT notice_no, notice_type, CAST(NULL AS VARCHAR) AS method_name FROM cross_check_rows c
WHERE starts_with(lower(script_name), 'es_') AND publish_date >= TIMESTAMP '2024-03-01' AND notice_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tender t WHERE starts_with(lower(t.script_name), 'es_')
                  AND t.update_date >= TIMESTAMP '2024-03-01' AND t.notice_no = c.notice_no)
"""

CROSS_CHECK_FIELDS = ["notice_no", "script_name", "local_title", "notice_url", "notice_type",
                      "publish_date", "notice_deadline", "update_date"]


def load_cross_check(cross_check: DataFrame, as_of="2024-07-01 00:00:00") -> DataFrame:
    """Cross-check rows with a content id, load time and an empty method.

    The id hashes the fields as text, which keeps the microseconds that JSON would cut.
    """
    ident = F.sha2(F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in CROSS_CHECK_FIELDS)), {"ignoreNullFields": "false"}), 256)
    return cross_check.select(ident.alias("id"), *CROSS_CHECK_FIELDS, ts(as_of).alias("loaded_at"),
                              F.lit(None).cast("string").alias("method_name"))


def append_cross_check(rows: DataFrame, table_dir: str) -> None:
    """Appends rows whose (id, loaded_at) batch is not yet in the table, so reruns add nothing."""
    spark = rows.sparkSession
    try:
        existing = spark.read.parquet(table_dir).select("id", "loaded_at").distinct()
        rows = rows.join(existing, ["id", "loaded_at"], "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    rows.write.mode("append").parquet(table_dir)


def sources_by_region(registry: DataFrame) -> DataFrame:
    """Per region, the JSON plan of running sources with time and server kind."""
    running = registry.filter(F.col("status").isin(1, 13) & F.col("region_aws").isNotNull())
    item = F.struct(F.col("internal_code").alias("script_name"), F.col("scheduled_time"),
                    F.when(F.col("instance_name") == 1, "Windows").otherwise("Linux").alias("server"))
    return running.groupBy("region_aws").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.to_json(F.sort_array(F.collect_list(item)), {"ignoreNullFields": "false"}).alias("plan"))


SOURCES_BY_REGION_SQL = """
SELECT region_aws, count(*) AS n_sources,
  CAST(to_json(list({'script_name': internal_code, 'scheduled_time': scheduled_time,
       'server': CASE WHEN instance_name = 1 THEN 'Windows' ELSE 'Linux' END}
       ORDER BY internal_code NULLS FIRST, scheduled_time NULLS FIRST,
                CASE WHEN instance_name = 1 THEN 'Windows' ELSE 'Linux' END)) AS VARCHAR) AS plan
FROM app_sources WHERE status IN (1, 13) AND region_aws IS NOT NULL GROUP BY region_aws
"""


def deadline_outlook(tender: DataFrame, as_of="2024-04-01 00:00:00") -> DataFrame:
    """Open calls per performance country and ISO week of their deadline."""
    open_calls = tender.filter(F.col("notice_type").isin(4, 5, 6, 8) & (F.col("is_published") == F.lit(True))
                               & not_deleted() & (F.col("notice_deadline") >= ts(as_of)))
    return (open_calls.groupBy("performance_country",
                               F.to_date(F.date_trunc("week", F.col("notice_deadline").cast("timestamp")))
                               .alias("week"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("est_amount").alias("with_budget"),
                 F.sum("est_amount").alias("budget")))


DEADLINE_OUTLOOK_SQL = """
SELECT performance_country, CAST(date_trunc('week', notice_deadline) AS DATE) AS week, count(*) AS n,
       count(est_amount) AS with_budget, sum(est_amount) AS budget
FROM tender WHERE notice_type IN (4,5,6,8) AND is_published
  AND (completed_steps IS NULL OR lower(completed_steps) <> 'deleted') AND notice_deadline >= TIMESTAMP '2024-04-01'
GROUP BY 1, 2
"""


def budget_quantiles(tender: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10, p50 and p90 of positive budgets per source (rank error at most 1/accuracy)."""
    vals = tender.filter(F.col("est_amount").isNotNull() & (F.col("est_amount") > 0))
    q = F.percentile_approx("est_amount", [0.1, 0.5, 0.9], accuracy)
    return vals.groupBy("script_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "script_name", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"))


CHANGED_NOTICES_SQL = """
SELECT posting_id, script_name, update_date,
  notice_text IS NOT NULL AND notice_title IS NOT NULL AND local_title IS NOT NULL AND publish_date IS NOT NULL AS complete
FROM tender WHERE is_published AND update_date > TIMESTAMP '2024-03-01' AND update_date <= TIMESTAMP '2024-03-08'
  AND (completed_steps IS NULL OR lower(completed_steps) <> 'deleted')
"""

CHANGED_SOURCES_SQL = """
SELECT script_name, count(*) AS n_notices, count(*) FILTER (WHERE is_published) AS n_published
FROM tender WHERE update_date > TIMESTAMP '2024-03-01' AND update_date <= TIMESTAMP '2024-03-08'
GROUP BY script_name
"""

FILL_TYPE_DEFAULTS_SQL = """
SELECT posting_id, coalesce(notice_type, 0) AS notice_type, coalesce(procurement_method, 0) AS procurement_method,
  coalesce(creator_id, 0) AS creator_id, coalesce(est_amount, 0.0) AS est_amount,
  coalesce(netbudgetlc, 0.0) AS netbudgetlc, coalesce(grossbudgetlc, 0.0) AS grossbudgetlc,
  coalesce(netbudgeteuro, 0.0) AS netbudgeteuro, coalesce(grossbudgeteuro, 0.0) AS grossbudgeteuro,
  coalesce(vat, 0.0) AS vat, coalesce(document_cost, 0.0) AS document_cost,
  coalesce(is_published, false) AS is_published, coalesce(is_lot_default, false) AS is_lot_default,
  coalesce(is_publish_assumed, false) AS is_publish_assumed, coalesce(is_deadline_assumed, false) AS is_deadline_assumed,
  coalesce(tender_is_canceled, false) AS tender_is_canceled
FROM tender
"""

FILL_COLUMNS = ["posting_id", "notice_type", "procurement_method", "creator_id", "est_amount",
                "netbudgetlc", "grossbudgetlc", "netbudgeteuro", "grossbudgeteuro", "vat",
                "document_cost", "is_published", "is_lot_default", "is_publish_assumed",
                "is_deadline_assumed", "tender_is_canceled"]


def _t(spark, root, name):
    return read_table(spark, root, name)


def _cw(spark, root):
    return cached_crosswalks(spark, root)


def source_report_job(spark: SparkSession, root: str) -> DataFrame:
    return source_report(_t(spark, root, "tender"), _t(spark, root, "app_sources"), _cw(spark, root))


def country_report_job(spark: SparkSession, root: str) -> DataFrame:
    return country_report(_t(spark, root, "tender"), _t(spark, root, "customer_details"), _cw(spark, root))


def published_total_job(spark: SparkSession, root: str) -> DataFrame:
    return published_total(_t(spark, root, "tender"))


def source_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return source_freshness(_t(spark, root, "app_sources"), _t(spark, root, "tender"))


def crawl_latency_job(spark: SparkSession, root: str) -> DataFrame:
    return crawl_latency(_t(spark, root, "tender"))


def coverage_report_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_report(_t(spark, root, "cross_check_rows"), _t(spark, root, "tender"))


def duplicate_notices_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_notices(_t(spark, root, "tender"))


def missing_notices_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_notices(_t(spark, root, "cross_check_rows"), _t(spark, root, "tender"))


def load_cross_check_job(spark: SparkSession, root: str) -> DataFrame:
    return load_cross_check(_t(spark, root, "cross_check_rows"))


def sources_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return sources_by_region(_t(spark, root, "app_sources"))


def deadline_outlook_job(spark: SparkSession, root: str) -> DataFrame:
    return deadline_outlook(_t(spark, root, "tender"))


def budget_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return budget_quantiles(_t(spark, root, "tender"))


def changed_notices_job(spark: SparkSession, root: str) -> DataFrame:
    return changed_notices(_t(spark, root, "tender"))


def changed_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return changed_sources(_t(spark, root, "tender"))


def fill_type_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_type_defaults(_t(spark, root, "tender").select(*FILL_COLUMNS))


def source_volume_trend(tender: DataFrame) -> DataFrame:
    """Notices per source and ISO week of publication, with the change from the source's previous week.

    Groups are (source, week) after aggregation, so the lag window sees at most
    one row per week of a source, however many notices the source has.
    """
    from pyspark.sql import Window

    weekly = (tender.filter(F.col("publish_date").isNotNull())
              .groupBy("script_name", F.to_date(F.date_trunc("week", F.col("publish_date").cast("timestamp")))
                       .alias("week"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("script_name").orderBy("week")
    prev = F.lag("n").over(w)
    return weekly.select("script_name", "week", "n", prev.alias("prev_n"), (F.col("n") - prev).alias("change"))


SOURCE_VOLUME_TREND_SQL = """
WITH w AS (SELECT script_name, CAST(date_trunc('week', publish_date) AS DATE) AS week, count(*) AS n
           FROM tender WHERE publish_date IS NOT NULL GROUP BY 1, 2)
SELECT script_name, week, n, lag(n) OVER (PARTITION BY script_name ORDER BY week) AS prev_n,
       n - lag(n) OVER (PARTITION BY script_name ORDER BY week) AS change FROM w
"""


def source_volume_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return source_volume_trend(_t(spark, root, "tender"))


OUTLIER_RATIO = 3.0


def award_value_outliers(tender: DataFrame, lots: DataFrame, awards: DataFrame,
                         ratio: float = OUTLIER_RATIO) -> DataFrame:
    """Award rows whose value exceeds ``ratio`` times their lot's gross budget, with the source.

    A lot id repeated inside a notice takes its largest budget, so each award
    row appears once; lots without a positive budget are not judged.
    """
    budgets = lots.filter(F.col("lot_grossbudget") > 0).groupBy("posting_id", "lot_id") \
        .agg(F.max("lot_grossbudget").alias("lot_budget"))
    judged = awards.filter(F.col("grossawardvaluelc").isNotNull()).join(budgets, ["posting_id", "lot_id"])
    flagged = judged.withColumn("value_ratio", F.col("grossawardvaluelc") / F.col("lot_budget")) \
        .filter(F.col("value_ratio") > ratio)
    return flagged.join(tender.select("posting_id", "script_name"), "posting_id", "left").select(
        "posting_id", "script_name", "lot_id", "id", "bidder_name", "grossawardvaluelc", "lot_budget", "value_ratio")


AWARD_VALUE_OUTLIERS_SQL = """
WITH b AS (SELECT posting_id, lot_id, max(lot_grossbudget) AS lot_budget FROM lot_details
           WHERE lot_grossbudget > 0 GROUP BY 1, 2)
SELECT a.posting_id, t.script_name, a.lot_id, a.id, a.bidder_name, a.grossawardvaluelc, b.lot_budget,
       a.grossawardvaluelc / b.lot_budget AS value_ratio
FROM award_details a JOIN b ON a.posting_id = b.posting_id AND a.lot_id = b.lot_id
LEFT JOIN tender t ON t.posting_id = a.posting_id
WHERE a.grossawardvaluelc IS NOT NULL AND a.grossawardvaluelc / b.lot_budget > 3
"""


def award_value_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return award_value_outliers(_t(spark, root, "tender"), _t(spark, root, "lot_details"), _t(spark, root, "award_details"))
