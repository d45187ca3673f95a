"""The market as the notices show it: procurements from plan to award, sizes along the CPV tree, and leads for suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions.codes import cpv_code, not_deleted
from procurelake.functions.text import norm_supplier
from procurelake.operators.children import first_buyer
from procurelake.operators.components import connected_components
from procurelake.operators.numbering import top_n_within_groups
from procurelake.operators.windowing import ts
from procurelake.plans.notices import apportion_awards
from procurelake.session import cut_lineage
from procurelake.sources.store import read_table

AS_OF = "2024-07-01 00:00:00"
CALL_TYPES = (4, 5, 6, 8)
AWARD_TYPE = 7
CPV_LEVELS = (2, 3, 4, 5)
#: Tasks that may share the suppliers of one CPV group.
SUPPLIER_PARTS = 16


def _awarded(awards: DataFrame) -> DataFrame:
    """``(posting_id, awarded)``: the sum of a notice's award shares."""
    return apportion_awards(awards).groupBy("posting_id").agg(F.sum("share").alias("awarded"))


def procurement_status(tender: DataFrame, awards: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per procurement: its notices, first publication, current deadline, awarded value and status.

    Notices of one site belong together if they share a number, their own or a related one, over chains of any length.
    """
    site = F.concat_ws("_", F.slice(F.split("script_name", "_"), 1, 2))
    numbers = F.filter(F.array(F.trim("notice_no"), F.trim("related_tender_id")), lambda x: x != "")
    edges = (tender.filter(F.col("script_name").isNotNull())
             .select(F.col("posting_id").alias("node"), site.alias("site"), F.explode(numbers).alias("number"))
             .select("node", F.struct("site", "number").alias("key")).distinct())
    groups = connected_components(tender.select(F.col("posting_id").alias("node")), edges)
    rows = (tender.join(groups.withColumnRenamed("label", "procurement_id"), F.col("posting_id") == F.col("node"))
            .join(_awarded(awards), "posting_id", "left"))
    dated = F.col("notice_type").isin(*CALL_TYPES, 16) & F.col("notice_deadline").isNotNull()
    found = rows.groupBy("procurement_id").agg(
        F.sort_array(F.collect_list("posting_id")).alias("posting_ids"), F.min("publish_date").alias("first_publish"),
        F.max(F.when(dated, F.struct("update_date", "posting_id", "notice_deadline"))).alias("latest"), F.sum("awarded").alias("awarded"),
        F.max(F.col("notice_type") == AWARD_TYPE).alias("won"), F.max("tender_is_canceled").alias("cancelled"))
    deadline = F.col("latest.notice_deadline")
    status = (F.when(F.col("won"), "awarded").when(F.col("cancelled"), "cancelled").when(deadline >= ts(as_of), "open")
              .when(deadline.isNotNull(), "closed").otherwise("unknown"))
    return found.select("procurement_id", "posting_ids", "first_publish", deadline.alias("deadline"), "awarded", status.alias("status"))


def cpv_market(tender: DataFrame, cpvs: DataFrame, awards: DataFrame) -> DataFrame:
    """Calls, budgets, awards and awarded value per country, currency and branch of the CPV tree.

    Notices are summed once, by their finest branch; the coarser ones are sums of those.
    """
    codes = (cpvs.withColumn("code", cpv_code("cpv_code")).filter("code is not null").groupBy("posting_id")
             .agg(F.min(F.struct(F.col("pos").isNull().alias("last"), "pos", "code"))["code"].alias("code")))
    is_call, is_award = F.col("notice_type").isin(*CALL_TYPES), F.col("notice_type") == AWARD_TYPE
    notices = (tender.filter(is_call | is_award).join(codes, "posting_id", "left").join(_awarded(awards), "posting_id", "left")
               .groupBy("performance_country", F.upper(F.trim("currency")).alias("currency"), F.left("code", F.lit(max(CPV_LEVELS))).alias("branch"))
               .agg(F.count_if(is_call).alias("n_calls"), F.sum(F.when(is_call, F.col("est_amount"))).alias("budget"),
                    F.count_if(is_award).alias("n_awards"), F.sum(F.when(is_award, F.col("awarded"))).alias("awarded")))
    levels = F.filter(F.array(F.lit(0), *map(F.lit, CPV_LEVELS)), lambda n: (n == 0) | F.col("branch").isNotNull())
    return (notices.withColumn("level", F.explode(levels))
            .withColumn("cpv", F.when(F.col("level") == 0, "").otherwise(F.left("branch", F.col("level"))))
            .groupBy("performance_country", "currency", "level", "cpv")
            .agg(F.sum("n_calls").alias("n_calls"), F.sum("budget").alias("budget"), F.sum("n_awards").alias("n_awards"),
                 F.sum("awarded").alias("awarded")))


def _by_group(sets: DataFrame) -> DataFrame:
    """A row for each of a set's ``groups``, with those that stand before it."""
    return sets.select("*", F.posexplode("groups").alias("_at", "group")).withColumn("earlier", F.slice("groups", 1, F.col("_at"))).drop("_at", "groups")


def _alike(wins: DataFrame, calls: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of wins and classes of calls with a group in common, each pair once: at the first such group.

    Few rows may have very many pairs, so they are dealt over a fixed number of tasks, whatever their size.
    """
    parts = int(wins.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = wins.withColumn("part", F.pmod(F.xxhash64("supplier"), F.lit(SUPPLIER_PARTS))).repartition(parts, *keys, "part")
    met = calls.withColumnRenamed("earlier", "_earlier").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SUPPLIER_PARTS - 1).cast("long"))))
    return dealt.join(met.repartition(parts, *keys, "part"), [*keys, "part"]).filter(~F.arrays_overlap("earlier", "_earlier"))


def _best_calls(rated: DataFrame, classes: DataFrame, top: int) -> DataFrame:
    """The calls of each supplier's first ``top`` classes, which hold its first ``top`` calls."""
    order = [F.desc("n_same_country"), F.desc("n_similar"), "notice_deadline", "class"]
    dated = rated.join(classes.select("class", F.col("calls")[0]["notice_deadline"].alias("notice_deadline")), "class")
    kept = top_n_within_groups(dated, ["supplier"], order, top, salt_cols=["class"]).drop("notice_deadline", "rank")
    return kept.join(classes.select("class", "calls"), "class").select("supplier", "n_same_country", "n_similar", F.inline("calls"))


def supplier_call_matches(tender: DataFrame, awards: DataFrame, cpvs: DataFrame, as_of=AS_OF, top: int = 10) -> DataFrame:
    """For each supplier the open calls most like the contracts it has won.

    A won contract is like a call if they share a CPV group.  Calls with the same groups and country are alike
    to every supplier, so suppliers are compared with such classes, named by their first call.  Calls from a country
    where the supplier won something like them come first, so only suppliers with fewer than ``top`` of
    those are compared with the calls of all countries.
    """
    groups = (cpvs.select("posting_id", F.left(cpv_code("cpv_code"), F.lit(3)).alias("group")).filter("`group` is not null")
              .groupBy("posting_id").agg(F.sort_array(F.collect_set("group")).alias("groups")))
    notices = tender.select("posting_id", F.col("performance_country").alias("country"), "notice_deadline", "notice_type", "is_published", "completed_steps") \
        .join(groups, "posting_id")
    calls = notices.filter(F.col("notice_type").isin(*CALL_TYPES) & F.col("is_published") & not_deleted() & (F.col("notice_deadline") >= ts(as_of)))
    first = cut_lineage(top_n_within_groups(calls.select("groups", "country", "posting_id", "notice_deadline"), ["groups", "country"],
                                            ["notice_deadline", "posting_id"], top, salt_cols=["posting_id"]).drop("rank"))
    won = cut_lineage(awards.select(norm_supplier("bidder_name").alias("supplier"), "posting_id").distinct()
                      .filter("supplier != '' and not contains(supplier, 'cancel')").join(notices.select("posting_id", "groups", "country"), "posting_id")
                      .groupBy("supplier", "groups", "country").agg(F.count("*").alias("n")))
    wins = _by_group(won)

    def classes(*keys: str) -> DataFrame:
        listed = F.slice(F.sort_array(F.collect_list(F.struct("notice_deadline", "posting_id"))), 1, 2 * top)
        return first.groupBy("groups", *keys).agg(listed.alias("calls")).withColumn("class", F.col("calls")[0]["posting_id"])

    local = classes("country")
    same = (_alike(wins, _by_group(local.select("class", "groups", "country")), ["group", "country"])
            .groupBy("supplier", "class").agg(F.sum("n").alias("n_same_country")))
    same = same.withColumn("_rank", F.rank().over(Window.partitionBy("supplier").orderBy(F.desc("n_same_country")))).filter(F.col("_rank") <= top).drop("_rank")
    rated = (same.join(_by_group(local.select("class", "groups")).withColumnRenamed("earlier", "_earlier"), "class")
             .join(wins.select("supplier", "group", "earlier", "n"), ["supplier", "group"]).filter(~F.arrays_overlap("earlier", "_earlier"))
             .groupBy("supplier", "class", "n_same_country").agg(F.sum("n").alias("n_similar")))
    order = [F.desc("n_same_country"), F.desc("n_similar"), "notice_deadline", "posting_id"]
    found = cut_lineage(top_n_within_groups(_best_calls(rated, local, top), ["supplier"], order, top, salt_cols=["posting_id"]))

    # The others have fewer than ``top`` calls so far, so twice as many of all countries leave enough new ones.
    others = wins.join(found.filter(F.col("rank") == top), "supplier", "left_anti")
    anywhere = classes()
    similar = (_alike(others, _by_group(anywhere.select("class", "groups")), ["group"]).groupBy("supplier", "class")
               .agg(F.sum("n").alias("n_similar")).withColumn("n_same_country", F.lit(0).cast("long")))
    more = _best_calls(similar, anywhere, 2 * top).join(found, ["supplier", "posting_id"], "left_anti")
    ranked = top_n_within_groups(found.drop("rank").unionByName(more), ["supplier"], order, top, salt_cols=["posting_id"])
    return ranked.select("supplier", F.col("rank").cast("int").alias("rank"), "posting_id", "n_same_country", "n_similar", "notice_deadline")


DURATION = r"(?i)^\s*([0-9]+)\s*(day|week|month|year)s?\s*$"


def end_date(start, duration):
    """``start`` plus a duration such as '12 months', by the calendar; null for other texts and over 9,999 units."""
    n = F.regexp_extract(duration, DURATION, 1).try_cast("int")
    unit = F.lower(F.regexp_extract(duration, DURATION, 2))
    added = (F.when(unit == "day", F.date_add(start, n)).when(unit == "week", F.date_add(start, 7 * n))
             .when(unit == "month", F.add_months(start, n)).when(unit == "year", F.add_months(start, 12 * n)))
    return F.when(n <= 9999, added)


def contract_renewals(tender: DataFrame, customers: DataFrame, lots: DataFrame, awards: DataFrame, as_of="2024-07-01",
                      until="2025-07-01") -> DataFrame:
    """Awarded lots whose contract ends from ``as_of`` to before ``until``, with buyer, winners and value."""
    notices = tender.filter(F.col("notice_type") == AWARD_TYPE).select("posting_id", F.col("contract_duration").alias("notice_duration"))
    start = F.coalesce("contract_start_date", "lot_award_date").cast("date")
    ending = (lots.filter("lot_id is not null").join(notices, "posting_id")
              .select("posting_id", "lot_id", end_date(start, F.coalesce("contract_duration", "notice_duration")).alias("end_date"))
              .filter((F.col("end_date") >= F.lit(as_of).cast("date")) & (F.col("end_date") < F.lit(until).cast("date"))).distinct())
    won = (apportion_awards(awards).withColumn("supplier", norm_supplier("bidder_name"))
           .filter("supplier != '' and not contains(supplier, 'cancel')").groupBy("posting_id", "lot_id")
           .agg(F.sort_array(F.collect_set("supplier")).alias("winners"), F.sum("share").alias("value")))
    buyer = first_buyer(customers).select("posting_id", F.col("org_name").alias("buyer"))
    return ending.join(won, ["posting_id", "lot_id"]).join(buyer, "posting_id", "left").select(
        "posting_id", "lot_id", "end_date", "buyer", "winners", "value")


def contract_renewals_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_renewals(*(read_table(spark, root, t) for t in ("tender", "customer_details", "lot_details", "award_details")))


def procurement_status_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement_status(read_table(spark, root, "tender"), read_table(spark, root, "award_details"))


def cpv_market_job(spark: SparkSession, root: str) -> DataFrame:
    return cpv_market(*(read_table(spark, root, t) for t in ("tender", "notice_cpv_mapping", "award_details")))


def supplier_call_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_call_matches(*(read_table(spark, root, t) for t in ("tender", "award_details", "notice_cpv_mapping")))


_CODES_SQL = """
codes AS (SELECT posting_id, pos, lpad(regexp_extract(trim(cpv_code), '^([0-9]{7,8})(-[0-9])?$', 1), 8, '0') AS code
          FROM notice_cpv_mapping WHERE regexp_matches(trim(cpv_code), '^[0-9]{7,8}(-[0-9])?$')),
shares AS (SELECT posting_id, bidder_name, grossawardvaluelc / CASE WHEN winner_group_name IS NOT NULL AND lot_id IS NOT NULL
             THEN count(*) OVER (PARTITION BY posting_id, lot_id, winner_group_name) ELSE 1 END AS share FROM award_details)
"""

CPV_MARKET_SQL = "WITH" + _CODES_SQL + """,
first AS (SELECT posting_id, code FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY pos NULLS LAST, code) AS k FROM codes) WHERE k = 1),
won AS (SELECT posting_id, sum(share) AS awarded FROM shares GROUP BY 1),
levels AS (SELECT unnest([0, 2, 3, 4, 5]) AS level)
SELECT performance_country, upper(trim(currency)) AS currency, level, CASE WHEN level = 0 THEN '' ELSE left(code, level) END AS cpv,
       count(*) FILTER (notice_type <> 7) AS n_calls, sum(est_amount) FILTER (notice_type <> 7) AS budget,
       count(*) FILTER (notice_type = 7) AS n_awards, sum(awarded) FILTER (notice_type = 7) AS awarded
FROM tender LEFT JOIN first USING (posting_id) LEFT JOIN won USING (posting_id), levels
WHERE notice_type IN (4, 5, 6, 7, 8) AND (level = 0 OR code IS NOT NULL) GROUP BY 1, 2, 3, 4
"""

SUPPLIER_CALL_MATCHES_SQL = "WITH" + _CODES_SQL + """,
g AS (SELECT DISTINCT posting_id, left(code, 3) AS g FROM codes),
won AS (SELECT DISTINCT regexp_replace(trim(lower(bidder_name)), '\\s+', ' ', 'g') AS supplier, posting_id FROM award_details),
calls AS (SELECT posting_id, performance_country AS country, notice_deadline FROM tender
          WHERE notice_type IN (4, 5, 6, 8) AND is_published AND (completed_steps IS NULL OR lower(completed_steps) <> 'deleted')
            AND notice_deadline >= TIMESTAMP '2024-07-01'),
pairs AS (SELECT DISTINCT supplier, won.posting_id AS win, c.posting_id, c.country, c.notice_deadline, t.performance_country AS won_country
          FROM won JOIN tender t USING (posting_id) JOIN g a ON a.posting_id = won.posting_id JOIN g b ON a.g = b.g JOIN calls c ON c.posting_id = b.posting_id
          WHERE supplier <> '' AND NOT contains(supplier, 'cancel')),
rated AS (SELECT supplier, posting_id, notice_deadline, count(*) FILTER (country = won_country) AS n_same_country, count(*) AS n_similar
          FROM pairs GROUP BY 1, 2, 3)
SELECT supplier, CAST(rank AS INTEGER) AS rank, posting_id, n_same_country, n_similar, notice_deadline
FROM (SELECT *, row_number() OVER (PARTITION BY supplier ORDER BY n_same_country DESC, n_similar DESC, notice_deadline, posting_id) AS rank FROM rated)
WHERE rank <= 10
"""

CONTRACT_RENEWALS_SQL = r"""
WITH fb AS (SELECT posting_id, org_name AS buyer FROM (
              SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY pos, created_time, org_name) AS k FROM customer_details) WHERE k = 1),
s AS (SELECT posting_id, lot_id, regexp_replace(trim(lower(bidder_name)), '\s+', ' ', 'g') AS supplier,
             grossawardvaluelc / CASE WHEN winner_group_name IS NOT NULL AND lot_id IS NOT NULL
               THEN count(*) OVER (PARTITION BY posting_id, lot_id, winner_group_name) ELSE 1 END AS share FROM award_details),
won AS (SELECT posting_id, lot_id, list_sort(list(DISTINCT supplier)) AS winners, sum(share) AS value FROM s
        WHERE supplier <> '' AND NOT contains(supplier, 'cancel') GROUP BY 1, 2),
c AS (SELECT posting_id, lot_id, CAST(coalesce(contract_start_date, lot_award_date) AS DATE) AS start,
             regexp_extract(lower(coalesce(l.contract_duration, t.contract_duration)), '^\s*([0-9]+)\s*(day|week|month|year)s?\s*$', ['n', 'unit']) AS d
      FROM lot_details l JOIN tender t USING (posting_id) WHERE notice_type = 7 AND lot_id IS NOT NULL),
e AS (SELECT DISTINCT posting_id, lot_id, CAST(start + CASE d.unit WHEN 'day' THEN to_days(CAST(d.n AS INTEGER)) WHEN 'week' THEN to_days(7 * CAST(d.n AS INTEGER))
               WHEN 'month' THEN to_months(CAST(d.n AS INTEGER)) ELSE to_months(12 * CAST(d.n AS INTEGER)) END AS DATE) AS end_date
      FROM c WHERE d.n <> '')
SELECT posting_id, lot_id, end_date, buyer, winners, value FROM e JOIN won USING (posting_id, lot_id) LEFT JOIN fb USING (posting_id)
WHERE end_date >= DATE '2024-07-01' AND end_date < DATE '2025-07-01'
"""
