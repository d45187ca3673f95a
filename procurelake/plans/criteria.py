"""The store's award criteria, read from the criteria texts of portal listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.checks import is_filled
from procurelake.operators.sinks import append_missing
from procurelake.plans.listings import criteria_items, is_price
from procurelake.sources.store import read_table, table_path


def award_criteria(tender: DataFrame, listing: DataFrame) -> DataFrame:
    """Numbered criteria of each notice, from the latest listing row of its source and number that has a criteria text.

    Criteria of weight zero are left out; those without a weight stay.
    """
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("crawled_at")
    latest = (listing.filter(is_filled(F.col("notice_no")) & is_filled(F.col("criteria_text"))).groupBy("script_name", "notice_no")
              .agg(F.min(F.struct(age.alias("age"), "position", "criteria_text"))["criteria_text"].alias("criteria_text")))
    kept = F.filter(criteria_items(F.col("criteria_text")), lambda x: F.coalesce(x["weight"] != 0, F.lit(True)))
    notices = tender.select("posting_id", "script_name", "notice_no").join(latest.withColumn("items", kept), ["script_name", "notice_no"])
    found = notices.select("posting_id", F.posexplode("items").alias("n", "x"))
    return found.select("posting_id", (F.col("n") + 1).alias("pos"), "x.title", "x.weight", is_price(F.col("x.title")).alias("is_price"))


def write_award_criteria(criteria: DataFrame, store_dir: str) -> None:
    """Adds criteria to the store's table ``tender_criteria``, of notices that have none there yet."""
    rows = criteria.select("posting_id", "pos", F.col("title").alias("tender_criteria_title"), F.col("weight").alias("tender_criteria_weight"),
                           F.col("is_price").alias("tender_is_price_related"))
    append_missing(rows, table_path(store_dir, "tender_criteria"), ["posting_id"])


def load_award_criteria_job(spark: SparkSession, root: str) -> DataFrame:
    return award_criteria(read_table(spark, root, "tender"), read_table(spark, root, "listing_rows"))


LOAD_AWARD_CRITERIA_SQL = r"""
WITH texts AS (SELECT script_name, notice_no, criteria_text FROM (
    SELECT *, row_number() OVER (PARTITION BY script_name, notice_no ORDER BY crawled_at DESC, position, criteria_text) AS k FROM listing_rows
    WHERE regexp_matches(notice_no, '[^\s\pZ]') AND regexp_matches(criteria_text, '[^\s\pZ]')) WHERE k = 1),
parts AS (SELECT script_name, notice_no, criteria_text, unnest(string_split(criteria_text, ';')) AS part,
                 generate_subscripts(string_split(criteria_text, ';'), 1) AS k FROM texts),
pairs AS (SELECT script_name, notice_no, k, trim(regexp_extract(trim(part), '^(.*):\s*([0-9]+)$', 1)) AS title,
                 try_cast(regexp_extract(trim(part), '^(.*):\s*([0-9]+)$', 2) AS BIGINT) AS weight
          FROM parts WHERE regexp_matches(trim(part), '^(.*):\s*([0-9]+)$')),
items AS (SELECT * FROM pairs UNION ALL
          SELECT script_name, notice_no, 1, trim(criteria_text), NULL FROM texts ANTI JOIN pairs USING (script_name, notice_no))
SELECT posting_id, CAST(row_number() OVER (PARTITION BY posting_id ORDER BY k) AS INTEGER) AS pos, title, weight,
       contains(lower(title), 'price') OR contains(lower(title), 'cost') AS is_price
FROM tender JOIN items USING (script_name, notice_no) WHERE weight IS DISTINCT FROM 0
"""
