"""Per-notice derivations over the store: codes, ids, buyers, lots, awards and CPVs.

Every grouping here is keyed by posting_id (or a notice's lot), so group sizes
are bounded by one notice; aggregates are computed before they are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions.codes import (feed_document_type, health_bucket, method_label,
                                         tender_id, xml_type_label)
from procurelake.functions.text import clean_body
from procurelake.operators.children import first_buyer, ordered_codes
from procurelake.sources.crosswalks import cached_crosswalks, lookup
from procurelake.sources.store import read_table


def recode_notice_types(tender: DataFrame) -> DataFrame:
    """The three groupings of notice_type and the procurement-method label."""
    return tender.select(
        "posting_id",
        xml_type_label("notice_type").alias("xml_label"),
        feed_document_type("notice_type").alias("feed_type"),
        health_bucket("notice_type").alias("bucket"),
        method_label("procurement_method").alias("method_label"))


RECODE_NOTICE_TYPES_SQL = """
SELECT posting_id,
  coalesce(CASE WHEN notice_type BETWEEN 0 AND 16 THEN
    ['others','pn','gpn','pp','spn','rei','ppn','ca','rfc','anc','prj','vc','grn','acq','mrg','rpt','amd']
    [notice_type + 1] END, 'others') AS xml_label,
  CAST(CASE WHEN notice_type IN (2,3) THEN 1 WHEN notice_type IN (4,5,6,8) THEN 2
       WHEN notice_type = 7 THEN 3 WHEN notice_type = 16 THEN 4 ELSE 0 END AS INTEGER) AS feed_type,
  CASE WHEN notice_type IN (4,9) THEN 'spn' WHEN notice_type IN (5,6,8) THEN 'rei'
       WHEN notice_type = 7 THEN 'ca' WHEN notice_type IN (2,3) THEN 'pp'
       WHEN notice_type = 10 THEN 'prj' ELSE 'other' END AS bucket,
  CASE procurement_method WHEN 0 THEN 'national' WHEN 1 THEN 'international'
       WHEN 2 THEN 'other' END AS method_label
FROM tender
"""


def build_tender_ids(tender: DataFrame) -> DataFrame:
    return tender.select("posting_id", tender_id().alias("tender_id"))


BUILD_TENDER_IDS_SQL = """
SELECT posting_id, concat_ws('_', script_name, nullif(notice_no, ''), CAST(posting_id AS VARCHAR)) AS tender_id
FROM tender
"""


FIRST_BUYER_SQL = """
SELECT posting_id, pos, org_name, org_country FROM (
  SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY pos ASC NULLS LAST,
      created_time ASC NULLS LAST, org_name ASC NULLS LAST, org_country ASC NULLS FIRST) AS rn
  FROM customer_details) WHERE rn = 1
"""


def notice_cpv_lists(cpvs: DataFrame) -> DataFrame:
    """Comma-joined CPV codes per notice in (pos, code) order, with and without repeats."""
    codes = cpvs.filter(F.col("cpv_code").isNotNull()) \
        .select("posting_id", "pos", F.trim("cpv_code").alias("cpv_code"))
    return ordered_codes(codes, ["posting_id"], "cpv_code")


NOTICE_CPV_LISTS_SQL = """
WITH c AS (SELECT posting_id, pos, trim(cpv_code) AS code FROM notice_cpv_mapping WHERE cpv_code IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY posting_id, code ORDER BY pos NULLS FIRST) AS occ FROM c)
SELECT posting_id,
  string_agg(code, ',' ORDER BY pos NULLS FIRST, code) AS codes,
  string_agg(CASE WHEN occ = 1 THEN code END, ',' ORDER BY pos NULLS FIRST, code) AS distinct_codes,
  count(*) AS n_codes
FROM r GROUP BY posting_id
"""


def number_lots(lots: DataFrame) -> DataFrame:
    """Lots with a title, numbered from 1 within each notice in source order."""
    kept = lots.filter(F.trim("lot_title").isNotNull() & (F.trim("lot_title") != ""))
    w = Window.partitionBy("posting_id").orderBy("pos", "lot_id", "lot_title")
    return kept.select("posting_id", "pos", "lot_id", "lot_title",
                       F.row_number().over(w).cast("bigint").alias("lot_seq"))


NUMBER_LOTS_SQL = """
SELECT posting_id, pos, lot_id, lot_title,
  row_number() OVER (PARTITION BY posting_id ORDER BY pos NULLS FIRST, lot_id NULLS FIRST, lot_title NULLS FIRST) AS lot_seq
FROM lot_details WHERE trim(lot_title) IS NOT NULL AND trim(lot_title) <> ''
"""


def apportion_awards(awards: DataFrame) -> DataFrame:
    """Each joint winner's equal share of the lot's award value."""
    joint = F.col("winner_group_name").isNotNull() & F.col("lot_id").isNotNull()
    w = Window.partitionBy("posting_id", "lot_id", "winner_group_name")
    n = F.when(joint, F.count(F.lit(1)).over(w)).otherwise(F.lit(1)).cast("bigint")
    return awards.select("id", "posting_id", "lot_id", "bidder_name", n.alias("n_winners"),
                         "grossawardvaluelc", "bidder_country") \
        .withColumn("share", F.col("grossawardvaluelc") / F.col("n_winners"))


APPORTION_AWARDS_SQL = """
SELECT id, posting_id, lot_id, bidder_name, n_winners, grossawardvaluelc / n_winners AS share FROM (
  SELECT *, CASE WHEN winner_group_name IS NOT NULL AND lot_id IS NOT NULL
    THEN count(*) OVER (PARTITION BY posting_id, lot_id, winner_group_name) ELSE 1 END AS n_winners
  FROM award_details)
"""


def cancelled_lots(awards: DataFrame, lots: DataFrame) -> DataFrame:
    """A lot is cancelled by its own flag or by an award row whose bidder says cancelled."""
    said = (awards.filter(F.lower("bidder_name").contains("cancel"))
            .select("posting_id", "lot_id").distinct().withColumn("_said", F.lit(True)))
    joined = lots.join(said, on=["posting_id", "lot_id"], how="left")
    return joined.select("posting_id", "pos", "lot_id",
                         (F.coalesce(F.col("lot_is_canceled"), F.lit(False)) | F.col("_said").isNotNull())
                         .alias("cancelled"))


CANCELLED_LOTS_SQL = """
SELECT l.posting_id, l.pos, l.lot_id,
  coalesce(l.lot_is_canceled, false) OR EXISTS (
    SELECT 1 FROM award_details a WHERE a.posting_id = l.posting_id AND a.lot_id = l.lot_id
      AND lower(a.bidder_name) LIKE '%cancel%') AS cancelled
FROM lot_details l
"""


def all_cpvs(cpvs: DataFrame, lots: DataFrame) -> DataFrame:
    """Every CPV occurrence of a notice: its own codes first, then its lots' codes."""
    notice_codes = cpvs.filter(F.col("cpv_code").isNotNull()).select(
        "posting_id", F.lit(0).alias("_o"), F.col("pos").alias("_pos"), F.lit(0).alias("_part"),
        F.lit("notice").alias("origin"), F.trim("cpv_code").alias("cpv_code"))
    lot_parts = lots.filter(F.col("lot_cpv_codes").isNotNull()).select(
        "posting_id", "pos", F.posexplode(F.split("lot_cpv_codes", ",")).alias("_part", "_code"))
    lot_codes = lot_parts.select(
        "posting_id", F.lit(1).alias("_o"), F.col("pos").alias("_pos"), "_part",
        F.lit("lot").alias("origin"), F.trim("_code").alias("cpv_code")) \
        .filter(F.col("cpv_code") != "")
    both = notice_codes.unionByName(lot_codes)
    w = Window.partitionBy("posting_id").orderBy("_o", "_pos", "_part", "cpv_code")
    return both.select("posting_id", F.row_number().over(w).cast("bigint").alias("seq"),
                       "origin", "cpv_code")


ALL_CPVS_SQL = """
WITH n AS (SELECT posting_id, 0 AS o, pos, 0 AS part, 'notice' AS origin, trim(cpv_code) AS cpv_code
           FROM notice_cpv_mapping WHERE cpv_code IS NOT NULL),
lp AS (SELECT posting_id, pos, unnest(string_split(lot_cpv_codes, ',')) AS code,
              generate_subscripts(string_split(lot_cpv_codes, ','), 1) AS part
       FROM lot_details WHERE lot_cpv_codes IS NOT NULL),
l AS (SELECT posting_id, 1 AS o, pos, part, 'lot' AS origin, trim(code) AS cpv_code FROM lp WHERE trim(code) <> ''),
b AS (SELECT * FROM n UNION ALL SELECT * FROM l)
SELECT posting_id, row_number() OVER (PARTITION BY posting_id ORDER BY o, pos NULLS FIRST, part, cpv_code) AS seq,
       origin, cpv_code FROM b
"""


def add_default_lots(tender: DataFrame, lots: DataFrame, cpvs: DataFrame) -> DataFrame:
    """One flagged default lot for each notice without lots, inheriting the notice's fields."""
    without = tender.join(lots.select("posting_id"), on="posting_id", how="left_anti")
    codes = notice_cpv_lists(cpvs).select("posting_id", F.col("codes").alias("lot_cpv_codes"))
    return without.join(codes, on="posting_id", how="left").select(
        "posting_id", F.lit(1).cast("bigint").alias("lot_number"), F.lit("LOT-0001").alias("lot_id"),
        F.coalesce("notice_title", "local_title").alias("lot_title"),
        F.col("notice_summary_english").alias("lot_description"),
        F.col("notice_contract_type").alias("contract_type"),
        "lot_cpv_codes", F.lit(True).alias("is_lot_default"))


ADD_DEFAULT_LOTS_SQL = """
WITH codes AS (SELECT posting_id, string_agg(trim(cpv_code), ',' ORDER BY pos NULLS FIRST, trim(cpv_code)) AS c
               FROM notice_cpv_mapping WHERE cpv_code IS NOT NULL GROUP BY posting_id)
SELECT t.posting_id, CAST(1 AS BIGINT) AS lot_number, 'LOT-0001' AS lot_id,
       coalesce(t.notice_title, t.local_title) AS lot_title, t.notice_summary_english AS lot_description,
       t.notice_contract_type AS contract_type, codes.c AS lot_cpv_codes, true AS is_lot_default
FROM tender t LEFT JOIN codes USING (posting_id)
WHERE NOT EXISTS (SELECT 1 FROM lot_details l WHERE l.posting_id = t.posting_id)
"""


def lot_award_rollup(tender: DataFrame, lots: DataFrame, awards: DataFrame) -> DataFrame:
    """Per award notice: lots, awarded lots, lot budget, awarded value and their ratio."""
    award_notices = tender.filter(F.col("notice_type") == 7).select("posting_id")
    lots = lots.join(award_notices, "posting_id", "left_semi")
    awards = awards.join(award_notices, "posting_id", "left_semi")
    lot_keys = lots.select("posting_id", "lot_id").distinct()
    award_keys = awards.select("posting_id", "lot_id").distinct().withColumn("_awarded", F.lit(True))
    lot_side = (lots.join(award_keys, ["posting_id", "lot_id"], "left")
                .groupBy("posting_id")
                .agg(F.count(F.lit(1)).alias("n_lots"),
                     F.count_if(F.col("_awarded").isNotNull()).alias("n_awarded"),
                     F.sum("lot_grossbudget").alias("budget")))
    award_side = (awards.join(lot_keys, ["posting_id", "lot_id"], "left_semi")
                  .groupBy("posting_id").agg(F.sum("grossawardvaluelc").alias("awarded")))
    out = award_notices.join(lot_side, "posting_id", "left").join(award_side, "posting_id", "left")
    return out.select(
        "posting_id", F.coalesce("n_lots", F.lit(0)).cast("bigint").alias("n_lots"),
        F.coalesce("n_awarded", F.lit(0)).cast("bigint").alias("n_awarded"), "budget", "awarded",
        F.when(F.col("budget") != 0, F.col("awarded") / F.col("budget")).alias("ratio"))


LOT_AWARD_ROLLUP_SQL = """
WITH t AS (SELECT posting_id FROM tender WHERE notice_type = 7),
ak AS (SELECT DISTINCT posting_id, lot_id FROM award_details),
lk AS (SELECT DISTINCT posting_id, lot_id FROM lot_details),
ls AS (SELECT l.posting_id, count(*) AS n_lots, count(ak.posting_id) AS n_awarded, sum(l.lot_grossbudget) AS budget
       FROM lot_details l LEFT JOIN ak ON ak.posting_id = l.posting_id AND ak.lot_id = l.lot_id
       GROUP BY l.posting_id),
aw AS (SELECT a.posting_id, sum(a.grossawardvaluelc) AS awarded FROM award_details a
       WHERE EXISTS (SELECT 1 FROM lk WHERE lk.posting_id = a.posting_id AND lk.lot_id = a.lot_id)
       GROUP BY a.posting_id)
SELECT t.posting_id, coalesce(ls.n_lots, 0) AS n_lots, coalesce(ls.n_awarded, 0) AS n_awarded,
       ls.budget, aw.awarded, CASE WHEN ls.budget <> 0 THEN aw.awarded / ls.budget END AS ratio
FROM t LEFT JOIN ls USING (posting_id) LEFT JOIN aw USING (posting_id)
"""


def link_awards_to_calls(tender: DataFrame) -> DataFrame:
    """Each award notice's call for tenders within the same source, by the related number.

    Calls are first reduced to one row per (source, number) with the latest call
    and the call count, so the join is one-to-one whatever the number's frequency.
    """
    awards = tender.filter((F.col("notice_type") == 7) & F.col("related_tender_id").isNotNull()
                           & (F.trim("related_tender_id") != ""))
    calls = tender.filter(F.col("notice_type").isin(4, 5, 6, 8) & F.col("notice_no").isNotNull())
    order = F.struct(F.col("publish_date").isNotNull(), F.col("publish_date"), F.col("posting_id"))
    per_number = (calls.groupBy("script_name", F.trim("notice_no").alias("_no"))
                  .agg(F.max_by("posting_id", order).alias("call_posting_id"),
                       F.count(F.lit(1)).alias("n_calls")))
    joined = awards.join(per_number, (awards["script_name"] == per_number["script_name"])
                         & (F.trim(awards["related_tender_id"]) == per_number["_no"]), "left")
    return joined.select(awards["posting_id"], awards["related_tender_id"], "call_posting_id",
                         F.coalesce("n_calls", F.lit(0)).cast("bigint").alias("n_calls"))


LINK_AWARDS_TO_CALLS_SQL = """
WITH a AS (SELECT * FROM tender WHERE notice_type = 7 AND related_tender_id IS NOT NULL AND trim(related_tender_id) <> ''),
c AS (SELECT * FROM tender WHERE notice_type IN (4,5,6,8) AND notice_no IS NOT NULL),
m AS (SELECT a.posting_id, a.related_tender_id, c.posting_id AS cid,
        row_number() OVER (PARTITION BY a.posting_id ORDER BY c.publish_date DESC NULLS LAST, c.posting_id DESC) AS rn,
        count(c.posting_id) OVER (PARTITION BY a.posting_id) AS n_calls
      FROM a LEFT JOIN c ON c.script_name = a.script_name AND trim(c.notice_no) = trim(a.related_tender_id))
SELECT posting_id, related_tender_id, cid AS call_posting_id, n_calls FROM m WHERE rn = 1
"""


def describe_attachments(attachments: DataFrame) -> DataFrame:
    """Attachment name, type and size completed from the link; only feed-usable rows."""
    usable = attachments.filter(F.col("external_url").isNotNull() & F.col("file_description").isNotNull())
    last_segment = F.substring_index(F.split_part(F.col("external_url"), F.lit("?"), F.lit(1)), "/", -1)
    decoded = F.coalesce(F.try_url_decode(F.replace(last_segment, F.lit("+"), F.lit("%2B"))), last_segment)
    name = F.coalesce(F.col("file_name"), decoded)
    ext = F.regexp_extract(name, r"\.([A-Za-z0-9]{1,5})$", 1)
    file_type = F.coalesce(F.when(ext != "", F.lower(ext)), F.lower("file_type"))
    return usable.select("id", "posting_id", "pos", name.alias("name"), file_type.alias("file_type"),
                         F.col("file_size").cast("bigint").alias("size_bytes"))


DESCRIBE_ATTACHMENTS_SQL = """
WITH a AS (SELECT *, coalesce(file_name, url_decode(regexp_extract(split_part(external_url, '?', 1), '[^/]*$'))) AS name
           FROM attachments WHERE external_url IS NOT NULL AND file_description IS NOT NULL)
SELECT id, posting_id, pos, name,
  coalesce(nullif(lower(regexp_extract(name, '\\.([A-Za-z0-9]{1,5})$', 1)), ''), lower(file_type)) AS file_type,
  CAST(trunc(file_size) AS BIGINT) AS size_bytes
FROM a
"""


def clean_text(tender: DataFrame) -> DataFrame:
    """Notice body without markup, entities, trailing links or repeated spaces; at most 4000 chars."""
    clean = clean_body("notice_text")
    return tender.select("posting_id", clean.alias("clean"), F.length(clean).cast("int").alias("n_chars"))


CLEAN_TEXT_SQL = """
WITH s AS (SELECT posting_id, replace(replace(replace(replace(replace(
             regexp_replace(notice_text, '<[^>]*>', '', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'),
             '&quot;', '"'), '&nbsp;', ' ') AS t FROM tender),
c AS (SELECT posting_id, CASE WHEN strpos(t, 'https') > 0 THEN left(t, strpos(t, 'https') - 1)
                             WHEN strpos(t, 'www') > 0 THEN left(t, strpos(t, 'www') - 1) ELSE t END AS t FROM s)
SELECT posting_id, left(trim(regexp_replace(t, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')), 4000) AS clean,
       CAST(length(left(trim(regexp_replace(t, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')), 4000)) AS INTEGER) AS n_chars
FROM c
"""


def apply_translations(tender: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    """English title: stored, else from the translation memory, else the local title."""
    memory = lookup(crosswalk_table, "translations.csv").select(
        F.col("key").alias("_local"), F.col("value").alias("_memory"))
    joined = tender.join(memory, F.trim(tender["local_title"]) == memory["_local"], "left")
    title = F.coalesce("notice_title", "_memory", "local_title")
    origin = (F.when(F.col("notice_title").isNotNull(), "stored")
              .when(F.col("_memory").isNotNull(), "memory")
              .when(F.col("local_title").isNotNull(), "local"))
    return joined.select("posting_id", title.alias("title_en"), origin.alias("origin"))


def map_codes(tender: DataFrame, customers: DataFrame, crosswalk_table: DataFrame) -> DataFrame:
    """Standard buyer country, procedure and currency codes from source wording."""
    countries = lookup(crosswalk_table, "country_codes.csv", case_blind=True)
    iso_values = (crosswalk_table.filter(F.col("file_name") == "country_codes.csv")
                  .select(F.upper("value").alias("_iso")).distinct())
    procedures = lookup(crosswalk_table, "procedure.csv", case_blind=True)
    currencies = lookup(crosswalk_table, "currency.csv", case_blind=True)

    buyer = first_buyer(customers).select("posting_id", F.col("org_country").alias("_bc"))
    t = tender.select("posting_id", "type_of_procedure", "type_of_procedure_actual", "currency") \
        .join(buyer, "posting_id", "left")
    t = t.join(iso_values, F.upper(F.trim(t["_bc"])) == iso_values["_iso"], "left")
    t = t.join(countries.select(F.col("key").alias("_ck"), F.col("value").alias("_cv")),
               F.lower(F.trim(t["_bc"])) == F.col("_ck"), "left")
    t = t.join(procedures.select(F.col("key").alias("_pk"), F.col("value").alias("_pv")),
               F.lower(F.trim(t["type_of_procedure_actual"])) == F.col("_pk"), "left")
    t = t.join(currencies.select(F.col("key").alias("_yk"), F.col("value").alias("_yv")),
               F.lower(F.trim(t["currency"])) == F.col("_yk"), "left")
    three_letters = F.trim("currency").rlike("^[A-Za-z]{3}$")
    return t.select(
        "posting_id",
        F.coalesce(F.when(F.col("_iso").isNotNull(), F.upper(F.trim("_bc"))), F.col("_cv"),
                   F.lit("XX")).alias("buyer_country"),
        F.coalesce("_pv", "type_of_procedure", F.lit("Other")).alias("procedure"),
        F.when(three_letters, F.upper(F.trim("currency"))).otherwise(F.col("_yv")).alias("currency"))


def _crosswalks(spark, root):
    return cached_crosswalks(spark, root)


def recode_notice_types_job(spark: SparkSession, root: str) -> DataFrame:
    return recode_notice_types(read_table(spark, root, "tender"))


def build_tender_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return build_tender_ids(read_table(spark, root, "tender"))


def first_buyer_job(spark: SparkSession, root: str) -> DataFrame:
    return first_buyer(read_table(spark, root, "customer_details"))


def notice_cpv_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return notice_cpv_lists(read_table(spark, root, "notice_cpv_mapping"))


def number_lots_job(spark: SparkSession, root: str) -> DataFrame:
    return number_lots(read_table(spark, root, "lot_details"))


def apportion_awards_job(spark: SparkSession, root: str) -> DataFrame:
    return apportion_awards(read_table(spark, root, "award_details")).select(
        "id", "posting_id", "lot_id", "bidder_name", "n_winners", "share")


def cancelled_lots_job(spark: SparkSession, root: str) -> DataFrame:
    return cancelled_lots(read_table(spark, root, "award_details"), read_table(spark, root, "lot_details"))


def all_cpvs_job(spark: SparkSession, root: str) -> DataFrame:
    return all_cpvs(read_table(spark, root, "notice_cpv_mapping"), read_table(spark, root, "lot_details"))


def add_default_lots_job(spark: SparkSession, root: str) -> DataFrame:
    return add_default_lots(read_table(spark, root, "tender"), read_table(spark, root, "lot_details"),
                            read_table(spark, root, "notice_cpv_mapping"))


def lot_award_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return lot_award_rollup(read_table(spark, root, "tender"), read_table(spark, root, "lot_details"),
                            read_table(spark, root, "award_details"))


def link_awards_to_calls_job(spark: SparkSession, root: str) -> DataFrame:
    return link_awards_to_calls(read_table(spark, root, "tender"))


def describe_attachments_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_attachments(read_table(spark, root, "attachments"))


def clean_text_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_text(read_table(spark, root, "tender"))


def apply_translations_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_translations(read_table(spark, root, "tender"), _crosswalks(spark, root))


def map_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return map_codes(read_table(spark, root, "tender"), read_table(spark, root, "customer_details"),
                     _crosswalks(spark, root))


def write_default_lots(tender: DataFrame, lots: DataFrame, cpvs: DataFrame, out_dir: str) -> None:
    """New lot and tender snapshots: default lots appended, and the notices flagged.

    Both are new folders under ``out_dir`` (``lot_details.parquet``, ``tender.parquet``);
    the inputs stay readable.  Rerunning on the new snapshots adds nothing,
    since every notice then has a lot.
    """
    defaults = add_default_lots(tender, lots, cpvs)
    extra = defaults.select(
        "posting_id", F.lit(None).cast("bigint").alias("pos"), "lot_id", "lot_number", "lot_title", "lot_description",
        "contract_type", "lot_cpv_codes")
    for c in lots.columns:
        if c not in extra.columns:
            extra = extra.withColumn(c, F.lit(None).cast(dict(lots.dtypes)[c]))
    lots.unionByName(extra.select(*lots.columns)).write.parquet(f"{out_dir}/lot_details.parquet")
    flagged = defaults.select("posting_id", F.lit(True).alias("_default"))
    new_tender = tender.join(flagged, "posting_id", "left").withColumn(
        "is_lot_default", F.coalesce(F.col("_default"), F.col("is_lot_default"))).drop("_default")
    new_tender.select(*tender.columns).write.parquet(f"{out_dir}/tender.parquet")
