"""The incremental XML feed and the full snake_case record export."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.codes import method_label, not_deleted, xml_type_label
from procurelake.operators.children import child_count, empty_if_null, nest, restrict_to
from procurelake.operators.windowing import in_window, ts
from procurelake.plans import export_runs
from procurelake.plans.client_feed import assign_batches, read_feed_inputs, write_json_batches
from procurelake.session import checkpoint_dir
from procurelake.sources.store import read_table

XML_SINCE = "2024-06-01 00:00:00"
XML_UNTIL = "2024-12-31 00:00:00"

# Labelled fields of the plain-text summary, in print order: (label, column).
SUMMARY_FIELDS = [
    ("Title", "notice_title"), ("Local title", "local_title"), ("Notice number", "notice_no"),
    ("Source", "script_name"), ("Type", "_type_label"), ("Method", "_method_label"),
    ("Published", "publish_date"), ("Deadline", "notice_deadline"), ("Country", "performance_country"),
    ("Procedure", "type_of_procedure"), ("Contract type", "notice_contract_type"), ("Currency", "currency"),
    ("Estimated amount", "est_amount"), ("Duration", "contract_duration"), ("URL", "notice_url"),
]


def summary_text(df: DataFrame) -> Column:
    """``label: value`` lines; a null value leaves its label (concat_ws skips nulls)."""
    parts = []
    for label, col in SUMMARY_FIELDS:
        parts += [F.lit(f"{label}: "), F.col(col).cast("string"), F.lit("\n")]
    return F.concat_ws("", *parts)


def render_summary(tender: DataFrame) -> DataFrame:
    labelled = tender.withColumn("_type_label", xml_type_label("notice_type")) \
        .withColumn("_method_label", method_label("procurement_method"))
    return labelled.select("posting_id", summary_text(labelled).alias("summary"))


def xml_candidates(tender: DataFrame, since, until) -> DataFrame:
    """The published notices of a source that changed in the window."""
    return tender.filter(F.col("script_name").isNotNull() & (F.col("is_published") == F.lit(True))
                         & in_window("update_date", since, until) & not_deleted())


def xml_feed(tender, customers, lots, awards, cpvs, attachments, since=XML_SINCE, until=XML_UNTIL,
             batch_size: int = 500) -> DataFrame:
    """XML documents of notices changed after the watermark, with counts and batch numbers."""
    keys = xml_candidates(tender, since, until).select("posting_id", "script_name", F.lit(False).alias("_has_lots"))
    numbered = assign_batches(keys, batch_size).select("posting_id", "batch_no")
    batched = xml_documents(tender, customers, lots, awards, cpvs, attachments, since, until).join(numbered, "posting_id")
    return batched.select("posting_id", "script_name", "type_label", "method_label", "n_cpvs", "n_lots",
                          "batch_no", "document")


def xml_documents(tender, customers, lots, awards, cpvs, attachments, since, until) -> DataFrame:
    """XML documents of the notices that changed in the window, with counts."""
    picked = xml_candidates(tender, since, until)
    ids = picked.select("posting_id")
    customers, lots, awards, cpvs, attachments = (restrict_to(t, ids) for t in (customers, lots, awards, cpvs,
                                                                                  attachments))
    notice_codes = cpvs.filter(F.col("cpv_code").isNotNull()).select(
        "posting_id", F.lit(0).alias("_o"), F.col("pos").alias("_p"), F.lit(0).alias("_k"),
        F.trim("cpv_code").alias("code"))
    lot_codes = lots.select("posting_id", "pos", F.posexplode(F.split("lot_cpv_codes", ",")).alias("_k", "_c")) \
        .filter(F.trim("_c") != "").select("posting_id", F.lit(1).alias("_o"), F.col("pos").alias("_p"), "_k",
                                           F.trim("_c").alias("code"))
    all_codes = notice_codes.unionByName(lot_codes)
    cpv_arrays = nest(all_codes, ["posting_id"], {"code": "code"}, order_cols=("_o", "_p", "_k"), alias="cpvs")
    cpv_counts = child_count(all_codes, alias="n_cpvs")
    award_arrays = nest(awards, ["posting_id", "lot_id"], {
        "bidder": "bidder_name", "country": "bidder_country", "value": "grossawardvaluelc",
        "value_euro": "grossawardvalueeuro"}, order_cols=("id",), alias="awards")
    lot_rows = lots.join(award_arrays, ["posting_id", "lot_id"], "left")
    lot_arrays = nest(lot_rows, ["posting_id"], {
        "number": "lot_number", "title": "lot_title", "description": "lot_description",
        "cpv_codes": "lot_cpv_codes", "budget": "lot_grossbudget", "awards": empty_if_null("awards")},
        order_cols=("pos", "lot_id"), alias="lots")
    lot_counts = child_count(lots, alias="n_lots")
    contacts = nest(customers, ["posting_id"], {
        "name": "org_name", "country": "org_country", "city": "org_city", "email": "org_email",
        "phone": "org_phone", "address": "org_address"}, order_cols=("pos", "created_time"), alias="contacts")
    documents = nest(attachments, ["posting_id"], {"description": "file_description", "url": "external_url"},
                     order_cols=("pos", "id"), alias="documents")
    doc = (picked.withColumn("_type_label", xml_type_label("notice_type"))
           .withColumn("_method_label", method_label("procurement_method"))
           .join(cpv_arrays, "posting_id", "left").join(cpv_counts, "posting_id", "left")
           .join(lot_arrays, "posting_id", "left").join(lot_counts, "posting_id", "left")
           .join(contacts, "posting_id", "left").join(documents, "posting_id", "left"))
    body = F.struct(
        F.col("posting_id"), F.col("script_name").alias("source"), F.col("notice_no"),
        F.col("_type_label").alias("type"), F.col("_method_label").alias("method"),
        F.col("notice_title").alias("title"), F.col("publish_date").cast("string").alias("published"),
        F.col("notice_deadline").cast("string").alias("deadline"), summary_text(doc).alias("summary"),
        empty_if_null("cpvs").alias("cpvs"), empty_if_null("lots").alias("lots"),
        empty_if_null("contacts").alias("contacts"), empty_if_null("documents").alias("documents"))
    return doc.select(
        "posting_id", "script_name", F.col("_type_label").alias("type_label"),
        F.col("_method_label").alias("method_label"),
        F.coalesce("n_cpvs", F.lit(0)).cast("bigint").alias("n_cpvs"),
        F.coalesce("n_lots", F.lit(0)).cast("bigint").alias("n_lots"),
        F.to_xml(body, {"rowTag": "notice", "nullValue": ""}).alias("document"))


def full_export(tender, customers, lots, awards, cpvs, attachments, first_day="2024-02-01",
                last_day="2024-02-29", sources=None) -> DataFrame:
    """Whole notice records for an inclusive range of update days, child arrays never null."""
    start = ts(f"{first_day} 00:00:00")
    end = F.timestamp_add("DAY", F.lit(1), ts(f"{last_day} 00:00:00"))
    cond = (F.col("is_published") == F.lit(True)) & not_deleted() & (F.col("update_date") >= start) \
        & (F.col("update_date") < end)
    if sources:
        cond = cond & F.col("script_name").isin(list(sources))
    picked = tender.filter(cond)
    ids = picked.select("posting_id")
    customers, lots, awards, cpvs, attachments = (restrict_to(t, ids) for t in (customers, lots, awards, cpvs,
                                                                                  attachments))
    buyer_cols = [c for c in customers.columns if c != "posting_id"]
    att_cols = [c for c in attachments.columns if c != "posting_id"]
    cpv_cols = [c for c in cpvs.columns if c != "posting_id"]
    award_cols = [c for c in awards.columns if c not in ("posting_id",)]
    buyers = nest(customers, ["posting_id"], {c: c for c in buyer_cols}, order_cols=("pos",), alias="customer_details")
    atts = nest(attachments, ["posting_id"], {c: c for c in att_cols}, order_cols=("pos",), alias="attachments")
    codes = nest(cpvs, ["posting_id"], {c: c for c in cpv_cols}, order_cols=("pos",), alias="cpvs")
    award_arrays = nest(awards, ["posting_id", "lot_id"], {c: c for c in award_cols}, order_cols=("id",),
                        alias="award_details")
    award_counts = awards.join(lots.select("posting_id", "lot_id").distinct(), ["posting_id", "lot_id"], "left_semi") \
        .groupBy("posting_id").agg(F.count(F.lit(1)).alias("n_awards"))
    lot_cols = [c for c in lots.columns if c != "posting_id"]
    lot_fields = {c: c for c in lot_cols}
    lot_fields["lot_grossbudget"] = "lot_grossbudget"
    lot_fields["award_details"] = empty_if_null("award_details")
    lot_arrays = nest(lots.join(award_arrays, ["posting_id", "lot_id"], "left"), ["posting_id"], lot_fields,
                      order_cols=("pos", "lot_id"), alias="lot_details")
    counts = [child_count(customers, alias="n_buyers"), child_count(cpvs, alias="n_cpvs"),
              child_count(attachments, alias="n_attachments"), child_count(lots, alias="n_lots"), award_counts]
    doc = picked
    for t in [buyers, atts, codes, lot_arrays] + counts:
        doc = doc.join(t, "posting_id", "left")
    fmt = "yyyy/MM/dd HH:mm:ss"
    record = [F.date_format(F.col(c), fmt).alias(c) if dict(picked.dtypes)[c].startswith("timestamp")
              else F.col(c) for c in picked.columns]
    record += [empty_if_null(c).alias(c) for c in ("customer_details", "attachments", "cpvs", "lot_details")]
    document = F.to_json(F.struct(*record), {"ignoreNullFields": "false"})
    return doc.select(
        "posting_id", "script_name", F.date_format("publish_date", fmt).alias("publish_text"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_buyers", "n_cpvs", "n_attachments",
                                                                   "n_lots", "n_awards")],
        document.alias("document"))


def xml_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return xml_feed(*read_feed_inputs(spark, root))


def full_export_job(spark: SparkSession, root: str) -> DataFrame:
    return full_export(*read_feed_inputs(spark, root))


def render_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return render_summary(read_table(spark, root, "tender"))


XML_FEED_SQL = """
WITH t AS (SELECT * FROM tender WHERE script_name IS NOT NULL AND is_published
             AND update_date > TIMESTAMP '2024-06-01' AND update_date <= TIMESTAMP '2024-12-31'
             AND (completed_steps IS NULL OR lower(completed_steps) <> 'deleted')),
nc AS (SELECT posting_id, count(*) AS c FROM notice_cpv_mapping WHERE cpv_code IS NOT NULL GROUP BY 1),
lc AS (SELECT posting_id, sum(len(list_filter(string_split(lot_cpv_codes, ','), lambda x: trim(x) <> ''))) AS c,
              count(*) AS n FROM lot_details GROUP BY 1)
SELECT t.posting_id, t.script_name,
  coalesce(CASE WHEN notice_type BETWEEN 0 AND 16 THEN
    ['others','pn','gpn','pp','spn','rei','ppn','ca','rfc','anc','prj','vc','grn','acq','mrg','rpt','amd']
    [notice_type + 1] END, 'others') AS type_label,
  CASE procurement_method WHEN 0 THEN 'national' WHEN 1 THEN 'international' WHEN 2 THEN 'other' END AS method_label,
  CAST(coalesce(nc.c, 0) + coalesce(lc.c, 0) AS BIGINT) AS n_cpvs, coalesce(lc.n, 0) AS n_lots
FROM t LEFT JOIN nc USING (posting_id) LEFT JOIN lc USING (posting_id)
"""

FULL_EXPORT_SQL = """
WITH t AS (SELECT * FROM tender WHERE is_published AND (completed_steps IS NULL OR lower(completed_steps) <> 'deleted')
             AND update_date >= TIMESTAMP '2024-02-01' AND update_date < TIMESTAMP '2024-03-01'),
b AS (SELECT posting_id, count(*) AS n FROM customer_details GROUP BY 1),
c AS (SELECT posting_id, count(*) AS n FROM notice_cpv_mapping GROUP BY 1),
a AS (SELECT posting_id, count(*) AS n FROM attachments GROUP BY 1),
l AS (SELECT posting_id, count(*) AS n FROM lot_details GROUP BY 1),
w AS (SELECT posting_id, count(*) AS n FROM award_details x
      WHERE EXISTS (SELECT 1 FROM lot_details y WHERE y.posting_id = x.posting_id AND y.lot_id = x.lot_id) GROUP BY 1)
SELECT t.posting_id, t.script_name, strftime(t.publish_date, '%Y/%m/%d %H:%M:%S') AS publish_text,
  coalesce(b.n, 0) AS n_buyers, coalesce(c.n, 0) AS n_cpvs, coalesce(a.n, 0) AS n_attachments,
  coalesce(l.n, 0) AS n_lots, coalesce(w.n, 0) AS n_awards
FROM t LEFT JOIN b USING (posting_id) LEFT JOIN c USING (posting_id) LEFT JOIN a USING (posting_id)
  LEFT JOIN l USING (posting_id) LEFT JOIN w USING (posting_id)
"""


def _xml_files(feed: DataFrame) -> DataFrame:
    return export_runs.batch_files(feed, F.concat(F.lit("<notices>"), F.array_join("documents", ""), F.lit("</notices>")))


def export_xml_feed(spark: SparkSession, root: str, out_dir: str, log_dir: str, until=XML_UNTIL,
                    as_of: str | None = None) -> None:
    """Incremental XML export: files per source batch in a folder for the window's end, then the log.

    The window starts where the last logged one ended.  A failed run leaves no trace in
    the log that counts, and the next run takes the same window again.
    """
    since = export_runs.next_start(spark, log_dir)
    feed = xml_feed(*read_feed_inputs(spark, root), since=since, until=until)
    export_runs.export_windows(_xml_files(feed.withColumn("until", ts(until))), [(since, until)], out_dir, log_dir, as_of)


def catch_up(spark: SparkSession, root: str, out_dir: str, log_dir: str, start, run_times: list[dt.datetime],
             batch_size: int = 500) -> None:
    """Makes up for missed XML exports: one window for each of ``run_times``, in one pass over the store.

    The first window starts where the last logged one ended, or at ``start`` if the log is empty; each
    further one starts at the end of the one before.  Times that the log is past already are left
    out, so repeating the job exports nothing twice.  A time at which no run succeeded is
    not listed; its changes go into the next window.
    """
    since = export_runs.next_start(spark, log_dir, start)
    ends = sorted(t for t in run_times if t > since)
    if not ends:
        return
    inputs = read_feed_inputs(spark, root)
    until = F.array_min(F.filter(F.array(*map(ts, ends)), lambda end: end >= F.col("update_date"))).alias("until")
    keys = xml_candidates(inputs[0], since, ends[-1]).select("posting_id", "script_name", until, F.lit(False).alias("_has_lots"))
    numbered = assign_batches(keys, batch_size, groups=("until", "script_name")).select("posting_id", "until", "batch_no")
    feed = xml_documents(*inputs, since, ends[-1]).join(numbered, "posting_id")
    export_runs.export_windows(_xml_files(feed), list(zip([since, *ends], ends)), out_dir, log_dir)


def export_catch_up(spark: SparkSession, root: str, start=dt.datetime(2024, 5, 31, 0, 30), days: int = 30,
                    failed=(dt.date(2024, 6, 10), dt.date(2024, 6, 11))) -> DataFrame:
    """What a month of nightly XML exports sends, two of which fail: every notice with its run and the window's start.

    Files and log go to a new folder in the shared checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark)}/xml-exports-{uuid4().hex}"
    nights = [start + dt.timedelta(days=k) for k in range(1, days + 1)]
    catch_up(spark, root, f"{folder}/files", f"{folder}/log", start, [t for t in nights if t.date() not in failed])
    runs = export_runs.finished_runs(spark, f"{folder}/log").select("since", F.col("until").alias("window_end"))
    return export_runs.exported_notices(spark, f"{folder}/log").join(runs, "window_end").select(
        F.col("posting_ids").alias("posting_id"), "script_name", F.col("window_end").alias("run_at"), "since")


def write_full_export(records: DataFrame, out_dir: str, batch_size: int = 500) -> None:
    """The records of ``full_export`` as JSON array files per source, at most ``batch_size`` in each."""
    keys = records.select("posting_id", "script_name", F.lit(False).alias("_has_lots"))
    numbered = assign_batches(keys, batch_size).select("posting_id", "batch_no", F.col("_doc_no").alias("doc_no"))
    write_json_batches(records.join(numbered, "posting_id"), out_dir)


#: Notices by the first successful run after their change; runs failed on the nights of 10 and 11 June.
EXPORT_CATCH_UP_SQL = """
WITH runs AS (SELECT run_at, lag(run_at, 1, TIMESTAMP '2024-05-31 00:30:00') OVER (ORDER BY run_at) AS since
              FROM (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:30:00', TIMESTAMP '2024-06-30 00:30:00', INTERVAL 1 DAY)) AS run_at)
              WHERE CAST(run_at AS DATE) NOT IN (DATE '2024-06-10', DATE '2024-06-11'))
SELECT t.posting_id, t.script_name, r.run_at, r.since
FROM tender t JOIN runs r ON t.update_date > r.since AND t.update_date <= r.run_at
WHERE t.script_name IS NOT NULL AND t.is_published AND (t.completed_steps IS NULL OR lower(t.completed_steps) <> 'deleted')
"""
