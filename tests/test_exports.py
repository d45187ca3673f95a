import json
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from procurelake.plans import exports
from tests.conftest import assert_same, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_xml_feed_counts_match_sql(spark, folder):
    root = data_dir(folder)
    got = exports.xml_feed_job(spark, root)
    assert_same(got.drop("batch_no", "document"), duck_rows(root, exports.XML_FEED_SQL))
    for r in got.collect():
        ET.fromstring(r.document)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_export_counts_match_sql(spark, folder):
    root = data_dir(folder)
    got = exports.full_export_job(spark, root)
    assert_same(got.drop("document"), duck_rows(root, exports.FULL_EXPORT_SQL))
    for r in got.collect():
        doc = json.loads(r.document)
        assert len(doc["customer_details"]) == r.n_buyers and len(doc["lot_details"]) == r.n_lots
        assert all(isinstance(lot["award_details"], list) for lot in doc["lot_details"])


def test_summary_keeps_labels_of_missing_values(spark):
    df = spark.createDataFrame([(1, None, "T1")], "posting_id bigint, notice_title string, notice_no string")
    for _, c in exports.SUMMARY_FIELDS:
        if c not in df.columns and not c.startswith("_"):
            df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("notice_type", df.posting_id).withColumn("procurement_method", df.posting_id)
    text = exports.render_summary(df).first().summary
    assert "Title: \n" in text and "Notice number: T1\n" in text


def test_xml_export_uses_its_log_watermark(spark, tmp_path):
    root = data_dir("sf0.01")
    out, log = str(tmp_path / "xml"), str(tmp_path / "log")
    exports.export_xml_feed(spark, root, out, log, until="2024-06-30 00:00:00")
    logged = spark.read.parquet(log)
    first = logged.count()
    expected = exports.xml_feed(*exports.read_feed_inputs(spark, root), since=None, until="2024-06-30 00:00:00").count()
    assert first == expected > 0
    files = spark.read.text(out).count()
    assert files >= 1
    # The next run starts after the logged time, so nothing already exported is taken again.
    exports.export_xml_feed(spark, root, str(tmp_path / "xml2"), log, until="2024-06-30 00:00:00")
    assert spark.read.parquet(log).count() == first


def test_runs_in_a_row_export_every_change_once(spark, tmp_path):
    root, out, log = data_dir("sf0.01"), str(tmp_path / "xml"), str(tmp_path / "log")
    exports.export_xml_feed(spark, root, out, log, until="2024-04-30 00:00:00", as_of="2024-05-20 00:00:00")
    exports.export_xml_feed(spark, root, out, log, until="2024-06-30 00:00:00", as_of="2024-07-20 00:00:00")
    everything = exports.xml_feed(*exports.read_feed_inputs(spark, root), since=None, until="2024-06-30 00:00:00")
    logged = sorted(r.posting_ids for r in spark.read.parquet(log).collect())
    assert logged == sorted(r.posting_id for r in everything.select("posting_id").collect())
    written = spark.read.text(out).selectExpr("sum(regexp_count(value, '<notice>')) n").first().n
    assert written == len(logged)


def test_full_export_files_hold_every_record_once(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "full")
    records = exports.full_export_job(spark, root)
    for _ in range(2):
        exports.write_full_export(records, out, batch_size=10)
    files = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert max(map(len, files)) == 10
    assert sorted(d["posting_id"] for f in files for d in f) == sorted(r.posting_id for r in records.select("posting_id").collect())
