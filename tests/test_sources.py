from procurelake.plans import health
from procurelake.sources.crosswalks import load_crosswalks
from procurelake.sources.files import read_crosswalk_files, read_run_logs
from tests.conftest import data_dir


def test_run_logs_round_trip(spark, tmp_path):
    root = data_dir("sf0.01")
    lines = spark.read.parquet(root + "/run_log_lines.parquet").orderBy("file_name", "line_no").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, text in by_file.items():
        (tmp_path / name).write_bytes(("\n".join(text) + "\n").encode("latin-1", errors="replace"))
    back = read_run_logs(spark, str(tmp_path))
    assert back.count() == len(lines)
    a = {(r.file_name, r.log_status) for r in health.run_status(back).collect()}
    b = {(r.file_name, r.log_status) for r in health.run_status(spark.read.parquet(root + "/run_log_lines.parquet")).collect()}
    assert a == b


def test_crosswalk_files_round_trip(spark, tmp_path):
    root = data_dir("sf0.01")
    raw = spark.read.parquet(root + "/crosswalks.parquet").dropDuplicates(["file_name", "line_no"]) \
        .orderBy("file_name", "line_no").collect()
    files = {}
    for r in raw:
        files.setdefault(r.file_name, []).append(r)
    for name, rows in files.items():
        def q(v):
            return "" if v is None else '"' + v.replace('"', '""') + '"'
        (tmp_path / name).write_text("\n".join(f"{q(r.key)},{q(r.value)}" for r in rows) + "\n", encoding="utf-8")
    back = load_crosswalks(read_crosswalk_files(spark, str(tmp_path)))
    want = load_crosswalks(spark.read.parquet(root + "/crosswalks.parquet"))
    assert sorted(back.collect()) == sorted(want.collect())


def test_xml_helpers_search_any_depth(spark):
    from pyspark.sql import functions as F

    from procurelake.sources.xml_notices import parse_fragments, strip_namespaces, text_at, texts_at
    # Made-up notice with lots at two depths and a prefixed root.
    xml = ("<n:Notice xmlns:n='u'><n:Lots><n:Lot><n:ID>1</n:ID></n:Lot></n:Lots>"
           "<n:Annex><n:Deep><n:Lot><n:ID>2</n:ID></n:Lot></n:Deep></n:Annex><n:Title> T </n:Title></n:Notice>")
    df = spark.createDataFrame([(xml,)], "x string").select(strip_namespaces(F.col("x")).alias("x"))
    r = df.select(parse_fragments(F.col("x"), "Lot", "ID string").alias("lots"), text_at(F.col("x"), "//Title").alias("t"),
                  texts_at(F.col("x"), "//Lot/ID/text()").alias("ids")).first()
    assert [l.ID for l in r.lots] == ["1", "2"] and r.t == "T" and list(r.ids) == ["1", "2"]
