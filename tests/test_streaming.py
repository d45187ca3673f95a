import datetime as dt

import pytest
from pyspark.sql import functions as F

from procurelake.streaming import dedupe
from tests.conftest import assert_same, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_dedupe_batch_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_same(dedupe.dedupe_stream_job(spark, root), duck_rows(root, dedupe.DEDUPE_STREAM_SQL))


def test_a_stopped_stream_goes_on_where_it_was(spark, tmp_path):
    table = spark.read.parquet(data_dir("odd") + "/listing_rows.parquet").select(*dedupe.OUT)
    want = dedupe.dedupe_batch(table).collect()
    source, folder = str(tmp_path / "listing"), str(tmp_path / "run")
    # Rows come a month at a time, in no order within the month.
    for month in range(1, 13):
        table.filter(F.month("crawled_at") == month).orderBy(F.rand(3)).coalesce(2).write.mode("append").parquet(source)
        if month in (3, 7):
            dedupe.run_dedupe(spark, source, folder, maxFilesPerTrigger=8)
    dedupe.run_dedupe(spark, source, folder, close=True)
    dedupe.run_dedupe(spark, source, folder)
    got = spark.read.parquet(f"{folder}/rows").withColumn("crawled_at", F.col("crawled_at").cast("timestamp_ntz"))
    assert_same(got.select(*dedupe.OUT), want)


def test_dedupe_stream_order_does_not_matter(spark, tmp_path):
    # Made-up listing sightings of one notice and one without a number.
    t = dt.datetime(2024, 3, 1)
    rows = [("xx_a", t, 1, "N1"), ("xx_a", t + dt.timedelta(days=3), 2, "N1"),
            ("xx_a", t + dt.timedelta(days=11), 3, "N1"), ("xx_a", t + dt.timedelta(days=2), 4, None),
            ("xx_b", t + dt.timedelta(days=40), 1, "Z")]
    schema = "script_name string, crawled_at timestamp_ntz, position bigint, notice_no string"
    src = str(tmp_path / "rows")
    for i, r in enumerate([rows[2], rows[0], rows[3], rows[1], rows[4]]):
        spark.createDataFrame([r], schema).write.parquet(f"{src}/f{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    out = str(tmp_path / "out")
    q = (dedupe.dedupe_stream(stream, lateness="20 days").writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", str(tmp_path / "ck"))
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(r.script_name, r.position) for r in spark.read.parquet(out).collect()}
    assert ("xx_a", 1) in got and ("xx_a", 3) in got and ("xx_a", 4) in got
    assert ("xx_a", 2) not in got


def test_dedupe_stream_decides_many_keys_at_once(spark, tmp_path):
    # Made-up rows of 2,000 notices; a state of its own for each would need as many calls of Python.
    rows = spark.range(4000).selectExpr("'xx_a' AS script_name", "timestamp_ntz'2024-03-01' + make_dt_interval(id DIV 2000) AS crawled_at",
                                        "id AS position", "cast(id % 2000 AS string) AS notice_no")
    source, out = str(tmp_path / "rows"), str(tmp_path / "out")
    rows.write.parquet(source)
    query = (dedupe.dedupe_stream(spark.readStream.schema(rows.schema).parquet(source)).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start())
    query.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(states) <= dedupe.BUCKETS
