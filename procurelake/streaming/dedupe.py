"""Dropping listing rows already seen for the same source and number within a horizon.

A row is dropped when another row with the same (script_name, notice_no) was
crawled earlier (or at the same time with a smaller position) at most
``horizon`` before it.  The nearest earlier row decides, so the batch form is a
``lag`` per key.  The streaming form keeps per key only the rows that the
watermark has not passed yet and the last decided row.  Keys are dealt over a fixed number
of buckets, each decided in one go, as most keys have a row or two.  A timer of event time
decides rows as soon as the watermark passes them, and drops a key once the horizon
has gone by.  When the input ends, closing rows with a far later time decide what is left.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from procurelake.operators.numbering import previous_in_order
from procurelake.session import checkpoint_dir

HORIZON_DAYS = 7
#: The time of the rows that close the input; no listing is that late.
END = "2200-01-01 00:00:00"
KEY = ["script_name", "notice_no"]
OUT = ["script_name", "crawled_at", "position", "notice_no"]
#: A stream that is resumed needs the number it began with.
BUCKETS = 512
STATE = pa.schema({"script_name": pa.string(), "crawled_at": pa.timestamp("us"), "position": pa.int64(), "notice_no": pa.string(), "kept": pa.bool_()})


def dedupe_batch(listing: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Batch form: keep a row unless its nearest earlier sighting lies within the horizon.

    The nearest earlier sighting comes from ``previous_in_order``, which orders a
    hot (source, number) key in time buckets rather than in one task.  Rows with
    equal time and position are decided alike, so all of them stay or none.
    """
    numbered = listing.filter(F.col("notice_no").isNotNull()).select(*OUT)
    kept = previous_in_order(numbered.distinct(), KEY, "crawled_at", "position", "_prev").filter(
        F.col("_prev").isNull()
        | (F.col("_prev") < F.timestamp_add("DAY", F.lit(-horizon_days), F.col("crawled_at"))))
    return numbered.join(kept.select(*OUT), OUT, "left_semi").select(*OUT).unionByName(listing.filter(F.col("notice_no").isNull()).select(*OUT))


def _decide(horizon: pd.Timedelta):
    def packed(frame: pd.DataFrame) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, STATE) as writer:
            writer.write_table(pa.Table.from_pandas(frame, STATE, preserve_index=False))
        return sink.getvalue().to_pybytes()

    def fn(key, batches, state):
        # Of every (source, number): the last decided row, with ``kept``, and the rows that still wait, without.
        held = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        new = [pa.Table.from_pandas(pdf[OUT].assign(kept=None), STATE, preserve_index=False) for pdf in batches]
        rows = pa.concat_tables(held + new).to_pandas()
        passed = pd.Timestamp(max(0, state.getCurrentWatermarkMs()), unit="ms")
        late = rows["crawled_at"] > passed
        waiting, due = rows[late], rows[~late]
        due = due.assign(new=due["kept"].isna()).sort_values([*KEY, "crawled_at", "position", "new"], ignore_index=True)
        # Rows with equal time and position are decided alike.
        first = ~due.duplicated([*KEY, "crawled_at", "position"])
        times = due[first]
        before = times.groupby(KEY, dropna=False)["crawled_at"].shift()
        kept = np.where(times["new"], before.isna() | (before < times["crawled_at"] - horizon), times["kept"].eq(True))
        due["kept"] = kept[first.cumsum() - 1]
        last = due.drop_duplicates(KEY, keep="last")
        last = last[last["crawled_at"] + horizon > passed]
        if len(waiting) or len(last):
            state.update((packed(pd.concat([last[[*OUT, "kept"]].astype({"kept": object}), waiting])),))
            timer = min([*waiting["crawled_at"].nsmallest(1), *(last["crawled_at"].nsmallest(1) + horizon)])
            state.setTimeoutTimestamp(int(timer.timestamp() * 1000) + 1)
        elif state.exists:
            state.remove()
        yield due.loc[due["new"] & due["kept"], OUT]
    return fn


def dedupe_stream(stream: DataFrame, horizon_days: int = HORIZON_DAYS, lateness: str = "7 days") -> DataFrame:
    """Streaming form over a stream of listing rows (``crawled_at`` as event time).

    Rows are decided once the watermark passes them, in event-time order, so
    the outcome does not depend on arrival order for rows within ``lateness``.
    """
    horizon = pd.Timedelta(days=horizon_days)
    timed = stream.withColumn("crawled_at", F.col("crawled_at").cast("timestamp")) \
        .withWatermark("crawled_at", lateness)
    timed = timed.filter(F.col("crawled_at") < F.lit(END).cast("timestamp"))
    numbered = timed.filter(F.col("notice_no").isNotNull()).select(*OUT)
    decided = numbered.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS))).groupBy("bucket").applyInPandasWithState(
        _decide(horizon), outputStructType="script_name string, crawled_at timestamp, position long, notice_no string",
        stateStructType="rows binary",
        outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout)
    unnumbered = timed.filter(F.col("notice_no").isNull()).select(*OUT)
    return decided.unionByName(unnumbered)


def run_dedupe(spark: SparkSession, rows_path: str, folder: str, close: bool = False, **options) -> None:
    """Takes all rows that have come to ``rows_path`` since the last run and appends the decided ones to ``<folder>/rows``.

    Progress is kept in ``folder``, so a stopped run is resumed.  ``close`` ends the input: the closing
    rows move the watermark past all others, and every row that still waits is decided.
    """
    schema = "script_name string, crawled_at timestamp_ntz, position bigint, notice_no string"
    ends = spark.createDataFrame([("", END, 0, "end"), ("", END, 0, None)] if close else [], "a string, b string, c long, d string") \
        .select(F.col("a").alias("script_name"), F.col("b").cast("timestamp_ntz").alias("crawled_at"), F.col("c").alias("position"), F.col("d").alias("notice_no"))
    if close:  # what has come so far is taken first: once the input is closed, rows are late
        run_dedupe(spark, rows_path, folder, **options)
    ends.write.mode("append").parquet(f"{folder}/ends")
    stream = spark.readStream.schema(schema).options(**options).parquet(rows_path)
    closing = spark.readStream.schema(schema).parquet(f"{folder}/ends")
    (dedupe_stream(stream.select(*OUT).unionByName(closing)).writeStream.format("parquet").option("path", f"{folder}/rows")
     .option("checkpointLocation", f"{folder}/progress").outputMode("append").trigger(availableNow=True).start().awaitTermination())


def dedupe_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The listing rows that are new within the horizon, read as a stream that ends with the table."""
    folder = f"{checkpoint_dir(spark)}/dedupe-{uuid4().hex}"
    # The stream takes a folder or a pattern; this one fits a table of one file as well.
    run_dedupe(spark, f"{root}/listing_rows.parque[t]", folder, close=True)
    return spark.read.parquet(f"{folder}/rows").select("script_name", F.col("crawled_at").cast("timestamp_ntz").alias("crawled_at"), "position", "notice_no")


DEDUPE_STREAM_SQL = """
SELECT script_name, crawled_at, position, notice_no FROM listing_rows a
WHERE notice_no IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM listing_rows b WHERE b.script_name = a.script_name AND b.notice_no = a.notice_no
    AND (b.crawled_at < a.crawled_at OR b.crawled_at = a.crawled_at AND b.position < a.position)
    AND b.crawled_at >= a.crawled_at - INTERVAL 7 DAY)
UNION ALL
SELECT script_name, crawled_at, position, notice_no FROM listing_rows WHERE notice_no IS NULL
"""
