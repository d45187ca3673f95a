"""Readers for the raw files the jobs start from: run logs, lookup CSVs and a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_run_logs(spark: SparkSession, path: str, charset: str = "ISO-8859-1") -> DataFrame:
    """Scraper logs as ``(file_name, line_no, line)`` rows, in file order.

    Files are read whole as bytes and decoded (logs are latin-1), then split
    into numbered lines, so the order survives; one file is one task.
    """
    raw = spark.read.format("binaryFile").load(path)
    text = F.decode(F.col("content"), charset)
    lines = raw.select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
                       F.posexplode(F.split(F.regexp_replace(text, "\r\n", "\n"), "\n")).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line") \
        .filter(F.col("line") != "")


def read_crosswalk_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Two-column lookup CSVs as ``(file_name, line_no, key, value)``; headers are kept as lines.

    Columns are taken by position, so files with differing or missing headers
    load the same way.  ``load_crosswalks`` then cleans the lines.
    """
    raw = spark.read.option("encoding", encoding).text(path)
    with_name = raw.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
                           F.col("value"), F.monotonically_increasing_id().alias("_id"))
    w = Window.partitionBy("file_name").orderBy("_id")
    parsed = with_name.select("file_name", F.row_number().over(w).cast("bigint").alias("line_no"),
                              F.from_csv("value", "key string, value string").alias("kv"))
    return parsed.select("file_name", "line_no", F.col("kv.key").alias("key"), F.col("kv.value").alias("value"))


def read_database(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
                  properties: dict | None = None) -> DataFrame:
    """A registry or store table over JDBC, read in parallel ranges of a numeric key when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
