"""Two-column lookup and rule files, loaded into one keyed table.

The raw table holds one row per CSV line (``file_name, line_no, key, value``).
Some files start with a header line, keys carry stray spaces, a few keys repeat
and multi-valued entries separate their values with '#'.  Lookups are small and
fixed in size; joins against them are left to Spark's runtime size check, which
broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.sources.store import read_table

# First-line keys that mark a header line rather than data.
HEADER_KEYS = ["Country", "iso2", "link_status_code", "symbol", "category", "month", "keyword",
               "word", "unit", "script_name", "local", "label"]


def load_crosswalks(raw: DataFrame) -> DataFrame:
    """Clean keyed lookup rows ``(file_name, key, part_no, value, line_no, is_repeat)``.

    A key repeated inside a file keeps only its first line, flagged ``is_repeat``;
    values split at '#' into numbered parts with empty parts dropped.
    """
    lines = raw.dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", F.trim("key").alias("key"), F.trim("value").alias("value"))
    lines = lines.filter(~((F.col("line_no") == 1) & F.col("key").isin(HEADER_KEYS)))
    lines = lines.filter(F.col("key").isNotNull() & (F.col("key") != ""))
    w = Window.partitionBy("file_name", "key")
    ranked = (lines.withColumn("_n", F.count(F.lit(1)).over(w))
              .withColumn("_first", F.min("line_no").over(w))
              .filter(F.col("line_no") == F.col("_first")))
    parts = ranked.select(
        "file_name", "key", "line_no", (F.col("_n") > 1).alias("is_repeat"),
        F.posexplode(F.split(F.coalesce("value", F.lit("")), "#")).alias("_p", "_v"))
    return (parts.withColumn("value", F.trim("_v"))
            .filter(F.col("value") != "")
            .withColumn("part_no", F.row_number().over(
                Window.partitionBy("file_name", "key").orderBy("_p")).cast("int"))
            .select("file_name", "key", "part_no", "value", "line_no", "is_repeat"))


def load_crosswalks_job(spark: SparkSession, root: str) -> DataFrame:
    return load_crosswalks(read_table(spark, root, "crosswalks"))


def cached_crosswalks(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned lookup table, cached: jobs read it several times (rule compiles and
    per-source joins) and it has a fixed, small size.  A lost cached block is
    recomputed from the source table."""
    return load_crosswalks_job(spark, root).cache()


def lookup(spark_or_lookups, file_name: str, root: str | None = None,
           case_blind: bool = False) -> DataFrame:
    """One-to-one lookup ``(key, value)`` of a file: first part of each key's first line.

    With ``case_blind`` the key is lower-cased, and the first line wins among keys
    that differ only in case.
    """
    if root is not None:
        table = load_crosswalks_job(spark_or_lookups, root)
    else:
        table = spark_or_lookups
    rows = table.filter((F.col("file_name") == file_name) & (F.col("part_no") == 1))
    if not case_blind:
        return rows.select("key", "value", "line_no")
    rows = rows.withColumn("key", F.lower("key"))
    w = Window.partitionBy("key").orderBy("line_no")
    return (rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("key", "value", "line_no"))


def rules(table: DataFrame, file_name: str) -> DataFrame:
    """Ordered rule lines ``(key, value, line_no)`` of a rule file."""
    return table.filter((F.col("file_name") == file_name) & (F.col("part_no") == 1)) \
        .select("key", "value", "line_no")


LOAD_CROSSWALKS_SQL = """
WITH lines AS (
  SELECT DISTINCT file_name, line_no, trim(key) AS key, trim(value) AS value FROM crosswalks
), kept AS (
  SELECT * FROM lines
  WHERE NOT (line_no = 1 AND key IN ('Country','iso2','link_status_code','symbol','category','month',
                                     'keyword','word','unit','script_name','local','label'))
    AND key IS NOT NULL AND key <> ''
), firsts AS (
  SELECT *, count(*) OVER (PARTITION BY file_name, key) AS n,
         min(line_no) OVER (PARTITION BY file_name, key) AS first_line
  FROM kept
), parts AS (
  SELECT file_name, key, line_no, n > 1 AS is_repeat,
         unnest(string_split(coalesce(value, ''), '#')) AS part,
         generate_subscripts(string_split(coalesce(value, ''), '#'), 1) AS idx
  FROM firsts WHERE line_no = first_line
)
SELECT file_name, key,
       CAST(row_number() OVER (PARTITION BY file_name, key ORDER BY idx) AS INTEGER) AS part_no,
       trim(part) AS value, line_no, is_repeat
FROM parts WHERE trim(part) <> ''
"""
