"""Nested bulletin entries to notices.

A bulletin file holds its closing time and a list of entries.  An entry that
names a parent tender (``licitacao_id``) is an award of that tender; the
deadline falls back to the opening time when missing; the title is the text
before any link, and the link becomes the additional URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.operators.windowing import ts

ENTRY_SCHEMA = ("id string, objeto string, datahora_prazo string, datahora_abertura string, edital string, "
                "licitacao_id string, data_fonte string")
BULLETIN_SCHEMA = f"boletim struct<id string, datahora_fechamento string>, licitacoes array<struct<{ENTRY_SCHEMA}>>"
STAMP = r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2})"


def read_bulletins(spark: SparkSession, path: str) -> DataFrame:
    """Bulletin JSON files, one bulletin per file, read with a fixed schema."""
    return spark.read.option("multiLine", True).schema(BULLETIN_SCHEMA).json(path)


def _stamp(text: Column) -> Column:
    return F.try_to_timestamp(F.nullif(F.regexp_extract(text, STAMP, 1), F.lit("")),
                              F.lit("y-M-d H:m:s")).cast("timestamp_ntz")


def _day(text: Column) -> Column:
    return F.try_to_timestamp(F.nullif(F.regexp_extract(text, r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})", 1), F.lit("")),
                              F.lit("y-M-d")).cast("timestamp_ntz")


def ingest_bulletins(bulletins: DataFrame, threshold=None, source: str = "br_bulletin") -> DataFrame:
    """One notice per bulletin entry; bulletins closed before ``threshold`` are skipped
    (a bulletin without closing time is kept)."""
    closed = _stamp(F.col("boletim.datahora_fechamento"))
    b = bulletins.withColumn("_closed", closed)
    if threshold is not None:
        b = b.filter(F.col("_closed").isNull() | (F.col("_closed") >= ts(f"{threshold} 00:00:00")))
    entries = b.select(F.col("boletim.id").alias("bulletin_id"), "_closed",
                       F.posexplode("licitacoes").alias("entry_no", "e"))
    objeto = F.col("e.objeto")
    https_at, www_at = F.locate("https", objeto), F.locate("www", objeto)
    cut = F.when(https_at > 0, https_at).when(www_at > 0, www_at)
    title = F.trim(F.when(cut.isNotNull(), F.substr(objeto, F.lit(1), cut - 1)).otherwise(objeto))
    link = F.regexp_extract(objeto, r"((?:https?://|www\.)[^\s*]+)", 1)
    link = F.when(link.startswith("www"), F.concat(F.lit("https://"), link)).otherwise(F.nullif(link, F.lit("")))
    is_award = F.col("e.licitacao_id").isNotNull() & (F.trim("e.licitacao_id") != "")
    deadline_text = F.when(F.coalesce(F.trim("e.datahora_prazo"), F.lit("")) == "", F.col("e.datahora_abertura")) \
        .otherwise(F.col("e.datahora_prazo"))
    return entries.select(
        "bulletin_id", (F.col("entry_no") + 1).cast("bigint").alias("entry_no"),
        F.when(is_award, F.concat(F.lit(source), F.lit("_ca"))).otherwise(F.concat(F.lit(source), F.lit("_spn")))
        .alias("script_name"),
        F.when(is_award, 7).otherwise(4).cast("bigint").alias("notice_type"),
        F.col("e.id").alias("notice_no"), F.nullif(title, F.lit("")).alias("local_title"),
        link.alias("additional_tender_url"), _stamp(deadline_text).alias("notice_deadline"),
        F.when(is_award, _day(F.col("e.data_fonte"))).otherwise(F.col("_closed")).alias("publish_date"),
        F.when(is_award, F.col("e.licitacao_id"))
        .otherwise(F.nullif(F.regexp_extract(F.col("e.edital"), r"(\w+/\d+/\d+)", 1), F.lit("")))
        .alias("related_tender_id"),
        F.lit("BRL").alias("currency"), F.lit("BR").alias("performance_country"), F.lit("PT").alias("main_language"))
