"""Preparation of a training corpus: from raw documents to token ids, stage by stage."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import bpe, decontamination, language, line_chunks, simhash
from procurelake.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which a language can be recognised, labelled with it."""
    return language.drop_unidentified(docs, language.fit_on_documents(docs), lang_column="lang")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without multi-line passages that an earlier one has."""
    found = line_chunks.drop_repeated_chunks(docs)
    size = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return found.withColumn("n_chars", size).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without items of the benchmark table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs, bpe.rank_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``; each result is stored as Parquet in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
