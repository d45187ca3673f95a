"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_ROWS = 500
PART_BYTES = 1 << 22


def read(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root}/{table}.parquet").select(*columns)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by key over the session's shuffle partitions."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ``SLICE_ROWS`` rows, so a task's own arrays stay small."""
    return (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, len(batch), SLICE_ROWS))


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text between white space, about ``PART_BYTES`` of it at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
