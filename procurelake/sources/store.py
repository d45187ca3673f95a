"""Reading the notice store and the raw tables kept beside it.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  The Parquet footer
carries the schema, so nothing is inferred; Catalyst prunes unused columns and
pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The thirteen store tables keyed by posting_id (lot children also by lot_id).
STORE_TABLES = (
    "tender", "customer_details", "attachments", "custom_tags", "tender_criteria",
    "notice_cpv_mapping", "notice_fundings", "performance_country", "performance_state",
    "lot_details", "award_details", "lot_criteria", "lot_cpv_mapping",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the store, raw inputs or control data."""
    return spark.read.parquet(table_path(root, name))


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A store table, or None where the store does not have it."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_store(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """A store table, optionally restricted to the declared columns that exist."""
    df = read_table(spark, root, name)
    if columns:
        present = [c for c in columns if c in df.columns]
        df = df.select(*present)
    return df
