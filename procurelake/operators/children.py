"""Child tables of a notice: choosing, counting and nesting them per posting_id.

Children are aggregated per notice before they are joined to the notice, so
every join is one row per posting_id on each side and all joins share the
posting_id hash partitioning.  A notice's arrays are bounded by the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def restrict_to(child: DataFrame, parents: DataFrame, keys=("posting_id",)) -> DataFrame:
    """Children of the selected parents only (a semi-join; parents never multiply rows)."""
    keys = list(keys)
    return child.join(parents.select(*keys), on=keys, how="left_semi")


def first_buyer(customers: DataFrame) -> DataFrame:
    """The first listed buyer of each notice: smallest pos, then created_time, then org_name.

    A ``min`` over an ordered struct is a plain aggregate with map-side partial
    aggregation, so a notice with many buyers never needs a sorted window.
    """
    key = F.struct(
        F.col("pos").isNull().alias("_pos_null"), F.col("pos").alias("_pos"),
        F.col("created_time").isNull().alias("_ct_null"), F.col("created_time").alias("_ct"),
        F.col("org_name").isNull().alias("_name_null"), F.col("org_name").alias("_name"),
        F.col("org_country").alias("_country"))
    picked = customers.groupBy("posting_id").agg(F.min(key).alias("_k"))
    return picked.select(
        "posting_id",
        F.col("_k._pos").alias("pos"),
        F.col("_k._name").alias("org_name"),
        F.col("_k._country").alias("org_country"))


def nest(child: DataFrame, key_cols, fields: dict, order_cols=("pos",), alias: str = "items"
         ) -> DataFrame:
    """Child rows to one ordered array of structs per key.

    ``fields`` maps output field names to columns.  Elements are ordered by
    ``order_cols`` (nulls first) and then by the element itself, so the array
    is the same however the rows were partitioned.
    """
    key_cols = list(key_cols)
    order_struct = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}")
                              for i, c in enumerate(order_cols)])
    element = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k)
                         for k, v in fields.items()])
    grouped = child.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(F.struct(order_struct.alias("o"), element.alias("e"))))
        .alias("_items"))
    return grouped.select(*key_cols, F.transform("_items", lambda x: x["e"]).alias(alias))


def child_count(child: DataFrame, key: str = "posting_id", alias: str = "n",
                condition: Column | None = None) -> DataFrame:
    """Rows per key, optionally only rows meeting ``condition``."""
    if condition is None:
        return child.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return child.groupBy(key).agg(F.count_if(condition).alias(alias))


def empty_if_null(c) -> Column:
    """A missing child array becomes an empty one."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.array())


def ordered_codes(codes: DataFrame, key_cols, code_col: str, order_col: str = "pos"):
    """Comma-joined codes per key in (order_col, code) order, with and without repeats."""
    key_cols = list(key_cols)
    arr = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(code_col).alias("c")))),
        lambda x: x["c"])
    g = codes.groupBy(*key_cols).agg(arr.alias("_codes"), F.count(F.lit(1)).alias("n_codes"))
    return g.select(*key_cols,
                    F.array_join("_codes", ",").alias("codes"),
                    F.array_join(F.array_distinct("_codes"), ",").alias("distinct_codes"),
                    "n_codes")
