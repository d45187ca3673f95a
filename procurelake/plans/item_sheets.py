"""Item-sheet rows with varying headers mapped to lot and award fields.

Each row is a map from the sheet's header to the cell text.  For most fields
every listed alias is tried in order and the last one present wins; for a few
the first present wins.  Each field compiles to one ``coalesce`` over map
lookups, so the mapping is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header aliases per field, in the order they are tried; the last one present wins.
TITLE_ALIASES = ["generic description", "LONG TEXT", "ITEM DESCRIPTION", "MATERIAL DESCRIPTION", "NUPCO DESCRIPTION",
                 "NUPCO Description", "ITEM SPECIFICATION", "Short Description", "Description", "DESCRIPTION",
                 "Long Item Description", "MATERIAL DESCRIPTION", "FINAL LONG TEXT", "ITEM LONG DESCRIPTION",
                 "MATERIAL LONG DESCRIPTION", "LONG DESC", "SHORT TEXT", "Item Description", "ITEM NAME",
                 "Item Description ", "ITEMS DESCRIPTION", "LONG DESCRIPTION", "NUPCO Material Description"]
QUANTITY_ALIASES = ["Quantity", "INITIAL QUANTITY", "QUANTITY", "Initial Qty", "Total QTY", "QTY", "Final QUANTITY",
                    "Final Total QTY", "Total", "MODA INITIAL QTY", "Final Quantities", "Nedded QTY"]
UOM_ALIASES = ["qty", "UOM", "SRM UOM", "OUM", "UNIT", "UOM2", "Unit", "UoM"]
ACTUAL_NUMBER_ALIASES = ["Generic Code", "SRM Transaction Number", "SRM CODE", "NUPCO CODE", "SRM Code", "NUPCO Code",
                         "NUPCO CODE2", " Item Code ", "Product", "NUPCO Material Code"]
BIDDER_NAME_ALIASES = ["VENDOR NAME", "Vendor Name"]
BIDDER_COUNTRY_ALIASES = ["COUNTRY", "Country"]
AWARD_QUANTITY_ALIASES = ["Final Quantity", "Final Quantities", "Quantitiy"]
# Header aliases where the first one present wins.
DESCRIPTION_ALIASES = ["Long Description", "LONG TEXT"]
DURATION_ALIASES = ["Contract Period", "CONTRACT PERIOD"]


def _text(cells: Column, alias: str) -> Column:
    return F.regexp_replace(F.try_element_at(cells, F.lit(alias)), "\n", " ")


def last_present(cells: Column, aliases, numeric: bool = False) -> Column:
    """Value of the last alias present (for numbers: the last that parses)."""
    vals = [_text(cells, a) for a in aliases]
    if numeric:
        vals = [F.trim(v).try_cast("double") for v in vals]
    return F.coalesce(*reversed(vals))


def first_present(cells: Column, aliases) -> Column:
    return F.coalesce(*[_text(cells, a) for a in aliases])


def map_item_columns(rows: DataFrame, cells_col: str = "cells") -> DataFrame:
    """Lot and award fields of every item-sheet row; other columns are kept."""
    c = F.col(cells_col)
    return rows.select(
        *[x for x in rows.columns if x != cells_col],
        last_present(c, ACTUAL_NUMBER_ALIASES).alias("lot_actual_number"),
        last_present(c, TITLE_ALIASES).alias("lot_title"),
        first_present(c, DESCRIPTION_ALIASES).alias("lot_description"),
        last_present(c, QUANTITY_ALIASES, numeric=True).alias("lot_quantity"),
        last_present(c, UOM_ALIASES).alias("lot_quantity_uom"),
        first_present(c, DURATION_ALIASES).alias("contract_duration"),
        last_present(c, BIDDER_NAME_ALIASES).alias("bidder_name"),
        last_present(c, BIDDER_COUNTRY_ALIASES).alias("bidder_country"),
        last_present(c, AWARD_QUANTITY_ALIASES, numeric=True).alias("award_quantity"))
