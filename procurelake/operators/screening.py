"""Row and child screens applied before notices reach the store or a feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_TITLE_LENGTH = 5


def screen_titles(notices: DataFrame, title_col: str = "notice_title", policy: str = "drop",
                  number_col: str = "notice_no", min_length: int = MIN_TITLE_LENGTH) -> DataFrame:
    """A title shorter than ``min_length`` drops the row (``drop``) or is replaced by the
    notice number (``number``)."""
    short = F.coalesce(F.length(F.trim(F.col(title_col))), F.lit(0)) < min_length
    if policy == "drop":
        return notices.filter(~short)
    if policy == "number":
        return notices.withColumn(title_col, F.when(short, F.col(number_col)).otherwise(F.col(title_col)))
    raise ValueError(f"unknown title policy {policy!r}")


def usable_attachments(attachments: DataFrame) -> DataFrame:
    """Attachments need a link and a description."""
    return attachments.filter(F.col("external_url").isNotNull() & F.col("file_description").isNotNull())


def weighted_criteria(criteria: DataFrame, weight_col: str = "lot_criteria_weight") -> DataFrame:
    """Criteria need a weight above zero."""
    return criteria.filter(F.col(weight_col) > 0)


def awarded_lots(lots: DataFrame, awards: DataFrame) -> DataFrame:
    """Lots of award notices need at least one award row (same posting_id and lot_id)."""
    return lots.join(awards.select("posting_id", "lot_id").distinct(), ["posting_id", "lot_id"], "left_semi")


def titled_lots(lots: DataFrame) -> DataFrame:
    """Item lots need a title."""
    return lots.filter(F.coalesce(F.trim("lot_title"), F.lit("")) != "")


def named_awards(awards: DataFrame) -> DataFrame:
    """Awards need a bidder."""
    return awards.filter(F.coalesce(F.trim("bidder_name"), F.lit("")) != "")


def filter_recent(notices: DataFrame, column: str, threshold, keep_older: bool = False) -> DataFrame:
    """Drops rows dated before ``threshold`` and keeps null dates (``keep_older`` inverts the test)."""
    t = F.lit(str(threshold)).cast("timestamp_ntz")
    c = F.col(column)
    cond: Column = c.isNull() | ((c < t) if keep_older else (c >= t))
    return notices.filter(cond)
