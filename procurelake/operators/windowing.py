"""Update windows over the store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value) -> Column:
    """A zoneless timestamp literal from text or a datetime."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def in_window(column: str, since, until) -> Column:
    """``since < column <= until``; a missing ``since`` means no lower bound."""
    c = F.col(column)
    cond = c <= ts(until)
    if since is not None:
        cond = cond & (c > ts(since))
    return cond


def on_day(column: str, day) -> Column:
    """True when the timestamp column falls on the given calendar day.

    Written as a half-open range so the bounds reach the Parquet scan.
    """
    start = dt.date.fromisoformat(str(day))
    end = start + dt.timedelta(days=1)
    c = F.col(column)
    return (c >= ts(start.isoformat() + " 00:00:00")) & (c < ts(end.isoformat() + " 00:00:00"))
