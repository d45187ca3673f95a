"""Alerts, criteria, renewals and concentration against SQL, and criteria in the client feed."""

import datetime as dt
import json

import pytest

from procurelake.plans import  criteria, market


def test_end_dates_by_the_calendar(spark):
    rows = [(dt.date(2024, 1, 31), "1 month"), (dt.date(2024, 2, 29), " 1 YEARS "), (dt.date(2024, 1, 1), "2weeks"), (dt.date(2024, 1, 1), "10 days"),
            (dt.date(2024, 1, 1), "until done"), (dt.date(2024, 1, 1), "99999999999 days"), (None, "1 day")]
    found = spark.createDataFrame(rows, "start date, duration string").select(market.end_date("start", "duration")).collect()
    assert [r[0] for r in found] == [dt.date(2024, 2, 29), dt.date(2025, 2, 28), dt.date(2024, 1, 15), dt.date(2024, 1, 11), None, None, None]
