"""Run-level listing jobs (cut, seen, cap, intake) against plain-Python versions."""

import datetime as dt

import pytest
from procurelake.plans import listings
from tests.conftest import data_dir, duck_rows

THRESHOLD = dt.datetime(2024, 3, 1)


def _inputs(spark, root):
    parsed = {(r.script_name, r.crawled_at, r.position): r.publish_date
              for r in listings.parse_dates_job(spark, root).collect()}
    rows = duck_rows(root, "SELECT script_name, crawled_at, position, notice_no FROM listing_rows")
    stored = {(s, n) for s, n in duck_rows(root, "SELECT script_name, notice_no FROM tender WHERE notice_no IS NOT NULL")}
    return parsed, rows, stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cut_listing(spark, folder):
    root = data_dir(folder)
    parsed, rows, stored = _inputs(spark, root)
    runs = {}
    for s, c, p, no in rows:
        runs.setdefault((s, c.date()), []).append((p, c, no))
    want = set()
    for (s, _), members in runs.items():
        known_before = 0
        for p, c, no in sorted(members, key=lambda m: (m[0], m[1])):
            known = no is not None and (s, no) in stored
            pub = parsed[(s, c, p)]
            stale = pub is not None and pub < THRESHOLD
            if stale or (known and known_before + 1 >= 4):
                break
            want.add((s, c, p, known_before))
            known_before += int(known)
    got = listings.cut_listing_job(spark, root).collect()
    assert set(tuple(r) for r in got) == want
