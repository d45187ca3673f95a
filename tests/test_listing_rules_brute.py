"""Listing parse jobs against plain-Python versions of the same rules, row by row."""

import datetime as dt
import re

import pytest

from procurelake.plans import listings
from tests.conftest import data_dir, duck_rows

HEADERS = {"month", "script_name", "unit"}


def _table(root, name):
    rows = duck_rows(root, f"SELECT DISTINCT line_no, trim(key), trim(value) FROM crosswalks WHERE file_name = '{name}' ORDER BY line_no")
    out = {}
    for line_no, k, v in rows:
        if (line_no == 1 and k in HEADERS) or not k:
            continue
        out.setdefault(k, v)
    return out


def _assemble(y, m, d, hh, mi, ap):
    try:
        h = int(hh) if hh else 0
        if ap:
            if ap.upper() == "AM" and h == 12:
                h = 0
            elif ap.upper() == "PM" and h < 12:
                h += 12
        if not 0 <= h <= 23:
            return None
        return dt.datetime(int(y), int(m), int(d), h, int(mi) if mi else 0)
    except ValueError:
        return None


TIME = r"(?:\s+(\d{1,2}):(\d{2})(?:\s*([AaPp][Mm]))?)?"
NUMERIC = {"d/M/y": (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"), "d.M.y": (r"(\d{1,2})\.(\d{1,2})\.(\d{4})", "dmy"),
           "d-M-y": (r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy"), "y-M-d": (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"),
           "M/d/y": (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy")}


def _parse(text, fmt, months):
    if text is None:
        return None, "missing"
    if fmt is None:
        return None, "no_date"
    if fmt.startswith("local:"):
        names = "|".join(re.escape(k) for k in sorted(months, key=lambda k: (-len(k), k)))
        m = re.search(r"(?<![0-9])(\d{1,2})(?:er)?\.?\s+(?:de\s+)?(" + names + r")\s+(?:de\s+)?(\d{4})(?![0-9])" + TIME,
                      text, re.IGNORECASE)
        if not m:
            return None, "no_date"
        v = _assemble(m.group(3), months[m.group(2).lower()], m.group(1), m.group(4), m.group(5), m.group(6))
    else:
        pattern, order = NUMERIC[fmt]
        m = re.search(r"(?<![0-9])" + pattern + r"(?![0-9])" + TIME, text, re.ASCII)
        if not m:
            return None, "no_date"
        parts = dict(zip(order, m.groups()[:3]))
        v = _assemble(parts["y"], parts["m"], parts["d"], m.group(4), m.group(5), m.group(6))
    return v, (None if v is not None else "invalid_date")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dates_match_python_rules(spark, folder):
    root = data_dir(folder)
    formats = _table(root, "date_formats.csv")
    months = {k.lower(): v for k, v in _table(root, "month_names.csv").items()}
    rows = duck_rows(root, "SELECT script_name, crawled_at, position, publish_text, deadline_text FROM listing_rows")
    want = sorted(((s, c, p) + _parse(pt, formats.get(s), months) + _parse(dl, formats.get(s), months))
                  for s, c, p, pt, dl in rows)
    got = sorted(tuple(r) for r in listings.parse_dates_job(spark, root).collect())
    assert got == want


def _amount(text, locale):
    if text is None:
        return None, "missing"
    m = re.search(r"[0-9][0-9.,]*", text)
    if not m:
        return None, "no_number"
    raw = m.group(0)
    raw = raw.replace(".", "").replace(",", ".") if locale == "comma" else raw.replace(",", "")
    try:
        return float(raw), None
    except ValueError:
        return None, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amounts_match_python_rules(spark, folder):
    root = data_dir(folder)
    locales = _table(root, "amount_locales.csv")
    units = {k.lower(): float(v) for k, v in _table(root, "amount_units.csv").items()}
    names = "|".join(re.escape(k) for k in sorted(units, key=lambda k: (-len(k), k)))
    rows = duck_rows(root, "SELECT script_name, crawled_at, position, amount_text FROM listing_rows")
    want = {}
    for s, c, p, text in rows:
        amount, _ = _amount(text, locales.get(s))
        mult = 1.0
        if text is not None:
            m = re.search(r"[0-9][0-9.,]*\s*(" + names + ")?", text, re.IGNORECASE)
            if m and m.group(1):
                mult = units[m.group(1).lower()]
        want[(s, c, p)] = (mult, None if amount is None else amount * mult)
    for r in listings.scale_amounts_job(spark, root).collect():
        mult, est = want[(r.script_name, r.crawled_at, r.position)]
        assert r.multiplier == mult
        assert (r.est_amount is None and est is None) or r.est_amount == pytest.approx(est)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_imputed_dates_and_budgets(spark, folder):
    root = data_dir(folder)
    parsed = {(r.script_name, r.crawled_at, r.position): r for r in listings.parse_dates_job(spark, root).collect()}
    texts = {(s, c, p): (d, a) for s, c, p, d, a in duck_rows(
        root, "SELECT script_name, crawled_at, position, deadline_text, amount_text FROM listing_rows")}
    for r in listings.impute_dates_job(spark, root).collect():
        k = (r.script_name, r.crawled_at, r.position)
        pub = parsed[k].publish_date or dt.datetime.combine(r.crawled_at.date(), dt.time())
        assert r.publish_date == pub and r.is_publish_assumed == (parsed[k].publish_date is None)
        m = re.fullmatch(r"\s*([0-9]+)\s*days?\s*", texts[k][0] or "", re.IGNORECASE)
        if m:
            assert r.is_deadline_assumed and r.notice_deadline == pub + dt.timedelta(days=int(m.group(1)))
        else:
            assert not r.is_deadline_assumed and r.notice_deadline == parsed[k].deadline
    symbols = {k: v for k, v in _table(root, "currency.csv").items() if k != "symbol"}
    scaled = {(r.script_name, r.crawled_at, r.position): r.est_amount for r in listings.scale_amounts_job(spark, root).collect()}
    for r in listings.assign_budgets_job(spark, root).collect():
        k = (r.script_name, r.crawled_at, r.position)
        text = texts[k][1]
        code = re.match(r"\s*([A-Z]{3})(?![A-Za-z])", text or "")
        by_symbol = next((symbols[s] for s in sorted(symbols, key=lambda s: (-len(s), s)) if text and s in text), None)
        assert r.currency == (code.group(1) if code else by_symbol)
        is_net = bool(text) and "excl" in text.lower()
        assert r.is_net == is_net
        est = scaled[k]
        assert (r.netbudgetlc, r.grossbudgetlc) == ((est, None) if is_net else (None, est))
        eur = r.currency == "EUR"
        assert r.netbudgeteuro == (r.netbudgetlc if eur else None)
