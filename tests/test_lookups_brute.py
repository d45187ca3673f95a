"""Lookup-driven jobs against plain-Python lookups over the same crosswalk lines."""

import json
import re

import pytest

from procurelake.plans import listings, notices
from tests.conftest import data_dir, duck_rows

HEADERS = {"Country", "iso2", "symbol", "local", "label"}


def _lines(root, name):
    rows = duck_rows(root, f"SELECT DISTINCT line_no, trim(key), trim(value) FROM crosswalks "
                           f"WHERE file_name = '{name}' ORDER BY line_no")
    return [(k, v) for n, k, v in rows if k and not (n == 1 and k in HEADERS) and v]


def _first(pairs, fold=False):
    out = {}
    for k, v in pairs:
        out.setdefault(k.lower() if fold else k, v)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_translations_and_codes(spark, folder):
    root = data_dir(folder)
    memory = _first(_lines(root, "translations.csv"))
    want_tr = set()
    for pid, title, local in duck_rows(root, "SELECT posting_id, notice_title, local_title FROM tender"):
        mem = memory.get(local.strip()) if local is not None else None
        value = title if title is not None else mem if mem is not None else local
        origin = "stored" if title is not None else "memory" if mem is not None else "local" if local is not None else None
        want_tr.add((pid, value, origin))
    assert {tuple(r) for r in notices.apply_translations_job(spark, root).collect()} == want_tr

    countries = _first(_lines(root, "country_codes.csv"), fold=True)
    iso = {v.upper() for _, v in _lines(root, "country_codes.csv")}
    procedures = _first(_lines(root, "procedure.csv"), fold=True)
    currencies = _first(_lines(root, "currency.csv"), fold=True)
    first = {r[0]: r[3] for r in duck_rows(root, notices.FIRST_BUYER_SQL)}
    want = set()
    for pid, proc, proc_actual, cur in duck_rows(root, "SELECT posting_id, type_of_procedure, "
                                                       "type_of_procedure_actual, currency FROM tender"):
        c = first.get(pid)
        if c is not None and c.strip().upper() in iso:
            bc = c.strip().upper()
        else:
            bc = countries.get(c.strip().lower(), "XX") if c is not None else "XX"
        mapped = procedures.get(proc_actual.strip().lower()) if proc_actual is not None else None
        p = mapped if mapped is not None else proc if proc is not None else "Other"
        if cur is not None and re.fullmatch(r"[A-Za-z]{3}", cur.strip()):
            cc = cur.strip().upper()
        else:
            cc = currencies.get(cur.strip().lower()) if cur is not None else None
        want.add((pid, bc, p, cc))
    assert {tuple(r) for r in notices.map_codes_job(spark, root).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labelled_fields(spark, folder):
    root = data_dir(folder)
    labels = _lines(root, "field_labels.csv")
    want = set()
    for s, c, p, text in duck_rows(root, "SELECT script_name, crawled_at, position, detail_text FROM listing_rows "
                                         "WHERE detail_text IS NOT NULL"):
        for label, field in labels:
            m = re.search(r"(?im)^" + re.escape(label) + r":([^\r\n]*)", text)
            if m and m.group(1).strip() not in ("", "NA"):
                want.add((s, c, p, field, m.group(1).strip()))
    assert {tuple(r) for r in listings.extract_labelled_fields_job(spark, root).collect()} == want
