"""Text extractors against plain-Python versions of the same rules, on every listing row."""

import hashlib
import json
import re
import unicodedata

import pytest

from procurelake.plans import listings
from tests.conftest import data_dir, duck_rows

KEY = "script_name, crawled_at, position"


def _rows(root, cols):
    return duck_rows(root, f"SELECT {KEY}, {cols} FROM listing_rows")


def _rules(root, name):
    rows = duck_rows(root, f"SELECT DISTINCT line_no, trim(key), trim(value) FROM crosswalks "
                           f"WHERE file_name = '{name}' ORDER BY line_no")
    seen, out = set(), []
    for line_no, k, v in rows:
        if not k or (line_no == 1 and k in ("keyword", "word")) or k in seen:
            continue
        seen.add(k)
        out.append((k, v))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contacts(spark, folder):
    root = data_dir(folder)
    want = set()
    for s, c, p, t in _rows(root, "contact_text"):
        if t is None:
            continue
        person = re.search(r"Contact:([^,]*)", t)
        email = re.search(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", t)
        phone = re.search(r"\+?(?:[0-9][ -]*){7,}", t)
        postal = re.search(r"\b(?:postal code|pin)\b.*?(?<![0-9])([0-9]{4,6})(?![0-9])", t, re.IGNORECASE | re.ASCII)
        want.add((s, c, p, (person.group(1).strip() or None) if person else None,
                  email.group(0).lower() if email else None, phone.group(0).strip() if phone else None,
                  postal.group(1) if postal else None))
    assert set(tuple(r) for r in listings.extract_contacts_job(spark, root).collect()) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_criteria_and_lots(spark, folder):
    root = data_dir(folder)
    want_crit, want_lots = set(), set()
    for s, c, p, crit, lots in _rows(root, "criteria_text, lot_text"):
        if crit is not None:
            parts = [x.strip() for x in crit.split(";")]
            pairs = [re.match(r"^(.*):\s*([0-9]+)$", x, re.S) for x in parts]
            pairs = [m for m in pairs if m]
            items = [(m.group(1).strip(), int(m.group(2))) for m in pairs] if pairs else [(crit.strip(), None)]
            for i, (title, weight) in enumerate(items, 1):
                price = "price" in title.lower() or "cost" in title.lower()
                want_crit.add((s, c, p, i, title, weight, price))
        if lots is not None:
            numbers = re.findall(r"lot\s*([0-9]+)\s*:", lots, re.IGNORECASE)
            pieces = re.split(r"(?i)lot\s*[0-9]+\s*:", lots)
            for n, piece in zip(numbers, pieces[1:]):
                want_lots.add((s, c, p, int(n), re.sub(r"\.$", "", piece.strip())))
    assert set(tuple(r) for r in listings.extract_criteria_job(spark, root).collect()) == want_crit
    assert set(tuple(r) for r in listings.split_lots_job(spark, root).collect()) == want_lots


def _fold(text):
    return "".join(ch for ch in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.combining(ch))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_rules_and_identifiers(spark, folder):
    root = data_dir(folder)
    types = _rules(root, "notice_type_keywords.csv")
    terms = _rules(root, "contract_type_keywords.csv")
    cancel = [k for k, _ in _rules(root, "cancel_words.csv")]
    want_types, want_terms, want_cancel, want_ids = set(), set(), set(), set()
    suffixes = [("_ca", 7), ("_pp", 3), ("_amd", 16), ("_rei", 5)]
    for s, c, p, title, status, no, url in _rows(root, "title_text, status_text, notice_no, detail_url"):
        hit = next(((k, v) for k, v in types if title is not None and k.lower() in title.lower()), None)
        nt = int(hit[1]) if hit else next((code for suf, code in suffixes if s.endswith(suf)), 4)
        want_types.add((s, c, p, nt, hit[0] if hit else None))
        term = next((v for k, v in terms if title is not None and k.lower() in title.lower()), None)
        want_terms.add((s, c, p, term))
        cancelled = status is not None and any(_fold(w) in _fold(status) for w in cancel)
        want_cancel.add((s, c, p, cancelled, 16 if cancelled else None))
        doc = json.dumps({"script_name": s, "notice_no": no, "notice_type": nt, "url": url},
                         separators=(",", ":"), ensure_ascii=False)
        want_ids.add((s, c, p, hashlib.sha256(doc.encode()).hexdigest()))
    assert set(tuple(r) for r in listings.classify_notices_job(spark, root).collect()) == want_types
    assert set(tuple(r) for r in listings.classify_terms_job(spark, root).collect()) == want_terms
    assert set(tuple(r) for r in listings.flag_cancellations_job(spark, root).collect()) == want_cancel
    assert set(tuple(r) for r in listings.build_identifiers_job(spark, root).collect()) == want_ids
