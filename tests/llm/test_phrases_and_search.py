"""Collocations, digests and lexical search against plain-Python versions, over whole tables and odd rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from procurelake.llm import collocations, digests, lexical_search
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, top: int, least: int) -> set[tuple]:
    counts, sums = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sums[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        gone = {p[i:i + size] for p, a in known.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                if 100 * a >= 80 * f[p[i:i + size]]}
        rated = []
        for p, a in known.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in gone:
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, sums[lang], -score))
    return found


@pytest.mark.parametrize("folder, top, least", [("sf0.001", 7, 12), ("odd", 5000, 20)])
def test_collocations_equal_a_full_count(spark, folder, top, least):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    found = collocations.collocations(docs, top=top, least=least)
    assert {tuple(r) for r in found.collect()} == plain_collocations([(r["text"], r["lang"]) for r in docs.collect()], top, least)


def test_collocations_of_odd_rows(spark):
    # Rows made up for this test: ties, a phrase within others, breaks, nulls and a language without phrases.
    rows = [(1, "a b, a b; A B\ta b\nc d e f", "x"), (1, "a b, a b; A B\ta b\nc d e f", "x"), (None, "É é. É é É é", None), (3, None, "x"),
            (4, "", "y"), (5, "one", "z"), (6, "c d e f " * 40, "x"), (7, " \t.,", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    for top in (1, 100):
        assert {tuple(r) for r in collocations.collocations(docs, top=top, least=2).collect()} == plain_collocations([r[1:] for r in rows], top, 2)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_a_part_of_a_long_text_ends_between_words(monkeypatch):
    monkeypatch.setattr("procurelake.llm.tables.PART_BYTES", 5)
    ids = defaultdict(lambda: len(ids))
    ids[collocations.BREAK]
    assert collocations.word_ids("One two, ONE  threeé\nsix".encode(), ids).tolist() == [1, 2, 0, 1, 3, 0, 4, 0]


def ordered(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_compare_each_text_with_its_successor(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    rows = ordered({(r["doc_id"], r["text"] or "") for r in docs.collect()})
    assert len({r[0] for r in rows}) == len(rows)
    want = {}
    for k, (doc_id, text) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        third = len(text) // 3
        copy = text[:len(text) - third] + following[:third]
        one, near, other = map(digests.digest, (text, copy, following))
        want[doc_id] = (len(text), hashlib.sha256(copy.encode()).hexdigest(), digests.to_hex(one), digests.to_hex(near),
                        digests.likeness(one, near), digests.likeness(one, other))
    found = digests.digests(docs).collect()
    assert len(found) == docs.count() and {r["doc_id"]: tuple(r)[1:] for r in found} == want


def test_digests_tell_edited_copies_from_other_texts(spark):
    rows = digests.digests(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")).collect()
    by_print = {(r["fingerprint"], r["n_chars"]) for r in rows}
    others = [r["near_next"] for r in rows if r["near_next"] < 1]
    edited = sorted(r["near_edited"] for r in rows)
    assert len(by_print) > 0.7 * len(rows)
    assert edited[len(rows) // 20] > 0.45 and sum(x < edited[len(rows) // 20] for x in others) > 0.8 * len(others)


def test_digests_of_odd_rows(spark):
    rows = [(None, "no id at all"), (5, ""), (4, None), (4, "twice the same id"), (3, "x"), (2, "same text, same digest"), (1, "same text, same digest")]
    found = digests.digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[2]["near_next"] == 1.0 and by_id[2]["fingerprint"] == by_id[1]["fingerprint"]
    assert by_id[5]["near_edited"] == 1.0 and by_id[None]["n_chars"] == 12
    single = digests.digests(spark.createDataFrame([(9, "abcdef")], "doc_id long, text string")).first()
    assert single["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest() and single["near_next"] == 1.0
    assert digests.digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_search(docs, items) -> set[tuple]:
    def terms(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 100 - 75 + 75 * c.total() * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        found |= {(item_id, rank, doc_id if known else None, -score) for rank, (score, known, doc_id) in enumerate(sorted(scores)[:10], 1)}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_equals_scoring_every_document(spark, folder):
    docs, items = (spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_search([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    assert {tuple(r) for r in lexical_search.search(docs, items).collect()} == want


def test_search_of_odd_rows_in_several_blocks(spark, monkeypatch):
    # Rows made up for this test: equal scores, repeated rows, nulls, texts without terms and colliding coordinates.
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 2)
    docs = [(k, "tie one") for k in range(15)] + [(None, "tie one"), (20, None), (21, ""), (22, "-- !"), (23, "É9 é9 ONE"), (23, "É9 é9 ONE"),
                                                  (24, " ".join(f"t{i}" for i in range(6000)) + " rare")]
    items = [(1, "tie TIE"), (2, "rare É9, t5"), (3, None), (4, ""), (5, "absent"), (None, "one"), (2, "rare É9, t5")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == plain_search(docs, items)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.search(none, found.select("item_id", F.lit("one").alias("text"))).collect() == []


