"""Operators over small tables made up for these tests, with nulls, ties, repeats, long texts and extra columns."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelake.llm import (ann, bpe, decontamination, language, line_chunks, repeated_bytes, secrets, simhash, warc_audit)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, hash string, core string"
RNG = random.Random(3)
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(2, 9))) for _ in range(4000)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(words))


PASSAGE = "\n".join(prose(12) for _ in range(9))
LONG = prose(30_000)
TEXTS = {0: prose(80) + "\n" + PASSAGE + "\n" + prose(50), 1: prose(60) + "\n" + PASSAGE, 2: None, 3: "", 4: "word",
         5: LONG, 6: prose(300), 7: "x" * 900, 8: "?! 12"}
TEXTS |= {9: TEXTS[6], 10: TEXTS[6] + " end"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, v, "h", "c") for k, v in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_brute_force(docs, none):
    data = {k: (v or "").encode() for k, v in TEXTS.items()}
    seen: dict[bytes, int] = {}
    for x in data.values():
        for i in range(len(x) - 399):
            seen[x[i:i + 400]] = seen.get(x[i:i + 400], 0) + 1
    for row in repeated_bytes.remove_repeated(docs).collect():
        x = data[row.doc_id]
        gone = {j for i in range(len(x) - 399) if seen[x[i:i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(row.kept) == bytes(c for j, c in enumerate(x) if j not in gone), row.doc_id
    assert repeated_bytes.remove_repeated(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, none):
    prints = {k: simhash.fingerprint(v) & (1 << 64) - 1 for k, v in TEXTS.items()}
    group = {k: k for k in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(none).count() == 0


def test_later_passage_is_cut_and_the_first_stays(docs, none):
    found = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert found[0].text == TEXTS[0] and found[1].lines_removed >= 4
    assert all(found[k].text == v for k, v in TEXTS.items() if k != 1)
    assert line_chunks.drop_repeated_chunks(none).count() == 0


def test_short_passages_are_cut_whole_among_other_lines(spark):
    a, b, c, d, e = (prose(12) for _ in range(5))
    texts = [[prose(9), a, b, c, d, e, prose(9)], [prose(9), b, c, prose(9)], [prose(9), a, b, c, d, e, prose(9)], [a, prose(9), d, e], [c, prose(9), c]]
    table = spark.createDataFrame([(k, "\n".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.text.split("\n"), r.lines_removed) for r in line_chunks.drop_repeated_chunks(table).collect()}
    assert found == {0: (texts[0], 0), 1: ([texts[1][0], texts[1][3]], 2), 2: ([texts[2][0], texts[2][6]], 5), 3: (texts[3][:2], 2), 4: (texts[4], 0)}


def test_item_is_found_in_a_document_shorter_than_itself(spark):
    words = prose(54).split()
    docs = spark.createDataFrame([(1, " ".join(words[:46])), (2, " ".join(words[:40]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = [(r.doc_id, r.first_word, r.similarity) for r in decontamination.find_benchmark_items(docs, items).collect()]
    assert found == [(1, 0, pytest.approx(42 / 50))]


def test_changed_benchmark_item_is_found_and_clean_documents_stay(spark, docs, none):
    words = TEXTS[6].split()[40:100]
    words[30] = "changed"
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "word"), (4, prose(40)), (1, " ".join(words))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert set(found) == {(6, 1), (9, 1), (10, 1)}
    assert found[6, 1].first_word == 40 and found[6, 1].similarity == pytest.approx(51 / 61)
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == set(TEXTS) - {6, 9, 10}
    assert decontamination.find_benchmark_items(none, items).count() == 0


def test_texts_cut_in_parts_encode_as_a_whole(docs):
    codec = bpe.codec(bpe.rank_file())
    encoded = bpe.encode(docs.unionByName(docs.filter("doc_id = 5")), bpe.rank_file(), part_chars=700)
    rows = bpe.decode(encoded, bpe.rank_file()).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.text == (TEXTS[row.doc_id] or "") and row.ids == codec.encode(row.text).tolist()


def test_secrets_are_found_and_words_are_not(spark):
    # Credentials made up for this test.
    rng = random.Random(8)
    made = ["".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789") for _ in range(32)) for _ in range(40)]
    rows = [(k, f"é {prose(30)} Password: '{x}' {prose(10)}") for k, x in enumerate(made[:39])]
    rows += [(100, f"see {made[39]} there"), (101, "some_" + "_".join(WORDS[:6])), (102, None), (103, "token=abc secret=token: abcdefgh")]
    found = {r.doc_id: r for r in secrets.secrets_by_document(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    start = rows[0][1].index("Password")
    assert found[0].spans == f"assign:{start}:{start + 11 + 32}"
    assert found[100].spans == "random:4:36"
    assert found[101].spans == found[102].spans == found[103].spans == ""


def test_ordinary_paths_dates_and_numbers_are_no_secrets(spark):
    # Strings and credentials made up for this test.
    rng = random.Random(4)
    ordinary = ["src/main/java/com/example", "2024-03-01_backup_daily", "1234567890123456", "0000-0002-1825-0097", "2023/11/05/photos/holiday",
                "MAX_RETRY_COUNT_DEFAULT", "usr/local/share/applications"]
    made = ["".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=24)) for _ in range(60)]
    rows = [(-1 - k, f"see {x} there") for k, x in enumerate(made)] + [(-101 - k, f"see {x} there") for k, x in enumerate(ordinary)]
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    table = documents.unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id for r in secrets.find_secrets(table).filter("kind = 'random'").collect()}
    assert found == {-1 - k for k in range(len(made))}


def test_tables_without_rows_have_no_secrets(spark):
    assert secrets.secrets_by_document(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_languages_are_learned_and_texts_without_letters_are_unknown(spark, none):
    # Two invented languages of one family and one of another.
    letters = {"en": "theandogr", "de": "schüngeri", "fr": "éauxlesou"}
    rng = random.Random(1)
    text = {k: [" ".join("".join(rng.choice(v) for _ in range(5)) for _ in range(30)) for _ in range(40)] for k, v in letters.items()}
    rows = [(i, t, k) for k, v in text.items() for i, t in enumerate(v[:30])]
    model = language.fit(spark.createDataFrame([*rows, (99, None, "en"), (98, "abc", None)], "doc_id long, text string, lang string"))
    assert all(model.predict(t)[0] == k for k, v in text.items() for t in v[30:])
    assert model.predict(None) == model.predict("12 ?!") == ("und", 0.0)
    assert language.identify(none, model).count() == 0


def test_neighbours_match_brute_force(spark):
    rows = np.random.default_rng(2).normal(size=(600, 8)).round(3)
    rows[100:300] = rows[0]
    table = [(i, x.tolist()) for i, x in enumerate(rows)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    settings = ann.Settings(list_rows=60, block_rows=50, scan_ratio=9.0)
    found = ann.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), settings=settings).collect()
    assert {r.query_id for r in found} == set(range(0, 600, 100))
    for q in range(0, 600, 100):
        away = np.sqrt(((rows - rows[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        best = np.lexsort((np.arange(600), away))[:10]
        assert [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == [(i, away[i]) for i in best]


def test_neighbours_are_found_among_a_thousand_lists(spark):
    rows = np.random.default_rng(4).normal(size=(10_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<double>")
    settings = ann.Settings(list_rows=8)
    assert len(ann.fit(ann.usable_vectors(vectors, "vec_id", "embedding"), settings).centroids) >= 1000
    found = {(r.query_id, r.vec_id) for r in ann.nearest_neighbours(vectors, vectors.filter("vec_id % 250 = 0"), settings=settings).collect()}
    best = {(q, int(i)) for q in range(0, 10_000, 250) for i in np.argsort(-(rows @ rows[q]))[1:11]}
    assert len(found & best) >= 0.9 * len(best)


def test_sample_stays_small_when_one_vector_fills_the_table(spark, monkeypatch):
    rows = np.random.default_rng(6).normal(size=(2000, 4)).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    common = table.selectExpr("embedding", "pmod(xxhash64(embedding), 1000003) as h").orderBy("h").first().embedding
    filled = table.unionByName(spark.range(5000, 6000).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, common)).alias("embedding")))
    sizes, build = [], ann.balanced_centroids
    monkeypatch.setattr(ann, "balanced_centroids", lambda sample, size: sizes.append(len(sample)) or build(sample, size))
    ann.nearest_neighbours(filled, filled.filter("vec_id = 7"), settings=ann.Settings(sample_rows=200))
    assert 0 < sizes[0] < 400


def test_audit_names_each_damaged_record(spark):
    rows = [(f"f{i % 2}", i * 700_000, i, f"record {i}") for i in range(40)]
    other = [(f, o, i, "damaged" if i == 7 else r) for f, o, i, r in rows if i != 12] + [("f1", 5, 99, None)]
    schema = "file string, offset long, record_id long, record string"
    one, two = spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)
    assert {(r.record_id, r.status) for r in warc_audit.audit(one, two).collect()} == {(7, "changed"), (12, "missing"), (99, "extra")}
    assert warc_audit.audit(one, one).count() == 0
