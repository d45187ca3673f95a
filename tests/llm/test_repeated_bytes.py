"""Removal of repeated strings: what it removes, and what it stores and moves on the way."""

import random
import string
from pathlib import Path

from procurelake.llm import repeated_bytes
from procurelake.session import checkpoint_dir


def test_texts_without_repeats_leave_next_to_nothing_on_disk(spark):
    def stored():
        return sum(f.stat().st_size for f in Path(checkpoint_dir(spark)).rglob("*") if f.is_file())

    # Made-up texts of random letters, none of which repeats.
    rng = random.Random(3)
    texts = [(i, "".join(rng.choices("abcdefgh ", k=20000))) for i in range(200)]
    docs, before = spark.createDataFrame(texts, "doc_id long, text string"), stored()
    assert repeated_bytes.remove_repeated(docs).filter("size(spans) > 0").count() == 0
    assert stored() - before < 0.1 * 200 * 20000


def test_only_texts_with_repeats_are_shuffled(spark, tmp_path):
    def shuffled():
        dirs = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return {f: f.stat().st_size for top in dirs for f in Path(top.getPath()).rglob("shuffle_*.data")}

    # Made-up texts of random characters, of which two share a passage.
    rng = random.Random(5)
    texts = [(i, "".join(rng.choices(string.ascii_letters + string.digits, k=20000))) for i in range(200)]
    texts[7] = 7, texts[7][1][:9000] + texts[3][1][500:1500] + texts[7][1][9000:]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    before = shuffled()
    found = repeated_bytes.remove_repeated(spark.read.parquet(str(tmp_path / "docs")))
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect() if r.spans}
    moved = sum(size for f, size in shuffled().items() if f not in before)
    assert spans == {3: [(500, 1500)], 7: [(9000, 10000)]}
    assert moved < 0.5 * 200 * 20000


def test_repeated_passages_are_removed_from_400_bytes_on(spark):
    # Made-up texts of random words; the passages of over 50 words stand in two texts each.
    rng = random.Random(8)

    def words(n):
        return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))) for _ in range(n))

    texts, expected = [], {}
    for i in range(60):
        passage = words(70)[:399 + i % 3] if i % 2 else ""
        for doc_id in (2 * i, 2 * i + 1):
            # Different characters on both sides keep the shared string at exactly the passage.
            a, b = ("<", ">") if doc_id % 2 else ("[", "]")
            texts.append((doc_id, words(150) + a + passage + b + words(150)))
            expected[doc_id] = len(passage) if len(passage) >= 400 else 0
    found = repeated_bytes.remove_repeated(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_bytes - len(r.kept) for r in found} == expected
    assert {r.doc_id: r.n_bytes for r in found} == {k: len(text) for k, text in texts}
