"""The language stage labels what it keeps, and the whole pipeline treats planted documents as it should."""

import numpy as np

import corpus_pipeline
from procurelake.llm import bpe
from tests.conftest import data_dir


def test_language_stage_labels_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    odd = spark.createDataFrame([(-1, "12² ½ 3", "en", "s", 7), (-2, None, "en", "s", 0)], docs.schema)
    found = {r.doc_id: r for r in corpus_pipeline.identify_language(spark, docs.unionByName(odd), "").collect()}
    rows = {r.doc_id: r for r in docs.collect()}
    assert found.keys() == rows.keys() and all(found[k].text == rows[k].text for k in rows)
    labelled = [k for k in rows if rows[k].lang]
    assert sum(found[k].lang == rows[k].lang for k in labelled) > 0.97 * len(labelled)
    assert all(r.lang for r in found.values())


def test_pipeline_drops_copies_and_leaks_and_encodes_the_rest(spark, tmp_path):
    # Documents made up for this test: a copy, an item of the benchmark, and a passage that two texts share.
    known = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").filter("length(text) between 300 and 3000 and lang = 'en'")
    texts = [r.text for r in known.orderBy("doc_id").limit(40).collect()]
    item = " ".join(f"benchmark{k} item{k}" for k in range(25))
    passage = "\n".join(f"The shared passage has a line {k} with its own words." for k in range(12))
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate(dict.fromkeys(texts))]
    rows += [(900, rows[0][1], "en", "s", 1), (901, f"{rows[1][1]} {item}", "en", "s", 1), (902, "12 34", "en", "s", 5),
             (903, f"{rows[2][1]}\n{passage}", "en", "s", 1), (904, f"Quite another beginning of a text.\n{passage}\nAnd an end of its own.", "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    codec = bpe.codec(bpe.rank_file())
    found = {r.doc_id: codec.decode(np.array(r.ids)) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The copy has lost all its lines as a repeated passage before copies are looked for.
    assert not found.keys() & {901, 902} and not found.get(900)
    assert found[904] == "Quite another beginning of a text.\nAnd an end of its own." and 0 in found
