"""Removal of repeated passages: planted passages go, one whole copy of everything that goes stays, the rest is untouched."""

import random

from procurelake.llm import line_chunks

SCHEMA = "doc_id long, text string"


def cut(spark, texts: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    return [r.text for r in sorted(line_chunks.drop_repeated_chunks(rows).collect(), key=lambda r: r.doc_id)]


def explained(before: str, after: str, left: str) -> bool:
    """Whether ``before`` becomes ``after`` by leaving out passages of whole lines that stand in ``left``."""
    old, new = before.split("\n"), after.split("\n") if after else []
    reached = {(0, 0)}
    for i in range(len(old)):
        for j in [b for a, b in reached if a == i]:
            if j < len(new) and old[i] == new[j]:
                reached.add((i + 1, j + 1))
            reached |= {(end, j) for end in range(i + 1, len(old) + 1) if "\n" + "\n".join(old[i:end]).strip("\n") + "\n" in left}
    return (len(old), len(new)) in reached


def test_every_removed_passage_keeps_a_whole_copy(spark):
    # Lines and texts made up for this test; few different lines, so that passages overlap in every way.
    rng = random.Random(11)
    lines = [f"line number {k} of the made-up text, with words" for k in range(12)]
    texts = []
    for k in range(60):
        own = [f"only text {k} has this line, which is number {i}" for i in range(3)]
        texts.append("\n".join(rng.choice([*lines, *own, ""]) for _ in range(rng.randint(1, 9))))
    found = cut(spark, texts)
    assert found != texts
    left = "\n" + "\n\0\n".join(found) + "\n"
    assert all(explained(before, after, left) for before, after in zip(texts, found))
    assert all(line in left for text in texts for line in text.split("\n"))


def test_overlapping_passages_and_short_lines_stay(spark):
    # Texts made up for this test.
    x, a, b, y = (f"{c} is the first letter of this line" for c in "XABY")
    overlapping = [f"{x}\n{a}", f"{b}\n{y}", f"{x}\n{a}\n{b}\n{y}", f"Q\n{a}\n{b}\nR"]
    left = "\n".join(cut(spark, overlapping))
    assert all(f"{p}\n{q}" in left for p, q in ((x, a), (a, b), (b, y)))
    code = ["one(\n  1)\n  }\n}\n\n\nend one", "two(\n  2)\n  }\n}\n\n\nend two"]
    assert cut(spark, code) == code


def test_planted_passages_go_but_for_the_first(spark):
    # Texts made up for this test: a long passage, a part of it, and a copy with blank lines around it.
    passage = [f"Sentence {k} of the passage that many texts share." for k in range(80)]
    texts = ["\n".join([f"Start {k}.", "", *passage, "", f"End {k}."]) for k in range(20)]
    texts += ["\n".join(["Other start.", *passage[10:40], "Other end."]), "Alone."]
    found = cut(spark, texts)
    assert found[0] == texts[0] and found[-1] == "Alone."
    assert all(text.split("\n") == [f"Start {k}.", "", "", f"End {k}."] for k, text in enumerate(found[1:20], 1))
    assert found[20] == "Other start.\nOther end."


def test_clashing_columns_and_odd_rows(spark):
    # Rows made up for this test.
    text = "The first line of a passage.\nThe second line of a passage."
    rows = [(1, text, 7, "a"), (1, text, 7, "a"), (None, f"{text}\nMore.", 8, "b"), (2, f"Own.\n{text}", 9, "c"), (3, None, 1, "d"), (4, "", 2, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash long, cuts string")
    found = line_chunks.drop_repeated_chunks(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "", 7, "a", 2), (1, "", 7, "a", 2), (None, f"{text}\nMore.", 8, "b", 0), (2, "Own.", 9, "c", 2), (3, None, 1, "d", 0), (4, "", 2, "e", 0)], key=str)
    assert line_chunks.drop_repeated_chunks(docs.limit(0)).collect() == []
