"""Collocations: phrases of two to four words that keep together, the best ones of each language.

A phrase of frequency ``a`` that is cut in two parts of frequencies ``l`` and ``r`` scores
``2,000,000 a / (l + r)``, rounded down; its worst cut counts.  Counting every phrase of a large corpus
costs far more than the best ones need, so phrases grow best first: those that start with ``p``
score at most ``2,000,000 f(p) / (f(p) + f(first word of p))``, and likewise for those that end with
``p``.  Each wave grows what can still reach a language's score floor, and the floor of a language
falls until enough of its phrases are left above it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm.tables import read, words
from procurelake.operators.numbering import top_n_within_groups
from procurelake.session import cut_lineage

LEAST = 30
TOP = 2000
#: The first score floor is one that so many times the phrases wanted reach as pairs; many of those are parts of longer phrases.
FIRST_WAVE = 4
SCALE = 2_000_000
#: A phrase goes if a longer one around it has this share, in per cent, of its occurrences.
COVERED = 80
#: Stands for the end of a piece; no word has it.
BREAK = b"."
#: A-Z to lower case, tabs to spaces, and every character that ends a piece to ``BREAK``.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)
#: Words of text that a task counts at once, and phrases in one batch of results.
UNIT_WORDS, RESULT_ROWS = 1 << 21, 1 << 16
#: The filter that each task holds has 16 slots for each phrase, and never more bytes than this.
FILTER_BYTES = 1 << 26
MIX = np.uint64(0x9E3779B97F4A7C15)

# What a phrase's slot of the filter says about phrases that are one word longer.
#: They count if they start with this one and end with one marked ENDS.
STARTS = 1
ENDS = 2
#: They count if they end with this one and start with one marked BEGINS.
CLOSES = 4
BEGINS = 8
#: They count wherever this one stands.
ALL = 16


def word_ids(text: bytes, ids: dict[bytes, int]) -> np.ndarray:
    """The numbers of a text's words; a piece ends at number 0.  New words get the next number."""
    plain = text.translate(PLAIN).replace(BREAK, b" " + BREAK + b" ")
    found = [np.fromiter(map(ids.__getitem__, part), np.int32, len(part)) for part in words(plain)]
    return np.concatenate([*found, np.zeros(1, np.int32)])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """``(language, words, numbers)`` of about ``UNIT_WORDS`` words of text at a time."""

    def empty() -> tuple[dict[bytes, int], list[np.ndarray]]:
        ids = defaultdict(count().__next__)
        ids[BREAK]
        return ids, [np.zeros(1, np.int32)]

    held, size = defaultdict(empty), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            ids, texts = held[lang.as_py()]
            texts.append(word_ids(text.as_py(), ids))
            size += len(texts[-1])
            if size >= UNIT_WORDS:
                yield from ((x, list(ids), np.concatenate(texts)) for x, (ids, texts) in held.items())
                held, size = defaultdict(empty), 0
    yield from ((x, list(ids), np.concatenate(texts)) for x, (ids, texts) in held.items())


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _slots(parts: list[np.ndarray], size: int) -> np.ndarray:
    """The slot of each phrase in a filter of ``size`` bytes, a power of two; ``parts`` are its words' hashes."""
    mixed = reduce(lambda a, b: (a ^ (a >> np.uint64(31))) * MIX + b, parts)
    return ((mixed * MIX) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _positions(hashes: np.ndarray, ids: np.ndarray, size: int, marks: np.ndarray) -> np.ndarray:
    """Where the phrases of ``size`` words start that the filter lets count."""
    ends = max(0, len(ids) - size + 1)
    inside = np.flatnonzero(np.logical_and.reduce([ids[k:ends + k] > 0 for k in range(size)]))
    by_word = hashes[ids]
    first = marks[_slots([by_word[inside + k] for k in range(size - 1)], len(marks))]
    last = marks[_slots([by_word[inside + k] for k in range(1, size)], len(marks))]
    return inside[(first & STARTS > 0) & (last & ENDS > 0) | (first & BEGINS > 0) & (last & CLOSES > 0)
                  | ((first | last) & ALL > 0)]


def _counts(docs: DataFrame, size: int, marks: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, f)`` of the phrases of ``size`` words; ``f`` counts all occurrences.

    Words are all counted, and their row without a phrase has their sum.  The filter is made
    of hashes: it can let more phrases count, and never a part of a phrase's occurrences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _units(batches):
            if size == 1:
                times = np.bincount(ids, minlength=len(words))
                phrases, times = iter([None, *words[1:]]), np.append(times[1:].sum(), times[1:])
            else:
                at = _positions(_hashes(lang, words), ids, size, shared.value)
                key = ids[at].astype(np.int64)
                for k in range(1, size):
                    key = np.unique(key, return_inverse=True)[1] * len(words) + ids[at + k]
                _, first, times = np.unique(key, return_index=True, return_counts=True)
                phrases = (b" ".join([words[i] for i in ids[p:p + size].tolist()]) for p in at[first].tolist())
            for start in range(0, len(times), RESULT_ROWS):
                part = pa.array(times[start:start + RESULT_ROWS], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), pa.array(islice(phrases, len(part)), pa.binary()).cast(pa.string()), part],
                    ["lang", "phrase", "f"])

    return docs.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _filter(marked: DataFrame) -> np.ndarray:
    """The filter with the marks of ``(lang, phrase, mark)``, one byte a slot."""
    size = min(FILTER_BYTES, 1 << (16 * marked.count() + 1023).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [int(_slots([h[None] for h in _hashes(lang.as_py(), phrase.as_py().encode().split(b" "))], size)[0])
                     for lang, phrase in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), batch.column(2)], ["slot", "mark"])

    rows = (marked.select("lang", "phrase", F.col("mark").cast("byte")).mapInArrow(run, "slot int, mark byte")
            .groupBy("slot").agg(F.bit_or("mark").alias("mark")).toArrow())
    marks = np.zeros(size, np.uint8)
    marks[rows["slot"].to_numpy()] = rows["mark"].to_numpy()
    return marks


def _scored(phrases: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` by each phrase's worst cut; the score is -1 if a part was not counted."""
    cuts = F.expr(f"""transform(sequence(1, {size - 1}), k -> struct(k, array_join(slice(split(phrase, ' '), 1, k), ' ') as head,
                      array_join(slice(split(phrase, ' '), k + 1, {size}), ' ') as tail))""")
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    joined = (phrases.select("lang", "phrase", F.col("f").alias("a"), F.explode(cuts).alias("cut"))
              .select("lang", "phrase", "a", "cut.*").join(heads, ["lang", "head"], "left").join(tails, ["lang", "tail"], "left"))
    # Decimals hold the product whatever the corpus; DIV gives a long.
    score = F.coalesce(F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)"), F.lit(-1))
    worst = F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut")
    return joined.groupBy("lang", "phrase", "a").agg(worst).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _reach(word: str) -> F.Column:
    """The highest score of a phrase with this one at its edge, whose outermost word occurs ``word`` times."""
    return F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(a as decimal(20, 0)) + {word})")


def _floors(pairs: DataFrame, width: int) -> DataFrame:
    """``(lang, floor)``: a score that at least ``width`` pairs of the language have; 0 if it has fewer."""
    bands = pairs.groupBy("lang", F.expr("score div 1000 * 1000").alias("band")).agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("band")))
    return (bands.withColumn("above", above).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("above") >= width, F.col("band"))), F.lit(0)).alias("floor")))


def _edges(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with the frequencies of their first and last words."""
    first = words.select("lang", F.col("phrase").alias("first"), F.col("f").alias("first_f"))
    last = words.select("lang", F.col("phrase").alias("last"), F.col("f").alias("last_f"))
    return (phrases.withColumn("first", F.substring_index("phrase", " ", 1)).withColumn("last", F.substring_index("phrase", " ", -1))
            .join(first, ["lang", "first"]).join(last, ["lang", "last"]))


def _uncovered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """``phrases`` that no phrase of one more word covers.

    One word more is enough: what a phrase of two more words covers, the one between them covers as well.
    """
    parts = F.array(F.expr("substring(phrase, instr(phrase, ' ') + 1)"),
                    F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"))
    most = (longer.select("lang", F.explode(parts).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    return phrases.join(most, ["lang", "phrase"], "left").filter(
        f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {COVERED}").drop("around")


def _wave(docs: DataFrame, words: DataFrame, pairs: DataFrame, floors: DataFrame, least: int) -> DataFrame:
    """All phrases left whose score reaches their language's floor."""
    rated = _edges(pairs.join(floors, "lang"), words)
    starts, closes = _reach("first_f") >= F.col("floor"), _reach("last_f") >= F.col("floor")
    mark = F.lit(ENDS + BEGINS) + F.when(starts, STARTS).otherwise(0) + F.when(closes, CLOSES).otherwise(0)
    triples = cut_lineage(_counts(docs, 3, _filter(rated.withColumn("mark", mark))).filter(F.col("f") >= least))
    counts = words.unionByName(pairs.select("lang", "phrase", F.col("a").alias("f"))).unionByName(triples)
    threes = cut_lineage(_scored(triples, counts, 3))

    rated = _edges(threes.join(floors, "lang"), words)
    mark = (F.when(starts, STARTS).otherwise(0) + F.when(closes, ENDS).otherwise(0)
            + F.when(F.col("score") >= F.col("floor"), ALL).otherwise(0))
    quads = cut_lineage(_counts(docs, 4, _filter(rated.withColumn("mark", mark).filter("mark > 0"))).filter(F.col("f") >= least))
    left = _uncovered(pairs, triples).unionByName(_uncovered(threes, quads)).unionByName(_scored(quads, counts, 4))
    return left.join(floors, "lang").filter("score >= floor").drop("floor")


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", top: int = TOP, least: int = LEAST) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    Words end at spaces and tabs, phrases also at ``.,;:!?`` and line ends; only A-Z are
    lower-cased.  A phrase occurs ``a`` times, at least ``least``; ``l`` and ``r`` are the frequencies of
    the parts of its worst cut (of several, the first) and ``n`` counts the language's words.  Phrases
    within a longer one of at least ``COVERED`` per cent of their occurrences are left out.
    Equal scores go by ``a``, highest first, then by the phrase's bytes.  Texts without a language are ``und``;
    null and empty texts have no words; repeated rows count each time.  An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).cast("binary").alias("text")).filter("text is not null")
    counted = cut_lineage(_counts(texts, 1).filter((F.col("f") >= least) | F.col("phrase").isNull()))
    words = counted.filter("phrase is not null")
    found = _counts(texts, 2, _filter(words.withColumn("mark", F.lit(STARTS + ENDS)))).filter(F.col("f") >= least)
    pairs = cut_lineage(_scored(found, words, 2))
    settled, open_pairs, width = [], pairs, FIRST_WAVE * top
    while not open_pairs.isEmpty():
        floors = cut_lineage(_floors(open_pairs, width))
        reached = cut_lineage(_wave(texts, words, open_pairs, floors, least))
        enough = (floors.join(reached.groupBy("lang").agg(F.count("*").alias("n")), "lang", "left")
                  .filter((F.col("floor") == 0) | (F.col("n") >= top)).select("lang"))
        settled.append(reached.join(enough, "lang", "left_semi"))
        open_pairs = open_pairs.join(enough, "lang", "left_anti")
        width *= 4
    every = reduce(DataFrame.unionByName, settled, pairs.limit(0))
    best = top_n_within_groups(every, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top, ["phrase"])
    sums = counted.filter("phrase is null").select("lang", F.col("f").alias("n"))
    return best.join(sums, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language of all documents."""
    return collocations(read(spark, root, "documents", "lang", "text"))
