"""Benchmark items that occur, whole or slightly changed, in training documents.

Windows of an item's size are laid over the documents where they share a shingle with the
item, and get SimHash fingerprints.  A multi-index over blocks of the fingerprints finds
every item within the radius of a window.  The weighted similarity of the shingles decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import read
from procurelake.session import cut_lineage

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Windows with four fifths of an item's shingles differ in 10 of 64 bits on average, and in more than 19 once in a thousand cases.
RADIUS = 19
#: Widths of the fingerprint's blocks.  Of ten blocks, one has at most a single bit of up to 19 that differ.
BLOCKS = (7, 7, 7, 7, 6, 6, 6, 6, 6, 6)
#: Item shingles are sent to all executors up to this number, about 32 MB; above it they are shuffled.
BROADCAST_SHINGLES = 1_000_000


def with_shingles(rows: DataFrame, text_column: str) -> DataFrame:
    """Adds ``grams``, the hashes of the text's five-word shingles; words are lower-cased runs of letters and digits.

    Take it apart with the outer forms of explode: for the others the optimiser adds a filter
    that makes the whole array a second time.
    """
    words = rows.withColumn("_words", F.array_remove(F.split(F.lower(text_column), r"[^\p{L}\p{N}]+"), ""))
    following = ", ".join(f"_words[i + {k}]" for k in range(1, SHINGLE_WORDS))
    return words.withColumn("grams", F.expr(
        f"transform(slice(_words, 1, greatest(size(_words) - {SHINGLE_WORDS - 1}, 0)), (w, i) -> xxhash64(w, {following}))"
    )).drop("_words")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def with_fingerprint(windows: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the SimHash ``fp`` of each row's ``grams``: a bit is set if most of the hashes have it."""
    each = windows.select(*keys, F.explode("grams").alias("gram"))
    sums = each.groupBy(*keys).agg(F.count("*").alias("_n"), *(
        F.sum(F.shiftrightunsigned("gram", b).bitwiseAND(F.lit(1))).alias(f"_{b}") for b in range(64)))
    bits = (F.when(2 * F.col(f"_{b}") > F.col("_n"), F.lit(_signed(1 << b))).otherwise(F.lit(0)) for b in range(64))
    # Stored, so that the expression isn't repeated wherever the fingerprint is used.
    return cut_lineage(sums.select(*keys, reduce(Column.bitwiseOR, bits).alias("fp")))


def _masks() -> list[tuple[int, int]]:
    """First bit and mask of each block."""
    starts = [sum(BLOCKS[:b]) for b in range(len(BLOCKS))]
    return [(start, (1 << width) - 1 << start) for start, width in zip(starts, BLOCKS)]


def candidates(windows: DataFrame, items: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Windows ``(n_grams, fp, ...)`` with every item ``(item_id, n_grams, fp)`` of their size within ``radius`` bits.

    Each item stands in the index under the values of its blocks and those one bit away;
    windows look up their own.  A pair that meets in several blocks is taken in the first.
    """
    exact = [F.struct(F.lit(b).alias("block"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("value"))
             for b, (_, mask) in enumerate(_masks())]
    near = [F.struct(F.lit(b).alias("block"), F.col("fp").bitwiseXOR(F.lit(_signed(flip))).bitwiseAND(F.lit(_signed(mask))).alias("value"))
            for b, (start, mask) in enumerate(_masks()) for flip in (0, *(1 << start + k for k in range(BLOCKS[b])))]
    index = items.select("item_id", F.col("n_grams").alias("_n"), F.col("fp").alias("_fp"), F.explode(F.array(*near)).alias("_key"))
    looked_up = windows.select("*", F.explode(F.array(*exact)).alias("key"))
    differing = F.col("fp").bitwiseXOR(F.col("_fp"))
    first = F.coalesce(*(F.when(F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)))) <= 1, b) for b, (_, mask) in enumerate(_masks())))
    return looked_up.join(index, (F.col("n_grams") == F.col("_n")) & (F.col("key.block") == F.col("_key.block"))
                          & (F.col("key.value") == F.col("_key.value")) & (F.bit_count(differing) <= radius)
                          & (F.col("key.block") == first)).drop("key", "_key", "_n", "_fp")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text",
                         least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """``(doc_id, row_hash, item_id, first_word, similarity)``: each document with each item found in it.

    Similarity is that of the most similar window: the shingles in common over all shingles
    of the two, each weighted by how often it occurs.  Items and documents that are null or
    have fewer than five words match nothing; rows that repeat an id and a text count once.
    Windows without a shingle of any item are not formed, as their similarity is zero.
    """
    items = cut_lineage(with_shingles(benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
                                      .distinct(), "text").select("item_id", "grams", F.size("grams").alias("n_grams"))
                        .filter("n_grams > 0"))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("row_hash"),
                       F.col(text_column).alias("text"))
    known = items.select("n_grams", F.posexplode("grams").alias("place", "gram")).distinct()
    known = F.broadcast(known) if known.count() <= BROADCAST_SHINGLES else known
    hits = with_shingles(rows, "text").select("doc_id", "row_hash", F.size("grams").alias("total"), F.posexplode_outer("grams").alias("at", "gram"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("total") - F.col("n_grams")))
    laid = (hits.join(known, "gram").groupBy("doc_id", "row_hash").agg(F.collect_set(F.struct(start.alias("first_word"), "n_grams")).alias("laid"))
            .select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), "laid"))
    whole = with_shingles(rows.join(laid, rows["doc_id"].eqNullSafe(laid["_id"]) & (rows["row_hash"] == laid["_hash"])), "text")
    # Naming the array twice keeps the optimiser from moving its making into the loop over windows.
    windows = cut_lineage(whole.select("doc_id", "row_hash", F.explode_outer(F.expr("""
        transform(laid, x -> struct(x.first_word, x.n_grams, least(x.n_grams, size(grams)) as n_window,
                   slice(grams, x.first_word + 1, least(x.n_grams, size(grams))) as grams))""")).alias("w"))
        .select("doc_id", "row_hash", "w.*").dropDuplicates(["doc_id", "row_hash", "first_word", "n_grams"]))
    # In a document shorter than the item, the window is the whole document.
    place = ["doc_id", "row_hash", "first_word", "n_grams", "n_window"]
    pairs = candidates(with_fingerprint(windows, *place), with_fingerprint(items, "item_id", "n_grams"))
    in_window = windows.select(*place, F.explode("grams").alias("gram")).groupBy(*place, "gram").agg(F.count("*").alias("times"))
    in_item = items.select("item_id", F.explode("grams").alias("gram")).groupBy("item_id", "gram").agg(F.count("*").alias("item_times"))
    renamed = in_window.select(*(F.col(c).alias(f"_{c}") for c in place), "gram", "times")
    same = reduce(Column.__and__, (pairs[c].eqNullSafe(renamed[f"_{c}"]) for c in place))
    common = (pairs.join(renamed, same).join(in_item, ["item_id", "gram"]).groupBy(*place, "item_id")
              .agg(F.sum(F.least("times", "item_times")).alias("common")))
    similarity = F.col("common") / (F.col("n_window") + F.col("n_grams") - F.col("common"))
    best = (common.select("doc_id", "row_hash", "item_id", F.struct(similarity.alias("similarity"), (-F.col("first_word")).alias("place")).alias("x"))
            .filter(F.col("x.similarity") >= least_similarity).groupBy("doc_id", "row_hash", "item_id").agg(F.max("x").alias("x")))
    return best.select("doc_id", "row_hash", "item_id", (-F.col("x.place")).alias("first_word"), "x.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, all columns kept."""
    found = (find_benchmark_items(docs, benchmark, id_column, text_column)
             .select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash")).distinct())
    return docs.join(found, docs[id_column].cast("long").eqNullSafe(found["_id"])
                     & (F.xxhash64(docs[text_column]) == found["_hash"]), "left_anti")


def decontamination_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and its place."""
    found = find_benchmark_items(read(spark, root, "documents", "doc_id", "text"), read(spark, root, "benchmark", "item_id", "text"))
    return found.drop("row_hash")
