"""SimHash near-duplicates, found by meeting in the middle of the Hamming ball.

Two fingerprints at most ``2r`` or ``2r + 1`` bits apart have a word in common that is
at most half that distance from either.  Each fingerprint therefore emits the words
around it, the words are shuffled, and fingerprints that meet on a word are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import read, spread
from procurelake.operators.components import connected_components
from procurelake.session import cut_lineage

SEED = 42
MAX_BITS = 3
SHINGLE_WORDS = 3
BLOCKS = 8
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: For each byte value, its eight bits in the eight bytes of a word, so that sums of words count bits.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words is
    one shingle; one without words, or null, has fingerprint zero.  A bit is set if it
    is set in over half of the shingles' hashes; repeated shingles count each time.
    """
    split = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not split:
        return 0
    shingles = map(b" ".join, zip(*(split[i:] for i in range(words)))) if len(split) > words else [b" ".join(split)]
    count = max(1, len(split) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", count)
    lanes = LANES[hashes.view(np.uint8).reshape(count, 8)]
    # A byte holds counts up to 255.
    sums = np.add.reduceat(lanes, np.arange(0, count, 255), axis=0)
    bits = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > count).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` of every row; other columns are left behind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((fingerprint(x.as_py(), words) for x in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fp"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _with_partners(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints that agree with another one in all but ``max_bits`` of the blocks.

    At most ``max_bits`` differing bits touch at most that many blocks, so no link is
    lost; nearly all fingerprints without a neighbour end here.
    """
    width = 64 // BLOCKS
    keys = []
    for kept in combinations(range(BLOCKS), BLOCKS - max_bits):
        mask = sum(((1 << width) - 1) << (width * b) for b in kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(len(keys)).cast("short").alias("part"),
                             F.col("fp").bitwiseAND(F.lit(signed)).alias("word")))
    dealt = distinct.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.part", "key.word")
    shared = (dealt.groupBy("part", "word").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
              .filter("low < high").select("part", "word"))
    return dealt.join(shared, ["part", "word"], "left_semi").select("fp").distinct()


def _ball(radius: int) -> Column:
    """All words that differ from ``fp`` in exactly ``radius`` bits, as flips of an array literal."""
    flips = [sum(1 << b for b in bits) for bits in combinations(range(64), radius)]
    signed = ",".join(f"{x - (1 << 64) if x >> 63 else x}L" for x in flips)
    return F.expr(f"array({signed})".replace("-9223372036854775808L", "(-9223372036854775807L - 1L)"))


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(node, key)`` pairs of fingerprints at most ``max_bits`` bits apart, which must be 3, that connect
    every such pair.

    Words of even parity are the meeting points.  A fingerprint of even parity emits
    itself and the words two bits away, one of odd parity the words one bit away.  Any
    two fingerprints up to three bits apart meet on such a word, one of them at most
    one bit from it.  That one is linked with all that meet there; two that both lie
    two bits off are not linked by the word.  No pairs are formed, and a word is met by
    at most 2,081 fingerprints.
    """
    if max_bits != 3:
        raise ValueError("the meeting words are laid out for three differing bits")
    # Each row becomes up to 2,017, so they are dealt out over all tasks first.
    near = cut_lineage(spread(_with_partners(distinct, max_bits), "fp"))
    odd = F.bit_count("fp") % 2 == 1
    emitted = (near.filter(~odd).select("fp", F.lit(0).alias("off"), F.col("fp").alias("word"))
               .unionByName(near.filter(odd).select("fp", F.lit(1).alias("off"), F.explode(_ball(1)).alias("flip"))
                            .select("fp", "off", F.col("fp").bitwiseXOR(F.col("flip")).alias("word")))
               .unionByName(near.filter(~odd).select("fp", F.lit(2).alias("off"), F.explode(_ball(2)).alias("flip"))
                            .select("fp", "off", F.col("fp").bitwiseXOR(F.col("flip")).alias("word"))))
    centres = (emitted.groupBy("word").agg(F.min(F.when(F.col("off") < 2, F.col("fp"))).alias("key"),
                                           F.min("fp").alias("low"), F.max("fp").alias("high"))
               .filter("key is not null and low < high").select("word", "key"))
    met = emitted.join(centres, "word").select(F.col("fp").alias("node"), "key").distinct()
    return met.unionByName(met.select(F.col("key").alias("node"), "key")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest doc_id
    that can be reached over fingerprints at most ``max_bits`` bits apart.  Equal
    fingerprints are one node, so copies cost nothing.  Texts that are null or have no
    words share fingerprint zero.  Rows with a null id take part and get the smallest id
    of their group, null if it has none; repeated rows are kept.  An empty table gives
    an empty result.
    """
    prints = cut_lineage(fingerprints(docs, id_column, text_column, words))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    edges = cut_lineage(links(distinct.select("fp"), max_bits))
    groups = connected_components(edges.select("node").distinct(), edges)
    joined = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("label", "fp").alias("group"))
    smallest = joined.groupBy("group").agg(F.min("first_id").alias("component_id"))
    by_print = joined.join(smallest, "group").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group, all columns kept.

    Rows that repeat an id count as one document and stay together.
    """
    found = near_duplicates(docs, id_column, text_column, words, max_bits)
    first = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(first, docs[id_column].cast("long").eqNullSafe(first["_kept"]), "left_semi")


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, root, "documents", "doc_id", "text"))
