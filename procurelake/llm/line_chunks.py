"""Removal of multi-line passages that are repeated anywhere in the corpus.

A hash rolls over each text's lines with a window of two, and every value is counted over the whole
corpus.  Chunks are runs of repeated pairs of lines.  A run is cut where the counts change, which
is where a passage begins or ends that other texts have too, and at values that the content itself
chooses.  So equal passages become equal chunks whatever stands around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm.tables import read
from procurelake.session import cut_lineage

#: Repeated chunks of fewer characters stay, such as the closing lines of code.
LEAST_CHARS = 40
#: One in so many pairs inside a run is a boundary by its hash.
BOUNDARY = 32
#: Tasks that share the rows of one very common pair of lines or chunk.
SALTS = 16


def line_pairs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, row_hash, k, one, two, hash)``: the pairs of neighbouring lines of every text.

    ``one`` and ``two`` are the lines' places, hashes and lengths.  Lines without text do not count: ``k`` numbers the others.  Each step reads arrays that the step before has made.  The outer explode keeps the
    optimiser from making them a second time for a filter.
    """
    several = docs.filter(F.contains(text_column, F.lit("\n")))
    lines = F.transform(F.split(text_column, "\n"), lambda x, i: F.when(
        F.trim(x) != "", F.struct(i.alias("at"), F.xxhash64(x).alias("hash"), F.length(x).alias("chars"))))
    hashed = several.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("row_hash"),
                            F.array_compact(lines).alias("lines"))
    rolled = hashed.withColumn("pairs", F.expr(
        """transform(slice(lines, 2, greatest(size(lines) - 1, 0)),
           (b, k) -> struct(k, lines[k] as one, b as two, xxhash64(lines[k].hash, b.hash) as hash))"""))
    return rolled.select("doc_id", "row_hash", F.explode_outer("pairs").alias("pair")).select("doc_id", "row_hash", "pair.*")


def _with_common(rows: DataFrame, common: DataFrame) -> DataFrame:
    """``rows`` joined with the rows of ``common`` that have their hash; those of one hash are dealt over ``SALTS`` tasks."""
    salted = common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.hash("doc_id", "row_hash"), F.lit(SALTS))).join(salted, ["hash", "salt"]).drop("salt")


def repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, row_hash, start, stop, hash)`` of every chunk whose hash occurs more than once."""
    pairs = line_pairs(docs, id_column, text_column)
    counts = pairs.groupBy("hash").agg(F.count("*").alias("times")).filter("times > 1 and hash is not null")
    repeated = _with_common(pairs, counts).distinct()
    text = Window.partitionBy("doc_id", "row_hash").orderBy("k")
    before, after = F.lag(F.struct("k", "times")).over(text), F.lead(F.struct("k", "times")).over(text)
    beside = repeated.withColumn("before", F.when(before["k"] == F.col("k") - 1, before["times"])) \
        .withColumn("after", F.when(after["k"] == F.col("k") + 1, after["times"]))
    # A pair with a more common neighbour lies across a boundary.
    joined = F.expr(f"greatest(times, before, after) = times and (before is null or after is null or pmod(hash, {BOUNDARY}) != 0)")
    # Each line of a run is the first of a pair, but for the last one.
    line = F.struct("k", "one.*", joined.alias("goes_on"))
    last = F.struct((F.col("k") + 1).alias("k"), "two.*", F.lit(False).alias("goes_on"))
    lines = beside.select("doc_id", "row_hash", F.inline(F.when(F.col("after").isNull(), F.array(line, last)).otherwise(F.array(line))))
    previous = F.lag(F.struct("k", "goes_on")).over(text)
    begins = F.when((previous["k"] == F.col("k") - 1) & previous["goes_on"], 0).otherwise(1)
    chunks = (lines.withColumn("begins", begins).withColumn("chunk", F.sum("begins").over(text)).groupBy("doc_id", "row_hash", "chunk")
              .agg(F.min("at").alias("start"), F.max("at").alias("stop"), F.sum("chars").alias("chars"),
                   F.sort_array(F.collect_list(F.struct("k", "hash"))).alias("hashes"))
              .filter(F.col("chars") >= LEAST_CHARS)
              .select("doc_id", "row_hash", "start", "stop", F.xxhash64("hashes.hash").alias("hash")))
    chunks = cut_lineage(chunks)
    return _with_common(chunks, chunks.groupBy("hash").agg(F.count("*").alias("times")).filter("times > 1")).drop("times")


def drop_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with all but the first copy of each repeated chunk cut from the text, and ``lines_removed``.

    A chunk is a line or more of a run of repeated lines, and has ``LEAST_CHARS`` characters.  The first copy, by
    ``(doc_id, hash of the text, line)``, stays whole.  Lines without text go only from within a chunk.
    Chunks are compared by their bytes; if texts differ under one hash, all of them stay.  All rows and
    other columns stay, whatever their names (only ``lines_removed`` is replaced); a text can become empty.
    Null texts stay null, texts of one line stay whole, and rows that repeat both id and text
    count as one document.  An empty table gives an empty result.
    """
    chunks = cut_lineage(repeated_chunks(docs, id_column, text_column))
    key = [docs[id_column].cast("long"), F.xxhash64(docs[text_column])]

    def beside(spans: DataFrame) -> DataFrame:
        # Both joins deal out the texts alike, so they are shuffled once.
        return docs.join(spans, key[0].eqNullSafe(spans["doc_id"]) & (key[1] == spans["row_hash"]), "left")

    spans = chunks.groupBy("doc_id", "row_hash").agg(F.collect_set(F.struct("start", "stop", "hash")).alias("spans"))
    texts = F.transform(F.array(F.struct(F.split(docs[text_column], "\n").alias("lines"), spans["spans"].alias("spans"))), lambda x: F.transform(
        x["spans"], lambda s: F.struct(s["hash"].alias("hash"), F.array_join(F.slice(x["lines"], s["start"] + 1, s["stop"] - s["start"] + 1), "\n").alias("text"))))
    equal = (beside(spans).select(F.explode_outer(texts[0]).alias("chunk")).groupBy("chunk.hash")
             .agg(F.min("chunk.text").alias("low"), F.max("chunk.text").alias("high")).filter("low = high").select("hash"))
    place = F.struct("doc_id", "row_hash", "start")
    first = chunks.groupBy("hash").agg(F.min(place).alias("first")).join(equal, "hash")
    removed = (_with_common(chunks, first).filter(place != F.col("first")).groupBy("doc_id", "row_hash")
               .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("cuts")))
    cuts = removed["cuts"]
    kept = F.transform(F.array(F.struct(F.split(docs[text_column], "\n").alias("lines"), cuts.alias("cuts"))), lambda x: F.array_join(F.flatten(F.concat(
        F.array(F.slice(x["lines"], 1, x["cuts"][0]["start"])),
        F.transform(x["cuts"], lambda c, k: F.slice(x["lines"], c["stop"] + 2, F.coalesce(F.get(x["cuts"], k + 1)["start"], F.size(x["lines"])) - c["stop"] - 1)))), "\n"))
    gone = F.aggregate(cuts, F.lit(0).cast("long"), lambda n, c: n + c["stop"] - c["start"] + 1)
    return beside(removed).select(
        *(F.when(cuts.isNull(), docs[c]).otherwise(kept[0]).alias(c) if c == text_column else docs[c] for c in docs.columns if c != "lines_removed"),
        F.coalesce(gone, F.lit(0).cast("long")).alias("lines_removed"))


def line_chunks_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated multi-line passages."""
    return drop_repeated_chunks(read(spark, root, "documents", "doc_id", "text"))
