"""Removal of every byte that lies in a long string occurring more than once in the corpus.

Sorting all suffixes of a corpus would shuffle a tuple for every byte.  Only suffixes that
agree on a fixed number of bytes matter here, so sampled suffixes stand for the others:
every window picks one position by its content alone, hence equal windows pick the same
place.  Consecutive windows with the same pick form a run, named by two hashes: its core,
which lies in all of its windows, and its whole extent.  A run whose core is unique has no
repeated window; one whose extent is repeated has only repeated windows; the few others
are cut into shorter runs and named again, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.rolling import Hashes, anchors
from procurelake.llm.tables import read, slices, spread
from procurelake.session import cut_lineage

WINDOW = 400
CORE = 160
BLOCK = 16
MAP_BITS = 1 << 15
MOST_BITS = 1 << 27
ROW = "doc_id long, row_hash long"
RUN = "at int, first int, last int"
NAMES = "core long, name long, name2 long"


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    names, kinds = zip(*(x.split() for x in schema.split(", ")))
    kind = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x, pa.Array) else pa.array(x.view(np.int64) if x.dtype == np.uint64 else x, kind[k])
         for x, k in zip(columns, kinds)], list(names))


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("row_hash"), text.alias("text"))


def _runs(rows: DataFrame, window: int, core: int) -> DataFrame:
    """The runs of windows with a common pick of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for i, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) >= window:
                    one, two = Hashes(data), Hashes(data, 1)
                    grams = one.windows(core)
                    first, last, at = anchors(grams, window - core + 1)
                    found.append((np.full(len(at), i), at, first, last, grams[at], one.of(first, last + window),
                                  two.of(first, last + window)))
            if found:
                source, *columns = map(np.concatenate, zip(*found))
                yield _batch(f"{ROW}, {RUN}, {NAMES}", batch.column(0).take(pa.array(source)),
                             batch.column(1).take(pa.array(source)), *columns)

    return rows.mapInArrow(run, f"{ROW}, {RUN}, {NAMES}")


def _decide(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as a whole, and one run for each extent that shares only its core with others."""
    # Dealt out anew, the totals no longer tie the join to one task for each core, so Spark can split a frequent one.
    totals = cut_lineage(spread(runs.groupBy("core").agg(F.count("*").alias("total")).filter("total > 1")))
    shared = cut_lineage(runs.join(totals, "core"))
    whole = F.struct("doc_id", "row_hash", "at", "first", "last")
    extents = cut_lineage(shared.groupBy("core", "name", "name2").agg(
        F.count("*").alias("times"), F.max("total").alias("total"), F.min(whole).alias("run")))
    repeated = shared.join(extents.filter("times > 1"), ["core", "name", "name2"], "left_semi")
    return repeated.select("doc_id", "row_hash", "first", "last"), extents.filter("times < total").select("run.*")


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row_hash") == F.col("_hash"))


def _marked(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """``rows`` with a column ``listed``: true for every text whose hash is a ``_hash`` of ``lists``, and for few others.

    Every task gets the hashes as bitmaps, 16 MB at most, so texts that a join would find nothing for need not be shuffled.
    """
    bits = min(MOST_BITS, max(MAP_BITS, 1 << (16 * lists.count()).bit_length()))

    def place(column: str) -> tuple[Column, Column]:
        slot = F.col(column).bitwiseAND(F.lit(bits - 1))
        return F.floor(slot / MAP_BITS), slot % MAP_BITS

    part, bit = place("_hash")
    maps = (spread(lists.select(part.alias("_part"), bit.alias("_bit")), "_part")
            .groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_map")))
    part, bit = place("row_hash")
    byte = F.conv(F.hex(F.substring("_map", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    listed = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(maps), part == F.col("_part"), "left").select(*rows.columns, listed.alias("listed"))


def _extents(rows: DataFrame, chosen: DataFrame, window: int) -> DataFrame:
    """The bytes of the chosen runs, with zeros where a block reaches beyond the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = bytes(BLOCK - 1)
        for batch in slices(batches):
            for doc_id, row_hash, text, runs in zip(*batch.columns):
                data = edge + text.as_buffer().to_pybytes() + edge
                found = runs.as_py()
                yield _batch(f"{ROW}, {RUN}, bytes binary", pa.array([doc_id.as_py()] * len(found), pa.int64()),
                             pa.array([row_hash.as_py()] * len(found), pa.int64()),
                             *(np.array([x[k] for x in found], np.int32) for k in ("at", "first", "last")),
                             pa.array([data[x["first"]:x["last"] + window + 2 * len(edge)] for x in found], pa.binary()))

    lists = chosen.groupBy("doc_id", "row_hash").agg(F.collect_list(F.struct("at", "first", "last")).alias("runs"))
    lists = cut_lineage(lists.select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), "runs"))
    return (_marked(rows, lists).filter("listed").join(lists, _same_text())
            .select("doc_id", "row_hash", "text", "runs").mapInArrow(run, f"{ROW}, {RUN}, bytes binary"))


def _shorter(extents: DataFrame, window: int, size: int) -> DataFrame:
    """The runs of ``extents`` cut into runs of ``size`` windows, at the same distances from the pick everywhere.

    With a column ``blocks`` (first windows), only those blocks are cut.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            col = dict(zip(batch.schema.names, batch.columns))
            for i, (at, first, last, data) in enumerate(zip(*(col[k].to_pylist() for k in ("at", "first", "last", "bytes")))):
                if "blocks" in col:
                    ends = (np.array(col["blocks"][i].as_py())[:, None] + np.arange(BLOCK)).ravel()
                else:
                    ends = at - size * np.arange((at - last) // size, (at - first) // size + 1)
                data = np.frombuffer(data, np.uint8)
                one, two = Hashes(data), Hashes(data, 1)
                high = ends - (first - BLOCK + 1)
                low = high - size + 1
                # Runs of neighbouring picks overlap here; with the distance from the pick in its name none meets itself.
                apart = (at - ends).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                found.append((np.full(len(ends), i), np.full(len(ends), at), ends - size + 1, ends,
                              one.of(high, low + window) ^ apart, one.of(low, high + window) ^ apart,
                              two.of(low, high + window)))
            if found:
                source, *columns = map(np.concatenate, zip(*found))
                yield _batch(f"{ROW}, {RUN}, {NAMES}", col["doc_id"].take(pa.array(source)),
                             col["row_hash"].take(pa.array(source)), *columns)

    return extents.mapInArrow(run, f"{ROW}, {RUN}, {NAMES}")


def repeated_windows(rows: DataFrame, window: int, core: int) -> DataFrame:
    """``(doc_id, row_hash, first, last)``: ranges of window starts whose strings occur again.

    A range may reach beyond the windows of its text by less than a block.
    """
    # Most runs are unique, so finding them twice is cheaper than storing them all.
    repeated, unsettled = _decide(_runs(rows, window, core))
    extents = cut_lineage(_extents(rows, unsettled, window))
    blocks, unsettled = _decide(cut_lineage(_shorter(extents, window, BLOCK)))
    lists = unsettled.groupBy("doc_id", "row_hash", "at").agg(F.collect_list("first").alias("blocks"))
    lists = lists.select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), F.col("at").alias("_at"), "blocks")
    same = (extents["doc_id"].eqNullSafe(lists["_id"]) & (extents["row_hash"] == lists["_hash"]) & (extents["at"] == lists["_at"]))
    single, _ = _decide(cut_lineage(_shorter(extents.join(lists, same).drop("_id", "_hash", "_at"), window, 1)))
    return repeated.unionByName(blocks).unionByName(single)


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
                    core: int = CORE) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` of every row of ``docs``.

    A byte of a text's UTF-8 form is removed if a ``window``-byte string that covers it also
    starts anywhere else, in the same or another text.  ``spans`` holds the removed runs as
    ``(start, end)``, ``kept`` the other bytes.  Null texts count as empty.  Repeated rows are
    texts of their own, so they remove each other; null ids are kept; an empty table gives an
    empty result.  The strings are compared by 128 bits of hash.
    """
    rows = _rows(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            sizes, spans, kept = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data, merged = text.as_buffer().to_pybytes(), []
                for first, last in sorted((max(0, x["first"]), min(x["last"], len(data) - window)) for x in ranges.as_py() or ()):
                    if first > last:
                        continue
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last + window)
                    else:
                        merged.append([first, last + window])
                bounds = [0, *(x for span in merged for x in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    lists = cut_lineage(repeated_windows(rows, window, core)
                        .groupBy(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"))
                        .agg(F.collect_set(F.struct("first", "last")).alias("ranges")))
    marked = _marked(rows, lists)
    joined = marked.filter("listed").join(lists, _same_text(), "left")
    whole = marked.filter("not listed").withColumn("ranges", F.lit(None).cast(lists.schema["ranges"].dataType))
    return joined.select("doc_id", "text", "ranges").unionByName(whole.select("doc_id", "text", "ranges")).mapInArrow(
        run, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")


def repeated_bytes_query(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without strings of 400 bytes that occur more than once."""
    found = remove_repeated(read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
