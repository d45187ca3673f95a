"""Byte-level BPE encoding and decoding of whole texts of any length.

A long text is cut into parts that are encoded in parallel.  Their tokens are joined as a
tree: at each join a window around the cut is encoded again, and grows until its first
and last tokens are those that the two sides had there.  In byte-pair encoding a sequence
whose neighbouring tokens all fit each other is the encoding of its bytes, so the joined
sequence equals that of the uncut text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import read, slices, spread

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the tokenizer splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the pattern takes for white space; Python's ``str.isspace`` differs.
SPACE = re.compile(r"[\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]")
PART_CHARS = 1 << 15


class Codec:
    """Encoder and decoder for a rank file; the end-of-text mark is one token with the next free id."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        mark = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: mark})
        self._bytes = {rank: token for token, rank in ranks.items()} | {mark: END_OF_TEXT.encode()}

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def to_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        return self.to_bytes(ids).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray, window: int = 8) -> np.ndarray:
        """The encoding of the concatenated text, from the encodings of its two halves."""
        while True:
            start, end = max(0, len(left) - window), min(len(right), window)
            text = None
            while text is None:
                try:
                    text = self.to_bytes(np.concatenate([left[start:], right[:end]])).decode()
                except UnicodeDecodeError as error:  # the window begins or ends inside a character
                    if error.start == 0 and start:
                        start -= 1
                    elif end < len(right):
                        end += 1
                    else:
                        start -= 1
            middle = self.encode(text)
            fits_left = start == 0 or len(middle) and middle[0] == left[start]
            # White space splits by what follows it, which the window's end does not show.
            fits_right = end == len(right) or len(middle) and middle[-1] == right[end - 1] and not SPACE.match(text[-1])
            if fits_left and fits_right:
                return np.concatenate([left[:start], middle, right[end:]])
            window *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Neighbours joined two by two until one encoding is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def cut(text: str, size: int) -> list[str]:
    """Parts of about ``size`` characters; no cut falls inside the end-of-text mark."""
    parts, start = [], 0
    while len(text) - start > size:
        end = start + size
        mark = text.find(END_OF_TEXT, end - len(END_OF_TEXT) + 1, end + len(END_OF_TEXT) - 1)
        end = mark + len(END_OF_TEXT) if mark >= 0 else end
        parts.append(text[start:end])
        start = end
    return [*parts, text[start:]]


def _ids(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32)))


def _each(column: pa.Array) -> Iterator[np.ndarray]:
    """The rows of an array column without nulls, as NumPy views."""
    flat, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return (flat[a:b] for a, b in zip(ends[:-1], ends[1:]))


def rank_file(folder: str | None = None) -> bytes:
    """The tokenizer's ranks; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
           part_chars: int = PART_CHARS) -> DataFrame:
    """``(doc_id, ids)`` of every row: the token ids of its whole text.

    Texts above ``part_chars`` characters are encoded part by part over the cluster and
    joined.  A null or empty text has no ids; repeated rows and null ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(shared.value)
        for batch in slices(batches):
            found = _ids([tokens.encode(x.as_py()) for x in batch.column(batch.num_columns - 1)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "ids"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, digest, text in zip(*(batch.column(i) for i in range(3))):
                pieces = cut(text.as_py(), part_chars)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()] * len(pieces), pa.int64()), pa.array([digest.as_py()] * len(pieces)),
                     pa.array(range(len(pieces)), pa.int32()), pa.array(pieces)], ["doc_id", "digest", "part", "text"])

    def joined(table: pa.Table) -> pa.Table:
        tokens = codec(shared.value)
        table = table.sort_by("part").combine_chunks()
        numbers = table["part"].to_numpy()
        # Rows that repeat an id and a text bring each part as often.
        first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
        arrays = list(_each(table["ids"].combine_chunks()))
        ids = tokens.join_all([arrays[i] for i in first])
        copies = int((numbers == 0).sum())
        return pa.table({"doc_id": pa.array([table["doc_id"][0].as_py()] * copies, pa.int64()), "ids": _ids([ids] * copies)})

    short = rows.filter(F.length("text") <= part_chars).mapInArrow(whole, "doc_id long, ids array<int>")
    cut_up = (rows.filter(F.length("text") > part_chars).select("doc_id", F.sha2("text", 256).alias("digest"), "text")
              .mapInArrow(parts, "doc_id long, digest string, part int, text string"))
    long = (spread(cut_up, "digest", "part").mapInArrow(whole, "doc_id long, digest string, part int, ids array<int>")
            .groupBy("doc_id", "digest").applyInArrow(joined, "doc_id long, ids array<int>"))
    return short.unionByName(long)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids, text)``: the text of every row's ids; bytes that are not UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(shared.value)
        for batch in slices(batches):
            texts = pa.array((tokens.decode(x) for x in _each(batch.column(1))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def round_trip_query(spark: SparkSession, root: str) -> DataFrame:
    """Encoding and decoding of all documents."""
    return round_trip(read(spark, root, "documents", "doc_id", "text"), rank_file())
