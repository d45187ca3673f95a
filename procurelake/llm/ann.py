"""Approximate nearest neighbours from balanced posting lists.

A bounded sample is split into clusters of even size, whose centroids are joined by a
neighbour graph small enough for memory.  Every vector goes to the list of its nearest
centroid, which a walk over the graph finds, and boundary vectors to further lists that are
nearly as close.  A query scans every list whose centroid is within a ratio of its nearest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import read
from procurelake.operators.numbering import top_n_within_groups
from procurelake.session import cut_lineage


@dataclass(frozen=True)
class Settings:
    """How the index is built and searched.

    ``sample_rows`` bounds what the driver sees; ``list_rows`` is the intended size of a list,
    ``max_lists`` the most centroids held in memory.  A vector is copied to at most ``copies``
    lists within ``copy_ratio`` of its nearest.  A query scans all lists within ``scan_ratio`` of its
    ``near_lists``-th nearest, which is not zero where a centroid equals the query.  Blocks of
    ``block_rows`` keep a long list out of a single task.
    """

    sample_rows: int = 20_000
    list_rows: int = 400
    max_lists: int = 16_384
    copies: int = 3
    copy_ratio: float = 1.08
    scan_ratio: float = 1.15
    near_lists: int = 8
    block_rows: int = 5_000


def balanced_centroids(rows: np.ndarray, size: int, seed: int = 3) -> np.ndarray:
    """Centroids of clusters of at most ``size`` rows, by halving along the line between two far means."""
    rng, todo, found = np.random.default_rng(seed), [rows], []
    while todo:
        part = todo.pop()
        if len(part) <= size or (part == part[0]).all():
            found.append(part.mean(axis=0))
            continue
        a, b = part[rng.integers(len(part), size=2)]
        for _ in range(6):
            side = part @ (a - b)
            order = np.argsort(side, kind="stable")
            a, b = part[order[len(part) // 2:]].mean(axis=0), part[order[:len(part) // 2]].mean(axis=0)
        todo += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return np.array(found, np.float32)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and, for each, its nearest others."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 24) -> CentroidGraph:
        links = [np.argsort(((centroids - c) ** 2).sum(axis=1), kind="stable")[1:degree + 1] for c in centroids]
        return cls(centroids, np.array(links, np.int32).reshape(len(centroids), -1))

    def nearest(self, rows: np.ndarray, count: int, entries: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the ``count`` nearest centroids that the walk finds, nearest first, and their distances.

        All rows walk at once: from evenly spread entry points, the links of the best so far
        are looked at until no row finds a nearer centroid.
        """
        total = len(self.centroids)
        start = np.unique(np.linspace(0, total - 1, min(entries, total)).astype(np.int32))
        beam, away = self._best(rows, np.tile(start, (len(rows), 1)), count)
        opened = 0
        while True:
            reach = self.links[beam[:, :8 + opened]].reshape(len(rows), -1)
            new, new_away = self._best(rows, np.hstack([beam, reach]), count)
            if new.shape == away.shape and np.array_equal(new_away, away):
                if 8 + opened >= min(count, beam.shape[1]):
                    return new, new_away
                opened += 8
            beam, away = new, new_away

    def within(self, rows: np.ndarray, ratio: float, near: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, centroid)`` of all centroids within ``ratio`` of the distance of each row's ``near``-th nearest."""
        away = (self.centroids ** 2).sum(axis=1) - 2 * rows @ self.centroids.T + (rows ** 2).sum(axis=1)[:, None]
        near = min(near, len(self.centroids)) - 1
        return np.nonzero(away <= ratio ** 2 * np.maximum(0, np.partition(away, near, axis=1)[:, near:near + 1]) + 1e-12)

    def posts(self, rows: np.ndarray, count: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """``(row, centroid)`` of up to ``count`` centroids within ``ratio`` of the distance of each row's nearest."""
        lists, away = self.nearest(rows, count)
        row, column = np.nonzero(away <= ratio * away[:, :1] + 1e-12)
        return row, lists[row, column]

    def _best(self, rows: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.sort(ids, axis=1)
        away = np.sqrt(np.maximum(0, np.einsum("ijk,ijk->ij", *[self.centroids[ids] - rows[:, None]] * 2)))
        away[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
        order = np.argsort(away, axis=1, kind="stable")[:, :count]
        ids, away = np.take_along_axis(ids, order, 1), np.take_along_axis(away, order, 1)
        return np.where(np.isinf(away), ids[:, :1], ids), away


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(vec_id, vector)`` of the vectors that are not null, empty or zero and have only finite components."""
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.filter("""vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0)
                          and forall(vector, x -> x is not null and abs(x) < double('infinity'))""")


def fit(vectors: DataFrame, settings: Settings) -> CentroidGraph:
    """The centroid graph of a sample of about ``settings.sample_rows`` vectors, drawn by a hash of their ids, which are distinct."""
    total = vectors.count()
    share = min(1.0, settings.sample_rows / max(1, total))
    drawn = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) <= int(share * 1_000_003)).select("vector")
    sample = np.array(drawn.toArrow()["vector"].to_pylist(), np.float32)
    lists = min(settings.max_lists, max(1, total // settings.list_rows), max(1, len(sample) // 8))
    return CentroidGraph.build(balanced_centroids(sample, -(-len(sample) // lists)))


def _to_lists(rows: DataFrame, graph: CentroidGraph, choose: Callable[..., tuple[np.ndarray, np.ndarray]], *limits: float) -> DataFrame:
    """A row for each list that ``choose`` gives a vector: ``(list, vec_id, vector)``."""
    shared = rows.sparkSession.sparkContext.broadcast(graph)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                row, lists = choose(shared.value, _matrix(batch.column(1)).astype(np.float32), *limits)
                for k in range(0, len(row), 8192):
                    some = pa.array(row[k:k + 8192])
                    yield pa.RecordBatch.from_arrays([pa.array(lists[k:k + 8192].astype(np.int32)), *(x.take(some) for x in batch.columns)],
                                                     ["list", "vec_id", "vector"])

    return rows.select("vec_id", "vector").mapInArrow(run, "list int, vec_id long, vector array<double>")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding", settings: Settings = Settings()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query, itself left out.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite component take no part, nor do
    null ids.  All vectors have one length.  Of equal vectors, only the ``k + 1`` with the
    smallest ids can be among the nearest, so the others are not scanned.
    """
    usable = usable_vectors(vectors, id_column, vector_column)
    asked = usable_vectors(queries, id_column, vector_column).dropDuplicates(["vec_id"])
    schema = "query_id long, vec_id long, score double"
    if usable.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    distinct = cut_lineage(top_n_within_groups(usable.dropDuplicates(["vec_id"]), ["vector"], ["vec_id"], k + 1, ["vec_id"])
                           .select("vec_id", "vector"))
    graph = fit(distinct, settings)
    posted = cut_lineage(_to_lists(distinct, graph, CentroidGraph.posts, settings.copies, settings.copy_ratio))
    # The number of lists is bounded, so their sizes are a small table.
    blocks = posted.groupBy("list").agg(F.ceil(F.count("*") / settings.block_rows).cast("int").alias("blocks"))
    dealt = posted.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    wanted = (_to_lists(asked, graph, CentroidGraph.within, settings.scan_ratio, settings.near_lists).join(F.broadcast(blocks), "list")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def scan(asked: pa.Table, posted: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(posted):
            ids, rows = posted["vec_id"].to_numpy(), _matrix(posted["vector"])
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], rows[order]
            for query, row in zip(asked["vec_id"].to_pylist(), _matrix(asked["vector"])):
                away = np.sqrt(((rows - row) ** 2).sum(axis=1))
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    limit = np.partition(away[others], k - 1)[k - 1]
                    others = others[away[others] <= limit]
                best = others[np.argsort(away[others], kind="stable")[:k]]
                found.append((np.full(len(best), query), ids[best], away[best]))
        columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    parts = (wanted.select("list", "block", "vec_id", "vector").groupBy("list", "block")
             .cogroup(dealt.select("list", "block", "vec_id", "vector").groupBy("list", "block")).applyInArrow(scan, schema))
    best = parts.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score")


def nearest_neighbours_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, among all vectors."""
    vectors = read(spark, root, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
