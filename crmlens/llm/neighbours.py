"""Nearest neighbours by vantage-point trees, one per shard of vectors.

A node splits its vectors by their distance from one of them, the vantage point:
the nearer half inside, the rest outside. If a query lies farther from that border
than from its tenth-nearest vector so far, the triangle inequality rules out
the other side. ``relaxation`` scales that distance down to skip more: 1 finds
exactly the nearest vectors, less is faster and may miss some.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.session import fresh_dir, ship_code

SHARD_ROWS = 50_000
QUERY_ROWS = 1024  # queries that visit a shard together
_LEAF = 128
_NO_ID = np.iinfo(np.int64).max


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances of all ``queries`` from all ``vectors``, summed in the same order for each pair."""
    out = np.empty((len(queries), len(vectors)))
    for at in range(0, len(queries), 64):
        gap = queries[at : at + 64, None, :] - vectors[None, :, :]
        out[at : at + 64] = np.sqrt(np.einsum("qvd,qvd->qv", gap, gap))
    return out


class VantagePointTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 0):
        self.ids, self.vectors = ids, vectors
        self._rng = np.random.default_rng(seed)
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= _LEAF:
            return rows
        vantage = self.vectors[self._rng.choice(rows)].astype(np.float64)
        away = _distances(vantage[None], self.vectors[rows].astype(np.float64))[0]
        border = float(np.median(away))
        inside = away <= border
        if inside.all():  # more than half of them share one distance
            inside = away < border
            if not inside.any():
                return rows
            border = float(away[inside].max())
        return vantage, border, self._grow(rows[inside]), self._grow(rows[~inside])

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of each query's ``k`` nearest vectors, ties to the smaller id; a query isn't its own neighbour."""
        queries = queries.astype(np.float64)
        found = np.full((len(queries), k), _NO_ID), np.full((len(queries), k), np.inf)
        first: dict[int, list[np.ndarray]] = {}

        def look(leaf: np.ndarray, active: np.ndarray) -> None:
            for at in range(0, len(leaf), _LEAF):
                rows = leaf[at : at + _LEAF]
                away = _distances(queries[active], self.vectors[rows].astype(np.float64))
                away[query_ids[active][:, None] == self.ids[rows][None]] = np.inf
                better = (away <= found[1][active, -1:]).any(1)
                if not better.any():
                    continue
                who = active[better]
                ids = np.concatenate([found[0][who], np.broadcast_to(self.ids[rows], (len(who), len(rows)))], 1)
                both = np.concatenate([found[1][who], away[better]], 1)
                ids = np.where(np.isinf(both), _NO_ID, ids)
                best = np.lexsort((ids, both))[:, :k]
                found[0][who], found[1][who] = np.take_along_axis(ids, best, 1), np.take_along_axis(both, best, 1)

        def descend(node: tuple | np.ndarray, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                first.setdefault(id(node), []).append(active)
                look(node, active)
                return
            vantage, border, inside, outside = node
            near = _distances(queries[active], vantage[None])[:, 0] <= border
            descend(inside, active[near])
            descend(outside, active[~near])

        def sweep(node: tuple | np.ndarray, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                active = np.setdiff1d(active, np.concatenate(first.get(id(node), [active[:0]])))
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                look(node, active)
                return
            vantage, border, inside, outside = node
            away = _distances(queries[active], vantage[None])[:, 0]
            for child, beyond in ((inside, away - border), (outside, border - away)):
                sweep(child, active[beyond <= relaxation * found[1][active, -1] + 1e-9])

        everyone = np.arange(len(queries))
        descend(self.root, everyone)
        sweep(self.root, everyone)
        return found


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: not null, empty or all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors in chunks of about ``rows``, vectors of each length apart."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def joined(size: int) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = zip(*waiting.pop(size), strict=True)
        return np.concatenate(ids), np.concatenate(vectors)

    for batch in batches:
        ids = batch.column(0).to_numpy()
        sizes = np.array(batch.column(1).value_lengths())
        for size in np.unique(sizes).tolist():
            chosen = np.flatnonzero(sizes == size)
            vectors = batch.column(1).take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            for at in range(0, len(chosen), rows):
                waiting.setdefault(size, []).append((ids[chosen[at : at + rows]], vectors[at : at + rows]))
                if sum(len(x[0]) for x in waiting[size]) >= rows:
                    yield joined(size)
    for size in list(waiting):
        yield joined(size)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest vectors by Euclidean distance.

    Both tables hold ``id_col`` and ``vector_col``. Vectors that are null, zero or not finite
    throughout, and rows without an id, take no part; a query is only compared with vectors of its own
    length and never with rows of its own id. With fewer than ``k`` candidates all are returned. Of
    repeated query rows one counts; repeated candidates are found as often as they occur.
    """
    ship_code(vectors.sparkSession)
    spark = vectors.sparkSession
    path = fresh_dir(spark, "vantage-trees")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, rows) in enumerate(_chunks(batches, shard_rows)):
            tree = pickle.dumps(VantagePointTree(ids, rows))
            shard = pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64())
            yield pa.record_batch([shard, pa.array([tree], pa.binary())], ["shard", "tree"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, QUERY_ROWS):
            yield pa.record_batch([pa.array([pickle.dumps(chunk)], pa.binary())], ["queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, queries in zip(batch.column(0), batch.column(1), strict=True):
                tree, (query_ids, rows) = pickle.loads(tree.as_py()), pickle.loads(queries.as_py())
                if tree.vectors.shape[1] != rows.shape[1]:
                    continue
                ids, scores = tree.nearest(query_ids, rows, k, relaxation)
                real = np.isfinite(scores)
                columns = [np.repeat(query_ids, k).reshape(-1, k)[real], ids[real], scores[real]]
                yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    def valid(df: DataFrame) -> DataFrame:
        chosen = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        return chosen.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    valid(vectors).mapInArrow(grow, "shard long, tree binary").write.parquet(path)
    trees = spark.read.schema("shard long, tree binary").parquet(path)
    # One number for every ``shard_rows`` vectors; each block of queries visits each shard.
    shards = [r[0] for r in trees.select("shard").collect()]
    blocks = valid(queries).dropDuplicates(["id"]).mapInArrow(block, "queries binary")
    visits = blocks.withColumn("shard", F.explode(F.array(*map(F.lit, shards)).cast("array<long>")))
    found = visits.join(trees, "shard").select("tree", "queries").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
