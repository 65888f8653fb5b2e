"""Near copies among embeddings, exactly, by a pigeonhole join over subspaces.

Vectors are scaled to length one, turned by one fixed rotation, and split into short
blocks of components. A cosine is a squared distance, and that is a sum over the
blocks. So two similar vectors must, in at least one block, lie within the block's
share of the squared distance allowed. Each block is joined on its own: space is cut into
cells along the block's first components, and a vector also visits the neighbouring
cells within reach. At first only the block's own components travel, to find the vectors that
have any partner there; the pairs of those are then compared in full.

A pair counts only in the first block that it passes in, so pairs are never listed to
find repeated ones: tasks return how many links each vector has, and for its group no
more links than it has vectors. A cell with many vectors is cut into parts, and
each two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from crmlens.llm.neighbours import usable
from crmlens.llm.similar_documents import components
from crmlens.session import fresh_dir, ship_code

BLOCK_SIZE = 8
CELL_ROWS = 2048
# Room for rounding: candidates may lie this much farther apart, links may not.
_SPARE = 1e-5
_PAIRS = 200_000  # compared at once


def rotation(size: int) -> np.ndarray:
    """One and the same random rotation for each length of vectors."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def block_borders(size: int) -> np.ndarray:
    """Where each block starts, and the end of the last."""
    return np.append(np.arange(0, size, BLOCK_SIZE), size)


def cells_within(points: np.ndarray, reach: float, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells that lie within ``reach`` of each point and come after its own, and its own: row, cell and whether it is its own.

    Cells are cubes of ``width``, more than ``reach``, numbered by their coordinates from -1 to 1.
    """
    per_side = int(2 / width) + 4
    rows, cells = np.arange(len(points)), np.zeros(len(points), np.int64)
    away, turn = np.zeros(len(points)), np.zeros(len(points), np.int64)  # turn: the first coordinate's step that isn't 0
    for k in range(points.shape[1]):
        own = np.floor(points[:, k] / width)
        inside = points[:, k] - own * width
        own = own.astype(np.int64) + per_side // 2
        steps = []
        for step, gap in ((0, np.zeros(len(points))), (-1, inside), (1, width - inside)):
            apart = away + gap[rows] ** 2
            near = (apart <= reach**2) & ((turn != 0) | (step >= 0))
            steps.append((rows[near], cells[near] * per_side + own[rows[near]] + step, apart[near], np.where(turn[near] == 0, step, turn[near])))
        rows, cells, away, turn = (np.concatenate(c) for c in zip(*steps, strict=True))
    return rows, cells, turn == 0


def _forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest one that it reaches by the links ``left``, ``right``."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        before = label.copy()
        for side in (left, right):
            np.minimum.at(label, before[side], least)
            np.minimum.at(label, side, least)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _near(points: np.ndarray, home: np.ndarray, part: np.ndarray, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within a squared distance of ``budget``: of different parts, if there are two, and at least one at ``home`` in the cell."""
    points = points.astype(np.float64)
    lengths, order, whole = np.einsum("ij,ij->i", points, points), np.arange(len(points)), part.min() == part.max()
    for at in range(0, len(points), 256):
        strip = slice(at, at + 256)
        apart = lengths[strip, None] + lengths - 2 * points[strip] @ points.T
        near = (apart <= budget + _SPARE) & (home[strip, None] | home) & (order > order[strip, None])
        if not whole:
            near &= part[strip, None] != part
        left, right = np.nonzero(near)
        for start in range(0, len(left), _PAIRS):
            yield left[start : start + _PAIRS] + at, right[start : start + _PAIRS]


def similar_vectors(
    rows: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", within_col: str = "label"
) -> DataFrame:
    """``(id, n_links, component_id)`` per row: how many others are linked with it, and the smallest id reachable by links.

    Two rows are linked if their vectors' cosine is at least ``threshold``, which must be above 0, and
    ``within_col`` is equal and not null. Vectors that are null, empty, zero or not finite throughout, and
    rows without an id, have no links; only vectors of one length are compared. Rows that repeat both id and
    vector are linked with each other; of different vectors under one id, one counts. Other columns play no part.
    """
    spark = rows.sparkSession
    ship_code(spark)
    folder = fresh_dir(spark, "similar-vectors")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    vector = F.col(vector_col).cast("array<double>")
    able = F.coalesce(usable(F.col(vector_col)) & F.col(within_col).isNotNull() & F.col(id_col).isNotNull(), F.lit(False))
    taken = rows.select(F.col(id_col).cast("long").alias("id"), F.when(able, vector).alias("vector"), F.when(able, F.col(within_col)).alias("within"))
    # Equal vectors are one from here on: the one with the smallest id, with their number.
    prints = [F.xxhash64("vector", "within"), F.xxhash64(F.lit(7), "vector", "within")]
    members = taken.select("id", *(F.when(F.col("vector").isNotNull(), p).alias(n) for p, n in zip(prints, ("first", "second"), strict=True)))
    counted = members.where("first is not null").groupBy("first", "second")
    classes = keep(counted.agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("copies")), "classes")
    several = classes.where("copies > 1")
    heads = taken.where("vector is not null").withColumns({"first": prints[0], "second": prints[1]})
    heads = heads.join(several, ["first", "second"], "left").where("head is null or head = id").dropDuplicates(["id"])
    heads = keep(heads.select("id", "vector", "within", F.coalesce("copies", F.lit(1)).alias("copies")), "heads")

    most = heads.groupBy("within", F.size("vector").alias("size")).count().groupBy("size").agg(F.max("count").alias("rows")).collect()
    found = None
    for size, largest in most:  # one for each length of vectors
        part = _linked(heads.where(F.size("vector") == size), size, largest, threshold, keep)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return members.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = keep(found, "found")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = totals.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumnRenamed("id", "head")
    out = members.join(several, ["first", "second"], "left").withColumn("head", F.coalesce("head", "id")).join(linked, "head", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return out.select(F.col("id").alias(id_col), n_links.cast("long").alias("n_links"), F.coalesce("component", "head").alias("component_id"))


def _in_cells(entries: DataFrame) -> GroupedData:
    """The entries of each cell together, those of a large cell by two parts at a time."""
    cell = ["within", "block", "cell"]
    parts = entries.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).cast("int").alias("parts"))
    split = entries.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    each = F.sequence(F.lit(0), F.col("parts") - 1)
    two = F.transform(each, lambda k: F.struct(F.least(k, "part").alias("x"), F.greatest(k, "part").alias("y")))
    return split.withColumn("two", F.explode(two)).groupBy(*cell, "two")


def _linked(heads: DataFrame, size: int, largest: int, threshold: float, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(id, links, root)``: parts of each vector's number of links, and for each part one vector that it reaches."""
    borders, axes = block_borders(size), rotation(size)
    budgets = (2 - 2 * threshold + _SPARE) * np.diff(borders) / size
    # About two of three vectors lie in the four cells around zero, so each component more makes cells four times smaller.
    sides = int(np.clip(np.ceil(np.log(max(1, largest) / CELL_ROWS) / np.log(4)), 1, BLOCK_SIZE))

    def matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            scaled = vectors / np.abs(vectors).max(1, keepdims=True)
            exact = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
            texts = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (exact, (exact @ axes).astype(np.float32))]
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "within", "copies"]).columns, *texts], ["id", "within", "copies", "exact", "turned"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = matrix(batch["turned"], np.float32)
            for k, (start, end) in enumerate(pairwise(borders)):
                reach = np.sqrt(budgets[k])
                rows, cells, home = cells_within(turned[:, start : min(end, start + sides)].astype(np.float64), reach, max(2 * reach, 2.0**-6))
                points = pa.array([r.tobytes() for r in turned[:, start:end]], pa.binary())
                columns = [*batch.select(["id", "within"]).columns, points]
                values = [c.take(pa.array(rows)) for c in columns] + [pa.array(np.full(len(rows), k, np.int32)), pa.array(cells), pa.array(home)]
                yield pa.RecordBatch.from_arrays(values, ["id", "within", "points", "block", "cell", "home"])

    def partnered(key: tuple, table: pa.Table) -> pa.Table:
        some, home = np.zeros(len(table), bool), table["home"].to_numpy()
        for a, b in _near(matrix(table["points"], np.float32), home, table["part"].to_numpy(), budgets[key[1].as_py()]):
            some[a] = some[b] = True
        return table.select(["id", "within", "block", "cell", "home"]).filter(pa.array(some))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids, copies, block = table["id"].to_numpy(), table["copies"].to_numpy(), key[1].as_py()
        turned, exact = matrix(table["turned"], np.float32), matrix(table["exact"], np.float64)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        points = turned[:, borders[block] : borders[block + 1]]
        for a, b in _near(points, table["home"].to_numpy(), table["part"].to_numpy(), budgets[block]):
            # Every task must find the same first block, so distances are summed in one and the same way.
            passed = np.add.reduceat((turned[a].astype(np.float64) - turned[b]) ** 2, borders[:-1], axis=1) <= budgets
            linked = passed[:, block] & ~passed[:, :block].any(1)
            linked[linked] = np.einsum("ij,ij->i", exact[a[linked]], exact[b[linked]]) >= threshold
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            moved = np.flatnonzero(root != np.arange(len(ids)))
            root = _forest(len(ids), np.concatenate([a, moved]), np.concatenate([b, root[moved]]))
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": ids[root[some]]})

    within = heads.schema["within"].dataType.simpleString()
    turned = keep(heads.select("id", "vector", "within", "copies").mapInArrow(turn, f"id long, within {within}, copies long, exact binary, turned binary"), f"turned-{size}")
    entries = turned.select("id", "within", "turned").mapInArrow(place, f"id long, within {within}, points binary, block int, cell long, home boolean")
    found = _in_cells(entries).applyInArrow(partnered, f"id long, within {within}, block int, cell long, home boolean")
    likely = keep(found.distinct(), f"likely-{size}")
    return _in_cells(likely.join(turned, ["id", "within"])).applyInArrow(compare, "id long, links long, root long")
