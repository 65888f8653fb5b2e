"""Whitening of embeddings: vectors on their principal components, each scaled to variance one.

Tasks add up sums, then centred products, of the vectors they read; only those totals
are brought together, so the driver works on one matrix of the vectors' length,
however many vectors there are. Every task gets the few components to project on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from crmlens.llm.eigen import leading_eigenvectors
from crmlens.session import ship_code

# Variances below this part of the largest one are rounding errors.
_LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``sums`` per dimension of the ``count`` fitted vectors, their leading unit ``components`` as rows, and variances.

    ``sums`` is exact for whole numbers below 2^53.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.count)


def finite(vector: Column) -> Column:
    """Whether a vector takes part: not null or empty, and every component a finite number."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(batch: pa.RecordBatch, column: int, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _vectors(rows: DataFrame, vector_col: str, *more: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    return rows.where(finite(vector)).select(vector.alias("vector"), *more)


def _covariance(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """The covariance of ``vectors`` (one column of arrays as long as ``mean``), centred first, divided by ``count``."""
    size = len(mean)
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch, 0, size) - mean
            total += centred.T @ centred
        yield pa.record_batch([pa.array(np.arange(upper[0].size)), pa.array(total[upper])], ["entry", "total"])

    totals = vectors.mapInArrow(products, "entry long, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    out = np.zeros((size, size))
    for entry, total in totals.collect():  # half the square of a vector's length
        row, column = upper[0][entry], upper[1][entry]
        out[row, column] = out[column, row] = total / count
    return out


def fit_whitening(rows: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening | None:
    """The whitening of all vectors in ``rows``; None if there are none.

    Vectors that are null, empty or not finite throughout take no part, and neither do those of another
    length than most (of lengths equally frequent, the larger counts). Directions without variance are
    left out, so fewer ``components`` may be found; equal vectors have none.
    """
    ship_code(rows.sparkSession)
    vectors = _vectors(rows, vector_col)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return None
    size, count = common["length"], common["count"]
    chosen = vectors.where(F.size("vector") == size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += _matrix(batch, 0, size).sum(0)
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(total)], ["entry", "total"])

    sums = np.zeros(size)
    for entry, total in chosen.mapInArrow(add, "entry long, total double").groupBy("entry").agg(F.sum("total")).collect():
        sums[entry] = total
    covariance = _covariance(chosen, sums / count, count)
    variances, axes = leading_eigenvectors(covariance, components)
    real = variances > _LEAST_VARIANCE * max(1e-300, variances[0])
    return Whitening(count, sums, axes[real], variances[real], float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """The rows whose vectors ``model`` fits, with ``out_col``: the vector's place on each component, in standard deviations.

    Rows with a null, empty, not finite or differently long vector are left out. Repeated rows stay, and
    so do other columns; one named ``out_col`` is replaced.
    """
    ship_code(rows.sparkSession)
    size, mean = len(model.sums), model.mean
    axes = (model.components / np.sqrt(model.variances)[:, None]).T
    given = rows.drop(out_col)
    names = [*given.columns, out_col]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_matrix(batch, len(names) - 1, size) - mean) @ axes
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * axes.shape[1])
            lists = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names)

    vector = F.col(vector_col).cast("array<double>")
    fitting = given.where(finite(vector) & (F.size(vector) == size)).select("*", vector.alias("_vector"))
    return fitting.mapInArrow(project, StructType([*given.schema.fields, StructField(out_col, ArrayType(DoubleType()))]))


def covariance_error(whitened: DataFrame, model: Whitening, column: str = "whitened") -> float:
    """The largest difference between an entry of the covariance of ``whitened`` vectors and that of the identity."""
    size = len(model.variances)
    if not size:
        return 0.0
    vectors = whitened.select(F.col(column).alias("vector"))
    means = vectors.select(*(F.avg(F.get("vector", k)) for k in range(size))).first()
    return float(np.abs(_covariance(vectors, np.array(means, np.float64), model.count) - np.eye(size)).max())
