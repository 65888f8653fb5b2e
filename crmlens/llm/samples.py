"""Bounded samples of labelled rows for fitting models, and bounded parts of what tasks read."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.words import drop_encoders


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: the crc32 of its id, written as text, modulo ``folds``. A null id has fold -1."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


def about(df: DataFrame, rows: int, *key: Column) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all, if there are no more.

    Rows of one key are taken together, so it should tell copies apart.
    The choice is the same on every run and needs one count, but no shuffle.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*key), F.lit(1_000_000)) < int(share * 1_000_000) + 1)


def small_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand rows to Python tasks in batches of about ``size`` bytes, unless the session has its own limit.

    Texts and their shingle sets are large, and Spark's default of 64 MB is held several times over for each core.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, size)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time, for steps that take many times the memory of their input.

    Token ids that the worker still keeps from an earlier step are dropped first. At the end, freed memory
    goes back to the system, as the worker may sit idle beside later stages.
    """
    drop_encoders()
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    batch = None
    pa.default_memory_pool().release_unused()
