"""Global positions over a sorted result without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark's ``orderBy``; each
row gets ``monotonically_increasing_id()`` (partition index in the high bits,
row index within the partition in the low bits); the sorted table is
checkpointed to the shared folder so that layout is fixed; and a table of one
row per partition turns the ids into 1-based positions. Only that per-partition
table, bounded by the partition count, is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.session import shared_dir

_ROW_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``name`` column over the whole result."""
    shared_dir(df.sparkSession)
    indexed = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    parts = indexed.groupBy(F.shiftright("_mid", _ROW_BITS).alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    out = indexed.join(F.broadcast(offsets), F.shiftright(F.col("_mid"), _ROW_BITS) == F.col("_pid"))
    position = (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).alias(name)
    return out.select(position, *[F.col(f"`{c}`") for c in df.columns])


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[Column], columns: Sequence[str], name: str = "previous") -> DataFrame:
    """``df`` with a struct of the ``columns`` of the row before it in its ``group``, in ``order``; null for a group's first row.

    Rows are numbered through all groups and each is joined to its number less one, so a group of any
    size is spread evenly over the tasks. Null group values are equal to each other.
    """
    placed = with_global_position(df, [*map(F.col, group), *order], "_at")
    before = placed.select((F.col("_at") + 1).alias("_at"), F.struct(*group).alias("_group"), F.struct(*columns).alias(name))
    same = F.col("_group").eqNullSafe(F.struct(*group))
    joined = placed.join(before, "_at", "left").withColumn(name, F.when(same, F.col(name)))
    return joined.select(*df.columns, name)
