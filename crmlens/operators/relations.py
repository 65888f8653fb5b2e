"""Parent lookups and batch unions over CRM tables.

When parents arrive as their own tables rather than nested in the child
records, a parent path such as ``Account.Name`` becomes a left join on the
foreign key with the parent's fields packed in a struct named like the
relation, so downstream code reads ``Account.Name`` either way. A missing
parent (null key or no match) gives a null struct. Parent tables are keyed by
``Id``; a duplicated parent id would multiply child rows, so parents are
reduced to one row per id first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_parent(
    child: DataFrame, foreign_key: str, parent: DataFrame, relation: str, fields: Sequence[str]
) -> DataFrame:
    """``child`` with a ``relation`` struct of the parent's ``fields`` (null without a parent)."""
    one_per_id = parent.groupBy(F.col("Id").alias(f"_{relation}_id")).agg(
        F.first(F.struct(*[F.col(f) for f in fields]), ignorenulls=True).alias(f"_{relation}")
    )
    joined = child.join(one_per_id, F.col(foreign_key) == F.col(f"_{relation}_id"), "left")
    return joined.withColumn(relation, F.col(f"_{relation}")).drop(f"_{relation}_id", f"_{relation}")


def attach_parent_chain(
    child: DataFrame,
    hops: Sequence[tuple[str, DataFrame, str, Sequence[str]]],
) -> DataFrame:
    """Follow several parent hops; each hop's key may be a path into the previous relation.

    ``hops`` are ``(foreign key path, parent table, relation name, fields)``;
    the relation of hop ``i + 1`` is nested into the struct of hop ``i``.
    """
    out = child
    names: list[str] = []
    for key, parent, relation, fields in hops:
        out = attach_parent(out, key, parent, "_hop", fields)
        names.append(relation)
        path = ".".join(names[:-1])
        if not path:
            out = out.withColumnRenamed("_hop", relation)
        else:
            top = names[0]
            out = out.withColumn(top, _with_nested(F.col(top), names[1:], F.col("_hop"))).drop("_hop")
    return out


def _with_nested(struct_col, path: list[str], value):
    if len(path) == 1:
        return F.when(struct_col.isNull(), F.lit(None)).otherwise(struct_col.withField(path[0], value))
    inner = _with_nested(struct_col.getField(path[0]), path[1:], value)
    return F.when(struct_col.isNull(), F.lit(None)).otherwise(struct_col.withField(path[0], inner))


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
