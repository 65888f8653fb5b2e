"""Leaf paths and value kinds of schema-free JSON records.

Record shapes vary between queries and even between records (null parents,
list-valued fields), so a query's field list must be read from the records
themselves. Records are held as Spark variants: a merged schema of all of them
tells how deep they are nested, and each level is then unfolded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KIND_NULL = "null"
KIND_OBJECT = "object"
# How Spark's schema of a variant starts, and the JSON kind; all others are numbers.
_KINDS = {"VOID": KIND_NULL, "STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": KIND_OBJECT}


def value_kind(value: Column) -> Column:
    """The JSON kind of a variant: null, string, number, boolean, array or object."""
    schema = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    kind = F.lit("number")
    for start, name in _KINDS.items():
        kind = F.when(schema.startswith(start), name).otherwise(kind)
    return kind


def depth(schema: str) -> int:
    """How many objects lie inside each other in the schema of a variant. Objects inside arrays don't count."""
    deepest, opened = 0, []
    for at, mark in enumerate(schema):
        if mark == "<":
            opened.append(schema[:at].rpartition(" ")[2].rpartition("<")[2])
            if "ARRAY" not in opened:
                deepest = max(deepest, opened.count("OBJECT"))
        elif mark == ">":
            opened.pop()
    return deepest


def json_paths(rows: DataFrame, record_col: str, drop: str = "attributes") -> DataFrame:
    """A row per field at any depth, with its dotted ``path`` and ``kind`` in place of the variant ``record_col``.

    Fields named ``drop`` are left out with all that is in them. Records that are not JSON objects have no fields.
    """
    others = [c for c in rows.columns if c != record_col]
    schema = rows.agg(F.schema_of_variant_agg(record_col)).first()[0]

    def fields(value: Column, path: Column) -> Column:
        inside = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
        kept = F.filter(inside, lambda e: e.key != drop)
        return F.transform(kept, lambda e: F.struct(F.concat(path, e.key).alias("path"), value_kind(e.value).alias("kind"), e.value.alias("value")))

    found = rows.where(value_kind(F.col(record_col)) == KIND_OBJECT).select(*others, F.explode(fields(F.col(record_col), F.lit(""))).alias("_f"))
    for _ in range(depth(schema or "") - 1):
        # Each field stays, and those of an object follow it; only the new ones still carry their value.
        own = F.array(F.struct(F.col("_f.path").alias("path"), F.col("_f.kind").alias("kind"), F.lit(None).cast("variant").alias("value")))
        inner = F.when(F.col("_f.kind") == KIND_OBJECT, fields(F.col("_f.value"), F.concat("_f.path", F.lit("."))))
        found = found.select(*others, F.explode(F.concat(own, F.coalesce(inner, F.array().cast(_FIELDS)))).alias("_f"))
    return found.select(*others, "_f.path", "_f.kind")


_FIELDS = "array<struct<path:string,kind:string,value:variant>>"
