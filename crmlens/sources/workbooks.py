"""Reading a named sheet from many spreadsheet workbooks.

Workbooks come as files in a folder or as the rows of a table that holds their
bytes. Each task decodes its workbooks one by one with the values-only codec and
yields the sheet's rows with their position. Values arrive as text and are cast to
the requested schema by Spark.

A workbook that can't be read gives one row that says why, so damaged files are
seen and the others still count. One without the sheet gives no rows.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmlens.functions import xlsx
from crmlens.session import ship_code

ROSTER_SHEET = "Sales Members"
ROSTER_SCHEMA = "_ bigint, Id string, Name string, Team string"
_ROWS = 5000  # rows of a sheet that leave a task at once
# What damaged or foreign files raise while their parts are looked for, unpacked and parsed.
_DAMAGE = (zipfile.BadZipFile, zlib.error, ParseError, KeyError, IndexError, ValueError, EOFError, NotImplementedError, StopIteration, RuntimeError)


def _sheet_records(content: bytes, sheet: str, names: list[str]) -> Iterator[tuple]:
    """``(position, value of each name)`` for the rows below the header that aren't empty."""
    rows = xlsx.read_sheet_rows(content, sheet)
    places = {name: at for at, name in enumerate(next(rows, [])) if name is not None}
    for position, values in enumerate(rows):
        if any(v is not None for v in values):
            yield position, *(values[places[n]] if places.get(n, len(values)) < len(values) else None for n in names)


def sheet_rows(
    workbooks: DataFrame,
    sheet: str = ROSTER_SHEET,
    schema: str | StructType = ROSTER_SCHEMA,
    name_col: str = "file_name",
    content_col: str = "content",
) -> DataFrame:
    """Rows of ``sheet`` from every workbook in ``content_col``.

    The first sheet row is the header; columns are matched to ``schema`` by name, and one that a workbook
    lacks is null there. Adds ``workbook`` (its name), ``position`` (0-based data row) and ``error``, which
    is null but in the one row of a workbook that can't be read. A value that doesn't fit its type is null.
    """
    ship_code(workbooks.sparkSession)
    fields = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields
    names = [f.name for f in fields]
    values = [f"v{k}" for k in range(len(names))]
    columns = ["workbook", "position", "error", *values]
    kinds = pa.schema([pa.field(c, pa.int32() if c == "position" else pa.string()) for c in columns])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held: list[tuple] = []
                try:
                    if sheet in xlsx.sheet_names(content.as_py() or b""):
                        for position, *record in _sheet_records(content.as_py(), sheet, names):
                            held.append((name, position, None, *record))
                except _DAMAGE as error:
                    held = [(name, None, f"{type(error).__name__}: {error}", *[None] * len(names))]
                for at in range(0, len(held), _ROWS):
                    yield batch_of(held[at : at + _ROWS])

    raw = "workbook string, position int, error string" + "".join(f", {v} string" for v in values)
    decoded = workbooks.select(F.col(name_col).cast("string"), F.col(content_col)).mapInArrow(decode, raw)
    typed = [F.col(v).try_cast(f.dataType).alias(f.name) for v, f in zip(values, fields, strict=True)]
    return decoded.select(*typed, "workbook", "position", "error")


def read_sheet(spark: SparkSession, path: str, sheet: str = ROSTER_SHEET, schema: str | StructType = ROSTER_SCHEMA) -> DataFrame:
    """``sheet_rows`` of the ``.xlsx`` files under ``path``, a folder or glob; ``workbook`` is the file's path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    return sheet_rows(files, sheet, schema, "path")
