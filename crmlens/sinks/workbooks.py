"""Rendering report rows as spreadsheet workbooks, one or more per group.

Rows are grouped by a key (an owner region, say), sorted, and cut into
workbooks of a bounded number of rows, so a region of any size is spread over
tasks. Each workbook is encoded inside a Spark task (``applyInPandas``). The
result is a DataFrame of ``(group, file_name, n_rows, content)`` that can be
stored as a dataset or written out as files.
"""

from __future__ import annotations

import os
import urllib.parse
import uuid
from collections.abc import Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.functions import xlsx
from crmlens.operators.ordering import with_global_position
from crmlens.session import ship_code

WORKBOOK_SCHEMA = "group string, file_name string, n_rows bigint, content binary"
# Data rows per workbook: few enough for one task's memory, far below what a sheet holds.
WORKBOOK_ROWS = 100_000


def _file_name(prefix: str, group: str | None, number: int) -> str:
    """A name that no other group or number gets; characters unfit for file names become ``=XX``."""
    named = [] if group is None else [urllib.parse.quote(group, safe="").replace("%", "=")]
    return "_".join([prefix, *named, str(number)]) + ".xlsx"


def encode_workbooks(
    df: DataFrame, group_col: str, sheet: str, order: Sequence[str], prefix: str = "report", max_rows: int = WORKBOOK_ROWS
) -> DataFrame:
    """Workbooks per value of ``group_col`` with ``df``'s other columns as sheet ``sheet``.

    A group's rows are sorted by the columns ``order`` and numbered on through
    its workbooks, each of at most ``max_rows`` rows. A null group is a group.
    """
    ship_code(df.sparkSession)
    columns = [c for c in df.columns if c != group_col]
    placed = with_global_position(df, [F.col(group_col), *map(F.col, order)], "_at")
    starts = placed.groupBy(F.col(group_col).alias("_group")).agg(F.min("_at").alias("_start"))
    books = placed.join(starts, F.col(group_col).eqNullSafe(F.col("_group"))).withColumn(
        "_book", F.floor((F.col("_at") - F.col("_start")) / max_rows).cast("long") + 1
    )

    def encode(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_at")
        group = pdf["_group"].iloc[0]
        group = None if pd.isna(group) else str(group)
        values = pdf[columns].astype(object).where(pdf[columns].notna(), None).itertuples(index=False, name=None)
        content = xlsx.encode_workbook({sheet: (columns, values)})
        name = _file_name(prefix, group, int(pdf["_book"].iloc[0]))
        return pd.DataFrame([{"group": group, "file_name": name, "n_rows": len(pdf), "content": content}])

    return books.groupBy("_group", "_book").applyInPandas(encode, WORKBOOK_SCHEMA)


def write_files(workbooks: DataFrame, folder: str) -> None:
    """Write each encoded workbook as a file under ``folder``, a path or URI that all executors share.

    Files are written by the executors holding them, never gathered on the
    driver. Each file is written under a temporary name and then renamed into
    place, so a task lost mid-write leaves no partial workbook and its retry
    simply writes the file again.
    """
    ship_code(workbooks.sparkSession)

    def write(rows) -> None:
        store, target = fs.FileSystem.from_uri(folder if "://" in folder else os.path.abspath(folder.removeprefix("file:")))
        store.create_dir(target)
        for row in rows:
            final = f"{target}/{row.file_name}"
            partial = f"{final}.{uuid.uuid4().hex}.partial"
            with store.open_output_stream(partial) as out:
                out.write(bytes(row.content))
            store.move(partial, final)

    workbooks.select("file_name", "content").foreachPartition(write)


def workbook_index(workbooks: DataFrame) -> DataFrame:
    """The encoded workbooks without their bytes: group, file name, rows, size."""
    return workbooks.select("group", "file_name", "n_rows", F.length("content").alias("bytes"))
