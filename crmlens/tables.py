"""Locating and reading the CRM tables.

A data set is a folder holding one Parquet table per entity
(``<root>/<name>.parquet``, a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OPPORTUNITY = "opportunity"
OPPORTUNITY_CHANGE = "opportunity_change"
FORECAST = "forecast"
LEAD_HISTORY = "lead_history"
SALES_MEMBER = "sales_member"
ACCOUNT = "account"
CRM_USER = "crm_user"
RECORD_TYPE = "record_type"
API_PAGE = "api_page"
SAVED_REPLY = "saved_reply"
ROSTER_WORKBOOK = "roster_workbook"

CRM_TABLES = (
    OPPORTUNITY,
    OPPORTUNITY_CHANGE,
    FORECAST,
    LEAD_HISTORY,
    SALES_MEMBER,
    ACCOUNT,
    CRM_USER,
    RECORD_TYPE,
    API_PAGE,
    SAVED_REPLY,
    ROSTER_WORKBOOK,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table.

    The file source wants a folder or a glob, so the table location is given as
    a glob that matches either the single file or the part files of a folder.
    New part files dropped into a table folder arrive as new micro-batches.
    """
    if schema is None:
        schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(table_path(root, name) + "*")
