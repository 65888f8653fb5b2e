"""Ad hoc Spark SQL over the CRM tables.

The tables are registered as temporary views named like the tables, with
parent records kept as structs, so a query can say ``Account.Name`` as the
CRM's own query language does. Values are passed as named parameters
(``:stage``), never pasted into the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import tables

ADHOC_TABLES = (
    tables.OPPORTUNITY, tables.FORECAST, tables.LEAD_HISTORY, tables.ACCOUNT, tables.CRM_USER, tables.RECORD_TYPE,
)

# The query the packaged job runs when none is given: won deals per owner
# region and currency, read through the nested parent fields.
DEFAULT_QUERY = """
SELECT Owner.UserRegion__c AS region, CurrencyIsoCode, count(*) AS n_deals, sum(Amount) AS amount
FROM opportunity
WHERE StageName = :stage AND RecordType.Name = :record_type
GROUP BY Owner.UserRegion__c, CurrencyIsoCode
"""
DEFAULT_ARGS = {"stage": "Closed Won", "record_type": "Main Opportunity"}


def register_views(spark: SparkSession, root: str, names: Iterable[str] = ADHOC_TABLES) -> None:
    for name in names:
        tables.read_table(spark, root, name).createOrReplaceTempView(name)


def adhoc_query(
    spark: SparkSession,
    root: str,
    query: str = DEFAULT_QUERY,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``query`` over the CRM views and return its records."""
    register_views(spark, root)
    return spark.sql(query, args=dict(DEFAULT_ARGS if args is None and query == DEFAULT_QUERY else (args or {})))


# How times and dates are written in JSON records: the CRM's wire form, whatever the session's time zone.
WIRE_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'+0000'",
    "dateFormat": "yyyy-MM-dd",
}
OPEN_NEGOTIATIONS = """
SELECT Id, Name, Account, CreatedDate, CloseDate, Amount FROM Opportunity
WHERE StageName = 'Negotiation' AND CurrencyIsoCode = 'EUR'
"""


def json_records(records: DataFrame) -> DataFrame:
    """Each row as one JSON text ``record``, parents nested and nulls written out; its ``Id`` stands beside it if it has one."""
    own = [F.col("Id")] if "Id" in records.columns else []
    return records.select(*own, F.to_json(F.struct("*"), WIRE_JSON).alias("record"))


def adhoc_query_json(spark: SparkSession, root: str, query: str = OPEN_NEGOTIATIONS, args: Mapping[str, object] | None = None) -> DataFrame:
    """The records of ``query`` over the CRM views as nested JSON, as the ``query`` command prints or writes them."""
    return json_records(adhoc_query(spark, root, query, args))
