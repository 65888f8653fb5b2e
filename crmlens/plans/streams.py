"""The streaming jobs run over a CRM data set folder until its tables are consumed.

Each call streams the table's files into a fresh output and checkpoint folder
under the shared folder (``spark.checkpoint.dir``) and returns the final
output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlens import tables
from crmlens.session import fresh_dir
from crmlens.streaming import jobs


def _dirs(spark, label):
    base = fresh_dir(spark, label)
    return f"{base}/output", f"{base}/checkpoint"


def stream_change_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The deal change feed delivered once per event despite redeliveries."""
    out, ck = _dirs(spark, "change-dedupe")
    return jobs.run_change_dedupe(tables.stream_table(spark, root, tables.OPPORTUNITY_CHANGE), out, ck)


def stream_lead_owners(spark: SparkSession, root: str) -> DataFrame:
    """The lead owner report kept current while history rows stream in."""
    out, ck = _dirs(spark, "lead-owners")
    history = tables.stream_table(spark, root, tables.LEAD_HISTORY)
    return jobs.run_lead_owners(history, tables.read_table(spark, root, tables.SALES_MEMBER), out, ck)


def stream_forecast_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The attribution report kept current while forecasts stream in against static deals."""
    out, ck = _dirs(spark, "forecast-attribution")
    won = jobs.won_deals(tables.read_table(spark, root, tables.OPPORTUNITY))
    return jobs.run_forecast_attribution(tables.stream_table(spark, root, tables.FORECAST), won, out, ck)


def stream_reply_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed reply records released run by run once each run's chain is complete."""
    out, ck = _dirs(spark, "reply-ingest")
    return jobs.run_reply_ingest(tables.stream_table(spark, root, tables.API_PAGE), out, ck)
