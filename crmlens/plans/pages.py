"""Jobs over the landed reply pages (``api_page``) of a CRM data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import tables
from crmlens.operators import filters, ownership
from crmlens.plans.attribution import attribution_report
from crmlens.sources import pages as rp


def _pages(spark, root):
    return tables.read_table(spark, root, tables.API_PAGE)


def reply_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per landed query run: whether its page chain is complete, with page and record counts."""
    return rp.run_status(_pages(spark, root))


def reply_page_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error replies received while landing runs, with the service's error code."""
    return rp.error_replies(_pages(spark, root))


def unnest_page_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each page's first good reply, with its provenance."""
    return rp.unnested_records(_pages(spark, root))


def infer_record_schema(spark: SparkSession, root: str) -> DataFrame:
    """Flattened field list and JSON kinds of each query's records."""
    return rp.inferred_schema(_pages(spark, root))


def validate_wire_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Records whose creation time is not in the exact wire format (quarantined)."""
    return rp.off_format_times(_pages(spark, root))


def won_opportunities_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """The won-opportunity query's complete runs as a typed, flattened table."""
    return rp.landed_table(_pages(spark, root), rp.WON_OPPORTUNITIES)


def forecasts_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """The forecast query's complete runs as a typed, flattened table."""
    return rp.landed_table(_pages(spark, root), rp.FORECASTS)


def owner_history_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """The lead owner history query's complete runs (all pages) as a typed table."""
    return rp.landed_table(_pages(spark, root), rp.LEAD_OWNER_HISTORY)


def report_forecast_attribution_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """The attribution report from landed pages: the won-deal and forecast queries' tables."""
    pages = _pages(spark, root)
    completeness = rp.run_completeness(pages)
    won = rp.landed_table(pages, rp.WON_OPPORTUNITIES, completeness)
    return attribution_report(won, rp.landed_table(pages, rp.FORECASTS, completeness))


def report_lead_owners_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """The lead owner report from landed history pages and the roster."""
    history = rp.landed_table(_pages(spark, root), rp.LEAD_OWNER_HISTORY)
    rows = filters.owner_changes(history).where(F.col("LeadId").isNotNull())
    return ownership.lead_owners(rows, tables.read_table(spark, root, tables.SALES_MEMBER))
