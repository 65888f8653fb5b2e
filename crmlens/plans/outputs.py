"""The jobs run to their written outputs, which are returned.

Each job writes below ``target``, or below a fresh folder in the shared folder
(``spark.checkpoint.dir``) when none is given, and returns the rows read back
from its main output. The other outputs lie beside it (see ``plans.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import tables
from crmlens.plans import deal_table, extracts, jobs
from crmlens.session import fresh_dir
from crmlens.sinks import reports
from crmlens.sources import pages as rp
from crmlens.sources.saved_replies import file_replies
from crmlens.sources.workbooks import sheet_rows


def forecast_attribution(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """'Opportunity Data', 'Forecast Data' and the report itself, 'Final_raw'."""
    target = target or fresh_dir(spark, "forecast-attribution")
    return spark.read.parquet(jobs.run_forecast_attribution(spark, root, target)[jobs.FINAL_RAW])


def forecasts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """'Forecast Data': all forecasts that have an account."""
    target = target or fresh_dir(spark, "forecasts")
    return spark.read.parquet(reports.replace_output(extracts.extract_forecasts(spark, root), target, jobs.FORECAST_DATA))


def lead_owners(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """'Final Output': each lead's last owners, with their roster names."""
    return spark.read.parquet(jobs.run_lead_owners(spark, root, target or fresh_dir(spark, "lead-owners")))


def won_opportunity_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """A folder of JSON Lines files, one document per won deal; returned with the deal's Id."""
    path = jobs.run_won_opportunity_export(spark, root, target or fresh_dir(spark, "won-opportunities"))
    return spark.read.text(path).select(F.get_json_object("value", "$.Id").alias("Id"), F.col("value").alias("doc"))


def merged_deals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The deal table with the change feed applied. Run again on one target, it goes on after the last change applied."""
    merged = deal_table.run_change_merge(spark, root, target or fresh_dir(spark, "deals"))
    return merged.select(tables.read_table(spark, root, tables.OPPORTUNITY).columns)


def off_format_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """'_quarantine': records of reply pages whose creation time is off the wire format."""
    found = rp.off_format_times(tables.read_table(spark, root, tables.API_PAGE))
    return spark.read.parquet(reports.replace_output(found, target or fresh_dir(spark, "quarantine"), "_quarantine"))


def _landed(spark: SparkSession, root: str, target: str | None, query: str) -> DataFrame:
    target = target or fresh_dir(spark, "landing")
    return spark.read.parquet(jobs.run_page_landing(spark, root, target, [query])[query])


def landed_won_opportunities(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The won-deal query's typed table, beside its run status, errors and quarantine."""
    return _landed(spark, root, target, rp.WON_OPPORTUNITIES)


def landed_forecasts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The forecast query's typed table, beside its run status, errors and quarantine."""
    return _landed(spark, root, target, rp.FORECASTS)


def landed_owner_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The owner history query's typed table, beside its run status, errors and quarantine."""
    return _landed(spark, root, target, rp.LEAD_OWNER_HISTORY)


def forecast_attribution_from_pages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The attribution report and its extracts, from typed tables landed below ``landing``."""
    target = target or fresh_dir(spark, "attribution-from-pages")
    paths = jobs.run_forecast_attribution_from_pages(spark, root, f"{target}/landing", target)
    return spark.read.parquet(paths[jobs.FINAL_RAW])


def lead_owners_from_pages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The lead owner report, from the history table landed below ``landing``."""
    target = target or fresh_dir(spark, "lead-owners-from-pages")
    return spark.read.parquet(jobs.run_lead_owners_from_pages(spark, root, f"{target}/landing", target))


def _saved_slices(spark: SparkSession, root: str, folder: str, *marks: str) -> tuple[list[list[str]], dict]:
    """Per mark, the first-page urls that hold it; and how to answer them from the kept replies."""
    replies = tables.read_table(spark, root, tables.SAVED_REPLY)
    urls = replies.where(F.col("url").contains(rp.FIRST_PAGE_MARK)).select("url")
    found = [sorted(r.url for r in urls.where(F.col("url").contains(m)).collect()) for m in marks]
    source = {"fetcher": "crmlens.sources.saved_replies:fetch", "fetch_arg": file_replies(replies, folder), "pause": 0.0}
    return found, source


# What the first url of each query's slices holds.
OPPORTUNITY_SLICES, FORECAST_SLICES = "+FROM+Opportunity+", "+FROM+Forecast__c+"


def live_won_opportunities(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The won-deal query read slice by slice as from the service, its kept replies standing in for it: the typed table.

    Beside it lie the replies, the slices that broke off, and the records with off-format times.
    """
    target = target or fresh_dir(spark, "live-won-opportunities")
    (urls,), source = _saved_slices(spark, root, f"{target}/_filed", OPPORTUNITY_SLICES)
    return spark.read.parquet(jobs.run_live_landing(spark, rp.WON_OPPORTUNITIES, urls, target, **source)[rp.WON_OPPORTUNITIES])


def live_first_pages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """A look at what the service holds: only the first page of each slice of the won-deal query, as typed records."""
    target = target or fresh_dir(spark, "live-first-pages")
    (urls,), source = _saved_slices(spark, root, f"{target}/_filed", OPPORTUNITY_SLICES)
    return spark.read.parquet(jobs.run_live_landing(spark, rp.WON_OPPORTUNITIES, urls, target, max_pages=1, **source)[rp.WON_OPPORTUNITIES])


def live_forecast_attribution(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole attribution job as against the service: both queries are asked, landed below ``landing``, and reported on."""
    target = target or fresh_dir(spark, "live-attribution")
    (won, forecast), source = _saved_slices(spark, root, f"{target}/_filed", OPPORTUNITY_SLICES, FORECAST_SLICES)
    urls = {rp.WON_OPPORTUNITIES: won, rp.FORECASTS: forecast}
    return spark.read.parquet(jobs.run_forecast_attribution_live(spark, urls, f"{target}/landing", target, **source)[jobs.FINAL_RAW])


def deal_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """'history': every version of every deal with its time of validity. Later parts of the feed can be added to it."""
    return spark.read.parquet(deal_table.run_deal_history(spark, root, target or fresh_dir(spark, "deal-history")))


# The earlier of the two lead owner reports that are compared unless another time is given.
EARLIER_RUN = "2026-07-01 00:00:00"


def lead_owner_report_diff(spark: SparkSession, root: str, target: str | None = None, earlier: str = EARLIER_RUN) -> DataFrame:
    """Leads whose SDR owner, sales owner or admin changed since ``earlier``; both reports are kept, each in its own folder."""
    target = target or fresh_dir(spark, "lead-owner-runs")
    jobs.run_lead_owners(spark, root, f"{target}/earlier", before=earlier)
    jobs.run_lead_owners(spark, root, f"{target}/latest")
    return jobs.lead_owner_changes_between_runs(spark, f"{target}/earlier", f"{target}/latest")


def roster_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The staff in the 'Sales Members' sheets of all roster workbooks, and the workbooks that can't be read."""
    return sheet_rows(tables.read_table(spark, root, tables.ROSTER_WORKBOOK))
