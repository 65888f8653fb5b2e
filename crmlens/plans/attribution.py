"""Forecast attribution jobs over a CRM data set folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import tables
from crmlens.functions.fiscal import DEFAULT_AS_OF, DEFAULT_FISCAL_START_MONTH, month_ends
from crmlens.operators import attribution, extracts

# Report labels of the deal columns, in report order: (report column, extract column).
REPORT_DEAL_COLUMNS = (
    ("Oppo_Id", "Id"),
    ("AccountId", "AccountId"),
    ("Account_Name", "Account_Name"),
    ("Oppo_Name", "Name"),
    ("StageName", "StageName"),
    ("Oppo_Created_Date", "CreatedDate"),
    ("Oppo_Close_Date", "CloseDate"),
    ("Oppo_Revenue", "Amount"),
    ("Oppo_Owner_Id", "OwnerId"),
    ("Oppo_Owner", "Owner_Name"),
    ("CurrencyIsoCode", "CurrencyIsoCode"),
    ("Oppo_Type", "Type"),
    ("Ramp_up_time_years__c", "Ramp_up_time_years__c"),
)
REPORT_COLUMNS = tuple(name for name, _ in REPORT_DEAL_COLUMNS) + (
    "Forecast_Type",
    "Attributable_Forecasts",
    "Not_Attributable_Forecasts",
)


def attribution_report(won: DataFrame, forecasts: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """The 16-column attribution report from the won-deal and forecast extracts.

    ``days`` (forecast day totals) may stand in for ``forecasts``.
    """
    rows = attribution.attribution_rows(won, forecasts, days)
    return rows.select(
        *[F.col(src).alias(name) for name, src in REPORT_DEAL_COLUMNS],
        "Forecast_Type",
        "Attributable_Forecasts",
        "Not_Attributable_Forecasts",
    )


def _inputs(spark, root, as_of, fiscal_start_month):
    won = extracts.won_opportunities(tables.read_table(spark, root, tables.OPPORTUNITY), as_of, fiscal_start_month)
    fc = extracts.forecasts(tables.read_table(spark, root, tables.FORECAST))
    return won, fc


def report_forecast_attribution(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Each won main deal of the year with its label and forecast totals per side."""
    return attribution_report(*_inputs(spark, root, as_of, fiscal_start_month))


def forecast_attribution_by_currency(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """One labelled row per won deal and forecast currency, no cross product."""
    rows = attribution.attribution_by_currency(*_inputs(spark, root, as_of, fiscal_start_month))
    return rows.select(
        F.col("Id").alias("Oppo_Id"),
        "Forecast_Currency",
        "Forecast_Type",
        "Attributable_Forecasts",
        "Not_Attributable_Forecasts",
    )


def won_deal_forecast_labels(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Each won deal's forecast counts on both sides of its close and its label."""
    won, fc = _inputs(spark, root, as_of, fiscal_start_month)
    return attribution.deal_labels(won, fc).select(
        "Id", "AccountId", "CloseDate", "n_attributable", "n_not_attributable", "Forecast_Type"
    )


PAIR_COLUMNS = ("OpportunityId", "Id", "Account__c", "CreatedDate", "Date__c", "Amount__c", "CurrencyIsoCode", "CreatedById")


def attributable_forecast_pairs(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Every forecast attributable to each won deal, tagged with the deal's id."""
    won, fc = _inputs(spark, root, as_of, fiscal_start_month)
    return attribution.attributable_pairs(won, fc).select(*PAIR_COLUMNS)


def not_attributable_forecast_pairs(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Every earlier forecast on each won deal's account, tagged with the deal's id."""
    won, fc = _inputs(spark, root, as_of, fiscal_start_month)
    return attribution.not_attributable_pairs(won, fc).select(*PAIR_COLUMNS)


def attribution_fanout_audit(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Per won deal: currency totals on each side and the report rows they make."""
    counted = attribution.side_currency_counts(*_inputs(spark, root, as_of, fiscal_start_month))
    a, b = F.col("attributable_currencies"), F.col("not_attributable_currencies")
    return counted.select(
        "Id", a, b, (F.greatest(a, F.lit(1)) * F.greatest(b, F.lit(1))).alias("report_rows")
    )


def first_forecast_after_close(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """For won deals with an attributable forecast: when the first came, days after close."""
    won, fc = _inputs(spark, root, as_of, fiscal_start_month)
    first = attribution.first_attributable(won, fc)
    return won.join(first, attribution.POINT_KEY).select(
        "Id",
        "CloseDate",
        "first_forecast_at",
        F.datediff(F.to_date("first_forecast_at"), F.col("CloseDate")).cast("int").alias("days_after_close"),
        "n_same_time",
    )


def forecast_attribution_by_region(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Won deals and revenue by owner region, forecast label and deal currency."""
    won, fc = _inputs(spark, root, as_of, fiscal_start_month)
    labelled = attribution.deal_labels(won, fc)
    return labelled.groupBy(
        F.col("Owner_UserRegion__c").alias("UserRegion__c"), "Forecast_Type", "CurrencyIsoCode"
    ).agg(F.count(F.lit(1)).alias("n_deals"), F.sum("Amount").cast(attribution.TOTAL_TYPE).alias("revenue"))


def attribution_currency_mismatch(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Attributable forecasts in another currency than their won deal's, per currency."""
    rows = attribution.attributable_currencies(*_inputs(spark, root, as_of, fiscal_start_month))
    return rows.where(
        F.col("CurrencyIsoCode").isNotNull() & (F.col("CurrencyIsoCode") != F.col("forecast_currency"))
    ).select(
        "Id",
        F.col("CurrencyIsoCode").alias("deal_currency"),
        "forecast_currency",
        "n_forecasts",
        F.col("forecast_amount").alias("amount"),
    )


def account_forecast_coverage(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Accounts with won deals: their forecasts, and those after the first won close."""
    won, fc = _inputs(spark, root, as_of, fiscal_start_month)
    accounts = won.where(F.col("AccountId").isNotNull()).groupBy("AccountId").agg(
        F.count(F.lit(1)).alias("n_won_deals"), F.min("CloseDate").alias("_first_close")
    )
    per_day = fc.groupBy(F.col("Account__c").alias("AccountId"), F.to_date("CreatedDate").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = accounts.join(per_day, "AccountId", "left")
    return joined.groupBy("AccountId", "n_won_deals").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_forecasts"),
        F.coalesce(F.sum(F.when(F.col("_day") >= F.col("_first_close"), F.col("_n"))), F.lit(0)).alias("n_after_close"),
    ).select("AccountId", "n_won_deals", "n_forecasts", "n_after_close")


def forecast_labels_by_month_end(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Won deals per forecast label at each month end of the fiscal year.

    At each month end, the deals closed by then are labelled using only the
    forecasts created by then, showing how labels move as forecasts arrive.
    """
    won, fc = _inputs(spark, root, as_of, fiscal_start_month)
    ends = month_ends(as_of, fiscal_start_month)
    cutoffs = [end + dt.timedelta(days=1) for end in ends]
    labels = attribution.labels_at_cutoffs(won, fc, cutoffs)
    return labels.groupBy(F.date_sub("cutoff", 1).alias("month_end"), "Forecast_Type").agg(
        F.count(F.lit(1)).alias("n_deals")
    )
