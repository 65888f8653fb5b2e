"""Sales and forecast metrics over a CRM data set folder.

Amounts of different currencies are never converted or added together: every
money aggregate is grouped by its currency.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlens import tables
from crmlens.functions.fiscal import DEFAULT_AS_OF, DEFAULT_FISCAL_START_MONTH, in_fiscal_year
from crmlens.operators import extracts, filters
from crmlens.operators.attribution import TOTAL_TYPE


def won_revenue_by_owner_currency(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Won main revenue of the fiscal year per deal owner and currency."""
    won = extracts.won_opportunities(tables.read_table(spark, root, tables.OPPORTUNITY), as_of, fiscal_start_month)
    return won.groupBy("OwnerId", "CurrencyIsoCode").agg(
        F.max("Owner_Name").alias("owner_name"),
        F.count(F.lit(1)).alias("n_deals"),
        F.sum("Amount").cast(TOTAL_TYPE).alias("revenue"),
    )


def open_deals_by_stage_currency(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Open and lost main deals of the fiscal year by stage as written and currency."""
    deals = filters.not_won_main_deals(tables.read_table(spark, root, tables.OPPORTUNITY), as_of, fiscal_start_month)
    return deals.groupBy("StageName", "CurrencyIsoCode").agg(
        F.count(F.lit(1)).alias("n_deals"), F.sum("Amount").cast(TOTAL_TYPE).alias("amount")
    )


def _forecasts(spark, root):
    return filters.forecasts_with_account(tables.read_table(spark, root, tables.FORECAST))


def forecast_by_account_month(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows and amounts per account, forecast month and currency."""
    return _forecasts(spark, root).groupBy(
        "Account__c", F.trunc("Date__c", "month").alias("month"), "CurrencyIsoCode"
    ).agg(F.count(F.lit(1)).alias("n_forecasts"), F.sum("Amount__c").cast(TOTAL_TYPE).alias("amount"))


def top_accounts_by_forecast(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k accounts with the largest forecast totals in each currency."""
    fc = _forecasts(spark, root).where(F.col("CurrencyIsoCode").isNotNull() & F.col("Amount__c").isNotNull())
    totals = fc.groupBy("CurrencyIsoCode", "Account__c").agg(F.sum("Amount__c").cast(TOTAL_TYPE).alias("total"))
    order = Window.partitionBy("CurrencyIsoCode").orderBy(F.col("total").desc(), F.col("Account__c").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("CurrencyIsoCode", "rank", "Account__c", "total")


def forecast_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of forecast amounts per currency.

    ``percentile_approx`` returns observed values with rank error at most
    ``n / accuracy``.
    """
    fc = tables.read_table(spark, root, tables.FORECAST).where(
        F.col("CurrencyIsoCode").isNotNull() & F.col("Amount__c").isNotNull()
    )
    agg = fc.groupBy("CurrencyIsoCode").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Amount__c", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "CurrencyIsoCode",
        "n",
        *[F.get(F.col("_p"), i).cast("decimal(18,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_distinct_forecast_accounts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts with forecasts per forecast month, exact row counts."""
    fc = _forecasts(spark, root).where(F.col("Date__c").isNotNull())
    return fc.groupBy(F.trunc("Date__c", "month").alias("month")).agg(
        F.approx_count_distinct("Account__c", rsd).alias("approx_accounts"),
        F.count(F.lit(1)).alias("n_forecasts"),
    )


def _amount(name: str, condition: Column | None = None) -> Column:
    """The sum of a money column, 0 if there is nothing to add up."""
    value = F.col(name) if condition is None else F.when(condition, F.col(name))
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_TYPE)


def forecast_vs_won_revenue(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """What was forecast for each account, month and currency of the fiscal year, and what was won.

    Won deals count in the month of their close, forecasts in the month that they are for.
    """
    won = filters.won_main_deals(tables.read_table(spark, root, tables.OPPORTUNITY), as_of, fiscal_start_month)
    fc = tables.read_table(spark, root, tables.FORECAST).where(in_fiscal_year(F.col("Date__c"), as_of, fiscal_start_month))
    sides = won.select("AccountId", F.trunc("CloseDate", "month").alias("month"), "CurrencyIsoCode", F.col("Amount").alias("won")).unionByName(
        fc.select(F.col("Account__c").alias("AccountId"), F.trunc("Date__c", "month").alias("month"), "CurrencyIsoCode", F.col("Amount__c").alias("forecast")),
        allowMissingColumns=True,
    )
    totals = sides.where("AccountId is not null and CurrencyIsoCode is not null").groupBy("AccountId", "month", "CurrencyIsoCode")
    both = totals.agg(_amount("forecast").alias("forecast_amount"), _amount("won").alias("won_revenue"))
    return both.withColumn("difference", (F.col("won_revenue") - F.col("forecast_amount")).cast(TOTAL_TYPE))


def report_open_deals_and_forecasts(
    spark: SparkSession,
    root: str,
    excluded_accounts: Iterable[str] = extracts.DEFAULT_EXCLUDED_ACCOUNTS,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """The fiscal year's open and lost deals beside their accounts' forecasts for the year, by business line and currency.

    ``excluded_accounts`` lose their forecasts, not their deals.
    """
    deals = extracts.not_won_opportunities(tables.read_table(spark, root, tables.OPPORTUNITY), as_of, fiscal_start_month)
    fc = extracts.forecasts(tables.read_table(spark, root, tables.FORECAST), excluded_accounts)
    fc = fc.where(in_fiscal_year(F.col("Date__c"), as_of, fiscal_start_month))
    lost = F.coalesce(F.col("StageName") == "Closed Lost", F.lit(False))
    kind = F.when(lost, "lost").otherwise("open")
    sides = deals.select("AccountId", "BusinessLine__c", "CurrencyIsoCode", kind.alias("kind"), "Amount").unionByName(
        fc.select(
            F.col("Account__c").alias("AccountId"), F.col("Business_line__c").alias("BusinessLine__c"), "CurrencyIsoCode",
            F.lit("forecast").alias("kind"), F.col("Amount__c").alias("Amount"),
        )
    )
    figures = []
    for name, total in (("open", "open_amount"), ("lost", "lost_amount"), ("forecast", "forecast_amount")):
        own = F.col("kind") == name
        figures += [F.count(F.when(own, 1)).alias("n_forecasts" if name == "forecast" else f"n_{name}"), _amount("Amount", own).alias(total)]
    return sides.where("AccountId is not null").groupBy("AccountId", "BusinessLine__c", "CurrencyIsoCode").agg(*figures)
