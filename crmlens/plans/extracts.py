"""Extract jobs over a CRM data set folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import tables
from crmlens.functions.fiscal import DEFAULT_AS_OF, DEFAULT_FISCAL_START_MONTH
from crmlens.functions.flatten import flatten
from crmlens.operators import extracts, filters
from crmlens.operators.relations import attach_parent_chain


def extract_won_opportunities(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Won main deals closing in the fiscal year, in the report's 14 columns."""
    return extracts.won_opportunities(tables.read_table(spark, root, tables.OPPORTUNITY), as_of, fiscal_start_month)


def extract_not_won_opportunities(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """The fiscal year's other main deals (open, lost, null or variant stages)."""
    return extracts.not_won_opportunities(
        tables.read_table(spark, root, tables.OPPORTUNITY), as_of, fiscal_start_month
    )


def extract_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts with an account, of any date, in 12 columns."""
    return extracts.forecasts(tables.read_table(spark, root, tables.FORECAST))


def extract_forecasts_excluding(
    spark: SparkSession,
    root: str,
    excluded_accounts: Iterable[str] = extracts.DEFAULT_EXCLUDED_ACCOUNTS,
) -> DataFrame:
    """Forecasts with an account, leaving out the given accounts (exact ids)."""
    return extracts.forecasts(tables.read_table(spark, root, tables.FORECAST), excluded_accounts)


def extract_owner_history(spark: SparkSession, root: str) -> DataFrame:
    """Owner changes by id with the lead's owner fields, one row per history Id."""
    return extracts.owner_history(tables.read_table(spark, root, tables.LEAD_HISTORY))


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    """All lead history rows with every nested leaf as a column, metadata removed."""
    return flatten(tables.read_table(spark, root, tables.LEAD_HISTORY))


def forecasts_with_account_owner(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts with their account and the account owner's name, from the parent tables.

    Two chained parent lookups (forecast -> account -> user), as the CRM
    resolves ``Account__r.Owner.Name``; null or unknown parents give nulls.
    """
    fc = filters.forecasts_with_account(tables.read_table(spark, root, tables.FORECAST))
    joined = attach_parent_chain(
        fc.select("Id", "Account__c", "CreatedDate", "Amount__c", "CurrencyIsoCode"),
        [
            ("Account__c", tables.read_table(spark, root, tables.ACCOUNT), "Account", ("Name", "Region__c", "OwnerId")),
            ("Account.OwnerId", tables.read_table(spark, root, tables.CRM_USER), "Owner", ("Name", "UserRegion__c")),
        ],
    )
    return joined.select(
        "Id", "Account__c", "CreatedDate", "Amount__c", "CurrencyIsoCode",
        F.col("Account.Name").alias("Account_Name"),
        F.col("Account.Region__c").alias("Account_Region__c"),
        F.col("Account.OwnerId").alias("Account_OwnerId"),
        F.col("Account.Owner.Name").alias("Account_Owner_Name"),
        F.col("Account.Owner.UserRegion__c").alias("Account_Owner_UserRegion__c"),
    )
