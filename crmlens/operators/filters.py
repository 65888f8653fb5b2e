"""Record filters of the CRM extracts.

Comparisons are exact: case and surrounding blanks count, as in the CRM's own
query filters, and a null never equals a literal. A "not equal" filter lets
nulls pass (``~eqNullSafe``), so a filter and its negation partition the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.functions.fiscal import DEFAULT_AS_OF, DEFAULT_FISCAL_START_MONTH, in_fiscal_year

WON_STAGE = "Closed Won"
MAIN_RECORD_TYPE = "Main Opportunity"
OWNER_FIELDS = ("Owner", "ownerAssignment")
ENTITY_ID_TYPE = "EntityId"


def main_deals_of_year(
    opportunity: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
    record_type: str = MAIN_RECORD_TYPE,
) -> DataFrame:
    """Deals of the main record type (by the parent's name) closing in the fiscal year."""
    return opportunity.where(
        (F.col("RecordType.Name") == F.lit(record_type))
        & in_fiscal_year(F.col("CloseDate"), as_of, fiscal_start_month)
    )


def is_stage(stage: str = WON_STAGE) -> Column:
    return F.col("StageName") == F.lit(stage)


def won_main_deals(
    opportunity: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
    stage: str = WON_STAGE,
    record_type: str = MAIN_RECORD_TYPE,
) -> DataFrame:
    """Won main deals of the fiscal year; the stage must match exactly."""
    return main_deals_of_year(opportunity, as_of, fiscal_start_month, record_type).where(is_stage(stage))


def not_won_main_deals(
    opportunity: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
    stage: str = WON_STAGE,
    record_type: str = MAIN_RECORD_TYPE,
) -> DataFrame:
    """The year's other main deals: open, lost, null stage and stage variants."""
    return main_deals_of_year(opportunity, as_of, fiscal_start_month, record_type).where(
        ~F.col("StageName").eqNullSafe(F.lit(stage))
    )


def forecasts_with_account(forecast: DataFrame, excluded_accounts: Iterable[str] = ()) -> DataFrame:
    """Forecasts that name an account, optionally leaving some accounts out."""
    out = forecast.where(F.col("Account__c").isNotNull())
    excluded = list(excluded_accounts)
    if excluded:
        out = out.where(~F.col("Account__c").isin(excluded))
    return out


def owner_changes(
    lead_history: DataFrame,
    fields: Iterable[str] = OWNER_FIELDS,
    data_type: str = ENTITY_ID_TYPE,
) -> DataFrame:
    """History rows that record an owner change by id (user or queue)."""
    return lead_history.where(
        F.col("Field").isin(list(fields)) & (F.col("DataType") == F.lit(data_type))
    )


def distinct_by_id(df: DataFrame, key: str = "Id") -> DataFrame:
    """One row per id where repeated rows are exact copies (overlapping fetches)."""
    return df.dropDuplicates([key])
