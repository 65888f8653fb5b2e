"""The report extracts: filtered CRM records flattened to the reports' columns.

Each select list is the set of dotted paths the report queries ask the CRM
for; the flattened column name is the path with dots as underscores.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.functions.fiscal import DEFAULT_AS_OF, DEFAULT_FISCAL_START_MONTH
from crmlens.operators import filters

# Fields of the won-deal extract, in report order.
WON_OPPORTUNITY_FIELDS = (
    "Id", "AccountId", "Account.Name", "Name", "StageName", "CreatedDate", "CloseDate", "Amount",
    "OwnerId", "Owner.Name", "Owner.UserRegion__c", "CurrencyIsoCode", "Type", "Ramp_up_time_years__c",
)
# The other deals of the year also carry their business line.
NOT_WON_OPPORTUNITY_FIELDS = WON_OPPORTUNITY_FIELDS + ("BusinessLine__c",)
# Fields of the forecast extract.
FORECAST_FIELDS = (
    "Id", "Account__c", "Account__r.Name", "CreatedDate", "Date__c", "Amount__c", "CreatedById",
    "CreatedBy.Name", "Account__r.Region__c", "CurrencyIsoCode", "Business_line__c", "Product_Family__c",
)
# Fields of the lead owner history extract.
OWNER_HISTORY_FIELDS = (
    "Id", "LeadId", "Field", "OldValue", "NewValue", "DataType", "CreatedById", "CreatedDate",
    "Lead.SDROwner__c", "Lead.SalesOwner__c", "Lead.OwnerId", "Lead.Owner.Name",
)

# The key account, whose forecasts the excluding extract leaves out by default.
DEFAULT_EXCLUDED_ACCOUNTS = ("001Hv0000000000AAA",)


def flat_name(path: str, sep: str = "_") -> str:
    return path.replace(".", sep)


def field(path: str) -> Column:
    return F.col(".".join(f"`{p}`" for p in path.split(".")))


def select_fields(df: DataFrame, paths: Sequence[str], sep: str = "_") -> DataFrame:
    """Own fields and parent paths as flat columns; a null parent gives null leaves."""
    return df.select(*[field(p).alias(flat_name(p, sep)) for p in paths])


def won_opportunities(
    opportunity: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    return select_fields(filters.won_main_deals(opportunity, as_of, fiscal_start_month), WON_OPPORTUNITY_FIELDS)


def not_won_opportunities(
    opportunity: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    return select_fields(
        filters.not_won_main_deals(opportunity, as_of, fiscal_start_month), NOT_WON_OPPORTUNITY_FIELDS
    )


def forecasts(forecast: DataFrame, excluded_accounts: Iterable[str] = ()) -> DataFrame:
    return select_fields(filters.forecasts_with_account(forecast, excluded_accounts), FORECAST_FIELDS)


def owner_history(lead_history: DataFrame) -> DataFrame:
    """Owner changes by id, one row per history Id, with the lead's owner fields."""
    rows = filters.distinct_by_id(filters.owner_changes(lead_history))
    return select_fields(rows, OWNER_HISTORY_FIELDS)
