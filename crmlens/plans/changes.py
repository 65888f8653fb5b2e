"""Change-feed jobs over a CRM data set folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crmlens import tables
from crmlens.functions.fiscal import DEFAULT_AS_OF, DEFAULT_FISCAL_START_MONTH
from crmlens.operators import changes, extracts
from crmlens.plans.attribution import attribution_report

# Moment the reconstruction job looks back to when no other is given.
DEFAULT_STATE_AS_OF = dt.datetime(2026, 12, 15)


def _snapshot_and_feed(spark, root):
    return (
        tables.read_table(spark, root, tables.OPPORTUNITY),
        tables.read_table(spark, root, tables.OPPORTUNITY_CHANGE),
    )


def upsert_opportunity_changes(spark: SparkSession, root: str) -> DataFrame:
    """The deal table with the change feed applied: newest version wins, deletes remove."""
    return changes.merge_changes(*_snapshot_and_feed(spark, root))


def opportunity_state_as_of(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_STATE_AS_OF
) -> DataFrame:
    """The deal table as it stood at ``as_of`` (versions up to that time only)."""
    return changes.merge_changes(*_snapshot_and_feed(spark, root), as_of=as_of)


def late_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Feed events delivered after a newer version of the same deal."""
    return changes.late_events(tables.read_table(spark, root, tables.OPPORTUNITY_CHANGE))


def opportunity_stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How deals moved between stages across their versions."""
    return changes.stage_transitions(*_snapshot_and_feed(spark, root))


def report_forecast_attribution_current(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    """Forecast attribution over the deal table brought up to date with the feed."""
    deals = changes.merge_changes(*_snapshot_and_feed(spark, root))
    won = extracts.won_opportunities(deals, as_of, fiscal_start_month)
    fc = extracts.forecasts(tables.read_table(spark, root, tables.FORECAST))
    return attribution_report(won, fc)
