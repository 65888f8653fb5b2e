"""Data-quality audits of the CRM tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import tables

# The CRM's standard deal stages, in pipeline order.
STANDARD_STAGES = (
    "Prospecting", "Qualification", "Needs Analysis", "Proposal", "Negotiation", "Closed Won", "Closed Lost",
)


def stage_value_audit(spark: SparkSession, root: str, stages=STANDARD_STAGES) -> DataFrame:
    """Deals whose stage equals a standard stage only after trimming blanks and ignoring case.

    Exact stage filters silently miss such deals.
    """
    canon = F.create_map(*[x for s in stages for x in (F.lit(s.lower()), F.lit(s))])
    deals = tables.read_table(spark, root, tables.OPPORTUNITY).where(
        F.col("StageName").isNotNull() & ~F.col("StageName").isin(list(stages))
    )
    folded = F.lower(F.regexp_replace("StageName", r"(?U)^\s+|\s+$", ""))
    return (
        deals.select("Id", "StageName", canon[folded].alias("canonical_stage"))
        .where(F.col("canonical_stage").isNotNull())
    )


# (child table, reference column, parent table)
REFERENCES = (
    (tables.OPPORTUNITY, "AccountId", tables.ACCOUNT),
    (tables.OPPORTUNITY, "OwnerId", tables.CRM_USER),
    (tables.OPPORTUNITY, "RecordTypeId", tables.RECORD_TYPE),
    (tables.FORECAST, "Account__c", tables.ACCOUNT),
    (tables.FORECAST, "CreatedById", tables.CRM_USER),
)


def parent_reference_check(spark: SparkSession, root: str, references=REFERENCES) -> DataFrame:
    """References from deals and forecasts to parents that do not exist (nulls are fine)."""
    parts = []
    for child, column, parent in references:
        ids = tables.read_table(spark, root, parent).select(F.col("Id").alias("_pid"))
        refs = tables.read_table(spark, root, child).where(F.col(column).isNotNull())
        orphans = refs.join(ids, F.col(column) == F.col("_pid"), "left_anti")
        parts.append(
            orphans.select(
                F.lit(child).alias("source"),
                F.col("Id").alias("record_id"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
