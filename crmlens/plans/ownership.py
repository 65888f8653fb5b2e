"""Lead ownership jobs over a CRM data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import tables
from crmlens.operators import filters, ownership
from crmlens.operators.ordering import with_global_position


def _history(spark, root):
    return tables.read_table(spark, root, tables.LEAD_HISTORY)


def _roster(spark, root):
    return tables.read_table(spark, root, tables.SALES_MEMBER)


def report_lead_owners(spark: SparkSession, root: str) -> DataFrame:
    """Each lead's last SDR owner, sales owner and admin, with roster names.

    Within-team handovers keep the outgoing owner (the old value is written
    after the new one).
    """
    return ownership.lead_owners(ownership.owner_rows(_history(spark, root)), _roster(spark, root))


def report_lead_owners_latest(spark: SparkSession, root: str) -> DataFrame:
    """The lead owner report with the incoming owner of a handover winning."""
    return ownership.lead_owners(
        ownership.owner_rows(_history(spark, root)), _roster(spark, root), prefer=ownership.PREFER_NEW
    )


def owner_changes_with_teams(spark: SparkSession, root: str) -> DataFrame:
    """Owner changes with the roster team of the new and of the old value.

    A value listed k times on the roster yields k rows, as a plain left join does.
    """
    rows = filters.distinct_by_id(ownership.owner_rows(_history(spark, root), keep_null_lead=True))
    roster = _roster(spark, root)
    new = roster.select(F.col("Id").alias("_nid"), F.col("Team").alias("NewValueTeam"))
    old = roster.select(F.col("Id").alias("_oid"), F.col("Team").alias("OldValueTeam"))
    return (
        rows.join(new, F.col("NewValue") == F.col("_nid"), "left")
        .join(old, F.col("OldValue") == F.col("_oid"), "left")
        .select("Id", "LeadId", "CreatedDate", "OldValue", "NewValue", "NewValueTeam", "OldValueTeam")
    )


def lead_owner_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Each owner change as its assignments: slot 0 new value, slot 1 old value."""
    rows = filters.distinct_by_id(ownership.owner_rows(_history(spark, root)))
    return ownership.assignments(rows)


def last_owner_per_lead_team(spark: SparkSession, root: str) -> DataFrame:
    """For every lead and roster team its changes reach, the slot's final holder."""
    return ownership.last_owner_per_team(ownership.owner_rows(_history(spark, root)), _roster(spark, root))


def roster_names(spark: SparkSession, root: str) -> DataFrame:
    """One name per exact roster id, the later sheet row winning."""
    return ownership.roster_names(_roster(spark, root))


def sorted_owner_history(spark: SparkSession, root: str) -> DataFrame:
    """The owner-change log in replay order with each row's 1-based position."""
    rows = filters.distinct_by_id(ownership.owner_rows(_history(spark, root), keep_null_lead=True))
    rows = rows.select("Id", "LeadId", "CreatedDate", "OldValue", "NewValue")
    order = [F.col("LeadId").asc_nulls_last(), F.col("CreatedDate").asc_nulls_last(), F.col("Id").asc()]
    return with_global_position(rows, order)


def lead_ownership_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The SDR, sales and admin slots of each lead after every owner change."""
    rows = filters.distinct_by_id(ownership.owner_rows(_history(spark, root)))
    return ownership.ownership_timeline(rows, _roster(spark, root))


def owner_history_ties(spark: SparkSession, root: str) -> DataFrame:
    """Owner changes of one lead sharing a timestamp, whose order the source leaves open."""
    rows = ownership.owner_rows(_history(spark, root)).where(F.col("CreatedDate").isNotNull())
    return (
        rows.groupBy("LeadId", "CreatedDate")
        .agg(F.count_distinct("Id").alias("n_rows"), F.count_distinct("NewValue").alias("n_new_values"))
        .where(F.col("n_rows") >= 2)
    )


def unknown_owner_ids(spark: SparkSession, root: str) -> DataFrame:
    """Assigned owner values with no exact roster id, and how often they occur."""
    asg = ownership.assignments(ownership.owner_rows(_history(spark, root)))
    roster_ids = _roster(spark, root).select(F.col("Id").alias("_rid")).distinct()
    unknown = asg.join(roster_ids, F.col("user_id") == F.col("_rid"), "left_anti")
    return unknown.groupBy("user_id").agg(
        F.count_distinct("Id", "slot").alias("n_assignments"), F.count_distinct("LeadId").alias("n_leads")
    )


def lead_owner_changes_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Owner changes and touched leads per month of change and change kind."""
    rows = ownership.owner_rows(_history(spark, root), keep_null_lead=True)
    return rows.groupBy(F.trunc("CreatedDate", "month").alias("month"), "Field").agg(
        F.count_distinct("Id").alias("n_changes"), F.count_distinct("LeadId").alias("n_leads")
    )


def lead_handover_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per lead: number, span and distinct new owners of its owner changes."""
    rows = ownership.owner_rows(_history(spark, root))
    return rows.groupBy("LeadId").agg(
        F.count_distinct("Id").alias("n_changes"),
        F.min("CreatedDate").alias("first_change"),
        F.max("CreatedDate").alias("last_change"),
        F.count_distinct("NewValue").alias("n_new_owners"),
    )


def sdr_workload(spark: SparkSession, root: str) -> DataFrame:
    """Leads each SDR ends up owning, from the lead owner report."""
    report = report_lead_owners(spark, root)
    return (
        report.where(F.col("SDROwner__c").isNotNull())
        .groupBy("SDROwner__c")
        .agg(F.first("SDR_Owner_Name").alias("name"), F.count(F.lit(1)).alias("n_leads"))
    )


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Roster ids listed more than once, with their distinct teams and names."""
    return (
        _roster(spark, root)
        .groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("Team").alias("n_teams"),
            F.count_distinct("Name").alias("n_names"),
        )
        .where(F.col("n_rows") >= 2)
    )


def distinct_leads_per_owner_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct leads ever assigned to each new owner value (HyperLogLog++)."""
    rows = ownership.owner_rows(_history(spark, root), keep_null_lead=True).where(F.col("NewValue").isNotNull())
    return rows.groupBy("NewValue").agg(F.approx_count_distinct("LeadId", rsd).alias("approx_leads"))


def dedupe_lead_history(spark: SparkSession, root: str) -> DataFrame:
    """The lead history with the copies left by overlapping page fetches removed."""
    return filters.distinct_by_id(_history(spark, root))


def truncated_owner_ids(spark: SparkSession, root: str) -> DataFrame:
    """Owner values cut to 15 characters, matched to the users and roster ids they stand for.

    A CRM id's first 15 characters are already unique (the last three only
    encode letter case), so a value cut to 15 characters names the user whose
    id starts with it. Such values match no roster id exactly, so the lead
    reports skip them; this shows which users they are and how often they occur.
    """
    asg = ownership.assignments(ownership.owner_rows(_history(spark, root)))
    short = asg.where(F.length("user_id") == 15)
    users = tables.read_table(spark, root, tables.CRM_USER).select(
        F.substring("Id", 1, 15).alias("_u15"), F.col("Id").alias("full_id"), F.col("Name").alias("user_name")
    )
    roster_ids = (
        _roster(spark, root).where(F.length("Id") == 18).select(F.substring("Id", 1, 15).alias("_r15")).distinct()
    )
    per_value = short.groupBy("user_id").agg(
        F.count_distinct("Id", "slot").alias("n_assignments"), F.count_distinct("LeadId").alias("n_leads")
    )
    return (
        per_value.join(users, F.col("user_id") == F.col("_u15"), "left")
        .join(roster_ids, F.col("user_id") == F.col("_r15"), "left")
        .select(
            "user_id", "full_id", "user_name", F.col("_r15").isNotNull().alias("on_roster"), "n_assignments", "n_leads"
        )
    )


def lead_owner_field_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Leads whose SDR or sales owner field in the CRM differs from the owner that the change log gives."""
    return ownership.owner_field_mismatches(ownership.owner_rows(_history(spark, root)), report_lead_owners(spark, root))


def sdr_to_sales_handover(spark: SparkSession, root: str) -> DataFrame:
    """For each lead that reached an SDR, when a sales owner took over and how long that took."""
    return ownership.first_handover(ownership.owner_rows(_history(spark, root)), _roster(spark, root))


def lead_conversion_owners(spark: SparkSession, root: str) -> DataFrame:
    """Who held each lead as SDR and as sales owner when it was converted, and so gets the credit."""
    return ownership.conversion_owners(_history(spark, root), _roster(spark, root))


def lead_time_per_owner(spark: SparkSession, root: str) -> DataFrame:
    """How long leads stay with each user or queue before they move on."""
    rows = filters.distinct_by_id(ownership.owner_rows(_history(spark, root)))
    return ownership.time_per_owner(rows, tables.read_table(spark, root, tables.CRM_USER))
