"""Lead ownership: who holds each lead for each team, from the owner-change log.

Every owner change (``Field`` Owner / ownerAssignment with ``DataType``
EntityId) writes two assignments in order: its new value, then its old value.
A value fills the slot of every roster team it is listed under (exact id
match); values off the roster (queues, 15-character ids) fill nothing. Changes
are replayed per lead by creation time (nulls last), then history Id, and a
team's slot keeps the last value written to it. Because the old value is
written after the new one, a handover *within* a team leaves the outgoing owner
in the slot; ``prefer="new"`` writes the old value first instead.

The fold is an aggregation, not a loop: the last write per lead and team is a
``max_by`` over the replay key, which Spark combines map-side, so a lead with
millions of changes never lands in one task. Repeated copies of a history row
carry the same key and value, so they change nothing and need no dedupe here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.operators import filters
from crmlens.operators.ordering import with_global_position, with_previous

# Report teams: (roster team, owner column, name column), in report order.
REPORT_TEAMS = (
    ("SDR Owner", "SDROwner__c", "SDR_Owner_Name"),
    ("Sales Owner", "SalesOwner__c", "Sales_Owner_Name"),
    ("Admin", "Admin", "Admin_Name"),
)

PREFER_OLD = "old"
PREFER_NEW = "new"

# Changes per chunk of the timeline, as a power of two.
TIMELINE_CHUNK_BITS = 16


def owner_rows(lead_history: DataFrame, keep_null_lead: bool = False) -> DataFrame:
    """Owner changes by id; rows without a lead are dropped unless asked for."""
    rows = filters.owner_changes(lead_history)
    return rows if keep_null_lead else rows.where(F.col("LeadId").isNotNull())


def replay_key(created: str = "CreatedDate", history_id: str = "Id") -> Column:
    """Ascending replay order of changes within a lead: time (nulls last), then Id."""
    return F.struct(F.col(created).isNull().alias("t_null"), F.col(created).alias("t"), F.col(history_id).alias("id"))


def _slot_order(slot: Column, prefer: str) -> Column:
    if prefer not in (PREFER_OLD, PREFER_NEW):
        raise ValueError("prefer must be 'old' or 'new'")
    return slot if prefer == PREFER_OLD else F.lit(1) - slot


def assignments(rows: DataFrame) -> DataFrame:
    """Each change as its assignments: slot 0 the new value, slot 1 the old value.

    Null values give no assignment. Columns: Id, slot, LeadId, CreatedDate, user_id.
    """
    pairs = F.array(
        F.struct(F.lit(0).alias("slot"), F.col("NewValue").alias("user_id")),
        F.struct(F.lit(1).alias("slot"), F.col("OldValue").alias("user_id")),
    )
    return (
        rows.select("Id", "LeadId", "CreatedDate", F.inline(pairs))
        .where(F.col("user_id").isNotNull())
        .select("Id", "slot", "LeadId", "CreatedDate", "user_id")
    )


def roster_team_rows(sales_member: DataFrame) -> DataFrame:
    """Distinct ``(Id, Team)`` of the roster with a team."""
    return sales_member.where(F.col("Team").isNotNull()).select("Id", "Team").distinct()


def roster_team_sets(sales_member: DataFrame) -> DataFrame:
    """One row per roster id with the set of its teams (a handful at most)."""
    return (
        sales_member.where(F.col("Team").isNotNull())
        .groupBy("Id")
        .agg(F.array_sort(F.collect_set("Team")).alias("teams"))
    )


def roster_names(sales_member: DataFrame) -> DataFrame:
    """One display name per exact roster id: the name on its latest sheet row."""
    return sales_member.groupBy("Id").agg(F.max_by("Name", "_").alias("Name"))


def last_owner_per_team(rows: DataFrame, sales_member: DataFrame, prefer: str = PREFER_OLD) -> DataFrame:
    """``(LeadId, Team, user_id)`` for every roster team a lead's assignments reach."""
    tagged = assignments(rows).join(roster_team_rows(sales_member).withColumnRenamed("Id", "_rid"),
                                    F.col("user_id") == F.col("_rid"))
    key = F.struct(replay_key(), _slot_order(F.col("slot"), prefer).alias("o"))
    return tagged.groupBy("LeadId", "Team").agg(F.max_by("user_id", key).alias("user_id"))


def team_values(rows: DataFrame, sales_member: DataFrame, teams: Sequence[str], prefer: str = PREFER_OLD) -> DataFrame:
    """Each change with, per team, the value it leaves in that team's slot (or null).

    Adds one column ``_v<i>`` per team in ``teams``. The roster's team sets are
    joined by id; the roster is a staff list, small enough for Spark's size
    check to broadcast it.
    """
    sets = roster_team_sets(sales_member)
    new_sets = sets.select(F.col("Id").alias("_nid"), F.col("teams").alias("_nteams"))
    old_sets = sets.select(F.col("Id").alias("_oid"), F.col("teams").alias("_oteams"))
    joined = rows.join(new_sets, F.col("NewValue") == F.col("_nid"), "left").join(
        old_sets, F.col("OldValue") == F.col("_oid"), "left"
    )
    first, second = (("_nteams", "NewValue"), ("_oteams", "OldValue"))
    if prefer == PREFER_NEW:
        first, second = second, first
    elif prefer != PREFER_OLD:
        raise ValueError("prefer must be 'old' or 'new'")
    values = {}
    for i, team in enumerate(teams):
        # The value written last wins; a value listed under the team fills it.
        values[f"_v{i}"] = F.when(F.array_contains(F.col(second[0]), team), F.col(second[1])).when(
            F.array_contains(F.col(first[0]), team), F.col(first[1])
        )
    return joined.withColumns(values).drop("_nid", "_nteams", "_oid", "_oteams")


def lead_owners(
    rows: DataFrame,
    sales_member: DataFrame,
    teams: Sequence[tuple[str, str, str]] = REPORT_TEAMS,
    prefer: str = PREFER_OLD,
) -> DataFrame:
    """One row per lead with its last owner per team and their roster names."""
    names = [t[0] for t in teams]
    valued = team_values(rows, sales_member, names, prefer).withColumn("_key", replay_key())
    aggs = [
        F.max_by(F.col(f"_v{i}"), F.when(F.col(f"_v{i}").isNotNull(), F.col("_key"))).alias(col)
        for i, (_, col, _) in enumerate(teams)
    ]
    owners = valued.groupBy("LeadId").agg(*aggs)
    lookup = roster_names(sales_member)
    for _, col, name_col in teams:
        owners = owners.join(
            lookup.select(F.col("Id").alias(f"_id_{col}"), F.col("Name").alias(name_col)),
            F.col(col) == F.col(f"_id_{col}"),
            "left",
        ).drop(f"_id_{col}")
    return owners.select("LeadId", *[t[1] for t in teams], *[t[2] for t in teams])


def ownership_timeline(
    rows: DataFrame,
    sales_member: DataFrame,
    teams: Sequence[tuple[str, str, str]] = REPORT_TEAMS,
    prefer: str = PREFER_OLD,
) -> DataFrame:
    """The team slots of each lead after every change, with the change's step.

    ``rows`` must hold one row per change (deduplicated). All changes are numbered in replay order and cut
    into chunks of equal length; each chunk's last values per lead are aggregated, a window over those
    few rows gives each chunk its carried-in slots, and the fine-grained window runs only within a chunk.
    So a lead reassigned millions of times is spread over as many tasks as its changes fill chunks.
    """
    order = [F.col("LeadId"), F.col("CreatedDate").asc_nulls_last(), F.col("Id")]
    placed = with_global_position(rows.select("LeadId", "CreatedDate", "Id", "NewValue", "OldValue"), order, "_at")
    valued = team_values(placed, sales_member, [t[0] for t in teams], prefer).withColumn(
        "_chunk", F.shiftright("_at", TIMELINE_CHUNK_BITS)
    )
    n = len(teams)
    per_chunk = valued.groupBy("LeadId", "_chunk").agg(
        F.min("_at").alias("_first"),
        *[F.max_by(F.col(f"_v{i}"), F.when(F.col(f"_v{i}").isNotNull(), F.col("_at"))).alias(f"_c{i}") for i in range(n)],
    )
    chunks = Window.partitionBy("LeadId").orderBy("_chunk")
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        "LeadId",
        "_chunk",
        F.min("_first").over(chunks).alias("_first"),
        *[F.last(f"_c{i}", ignorenulls=True).over(before).alias(f"_in{i}") for i in range(n)],
    )
    running = Window.partitionBy("LeadId", "_chunk").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return valued.join(carry, ["LeadId", "_chunk"]).select(
        "LeadId",
        "Id",
        (F.col("_at") - F.col("_first") + 1).alias("step"),
        *[
            F.coalesce(F.last(f"_v{i}", ignorenulls=True).over(running), F.col(f"_in{i}")).alias(col)
            for i, (_, col, _) in enumerate(teams)
        ],
    )


def owner_report_changes(
    previous: DataFrame, current: DataFrame, teams: Sequence[tuple[str, str, str]] = REPORT_TEAMS
) -> DataFrame:
    """Leads whose owner in some team differs between two runs of the lead owner report.

    One row per lead and changed ``Team``, with the owner's id and name in both runs; a lead
    missing from a run has no owners there. Renamed owners are no change.
    """
    both = previous.select(F.struct("*").alias("old"), "LeadId").join(current.select(F.struct("*").alias("new"), "LeadId"), "LeadId", "full")
    per_team = F.array(
        *[
            F.struct(
                F.lit(team).alias("Team"), F.col(f"old.{owner}").alias("old_owner"), F.col(f"new.{owner}").alias("new_owner"),
                F.col(f"old.{name}").alias("old_name"), F.col(f"new.{name}").alias("new_name"),
            )
            for team, owner, name in teams
        ]
    )
    return both.select("LeadId", F.inline(per_team)).where(~F.col("old_owner").eqNullSafe(F.col("new_owner")))


def owner_field_mismatches(rows: DataFrame, report: DataFrame) -> DataFrame:
    """Leads whose own owner fields, as of their last owner change, differ from the lead owner ``report``; its nulls don't count."""
    fields = F.max_by(F.struct(F.col("Lead.SDROwner__c").alias("sdr"), F.col("Lead.SalesOwner__c").alias("sales")), replay_key())
    own = rows.groupBy("LeadId").agg(fields.alias("crm"))
    pairs = (("SDROwner__c", "crm.sdr"), ("SalesOwner__c", "crm.sales"))
    differs = [F.col(ours).isNotNull() & ~F.col(ours).eqNullSafe(F.col(theirs)) for ours, theirs in pairs]
    return report.join(own, "LeadId").where(differs[0] | differs[1]).select(
        "LeadId", "SDROwner__c", "SalesOwner__c", *[F.col(theirs).alias(f"crm_{ours}") for ours, theirs in pairs]
    )


def first_handover(rows: DataFrame, sales_member: DataFrame, giving: str = "SDR Owner", taking: str = "Sales Owner") -> DataFrame:
    """Per lead that reached the team ``giving``: who got it first and when, and who in ``taking`` was the first to get it afterwards.

    ``wait_seconds`` lies between the two. Changes without a time don't count, repeated rows change nothing.
    """
    sets = roster_team_sets(sales_member).withColumnRenamed("Id", "NewValue")
    reached = rows.where(F.col("CreatedDate").isNotNull()).join(sets, "NewValue").select(
        "LeadId", "teams", F.struct(F.col("CreatedDate").alias("at"), "Id", F.col("NewValue").alias("owner")).alias("row")
    )
    given = reached.where(F.array_contains("teams", giving)).groupBy("LeadId").agg(F.min("row").alias("given"))
    taken = reached.where(F.array_contains("teams", taking)).join(given, "LeadId").where(F.col("row") > F.col("given"))
    out = given.join(taken.groupBy("LeadId").agg(F.min("row").alias("taken")), "LeadId", "left")
    wait = F.timestamp_diff("SECOND", F.col("given.at"), F.col("taken.at"))
    return out.select(
        "LeadId", F.col("given.owner").alias("sdr_owner"), F.col("given.at").alias("sdr_at"),
        F.col("taken.owner").alias("sales_owner"), F.col("taken.at").alias("sales_at"), wait.alias("wait_seconds"),
    )


def conversion_owners(lead_history: DataFrame, sales_member: DataFrame) -> DataFrame:
    """Per lead conversion, the SDR and the sales owner who held the lead then, with their roster names.

    Conversions are replayed among the owner changes, each after those of the same time. The incoming
    owner of a handover counts.
    """
    timed = filters.distinct_by_id(lead_history.where(F.col("LeadId").isNotNull() & F.col("CreatedDate").isNotNull()))

    def placed(rows: DataFrame, converted: bool, *values: Column) -> DataFrame:
        place = F.struct(F.lit(converted).alias("converted"), "Id", F.col("CreatedDate").alias("at"))
        return rows.select("LeadId", "CreatedDate", place.alias("Id"), *values)

    nothing = [F.lit(None).cast("string").alias(c) for c in ("NewValue", "OldValue")]
    conversions = placed(timed.where(F.col("Field") == "leadConverted"), True, *nothing)
    replayed = placed(filters.owner_changes(timed), False, F.col("NewValue"), F.col("OldValue")).unionByName(conversions)
    held = ownership_timeline(replayed, sales_member, REPORT_TEAMS[:2], PREFER_NEW).where("Id.converted")
    names = roster_names(sales_member)
    for _, owner, name in REPORT_TEAMS[:2]:
        held = held.join(names.select(F.col("Id").alias(owner), F.col("Name").alias(name)), owner, "left")
    return held.select(
        "Id.Id", "LeadId", F.col("Id.at").alias("converted_at"), *[t[1] for t in REPORT_TEAMS[:2]], *[t[2] for t in REPORT_TEAMS[:2]]
    )


def time_per_owner(rows: DataFrame, users: DataFrame) -> DataFrame:
    """How long leads stay with each user or queue, from the owner changes ``rows`` (one per change).

    A stay begins when a lead is handed to someone who doesn't have it yet, and ends when another gets it.
    """
    given = rows.where("LeadId is not null and CreatedDate is not null and NewValue is not null").select("LeadId", "CreatedDate", "Id", "NewValue")
    steps = with_previous(given, ["LeadId"], [F.col("CreatedDate"), F.col("Id")], ["NewValue"])
    starts = steps.where(F.col("previous").isNull() | (F.col("previous.NewValue") != F.col("NewValue"))).drop("previous")
    stays = with_previous(starts, ["LeadId"], [F.col("CreatedDate").desc(), F.col("Id").desc()], ["CreatedDate"], "next")
    seconds = F.timestamp_diff("SECOND", F.col("CreatedDate"), F.col("next.CreatedDate"))
    # Each lead once per owner first, so that an owner of very many leads is counted in small parts.
    per_lead = stays.groupBy("NewValue", "LeadId").agg(
        F.count(seconds).alias("ended"), F.sum(seconds).alias("total"), F.max(seconds).alias("longest"),
        F.count(F.when(F.col("next").isNull(), 1)).alias("running"),
    )
    totals = per_lead.groupBy(F.col("NewValue").alias("owner_id")).agg(
        F.count(F.lit(1)).alias("n_leads"), F.sum("ended").alias("n_ended"), F.sum("total").alias("total_seconds"),
        F.max("longest").alias("longest_seconds"), F.sum("running").alias("n_running"),
    )
    named = totals.join(users.select(F.col("Id").alias("owner_id"), F.col("Name").alias("name")), "owner_id", "left")
    return named.select("owner_id", "name", "n_leads", "n_ended", "total_seconds", "longest_seconds", "n_running")
