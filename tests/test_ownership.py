import datetime as dt

from pyspark.sql import Row

from crmlens.operators import filters, ownership
from crmlens.plans import ownership as jobs

from rows import assert_same, duck_rows, spark_rows


ROSTER = [(1, "U1", "Ana", "SDR Owner"), (2, "U2", "Ben", "SDR Owner"), (3, "U3", "Cy", "Sales Owner"), (4, "U4", "Di", "Admin")]
HISTORY = [
    ("H01", "L1", "2024-01-01 09:00:00", "U4", "U1"),
    ("H02", "L1", "2024-01-02 09:00:00", "U1", "U3"),
    ("H03", "L2", "2024-01-01 09:00:00", "U1", "U2"),
    ("H04", "L3", "2024-01-01 09:00:00", None, "U3"),
    ("H05", "L4", "2024-01-01 09:00:00", "U9", "U8"),
    ("H06", "L5", "2024-01-01 09:00:00", None, "U1"),
    ("H07", "L5", "2024-01-01 09:00:00", None, "U2"),
    ("H08", None, "2024-01-01 09:00:00", "U1", "U3"),
    ("H09", "L6", None, None, "U1"),
    ("H10", "L6", "2024-01-05 09:00:00", None, "U2"),
]


def _inputs(spark):
    roster = spark.createDataFrame(ROSTER, "_ bigint, Id string, Name string, Team string")
    history = spark.createDataFrame(
        [
            Row(Id=i, LeadId=lead, Field="Owner", DataType="EntityId",
                CreatedDate=dt.datetime.fromisoformat(t) if t else None, OldValue=o, NewValue=n)
            for i, lead, t, o, n in HISTORY
        ],
        "Id string, LeadId string, Field string, DataType string, CreatedDate timestamp_ntz, OldValue string, NewValue string",
    )
    return history, roster


def test_hand_worked_owners(spark):
    history, roster = _inputs(spark)
    got = ownership.lead_owners(ownership.owner_rows(history), roster)
    want = {
        ("L1", "U1", "U3", "U4", "Ana", "Cy", "Di"),
        ("L2", "U1", None, None, "Ana", None, None),
        ("L3", None, "U3", None, None, "Cy", None),
        ("L4", None, None, None, None, None, None),
        ("L5", "U2", None, None, "Ben", None, None),
        ("L6", "U1", None, None, "Ana", None, None),
    }
    assert {tuple(r) for r in got.collect()} == want
    latest = ownership.lead_owners(ownership.owner_rows(history), roster, prefer="new")
    assert {r.LeadId: r.SDROwner__c for r in latest.collect()}["L2"] == "U2"


def test_timeline_last_step_equals_report(spark, sf001):
    history = spark.read.parquet(f"{sf001}/lead_history.parquet")
    roster = spark.read.parquet(f"{sf001}/sales_member.parquet")
    rows = filters.distinct_by_id(ownership.owner_rows(history))
    timeline = ownership.ownership_timeline(rows, roster)
    counts = rows.groupBy("LeadId").count()
    last = timeline.join(counts, "LeadId").where("step = count").select("LeadId", "SDROwner__c", "SalesOwner__c", "Admin")
    report = ownership.lead_owners(ownership.owner_rows(history), roster).select(
        "LeadId", "SDROwner__c", "SalesOwner__c", "Admin"
    )
    assert_same(spark_rows(last), spark_rows(report))
    steps = timeline.groupBy("LeadId").agg({"step": "max"}).join(counts, "LeadId")
    assert steps.where("`max(step)` != count").count() == 0


def test_sorted_history_positions(spark, sf001, duck):
    got = jobs.sorted_owner_history(spark, sf001)
    sql = """
        SELECT row_number() OVER (ORDER BY LeadId ASC NULLS LAST, CreatedDate ASC NULLS LAST, Id) AS position,
               Id, LeadId, CreatedDate, OldValue, NewValue
        FROM (SELECT DISTINCT ON (Id) * FROM lead_history
              WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId')
    """
    assert_same(spark_rows(got), duck_rows(duck, sql, got.columns))


def _replay_timeline(history_rows, roster_rows):
    """Plain-Python replay of each lead's owner changes, one state per change."""
    teams_of = {}
    for r in roster_rows:
        if r["Team"] is not None:
            teams_of.setdefault(r["Id"], set()).add(r["Team"])
    rows = {}
    for r in history_rows:
        if r["Field"] in ("Owner", "ownerAssignment") and r["DataType"] == "EntityId" and r["LeadId"] is not None:
            rows[r["Id"]] = r
    by_lead = {}
    for r in rows.values():
        by_lead.setdefault(r["LeadId"], []).append(r)
    out = {}
    team_order = [t[0] for t in ownership.REPORT_TEAMS]
    for lead, changes in by_lead.items():
        changes.sort(key=lambda r: (r["CreatedDate"] is None, r["CreatedDate"] or dt.datetime.min, r["Id"]))
        slots = dict.fromkeys(team_order)
        for step, r in enumerate(changes, start=1):
            for value in (r["NewValue"], r["OldValue"]):
                for team in teams_of.get(value, ()):
                    if team in slots:
                        slots[team] = value
            out[r["Id"]] = (lead, step, *[slots[t] for t in team_order])
    return out


def test_timeline_equals_plain_replay(spark, sf001):
    import pyarrow.parquet as pq

    history = pq.read_table(f"{sf001}/lead_history.parquet").to_pylist()
    roster = pq.read_table(f"{sf001}/sales_member.parquet").to_pylist()
    want = _replay_timeline(history, roster)
    got = {
        r.Id: (r.LeadId, r.step, r.SDROwner__c, r.SalesOwner__c, r.Admin)
        for r in jobs.lead_ownership_timeline(spark, sf001).collect()
    }
    assert got == want


def test_owner_report_changes(spark):
    cols = ", ".join(f"{c} string" for c in ("LeadId", "SDROwner__c", "SalesOwner__c", "Admin", "SDR_Owner_Name", "Sales_Owner_Name", "Admin_Name"))
    before = spark.createDataFrame([("L1", "U1", "U3", None, "Ann", "Cy", None), ("L2", "U1", *[None] * 5), ("L3", None, None, "U4", *[None] * 3)], cols)
    after = spark.createDataFrame([("L1", "U2", "U3", None, "Bo", "Cyril", None), ("L2", "U1", *[None] * 5), ("L4", "U5", *[None] * 5)], cols)
    got = {tuple(r) for r in ownership.owner_report_changes(before, after).collect()}
    assert got == {
        ("L1", "SDR Owner", "U1", "U2", "Ann", "Bo"),
        ("L3", "Admin", "U4", None, None, None),
        ("L4", "SDR Owner", None, "U5", None, None),
    }
    assert ownership.owner_report_changes(before, before).isEmpty()


def test_timeline_chunks_carry_slots_on(spark, monkeypatch):
    """One busy lead, cut into many chunks; changes without a time come last."""
    monkeypatch.setattr(ownership, "TIMELINE_CHUNK_BITS", 2)
    times = [None if k % 7 == 6 else dt.datetime(2026, 1, 1, k % 5) for k in range(40)]
    rows = [(f"H{k:02}", "L1", t, f"U{k % 6}", f"U{(k + 1) % 6}") for k, t in enumerate(times)]
    roster = spark.createDataFrame([(0, "U1", "A", "SDR Owner"), (1, "U4", "B", "Sales Owner")], "_ long, Id string, Name string, Team string")
    table = spark.createDataFrame(rows, "Id string, LeadId string, CreatedDate timestamp_ntz, NewValue string, OldValue string")
    slots, want = [None, None], []
    for step, (row, _, _, new, old) in enumerate(sorted(rows, key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0])), 1):
        for value in (new, old):
            slots = ["U1" if value == "U1" else slots[0], "U4" if value == "U4" else slots[1]]
        want.append(("L1", row, step, *slots, None))
    assert sorted(map(tuple, ownership.ownership_timeline(table, roster).collect()), key=lambda r: r[2]) == want
