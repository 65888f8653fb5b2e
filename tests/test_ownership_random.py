"""The lead owner fold against a plain replay on random made-up histories."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from crmlens.operators import ownership

USERS = ["U1", "U2", "U3", "U4", "U5", "Q1", None]
TEAMS = ["SDR Owner", "Sales Owner", "Admin", "Marketing", None]

history_rows = st.lists(
    st.tuples(
        st.sampled_from(["L1", "L2", "L3"]),
        st.one_of(st.none(), st.integers(0, 4)),
        st.sampled_from(USERS),
        st.sampled_from(USERS),
    ),
    min_size=1,
    max_size=25,
)
roster_rows = st.lists(
    st.tuples(st.sampled_from(["U1", "U2", "U3", "U4", "U5"]), st.sampled_from(["Ann", "Bo", None]), st.sampled_from(TEAMS)),
    max_size=10,
)


def _replay(history, roster, prefer):
    teams_of = {}
    for _, uid, _, team in roster:
        if team is not None:
            teams_of.setdefault(uid, set()).add(team)
    names = {}
    for pos, uid, name, _ in sorted(roster):
        names[uid] = name
    by_lead = {}
    for row in history:
        by_lead.setdefault(row[1], []).append(row)
    out = {}
    for lead, rows in by_lead.items():
        rows.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0]))
        slots = {t: None for t, _, _ in ownership.REPORT_TEAMS}
        for _, _, _, old, new in rows:
            for value in ((new, old) if prefer == "old" else (old, new)):
                for team in teams_of.get(value, ()):
                    if team in slots:
                        slots[team] = value
        owners = [slots[t] for t, _, _ in ownership.REPORT_TEAMS]
        out[lead] = (*owners, *[names.get(o) if o is not None else None for o in owners])
    return out


@settings(max_examples=30, deadline=None)
@given(history_rows, roster_rows, st.sampled_from(["old", "new"]))
def test_fold_equals_replay(spark, rows, roster_list, prefer):
    history = [
        (f"H{i:02d}", lead, dt.datetime(2024, 1, 1) + dt.timedelta(hours=t) if t is not None else None, old, new)
        for i, (lead, t, old, new) in enumerate(rows)
    ]
    roster = [(pos, uid, name, team) for pos, (uid, name, team) in enumerate(roster_list)]
    hdf = spark.createDataFrame(
        [(h, lead, "Owner", "EntityId", t, old, new) for h, lead, t, old, new in history],
        "Id string, LeadId string, Field string, DataType string, CreatedDate timestamp_ntz, OldValue string, NewValue string",
    )
    rdf = spark.createDataFrame(roster, "_ bigint, Id string, Name string, Team string")
    got = {r.LeadId: tuple(r)[1:] for r in ownership.lead_owners(ownership.owner_rows(hdf), rdf, prefer=prefer).collect()}
    assert got == _replay(history, roster, prefer)
