"""The change-feed merge against a plain replay on random made-up feeds."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crmlens.operators import changes
from crmlens.plans import deal_table

SNAPSHOT_DDL = "Id string, StageName string, SystemModstamp timestamp_ntz"
FEED_DDL = "ReplayId bigint, Id string, StageName string, SystemModstamp timestamp_ntz, IsDeleted boolean, ChangeType string"

events = st.lists(
    st.tuples(st.sampled_from(["D1", "D2", "D3", "D4"]), st.integers(0, 5), st.sampled_from(["A", "B", None]), st.booleans()),
    max_size=20,
)


def _t(hours):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)


def _replay(snapshot, feed, upto=None):
    best = {}
    for deal, stage, t in snapshot:
        if upto is None or t <= upto:
            best[deal] = ((t, 0, -1), stage, False)
    seen = set()
    for replay, deal, stage, t, deleted in feed:
        if replay in seen or (upto is not None and t > upto):
            continue
        seen.add(replay)
        key = (t, 1, replay)
        if deal not in best or key > best[deal][0]:
            best[deal] = (key, stage, deleted)
    return {d: v[1] for d, v in best.items() if not v[2]}


@settings(max_examples=25, deadline=None)
@given(events, st.integers(0, 5))
def test_merge_equals_replay(spark, rows, cut):
    snapshot = [("D1", "S", _t(2)), ("D2", "S", _t(0))]
    feed = []
    for i, (deal, hours, stage, deleted) in enumerate(rows):
        feed.append((i, deal, stage, _t(hours), deleted))
        if i % 5 == 4:
            feed.append((i, deal, stage, _t(hours), deleted))  # a redelivered copy
    sdf = spark.createDataFrame(snapshot, SNAPSHOT_DDL)
    fdf = spark.createDataFrame([(r, d, s, t, x, "UPDATE") for r, d, s, t, x in feed], FEED_DDL)
    got = {r.Id: r.StageName for r in changes.merge_changes(sdf, fdf).collect()}
    assert got == _replay(snapshot, feed)
    as_of = {r.Id: r.StageName for r in changes.merge_changes(sdf, fdf, as_of=_t(cut)).collect()}
    assert as_of == _replay(snapshot, feed, upto=_t(cut))


@settings(max_examples=10, deadline=None)
@given(events)
def test_incremental_merge_equals_replay(spark, rows):
    import tempfile

    snapshot = [("D1", "S", _t(2)), ("D2", "S", _t(0))]
    feed = [(i, d, s, _t(h), x) for i, (d, h, s, x) in enumerate(rows)]
    sdf = spark.createDataFrame(snapshot, SNAPSHOT_DDL)
    fdf = spark.createDataFrame([(r, d, s, t, x, "UPDATE") for r, d, s, t, x in feed], FEED_DDL)
    target = tempfile.mkdtemp(prefix="crmlens-merge-")
    half = len(feed) // 2
    deal_table.apply_change_feed(spark, sdf, fdf.where(F.col("ReplayId") < half), target)
    got = {r.Id: r.StageName for r in deal_table.apply_change_feed(spark, sdf, fdf, target).collect()}
    assert got == _replay(snapshot, feed)
