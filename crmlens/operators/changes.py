"""Merging the deal change feed into the deal snapshot.

The snapshot holds one row per deal; the feed holds full deal versions as of
their ``SystemModstamp``, numbered by ``ReplayId`` in delivery order, with
redeliveries (exact copies of an earlier ``ReplayId``) and late rows (older
than versions already delivered). A deal's current state is its newest
version: greatest ``SystemModstamp``, then greatest ``ReplayId``, the snapshot
row ranking below every feed row of the same time. A deleted winner removes
the deal. Being a maximum, the merge is idempotent and order-free: replaying
the feed, in any batch split, gives the same table.

The winner is a ``max_by`` per deal, which Spark combines map-side, so a deal
updated millions of times costs one small partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.operators.ordering import with_previous

FEED_ONLY_COLUMNS = ("ReplayId", "IsDeleted", "ChangeType")


def deal_columns(snapshot: DataFrame) -> list[str]:
    return [c for c in snapshot.columns if c not in FEED_ONLY_COLUMNS]


def versions(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Snapshot and feed rows as one table of versions with a ``_rank`` struct."""
    cols = deal_columns(snapshot)
    snap = snapshot.select(
        *cols, F.lit(None).cast("long").alias("ReplayId"), F.lit(False).alias("IsDeleted"), F.lit(0).alias("_src")
    )
    chg = feed.select(*cols, "ReplayId", F.coalesce("IsDeleted", F.lit(False)).alias("IsDeleted"), F.lit(1).alias("_src"))
    return snap.unionByName(chg)


def version_rank() -> Column:
    """Newest version first by: time, then feed over snapshot, then delivery position."""
    return F.struct(
        F.col("SystemModstamp").alias("t"), F.col("_src").alias("s"), F.coalesce("ReplayId", F.lit(-1)).alias("r")
    )


def merge_changes(snapshot: DataFrame, feed: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The deal table after applying the feed (up to ``as_of`` when given)."""
    cols = deal_columns(snapshot)
    v = versions(snapshot, feed)
    if as_of is not None:
        # Text cast to a zone-less timestamp: the cutoff is a wall-clock time in UTC.
        text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
        v = v.where(F.col("SystemModstamp") <= F.lit(text).cast("timestamp_ntz"))
    payload = F.struct(*[F.col(f"`{c}`") for c in cols], F.col("IsDeleted").alias("_deleted"))
    winners = v.groupBy("Id").agg(F.max_by(payload, version_rank()).alias("_w"))
    return winners.where(~F.col("_w._deleted")).select(*[F.col("_w").getField(c).alias(c) for c in cols])


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per ``ReplayId``; copies of a redelivered event are identical."""
    return feed.dropDuplicates(["ReplayId"])


# Feed positions per chunk when a deal's history is cut for prefix scans.
REPLAY_CHUNK_BITS = 20


def late_events(feed: DataFrame) -> DataFrame:
    """Events that arrived after a newer version of the same deal was delivered.

    ``newest_seen`` is the greatest time among the deal's earlier events. The
    prefix maximum is computed per chunk of feed positions first, then carried
    across chunks by a window over at most one row per deal and chunk, so a
    very busy deal is not scanned by one task.
    """
    ev = distinct_events(feed).select(
        "ReplayId", "Id", "SystemModstamp", F.shiftright("ReplayId", REPLAY_CHUNK_BITS).alias("_chunk")
    )
    per_chunk = ev.groupBy("Id", "_chunk").agg(F.max("SystemModstamp").alias("_m"))
    earlier_chunks = Window.partitionBy("Id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("Id", "_chunk", F.max("_m").over(earlier_chunks).alias("_carry"))
    within = Window.partitionBy("Id", "_chunk").orderBy("ReplayId").rowsBetween(Window.unboundedPreceding, -1)
    seen = ev.join(carry, ["Id", "_chunk"]).select(
        "ReplayId",
        "Id",
        "SystemModstamp",
        F.greatest(F.max("SystemModstamp").over(within), F.col("_carry")).alias("newest_seen"),
    )
    return seen.where(F.col("newest_seen") > F.col("SystemModstamp"))


def stage_transitions(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Moves between stages over each deal's versions replayed in order.

    Versions are the snapshot row and distinct feed events, ordered by time,
    then position (snapshot first). Consecutive versions whose stages differ
    (null is a value) make a transition.
    """
    v = versions(snapshot, distinct_events(feed)).select("Id", "StageName", version_rank().alias("_k"))
    steps = with_previous(v, ["Id"], [F.col("_k")], ["StageName"])
    moves = steps.where(F.col("previous").isNotNull() & ~F.col("previous.StageName").eqNullSafe(F.col("StageName")))
    return moves.groupBy(F.col("previous.StageName").alias("from_stage"), F.col("StageName").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("Id").alias("n_deals")
    )


def newest_per_time(all_versions: DataFrame) -> DataFrame:
    """Of a deal's versions with one and the same time, the last; the others never held."""
    payload = F.struct(*[F.col(f"`{c}`") for c in all_versions.columns])
    return all_versions.groupBy("Id", "SystemModstamp").agg(F.max_by(payload, version_rank()).alias("_w")).select("_w.*")


def validity(all_versions: DataFrame) -> DataFrame:
    """The history of every deal: each version with the time from which it held, and until when.

    ``all_versions`` are rows of ``versions``, in any order, repeats and late ones included. The last version
    of a deal is still valid (``valid_to`` null). A deletion ends the version before it and has no row.
    """
    later = with_previous(newest_per_time(all_versions), ["Id"], [F.col("SystemModstamp").desc()], ["SystemModstamp"])
    kept = [c for c in all_versions.columns if c not in ("Id", "SystemModstamp", "ReplayId", "IsDeleted", "_src")]
    return later.where(~F.col("IsDeleted")).select(
        "Id", F.col("SystemModstamp").alias("valid_from"), F.col("previous.SystemModstamp").alias("valid_to"), *kept
    )


def winners_with_tombstones(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Newest version per deal, deleted winners kept as tombstones.

    ``current`` holds the deal columns plus ``_src``, ``ReplayId`` and
    ``IsDeleted`` (as returned by this function, or ``versions`` of a
    snapshot); ``feed`` holds feed rows. Keeping tombstones means a late row
    older than a delete cannot bring the deal back in a later increment.
    """
    cols = [c for c in current.columns if c not in ("_src", "ReplayId", "IsDeleted")]
    fresh = feed.select(*cols, "ReplayId", F.coalesce("IsDeleted", F.lit(False)).alias("IsDeleted"), F.lit(1).alias("_src"))
    both = current.select(*cols, "ReplayId", "IsDeleted", "_src").unionByName(fresh)
    payload = F.struct(*[F.col(f"`{c}`") for c in cols], "ReplayId", "IsDeleted", "_src")
    winners = both.groupBy("Id").agg(F.max_by(payload, version_rank()).alias("_w"))
    return winners.select("_w.*")
