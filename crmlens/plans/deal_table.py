"""Keeping the deal table current by applying the change feed in increments.

Each run reads the latest committed version of the merged table (or the
snapshot on the first run), applies the feed events delivered after the last
applied ``ReplayId``, and commits a new version recording the new last
``ReplayId``. Deleted deals stay as tombstones in the stored version so late
rows cannot revive them; readers see only live deals. A run stopped before its
commit leaves the previous version current and is simply repeated, and since
the merge is a maximum, re-applying events changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crmlens import tables
from crmlens.operators import changes
from crmlens.sinks import reports
from crmlens.sinks.versioned import VersionedTable, if_present

_PROGRESS = StructType([StructField("version", LongType()), StructField("last_replay_id", LongType())])


def _progress_path(target: str, version: int) -> str:
    return f"{target.rstrip('/')}/_progress/{version}"


def last_applied(spark: SparkSession, target: str, version: int | None) -> int | None:
    if version is None:
        return None
    row = spark.read.schema(_PROGRESS).json(_progress_path(target, version)).collect()
    return row[0].last_replay_id if row else None


def live_deals(stored: DataFrame) -> DataFrame:
    return stored.where(~F.col("IsDeleted")).drop("_src", "ReplayId", "IsDeleted")


def apply_change_feed(spark: SparkSession, snapshot: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Apply feed events newer than the last applied ``ReplayId``; return the live deal table."""
    table = VersionedTable(spark, f"{target.rstrip('/')}/deals")
    version = table.latest_version()
    done = last_applied(spark, target, version)
    current = table.read(version) if version is not None else changes.versions(snapshot, feed.limit(0))
    pending = feed if done is None else feed.where(F.col("ReplayId") > F.lit(done))
    top = pending.agg(F.max("ReplayId")).collect()[0][0]
    if top is None:
        return live_deals(current)
    merged = changes.winners_with_tombstones(current, changes.distinct_events(pending))
    new_version = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(table.path(new_version))
    spark.createDataFrame([(new_version, int(top))], _PROGRESS).write.mode("overwrite").json(
        _progress_path(target, new_version)
    )
    table.spark.createDataFrame([(new_version,)], "version bigint").write.mode("overwrite").json(
        f"{table.root}/_commits/{new_version}"
    )
    return live_deals(table.read(new_version))


def run_change_merge(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Apply the data folder's change feed to its deal snapshot, keeping versions at ``target``."""
    return apply_change_feed(
        spark,
        tables.read_table(spark, root, tables.OPPORTUNITY),
        tables.read_table(spark, root, tables.OPPORTUNITY_CHANGE),
        target,
    )


HISTORY, VERSIONS = "history", "_versions"


def add_to_history(spark: SparkSession, fresh: DataFrame, target: str) -> str:
    """Take ``fresh`` versions (see ``changes.versions``) into the deal history at ``target``; returns the history's path.

    All versions seen so far are kept beside it, deletions included, so a part of the feed may come late, again or
    in pieces and the history is that of the whole feed.
    """
    known = if_present(lambda: reports.read_output(spark, target, VERSIONS))
    with reports.ReportRun(spark, target) as run:
        seen = run.write(changes.newest_per_time(fresh if known is None else known.unionByName(fresh)), VERSIONS)
        run.write(changes.validity(seen), HISTORY)
    return run.paths[HISTORY]


def run_deal_history(spark: SparkSession, root: str, target: str) -> str:
    """The history of all deals in the data folder, from their snapshot and the change feed."""
    deals, feed = (tables.read_table(spark, root, t) for t in (tables.OPPORTUNITY, tables.OPPORTUNITY_CHANGE))
    return add_to_history(spark, changes.versions(deals, feed), target)
