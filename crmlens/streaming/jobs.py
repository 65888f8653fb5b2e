"""Streaming jobs.

Every stream keeps its progress in a checkpoint folder, so it can be stopped
and restarted without losing or repeating input. Sinks are exactly-once: the
file sink commits each micro-batch through its own log, and the
``foreachBatch`` upserts write each batch's changed keys to an upsert log
that a replayed batch rewrites identically (``crmlens.sinks.versioned``).

``run_*`` functions start a stream over the given source, process what is
available and stop (``availableNow``); ``start_*`` functions return the
running query for a caller that keeps it up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from crmlens.functions.fiscal import DEFAULT_AS_OF, DEFAULT_FISCAL_START_MONTH
from crmlens.operators import attribution, extracts, ownership
from crmlens.plans.attribution import REPORT_COLUMNS, attribution_report
from crmlens.sinks.versioned import UpsertLog, if_present
from crmlens.sources import pages as rp

# Disk-backed state for streams whose state grows with the data.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Micro-batches between compactions of an upsert log.
COMPACT_EVERY = 50


def _maybe_compact(log: UpsertLog, batch_id: int, every: int = COMPACT_EVERY) -> None:
    if batch_id > 0 and batch_id % every == 0:
        log.compact(batch_id)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# --- change feed: exactly-once delivery -------------------------------------------------


def start_change_dedupe(
    changes: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each change event once per ``ReplayId`` to the Parquet table at ``output``.

    Redeliveries are exact copies, so the first copy seen is kept; the set of
    seen ids lives in the state store (RocksDB recommended at scale).
    """
    writer = (
        changes.dropDuplicates(["ReplayId"])
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def run_change_dedupe(changes: DataFrame, output: str, checkpoint: str) -> DataFrame:
    _finish(start_change_dedupe(changes, output, checkpoint))
    return changes.sparkSession.read.parquet(output)


# --- lead owners: keyed state, upserted report ------------------------------------------


def start_lead_owners(
    history: DataFrame,
    roster: DataFrame,
    output: str,
    checkpoint: str,
    prefer: str = ownership.PREFER_OLD,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the lead owner report at ``output`` current as history rows stream in.

    Per lead, each team's holder is a running ``max_by`` over the replay key,
    kept in the state store: a late row older than what was seen takes its
    place in the order, and a repeated row changes nothing. Each micro-batch
    appends the changed leads, with roster names, to an upsert log
    (``crmlens.sinks.versioned.UpsertLog``) keyed by lead.
    """
    teams = ownership.REPORT_TEAMS
    rows = ownership.owner_rows(history)
    valued = ownership.team_values(rows, roster, [t[0] for t in teams], prefer).withColumn("_key", ownership.replay_key())
    state = valued.groupBy("LeadId").agg(
        *[
            F.max_by(F.col(f"_v{i}"), F.when(F.col(f"_v{i}").isNotNull(), F.col("_key"))).alias(col)
            for i, (_, col, _) in enumerate(teams)
        ]
    )
    names = ownership.roster_names(roster)
    log = UpsertLog(history.sparkSession, output, ["LeadId"])

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch
        for _, col, name_col in teams:
            named = named.join(
                names.select(F.col("Id").alias(f"_id_{col}"), F.col("Name").alias(name_col)),
                F.col(col) == F.col(f"_id_{col}"),
                "left",
            ).drop(f"_id_{col}")
        log.write_batch(named.select("LeadId", *[t[1] for t in teams], *[t[2] for t in teams]), batch_id)
        _maybe_compact(log, batch_id, compact_every)

    writer = (
        state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert_batch)
    )
    return _trigger(writer, available_now).start()


def run_lead_owners(history: DataFrame, roster: DataFrame, output: str, checkpoint: str, **kwargs) -> DataFrame:
    _finish(start_lead_owners(history, roster, output, checkpoint, **kwargs))
    return UpsertLog(history.sparkSession, output, ["LeadId"]).read()


# --- forecast attribution: streamed forecasts against static deals ----------------------


def start_forecast_attribution(
    forecasts: DataFrame,
    won: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the attribution report at ``output`` current as forecasts stream in.

    ``won`` is the static won-deal extract. Forecasts are summed per account,
    currency and creation day by a streaming aggregation; each micro-batch
    logs the changed day totals and the recomputed report rows of the deals
    on the accounts it touched, both as upsert logs. The first batch writes
    every deal, those without forecasts included.
    """
    spark = forecasts.sparkSession
    days_stream = attribution.forecast_day_totals(forecasts)
    days_log = UpsertLog(spark, f"{output}/_day_totals", ["AccountId", "CurrencyIsoCode", "day"])
    report_log = UpsertLog(spark, f"{output}/report", ["Oppo_Id"])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        days_log.write_batch(batch, batch_id)
        days = days_log.read(upto=batch_id)
        if not report_log.has_batches_before(batch_id):
            report_log.write_batch(attribution_report(won, None, days).select(*REPORT_COLUMNS), batch_id)
            return
        touched = batch.select("AccountId").distinct()
        deals = won.join(touched, "AccountId", "left_semi")
        fresh = attribution_report(deals, None, days.join(touched, "AccountId", "left_semi"))
        report_log.write_batch(fresh.select(*REPORT_COLUMNS), batch_id)
        _maybe_compact(days_log, batch_id, compact_every)
        _maybe_compact(report_log, batch_id, compact_every)

    writer = (
        days_stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    )
    return _trigger(writer, available_now).start()


def run_forecast_attribution(forecasts: DataFrame, won: DataFrame, output: str, checkpoint: str, **kwargs) -> DataFrame:
    _finish(start_forecast_attribution(forecasts, won, output, checkpoint, **kwargs))
    return UpsertLog(forecasts.sparkSession, f"{output}/report", ["Oppo_Id"]).read()


def won_deals(
    opportunity: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH,
) -> DataFrame:
    return extracts.won_opportunities(opportunity, as_of, fiscal_start_month)


# --- reply pages: hold until the run is complete -----------------------------------------


# Released records as stored, partition columns last.
RELEASED_SCHEMA = "record_id string, run_id string, url string, run_started timestamp_ntz, batch int, query_name string"


def start_reply_ingest(
    pages_stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land reply pages and release each run's records once its chain is complete.

    Pages are staged per micro-batch under ``<output>/_pages/batch=<id>``,
    partitioned by run.
    After each batch the runs it touched are checked against all staged
    pages; complete runs not released before have their records appended to
    ``<output>/released/batch=<id>/query_name=<query>``, one table per query
    (one row per record and run).
    Records of incomplete runs wait in the staging area.
    """
    spark = pages_stream.sparkSession
    staged_root = f"{output}/_pages"
    released_root = f"{output}/released"
    staged_schema = StructType([*pages_stream.schema.fields, StructField("batch", LongType())])

    def _released_before(batch_id: int) -> DataFrame | None:
        df = if_present(lambda: spark.read.schema(RELEASED_SCHEMA).parquet(released_root))
        return None if df is None else df.where(F.col("batch") < batch_id)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("run_id").parquet(f"{staged_root}/batch={batch_id}")
        touched = batch.select("run_id").distinct()
        # With a schema given, run ids made of digits stay text.
        staged = spark.read.schema(staged_schema).parquet(staged_root).where(F.col("batch") <= batch_id).drop("batch")
        pages = staged.join(touched, "run_id", "left_semi").dropDuplicates()
        complete = rp.run_completeness(pages).where("complete").select("run_id")
        released_before = _released_before(batch_id)
        if released_before is not None:
            complete = complete.join(released_before.select("run_id").distinct(), "run_id", "left_anti")
        start_fetch = (
            pages.where(F.col("url").contains(rp.FIRST_PAGE_MARK))
            .groupBy("run_id")
            .agg(F.min("fetched_at").alias("run_started"))
        )
        recs = rp.unnested_records(pages.join(complete, "run_id", "left_semi"))
        out = recs.join(start_fetch, "run_id").select("query_name", "record_id", "run_id", "url", "run_started")
        out.write.mode("overwrite").partitionBy("query_name").parquet(f"{released_root}/batch={batch_id}")

    writer = pages_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    return _trigger(writer, available_now).start()


def released_records(spark: SparkSession, output: str) -> DataFrame:
    """One row per query and record: the copy from the run started last."""
    rel = spark.read.schema(RELEASED_SCHEMA).parquet(f"{output}/released")
    best = rel.groupBy("query_name", "record_id").agg(
        F.max_by(F.struct("run_id", "url"), F.struct("run_started", "run_id", "url")).alias("_b")
    )
    return best.select("query_name", "record_id", F.col("_b.run_id").alias("run_id"), F.col("_b.url").alias("url"))


def run_reply_ingest(pages_stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    _finish(start_reply_ingest(pages_stream, output, checkpoint))
    return released_records(pages_stream.sparkSession, output)

