"""Streams fed in several micro-batches and restarted equal the batch jobs."""

from pyspark.sql import functions as F

from crmlens import tables
from crmlens.operators import changes
from crmlens.plans import attribution, ownership as owner_jobs, pages
from crmlens.streaming import jobs

from rows import assert_same, spark_rows

PARTS = 6


def _land_parts(df, root, name, bucket, parts):
    """Append rows of the given buckets as new files of table ``name`` under ``root``."""
    for b in parts:
        df.where(bucket == b).drop("_b").write.mode("append").parquet(tables.table_path(root, name))


def _two_stage(spark, sf, scratch, name, bucket_of, run):
    source = spark.read.parquet(tables.table_path(sf, name))
    marked = source.withColumn("_b", bucket_of)
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _land_parts(marked, src, name, F.col("_b"), range(PARTS // 2))
    stream = tables.stream_table(spark, src, name, source.schema, max_files_per_trigger=1)
    run(stream, out, ck)
    _land_parts(marked, src, name, F.col("_b"), range(PARTS // 2, PARTS))
    stream = tables.stream_table(spark, src, name, source.schema, max_files_per_trigger=1)
    return run(stream, out, ck)


def test_change_dedupe_restart(spark, sf001, scratch):
    got = _two_stage(
        spark, sf001, scratch, tables.OPPORTUNITY_CHANGE,
        F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)), jobs.run_change_dedupe,
    )
    feed = spark.read.parquet(tables.table_path(sf001, tables.OPPORTUNITY_CHANGE))
    assert got.count() == got.select("ReplayId").distinct().count()
    assert_same(spark_rows(got, feed.columns), spark_rows(changes.distinct_events(feed), feed.columns))


def test_lead_owners_restart(spark, sf001, scratch):
    roster = spark.read.parquet(tables.table_path(sf001, tables.SALES_MEMBER))
    got = _two_stage(
        spark, sf001, scratch, tables.LEAD_HISTORY, F.pmod(F.xxhash64("Id", F.rand(7)), F.lit(PARTS)),
        lambda s, o, c: jobs.run_lead_owners(s, roster, o, c, compact_every=2),
    )
    want = owner_jobs.report_lead_owners(spark, sf001)
    assert_same(spark_rows(got, want.columns), spark_rows(want))


def test_forecast_attribution_restart(spark, sf001, scratch):
    won = jobs.won_deals(spark.read.parquet(tables.table_path(sf001, tables.OPPORTUNITY)))
    got = _two_stage(
        spark, sf001, scratch, tables.FORECAST, F.pmod(F.xxhash64("Id"), F.lit(PARTS)),
        lambda s, o, c: jobs.run_forecast_attribution(s, won, o, c, compact_every=2),
    )
    want = attribution.report_forecast_attribution(spark, sf001)
    assert_same(spark_rows(got, want.columns), spark_rows(want))


def test_reply_ingest_holds_incomplete_runs(spark, sf001, scratch):
    got = _two_stage(
        spark, sf001, scratch, tables.API_PAGE, F.pmod(F.xxhash64("run_id", "url", "fetched_at"), F.lit(PARTS)),
        jobs.run_reply_ingest,
    )
    status = pages.reply_run_status(spark, sf001)
    complete = {r.run_id for r in status.where("complete").collect()}
    rows = got.collect()
    assert rows and {r.run_id for r in rows} <= complete
    assert len(rows) == len({(r.query_name, r.record_id) for r in rows})
    unnested = pages.unnest_page_records(spark, sf001).where(F.col("run_id").isin(sorted(complete)))
    assert {(r.query_name, r.record_id) for r in rows} == {
        (r.query_name, r.record_id) for r in unnested.collect()
    }
