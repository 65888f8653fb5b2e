from pyspark.sql import functions as F

from crmlens import tables
from crmlens.operators import changes
from crmlens.plans import deal_table

from rows import assert_same, spark_rows


def test_incremental_merge_equals_full_merge(spark, sf001, scratch):
    snapshot = spark.read.parquet(tables.table_path(sf001, tables.OPPORTUNITY))
    feed = spark.read.parquet(tables.table_path(sf001, tables.OPPORTUNITY_CHANGE))
    cut = feed.approxQuantile("ReplayId", [0.5], 0.0)[0]
    target = f"{scratch}/deals"
    deal_table.apply_change_feed(spark, snapshot, feed.where(F.col("ReplayId") <= cut), target)
    once = deal_table.apply_change_feed(spark, snapshot, feed, target)
    again = deal_table.apply_change_feed(spark, snapshot, feed, target)
    want = changes.merge_changes(snapshot, feed)
    assert_same(spark_rows(once, want.columns), spark_rows(want))
    assert_same(spark_rows(again, want.columns), spark_rows(want))
