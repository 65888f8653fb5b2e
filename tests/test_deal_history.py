import datetime as dt

from crmlens.operators import changes
from crmlens.plans import deal_table, outputs

from crmlens.plans.changes import opportunity_state_as_of
from rows import assert_same, spark_rows


def test_history_does_not_depend_on_how_the_feed_arrives(spark, sf0001, scratch):
    deals, feed = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("opportunity", "opportunity_change"))
    whole = spark_rows(outputs.deal_history(spark, sf0001, f"{scratch}/whole"))
    parts = [changes.versions(deals, feed.where("ReplayId % 3 = 1")), changes.versions(deals.limit(0), feed.where("ReplayId % 3 <> 1"))]
    for part in [*parts, parts[1]]:
        path = deal_table.add_to_history(spark, part, f"{scratch}/parts")
    assert_same(spark_rows(spark.read.parquet(path)), whole)


def test_history_holds_every_state(spark, sf0001, scratch):
    history = outputs.deal_history(spark, sf0001, f"{scratch}/history")
    for moment in (dt.datetime(2026, 12, 15), dt.datetime(2026, 12, 27, 12)):
        held = history.where(f"valid_from <= timestamp_ntz'{moment}' AND coalesce(valid_to > timestamp_ntz'{moment}', true)")
        state = opportunity_state_as_of(spark, sf0001, moment).withColumnRenamed("SystemModstamp", "valid_from")
        assert_same(spark_rows(held.drop("valid_to")), spark_rows(state.select(held.drop("valid_to").columns)))
