"""Results do not depend on input order or partitioning; extracts partition the year's deals."""

from pyspark.sql import functions as F

from crmlens import tables
from crmlens.operators import extracts, filters, ownership
from crmlens.plans.attribution import attribution_report

from rows import assert_same, spark_rows


def _shuffled(df, n, seed):
    return df.repartition(n).orderBy(F.rand(seed))


def test_attribution_ignores_order_and_partitions(spark, sf001):
    opp = spark.read.parquet(tables.table_path(sf001, tables.OPPORTUNITY))
    fc = spark.read.parquet(tables.table_path(sf001, tables.FORECAST))
    base = attribution_report(extracts.won_opportunities(opp), extracts.forecasts(fc))
    mixed = attribution_report(
        extracts.won_opportunities(_shuffled(opp, 7, 1)), extracts.forecasts(_shuffled(fc, 13, 2))
    )
    assert_same(spark_rows(mixed), spark_rows(base))


def test_lead_owners_ignore_order_partitions_and_repeats(spark, sf001):
    history = spark.read.parquet(tables.table_path(sf001, tables.LEAD_HISTORY))
    roster = spark.read.parquet(tables.table_path(sf001, tables.SALES_MEMBER))
    base = ownership.lead_owners(ownership.owner_rows(history), roster)
    repeated = _shuffled(history.unionByName(history.sample(0.3, seed=3)), 11, 4)
    mixed = ownership.lead_owners(ownership.owner_rows(repeated), _shuffled(roster, 3, 5))
    assert_same(spark_rows(mixed), spark_rows(base))


def test_won_and_not_won_partition_the_main_deals(spark, sf001):
    opp = spark.read.parquet(tables.table_path(sf001, tables.OPPORTUNITY))
    main = {r.Id for r in filters.main_deals_of_year(opp).select("Id").collect()}
    won = {r.Id for r in extracts.won_opportunities(opp).collect()}
    other = {r.Id for r in extracts.not_won_opportunities(opp).collect()}
    assert won | other == main and not won & other
