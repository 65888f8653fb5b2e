import json
import os

from crmlens.plans import adhoc


def test_adhoc_query_with_parameters(spark, sf001):
    got = adhoc.adhoc_query(
        spark, sf001, "SELECT count(*) AS n FROM opportunity WHERE StageName = :stage", {"stage": "Closed Won"}
    ).collect()[0].n
    assert got == spark.read.parquet(f"{sf001}/opportunity.parquet").where("StageName = 'Closed Won'").count()
    assert adhoc.adhoc_query(spark, sf001).count() > 0
