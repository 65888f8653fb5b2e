"""Each job run to its outputs: what it returns, and what lies in its folder."""

import os

import pytest

from crmlens.plans import  deal_table, outputs

from rows import assert_same, spark_rows

LANDING = {"_replies", "_runs", "_errors", "_quarantine"}


def test_second_merge_goes_on_from_the_last_change(spark, sf0001, scratch):
    first = spark_rows(outputs.merged_deals(spark, sf0001, f"{scratch}/deals"))
    assert deal_table.last_applied(spark, f"{scratch}/deals", 0) is not None
    assert_same(spark_rows(outputs.merged_deals(spark, sf0001, f"{scratch}/deals")), first)
    assert [v for v in os.listdir(f"{scratch}/deals/deals") if v.startswith("v=")] == ["v=0"]
