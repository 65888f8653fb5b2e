"""Owner values cut to 15 characters, against the reference SQL of the same match."""

from crmlens.plans import ownership
from crmlens.plans.sql import reference_sql

from rows import assert_same, duck_rows, spark_rows



def test_truncated_owner_ids(spark, sf001, duck):
    got = ownership.truncated_owner_ids(spark, sf001)
    rows = spark_rows(got)
    assert sum(rows.values()) > 0
    assert_same(rows, duck_rows(duck, reference_sql("truncated_owner_id_matches"), got.columns))
    matched = [r for r in got.collect() if r.user_name is not None]
    assert matched and all(r.full_id.startswith(r.user_id) for r in matched)
    assert all(r.user_id.startswith("00G") for r in got.collect() if r.user_name is None)
