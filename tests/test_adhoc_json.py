import json
from decimal import Decimal

import pytest

from crmlens.plans import adhoc


@pytest.fixture
def elsewhere(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_records_are_nested_json_in_wire_form(spark, sf001, elsewhere):
    deals = spark.read.parquet(f"{sf001}/opportunity.parquet").where("StageName = 'Negotiation' AND CurrencyIsoCode = 'EUR'")
    want = {r.Id: r for r in deals.collect()}
    got = {r.Id: json.loads(r.record, parse_float=Decimal) for r in adhoc.adhoc_query_json(spark, sf001).collect()}
    assert set(got) == set(want) and want
    for i, record in got.items():
        deal = want[i]
        assert set(record) == {"Id", "Name", "Account", "CreatedDate", "CloseDate", "Amount"}
        assert record["Account"] == (deal.Account and deal.Account.asDict(recursive=True))
        assert record["CreatedDate"] == (deal.CreatedDate and deal.CreatedDate.strftime("%Y-%m-%dT%H:%M:%S.000+0000"))
        assert (record["CloseDate"], record["Name"], record["Amount"]) == (deal.CloseDate.isoformat(), deal.Name, deal.Amount)


def test_times_with_a_zone_are_written_in_utc(spark, elsewhere):
    rows = spark.sql("SELECT timestamp'2026-01-01 09:00:00' AS t, named_struct('d', date'2026-01-02', 'n', null) AS s")
    assert json.loads(adhoc.json_records(rows).first().record) == {"t": "2026-01-01T00:00:00.000+0000", "s": {"d": "2026-01-02", "n": None}}
