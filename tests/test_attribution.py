import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from crmlens.operators import attribution

from rows import assert_same, spark_rows


def _deals(spark, rows):
    return spark.createDataFrame(
        [Row(Id=i, AccountId=a, CloseDate=dt.date.fromisoformat(c)) for i, a, c in rows],
        "Id string, AccountId string, CloseDate date",
    )


def _forecasts(spark, rows):
    def ts(v):
        return dt.datetime.fromisoformat(v) if v else None

    return spark.createDataFrame(
        [
            Row(Id=i, Account__c=a, CreatedDate=ts(t), CurrencyIsoCode=c, Amount__c=Decimal(m) if m else None)
            for i, a, t, c, m in rows
        ],
        "Id string, Account__c string, CreatedDate timestamp_ntz, CurrencyIsoCode string, Amount__c decimal(18,2)",
    )


HAND_DEALS = [
    ("O1", "A1", "2024-03-01"), ("O2", "A2", "2024-03-01"), ("O3", "A3", "2024-03-01"),
    ("O4", "A4", "2024-03-01"), ("O5", None, "2024-03-01"), ("O6", "A1", "2024-02-01"),
    ("O7", "A5", "2024-03-01"), ("O8", "A6", "2024-03-01"),
]
HAND_FORECASTS = [
    ("F01", "A1", "2024-03-01 00:00:00", "USD", "100"),
    ("F02", "A1", "2024-04-01 09:00:00", "USD", "50"),
    ("F03", "A2", "2024-02-29 23:59:59", "USD", "70"),
    ("F04", "A3", "2024-01-10 09:00:00", "USD", "10"),
    ("F05", "A3", "2024-01-11 09:00:00", "EUR", "20"),
    ("F06", "A3", "2024-05-01 09:00:00", "USD", "30"),
    ("F07", "A3", "2024-05-02 09:00:00", "EUR", "40"),
    ("F08", "A5", "2024-05-01 09:00:00", "USD", None),
    ("F09", "A6", "2024-05-01 09:00:00", None, "60"),
    ("F10", None, "2024-05-01 09:00:00", "USD", "99"),
    ("F11", "A1", None, "USD", "5"),
]
NEW, NONE, REC = attribution.LABEL_NEW_FORECAST, attribution.LABEL_NO_FORECAST, attribution.LABEL_RECURRING


def test_hand_worked_attribution(spark):
    got = attribution.attribution_rows(_deals(spark, HAND_DEALS), _forecasts(spark, HAND_FORECASTS))
    def d(v):
        return Decimal(v) if v is not None else None

    expected = [
        ("O1", NEW, d(150), None), ("O2", NONE, None, d(70)),
        ("O3", REC, d(30), d(10)), ("O3", REC, d(30), d(20)), ("O3", REC, d(40), d(10)), ("O3", REC, d(40), d(20)),
        ("O4", NONE, None, None), ("O5", NONE, None, None), ("O6", NEW, d(150), None),
        ("O7", NEW, d(0), None), ("O8", NEW, None, None),
    ]
    from collections import Counter
    from rows import _norm

    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    assert_same(spark_rows(got, ["Id", "Forecast_Type", "Attributable_Forecasts", "Not_Attributable_Forecasts"]), want)


def test_pairs_are_disjoint_and_cover(spark):
    deals, fc = _deals(spark, HAND_DEALS), _forecasts(spark, HAND_FORECASTS)
    att = {(r.OpportunityId, r.Id) for r in attribution.attributable_pairs(deals, fc).collect()}
    nat = {(r.OpportunityId, r.Id) for r in attribution.not_attributable_pairs(deals, fc).collect()}
    assert not att & nat
    every = {
        (d[0], f[0]) for d in HAND_DEALS for f in HAND_FORECASTS if d[1] and f[1] == d[1] and f[2] is not None
    }
    assert att | nat == every
    assert ("O1", "F01") in att and ("O2", "F03") in nat


def test_pairs_of_an_account_with_very_many_forecasts(spark):
    deals = [(f"O{i}", "HOT" if i % 2 else f"A{i}", "2024-03-01") for i in range(40)]
    forecasts = [(f"F{i}", "HOT" if i % 3 else f"A{i % 40}", f"2024-0{1 + i % 6}-01 00:00:00", "USD", "1") for i in range(600)]
    pairs = attribution.attributable_pairs(_deals(spark, deals), _forecasts(spark, forecasts))
    got = sorted(tuple(r) for r in pairs.select("OpportunityId", "Id").collect())
    want = sorted((d[0], f[0]) for d in deals for f in forecasts if d[1] == f[1] and f[2][:10] >= d[2])
    assert got == want and len(got) > 1000
