"""A key account holding a third of all forecasts: results equal a brute-force reading."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from crmlens.operators import attribution

from rows import _norm, assert_same, spark_rows


def _made_up_data(seed=11):
    # made-up deals and forecasts; account A0 is the hot key
    rng = random.Random(seed)
    deals = []
    for i in range(120):
        account = "A0" if i % 4 == 0 else (None if i % 29 == 0 else f"A{rng.randint(1, 30)}")
        deals.append((f"O{i}", account, dt.date(2026, 1, 1) + dt.timedelta(days=rng.randint(0, 364))))
    forecasts = []
    for i in range(3000):
        account = "A0" if i % 3 == 0 else (None if i % 97 == 0 else f"A{rng.randint(1, 40)}")
        created = None if i % 53 == 0 else dt.datetime(2025, 6, 1) + dt.timedelta(seconds=rng.randint(0, 600 * 86400))
        if i % 7 == 0 and created is not None:
            created = created.replace(hour=0, minute=0, second=0)
        currency = rng.choice(["USD", "EUR", "GBP", None])
        amount = None if i % 11 == 0 else Decimal(rng.randint(-500, 100000)) / 100
        forecasts.append((f"F{i}", account, created, currency, amount))
    return deals, forecasts


def _brute_force(deals, forecasts):
    out = Counter()
    for deal_id, account, close in deals:
        cutoff = dt.datetime.combine(close, dt.time())
        mine = [f for f in forecasts if account is not None and f[1] == account and f[2] is not None]
        after = [f for f in mine if f[2] >= cutoff]
        before = [f for f in mine if f[2] < cutoff]
        label = (
            attribution.LABEL_NO_FORECAST if not after
            else attribution.LABEL_NEW_FORECAST if not before else attribution.LABEL_RECURRING
        )

        def totals(side):
            per = {}
            for f in side:
                if f[3] is not None:
                    per.setdefault(f[3], Decimal(0))
                    per[f[3]] += f[4] or Decimal(0)
            return list(per.values()) or [None]

        for a in totals(after):
            for b in totals(before):
                out[tuple(_norm(v) for v in (deal_id, label, a, b))] += 1
    return out


def test_hot_account_attribution_equals_brute_force(spark):
    deals, forecasts = _made_up_data()
    won = spark.createDataFrame(deals, "Id string, AccountId string, CloseDate date")
    fc = spark.createDataFrame(
        forecasts, "Id string, Account__c string, CreatedDate timestamp_ntz, CurrencyIsoCode string, Amount__c decimal(18,2)"
    )
    got = attribution.attribution_rows(won, fc)
    cols = ["Id", "Forecast_Type", "Attributable_Forecasts", "Not_Attributable_Forecasts"]
    assert_same(spark_rows(got, cols), _brute_force(deals, forecasts))


def test_hot_account_pairs_equal_brute_force(spark):
    deals, forecasts = _made_up_data(5)
    won = spark.createDataFrame(deals, "Id string, AccountId string, CloseDate date")
    fc = spark.createDataFrame(
        forecasts, "Id string, Account__c string, CreatedDate timestamp_ntz, CurrencyIsoCode string, Amount__c decimal(18,2)"
    )
    pairs = attribution.attributable_pairs(won, fc)
    got = {(r.OpportunityId, r.Id) for r in pairs.collect()}
    assert pairs.count() == len(got)
    want = {
        (d[0], f[0])
        for d in deals for f in forecasts
        if d[1] is not None and f[1] == d[1] and f[2] is not None and f[2] >= dt.datetime.combine(d[2], dt.time())
    }
    assert got == want and len(got) > 10_000
