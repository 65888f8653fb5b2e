"""Approximate metrics checked against exact values within their stated tolerance."""

import math

from crmlens.plans import metrics, ownership


def test_quantiles_are_observed_values_of_the_right_rank(spark, sf001, duck):
    got = {r.CurrencyIsoCode: r for r in metrics.forecast_amount_quantiles(spark, sf001).collect()}
    data = duck.sql(
        "SELECT CurrencyIsoCode, list(Amount__c ORDER BY Amount__c) FROM forecast "
        "WHERE CurrencyIsoCode IS NOT NULL AND Amount__c IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {c for c, _ in data}
    for currency, values in data:
        n = len(values)
        row = got[currency]
        assert row.n == n
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks, (currency, q, p)
            lo, hi = min(ranks), max(ranks)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_leads_within_five_percent(spark, sf001, duck):
    got = {r.NewValue: r.approx_leads for r in ownership.distinct_leads_per_owner_approx(spark, sf001).collect()}
    exact = dict(
        duck.sql(
            "SELECT NewValue, count(DISTINCT LeadId) FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') "
            "AND DataType = 'EntityId' AND NewValue IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_distinct_accounts_within_five_percent(spark, sf001, duck):
    got = {r.month: r for r in metrics.approx_distinct_forecast_accounts(spark, sf001).collect()}
    exact = duck.sql(
        "SELECT CAST(date_trunc('month', Date__c) AS DATE), count(DISTINCT Account__c), count(*) FROM forecast "
        "WHERE Account__c IS NOT NULL AND Date__c IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, accounts, rows in exact:
        assert got[month].n_forecasts == rows
        assert abs(got[month].approx_accounts - accounts) <= 0.05 * accounts
