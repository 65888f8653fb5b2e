"""Plan shape: the table-based reports stay in the JVM and never pair rows blindly."""

import contextlib
import io

import pytest

from crmlens.plans import attribution, changes, extracts, metrics, ownership

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

JOBS = [
    extracts.extract_won_opportunities,
    extracts.extract_forecasts,
    extracts.extract_owner_history,
    attribution.report_forecast_attribution,
    attribution.forecast_attribution_by_currency,
    attribution.attributable_forecast_pairs,
    attribution.first_forecast_after_close,
    ownership.report_lead_owners,
    ownership.lead_ownership_timeline,
    changes.upsert_opportunity_changes,
    changes.late_change_events,
    metrics.top_accounts_by_forecast,
    attribution.forecast_labels_by_month_end,
    extracts.forecasts_with_account_owner,
    ownership.truncated_owner_ids,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_blind_pairing_or_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(extracts.extract_won_opportunities(spark, sf0001))
    assert "EqualTo(StageName,Closed Won)" in plan
    assert "EqualTo(RecordType.Name,Main Opportunity)" in plan
    assert "GreaterThanOrEqual(CloseDate,2026-01-01)" in plan
    assert "BusinessLine__c" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_attribution_reads_forecasts_by_columns(spark, sf0001):
    plan = _plan(attribution.report_forecast_attribution(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "Account__c" in line]
    assert schemas and all("Product_Family__c" not in s for s in schemas)
