"""Reply-page jobs against a plain-Python reading of the same pages."""

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from crmlens.plans import pages as jobs

WIRE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.000\+0000$")


@pytest.fixture(scope="module")
def raw(sf001):
    return pq.read_table(f"{sf001}/api_page.parquet").to_pylist()


def _good(row):
    if row["status"] != 200:
        return None
    try:
        body = json.loads(row["body"])
    except ValueError:
        return None
    if isinstance(body, dict) and isinstance(body.get("records"), list):
        return body
    return None


def _first_good(raw):
    first = {}
    for row in sorted(raw, key=lambda r: r["fetched_at"]):
        body = _good(row)
        if body is not None and (row["run_id"], row["url"]) not in first:
            first[(row["run_id"], row["url"])] = (row, body)
    return first


def _complete_runs(raw):
    first = _first_good(raw)
    out = {}
    for run in {r["run_id"] for r in raw}:
        starts = [u for (r, u) in first if r == run and "/query/?q=" in u]
        ok = False
        if starts:
            url, seen = starts[0], set()
            while True:
                if (run, url) not in first or url in seen:
                    break
                seen.add(url)
                nxt = first[(run, url)][1].get("nextRecordsUrl")
                if nxt is None:
                    ok = True
                    break
                url = nxt
        out[run] = ok
    return out


def test_run_status(spark, sf001, raw):
    got = {r.run_id: r for r in jobs.reply_run_status(spark, sf001).collect()}
    complete = _complete_runs(raw)
    first = _first_good(raw)
    assert set(got) == set(complete)
    for run, ok in complete.items():
        r = got[run]
        assert r.complete == ok
        pages = [v for (k, u), v in first.items() if k == run]
        assert r.good_pages == len(pages)
        assert r.records == sum(len(b["records"]) for _, b in pages)
        assert r.failed_replies == sum(1 for x in raw if x["run_id"] == run and _good(x) is None)
    assert any(complete.values()) and not all(complete.values())


def test_errors(spark, sf001, raw):
    got = Counter((r.run_id, r.url, r.status, r.error_code) for r in jobs.reply_page_errors(spark, sf001).collect())
    want = Counter()
    for row in raw:
        if _good(row) is None:
            code = None
            try:
                body = json.loads(row["body"])
                if isinstance(body, list) and body and isinstance(body[0], dict):
                    code = body[0].get("errorCode")
            except ValueError:
                pass
            want[(row["run_id"], row["url"], row["status"], code)] += 1
    assert got == want


def test_unnest_and_timestamps(spark, sf001, raw):
    got = Counter(tuple(r) for r in jobs.unnest_page_records(spark, sf001).collect())
    want = Counter()
    for (run, url), (row, body) in _first_good(raw).items():
        for i, rec in enumerate(body["records"]):
            want[(run, row["query_name"], url, i, rec["attributes"]["type"], rec.get("Id"))] += 1
    assert got == want
    bad = {tuple(r) for r in jobs.validate_wire_timestamps(spark, sf001).collect()}
    want_bad = set()
    for row in raw:
        body = _good(row)
        for rec in (body or {}).get("records", []):
            t = rec.get("CreatedDate")
            if isinstance(t, str) and not WIRE.match(t):
                want_bad.add((row["query_name"], rec.get("Id"), t))
    assert bad == want_bad and bad


def _landed(raw, query):
    complete = _complete_runs(raw)
    best = {}
    for (run, url), (row, body) in _first_good(raw).items():
        if row["query_name"] != query or not complete[run]:
            continue
        for rec in body["records"]:
            key = rec.get("Id")
            if key not in best or (row["fetched_at"], url) > best[key][0]:
                best[key] = ((row["fetched_at"], url), rec)
    return {k: v[1] for k, v in best.items() if v[1].get("CreatedDate") is None or WIRE.match(v[1]["CreatedDate"])}


def test_forecasts_from_pages(spark, sf001, raw):
    got = {r.Id: r for r in jobs.forecasts_from_pages(spark, sf001).collect()}
    want = _landed(raw, "forecasts")
    assert set(got) == set(want)
    for key, rec in want.items():
        r = got[key]
        amount = rec.get("Amount__c")
        assert r.Amount__c == (Decimal(str(amount)).quantize(Decimal("0.01")) if amount is not None else None)
        created = rec.get("CreatedDate")
        assert r.CreatedDate == (dt.datetime.strptime(created, "%Y-%m-%dT%H:%M:%S.000+0000") if created else None)
        assert r.Account__r_Name == ((rec.get("Account__r") or {}).get("Name"))


def test_owner_history_from_pages(spark, sf001, raw):
    got = {r.Id: r for r in jobs.owner_history_from_pages(spark, sf001).collect()}
    want = _landed(raw, "lead_owner_history")
    assert set(got) == set(want)
    for key, rec in want.items():
        owner = ((rec.get("Lead") or {}).get("Owner") or {})
        assert got[key].Lead_Owner_Name == owner.get("Name")


def test_won_from_pages(spark, sf001, raw):
    got = {r.Id for r in jobs.won_opportunities_from_pages(spark, sf001).collect()}
    assert got == set(_landed(raw, "won_opportunities"))


def test_inferred_schema(spark, sf001, raw):
    got = {(r.query_name, r.path): (r.json_type, r.non_null) for r in jobs.infer_record_schema(spark, sf001).collect()}
    assert got[("forecasts", "Account__r.Name")][0] == "string"
    assert got[("forecasts", "Amount__c")][0] == "number"
    assert ("forecasts", "Account__r") not in got
    assert not any(p.endswith("attributes") or ".attributes." in p for _, p in got)
