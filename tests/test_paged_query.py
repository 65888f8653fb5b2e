import datetime as dt
import json
import re
from decimal import Decimal

from crmlens.plans import outputs


def replies_of(rows):
    """Kept replies as the source asks for them: url, status, fetched_at, body."""
    return [(url, status, dt.datetime(2026, 1, 1, 0, n), body) for n, (url, status, body) in enumerate(rows)]


def page(ids, following=None, amount="1.10"):
    records = ", ".join(f'{{"Id": "{i}", "Amount": {amount}}}' for i in ids)
    return f'{{"records": [{records}], "nextRecordsUrl": {json.dumps(following)}}}'


def expected_records(replies, mark):
    """The newest copy of each record of the complete slices, walked url by url."""
    known, newest = {r.url: r for r in replies}, {}
    for start in (u for u in known if "/query/?q=" in u and mark in u):
        url, chain = start, []
        while url is not None:
            reply = known.get(url)
            body = json.loads(reply.body, parse_float=Decimal) if reply and reply.status == 200 else None
            if not isinstance(body, dict) or not isinstance(body.get("records"), list):
                chain = []
                break
            chain += [(reply.fetched_at, r) for r in body["records"]]
            following = body.get("nextRecordsUrl")
            url = following and start[: start.index("/", 8)] + following
        for at, record in chain:
            if record["Id"] not in newest or at >= newest[record["Id"]][0]:
                newest[record["Id"]] = at, record
    wire = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.000\+0000")
    return {i: r for i, (_, r) in newest.items() if r["CreatedDate"] is None or wire.fullmatch(r["CreatedDate"])}


def test_live_landing_gives_the_records_of_whole_slices(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/saved_reply.parquet").collect()
    want = expected_records(replies, "+FROM+Opportunity+")
    got = {r.Id: r for r in outputs.live_won_opportunities(spark, sf001, f"{scratch}/won").collect()}
    assert set(got) == set(want) and want
    for i, record in want.items():
        assert got[i].Amount == record["Amount"] and got[i].Account_Name == (record["Account"] or {}).get("Name")
        assert got[i].CreatedDate is None or got[i].CreatedDate.isoformat() == record["CreatedDate"][:19]
    first = outputs.live_first_pages(spark, sf001, f"{scratch}/first")
    starts = {r.url for r in replies if "/query/?q=" in r.url and "+FROM+Opportunity+" in r.url}
    asked = spark.read.parquet(f"{scratch}/first/_replies_won_opportunities")
    assert {r.url for r in asked.collect()} == starts and first.count() > 0
