"""Paged API readers and the webhook writer over recorded pages (no sockets)."""

import json
import os

import pytest
from supportlake.sources import paged_api
from supportlake.sources.transport import next_link, page_key
from supportlake.sources.webhook import deliver


def _store(root, pages):
    """Write recorded pages: (url, status, next_url, body)."""
    for url, status, link, body in pages:
        d = f"{root}/page_key={page_key(url)}"
        os.makedirs(d, exist_ok=True)
        with open(f"{d}/part-0.json", "a", encoding="utf-8") as fh:
            fh.write(json.dumps({"url": url, "status": status, "link": link, "body": body}) + "\n")


def _read(spark, fmt, urls, root, schema="id string, name string, contact string", **opts):
    paged_api.register(spark)
    r = spark.read.format(fmt).schema(schema).option("urls", json.dumps(urls)).option("transport", f"pages:{root}")
    return r.options(**opts).load()


def test_link_paging_follows_every_page(spark, scratch):
    u = "https://helpdesk.example/api/v2/agents?per_page=2"
    _store(scratch, [
        (u, 200, u + "&page=2", json.dumps([{"id": 1, "name": "Ann", "contact": {"email": "a@x.example"}}, {"id": 2, "name": "Bo"}])),
        (u + "&page=2", 200, u + "&page=3", json.dumps([{"id": 3, "name": None}])),
        (u + "&page=3", 200, None, "[]"),
    ])
    rows = sorted(_read(spark, "link_paged", [u], scratch).collect())
    assert [r.id for r in rows] == ["1", "2", "3"]
    assert json.loads(rows[0].contact) == {"email": "a@x.example"} and rows[2].name is None


def test_error_on_a_later_page_fails_the_extract(spark, scratch):
    u = "https://helpdesk.example/api/v2/groups"
    _store(scratch, [(u, 200, u + "?page=2", json.dumps([{"id": 1}])), (u + "?page=2", 500, None, "")])
    with pytest.raises(Exception, match="500"):
        _read(spark, "link_paged", [u], scratch).collect()


def test_empty_extract_keeps_schema(spark, scratch):
    u = "https://helpdesk.example/api/v2/groups"
    _store(scratch, [(u, 200, None, "[]")])
    df = _read(spark, "link_paged", [u], scratch)
    assert df.count() == 0 and df.columns == ["id", "name", "contact"]


def test_lookback_filter_becomes_a_request_parameter(spark, scratch):
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    u = "https://helpdesk.example/api/v2/tickets"
    since = "2024-03-01T00:00:00Z"
    _store(scratch, [(u + "?updated_since=2024-03-01T00%3A00%3A00Z", 200, None, json.dumps([{"id": 9, "updated_at": "2024-03-02T00:00:00Z"}]))])
    df = _read(spark, "link_paged", [u], scratch, schema="id string, updated_at string")
    assert [r.id for r in df.where(df.updated_at >= since).collect()] == ["9"]


def test_cursor_paging_matches_keys_ignoring_case(spark, scratch):
    q = paged_api.soql_url("https://crm.example", "SELECT Id FROM Account")
    _store(scratch, [
        (q, 200, None, json.dumps({"records": [{"Id": "001A", "Name": "Acme"}], "done": False, "nextRecordsUrl": "/next/1"})),
        ("https://crm.example/next/1", 200, None, json.dumps({"records": [{"Id": "001B"}], "done": True})),
    ])
    df = _read(spark, "cursor_paged", [q], scratch, schema="id string, name string", base_url="https://crm.example")
    assert sorted(tuple(r) for r in df.collect()) == [("001A", "Acme"), ("001B", None)]


def test_slices_read_the_pages_of_one_extract_side_by_side(spark, scratch):
    u = "https://helpdesk.example/api/v2/agents?per_page=2"
    bodies = [[{"id": 2 * i}, {"id": 2 * i + 1}] for i in range(7)] + [[], []]
    _store(scratch, [(u + f"&page={i + 1}" if i else u, 200, u + f"&page={i + 2}" if i < 6 else None, json.dumps(b)) for i, b in enumerate(bodies)])
    df = _read(spark, "link_paged", [u], scratch, slices=3)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(int(r.id) for r in df.collect()) == list(range(14))


@pytest.mark.parametrize("sizes", [[2, 2, 2, 2, 2, 1], [2, 1, 2, 2, 2, 2]])
def test_slices_of_a_cursor_meet_without_gaps(spark, scratch, sizes):
    """Slices start at whole pages, but a service may return shorter ones on the way."""
    q, pages = paged_api.soql_url("https://crm.example", "SELECT Id FROM Account"), {}
    for start in [0, *range(2, 11, 2), *[sum(sizes[:i]) for i in range(1, len(sizes))]]:
        stop = min(11, start + (1 if start == 2 and sizes[1] == 1 else 2))
        body = {"totalSize": 11, "records": [{"Id": i} for i in range(start, stop)], "done": stop == 11, "nextRecordsUrl": f"/query/01g-{stop}"}
        pages[start] = (f"https://crm.example/query/01g-{start}" if start else q, 200, None, json.dumps(body))
    _store(scratch, pages.values())
    df = _read(spark, "cursor_paged", [q], scratch, schema="id string", base_url="https://crm.example", slices=3)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(int(r.id) for r in df.collect()) == list(range(11))


def test_link_header_parsing():
    assert next_link({"Link": '<https://h.example/p?page=2>; rel="next"'}) == "https://h.example/p?page=2"
    assert next_link({}) is None


def test_webhook_holds_in_staging_and_sends_with_keys(spark, scratch):
    payloads = spark.createDataFrame([(1, 2, '{"data": [1, 2]}'), (2, 1, '{"data": [3]}')], "payload_no int, row_count int, body string")
    held = deliver(payloads, "https://hooks.example/x", "feed", "stg", 23, 0, f"pages:{scratch}").collect()
    assert {r.status for r in held} == {"held"} and not os.path.exists(f"{scratch}/posted")
    early = deliver(payloads, "https://hooks.example/x", "feed", "prod", 21, 22, f"pages:{scratch}").collect()
    assert {r.status for r in early} == {"held"}
    sent = deliver(payloads, "https://hooks.example/x", "feed", "prod", 22, 22, f"pages:{scratch}").collect()
    assert {r.status for r in sent} == {"sent"}
    assert sorted(os.listdir(f"{scratch}/posted")) == sorted(f"{r.idempotency_key}.json" for r in sent)
