"""Backfills, withdrawn loads, damaged files and resumed deliveries, over small tables made up for the tests."""

import json
import os

from rows import raw, ticket
from supportlake.plans import backfill, loads
from supportlake.sources.raw import RAW_TABLES
from supportlake.sources.store import VersionedTable
from supportlake.sources.webhook import deliver_unsent, idempotency_key

A, B, C, D = (f"2024010{i}000000" for i in range(1, 5))
OLD, NEW = "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z"


def _ledger(frame):
    return {(r.table_name, r.load_stamp): (r.added, r.replaced, r.removed, r.total) for r in frame.collect()}


def _extracts(spark, tickets, companies):
    tables = {t: raw(spark, t, []) for t in RAW_TABLES}
    return tables | {"fd_tickets_raw": raw(spark, "fd_tickets_raw", tickets), "fd_companies_raw": raw(spark, "fd_companies_raw", companies)}


def test_backfill_counts_each_load_and_goes_on_from_stored_tables(spark, scratch):
    tickets = [
        ticket("1.0", NEW, inserted_time=A, status="4"), ticket("2", OLD, inserted_time=A), ticket("2", OLD, inserted_time=A),
        ticket("1", OLD, inserted_time=B, status="3"), ticket("3", OLD, inserted_time=B), ticket("null", OLD, inserted_time=C),
    ]
    companies = [{"id": i, "updated_at": OLD, "inserted_time": s} for i, s in
                 [("1", A), ("2", A), ("2", B), ("3", B), ("1", D), ("2", D)]] + [{"id": "9", "updated_at": "soon", "inserted_time": C}]
    whole = _ledger(backfill.backfill(spark, _extracts(spark, tickets, companies), f"{scratch}/whole"))
    assert whole == {
        ("fd_tickets", A): (2, 0, 0, 2), ("fd_tickets", B): (1, 1, 0, 3), ("fd_tickets", C): (0, 0, 0, 3),
        ("fd_companies", A): (2, 0, 0, 2), ("fd_companies", B): (1, 1, 1, 2), ("fd_companies", C): (0, 0, 2, 0), ("fd_companies", D): (2, 0, 0, 2),
    }
    for last in (A, B, C, D, D):  # each run sees one more load; the last one sees nothing new
        upto = [[r for r in rows if r["inserted_time"] <= last] for rows in (tickets, companies)]
        steps = backfill.backfill(spark, _extracts(spark, *upto), f"{scratch}/steps")
    assert _ledger(steps) == whole
    for root in ("whole", "steps"):
        stored = VersionedTable(spark, f"{scratch}/{root}/fd_tickets").current().select("ticket_id", "ticket_status")
        assert sorted(map(tuple, stored.collect())) == [("1", "3"), ("2", "2"), ("3", "2")]


def test_applying_the_last_load_again_changes_no_record(spark, scratch):
    rows = raw(spark, "fd_tickets_raw", [ticket("1", NEW, inserted_time=A), ticket("1", OLD, inserted_time=B), ticket("2", OLD, inserted_time=A)])
    store = VersionedTable(spark, f"{scratch}/fd_tickets")
    first = backfill.apply_loads(store, backfill.TARGETS["fd_tickets"], rows).collect()
    again = backfill.apply_loads(store, backfill.TARGETS["fd_tickets"], rows.where(f"inserted_time = '{B}'")).collect()
    assert sorted(first) == sorted(again)


def test_withdrawn_load_leaves_what_the_others_give(spark, scratch):
    rows = raw(spark, "fd_tickets_raw", [
        ticket("1", OLD, inserted_time=A, status="2"), ticket("1", NEW, inserted_time=B, status="4"),  # falls back to A
        ticket("2", OLD, inserted_time=B), ticket("3", OLD, inserted_time=B), ticket("3", NEW, inserted_time=C), ticket("4", OLD, inserted_time=A),
    ])
    tickets, history = VersionedTable(spark, f"{scratch}/tickets"), VersionedTable(spark, f"{scratch}/history", ["last_update_day"])
    tickets.upsert(loads.upsert_rows(loads.collapse_loads(rows)), ["ticket_id"], "1")
    history.upsert(loads.history_day_rows(rows), ["id"], "1")
    found = {r.ticket_id: (r.change, r.ticket_status) for r in loads.withdraw_load(rows, B, tickets, history).collect()}
    assert found == {"1": ("restored", "2"), "2": ("removed", None), "3": ("unchanged", "2"), "4": ("unchanged", "2")}
    others = rows.where(f"inserted_time != '{B}'")
    columns = ["id", "ticket_id", "last_update", "status"]
    assert sorted(history.current().select(columns).collect()) == sorted(loads.history_day_rows(others).select(columns).collect())
    before = sorted(tickets.current().collect())
    assert {r.change for r in loads.withdraw_load(rows, B, tickets, history).collect()} == {"unchanged"}
    assert sorted(tickets.current().collect()) == before


def test_a_resumed_delivery_sends_only_what_was_refused(spark, scratch):
    payloads = spark.createDataFrame([(i, 1, f'{{"data": [{i}]}}') for i in range(1, 6)], "payload_no int, row_count int, body string")
    ledger, sink = VersionedTable(spark, f"{scratch}/ledger"), f"{scratch}/sink"
    refused = [idempotency_key("feed", f'{{"data": [{i}]}}') for i in (2, 5)]
    send = lambda refuse: deliver_unsent(payloads, ledger, "https://hooks.example/x", "feed", f"pages:{sink}", {"refuse": refuse})
    assert send(refused).count() == 3
    assert {r.payload_no: r.run for r in send([]).collect()} == {1: 1, 2: 2, 3: 1, 4: 1, 5: 2}
    stamps = {name: os.stat(f"{sink}/posted/{name}").st_mtime_ns for name in os.listdir(f"{sink}/posted")}
    assert send([]).count() == 5
    assert stamps == {name: os.stat(f"{sink}/posted/{name}").st_mtime_ns for name in os.listdir(f"{sink}/posted")}
