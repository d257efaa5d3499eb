"""Documented edge cases, checked against hand-written expectations.

All names, ids and values below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from rows import raw, ticket
from supportlake.functions import blank_to_default, null_to_default, parse_instant, round_to_integer
from supportlake.operators.chunking import contiguous_chunks
from supportlake.operators.upsert import upsert
from supportlake.plans import crm, domains, helpdesk, loads, sync, ticket_view
from supportlake.plans.calendar import calendar_between

FIELDS = [
    {"id": "1", "name": "status", "updated_at": "2024-01-01T00:00:00Z",
     "choices": json.dumps({"2": ["Open", "Open"], "4": ["Resolved", "Done"], "5": ["Closed", "Done"]})},
    {"id": "2", "name": "priority", "updated_at": "2024-01-01T00:00:00Z",
     "choices": json.dumps({"Low": 1, "Medium": 2, "High": 3, "Urgent": 4, "Blocker": 5})},
]


def test_text_kept_intact(spark):
    c = crm.crm_contacts(raw(spark, "sf_contacts_raw", [
        {"id": "003A", "name": "O'Brien"}, {"id": "003B", "name": "TrueNorth"}, {"id": "003C", "name": "Nan"},
    ]))
    assert sorted(r.contact_name for r in c.collect()) == ["Nan", "O'Brien", "TrueNorth"]


def test_ids_and_sentinels(spark):
    g = helpdesk.groups(raw(spark, "fd_groups_raw", [
        {"id": "123.0", "name": "Billing", "updated_at": "2024-03-05T10:11:12Z"},
        {"id": "nan", "name": "x", "updated_at": "2024-03-05T10:11:12Z"},
        {"id": "null", "name": "y", "updated_at": "2024-03-05T10:11:12Z"},
        {"id": "7", "name": "nan", "updated_at": "2024-03-05T10:11:12Z"},
    ]))
    assert {(r.group_id, r.group_name) for r in g.collect()} == {("123", "Billing"), ("7", None)}


def test_company_amounts_absent_null_and_value(spark):
    rows = [
        {"id": "1", "custom_fields": '{"arr": null}'},
        {"id": "2", "custom_fields": "{}"},
        {"id": "3", "custom_fields": '{"arr": 12.5}'},
        {"id": "4", "custom_fields": '{"arr": 100000000}'},
        {"id": "5", "custom_fields": '{"arr": "x"}'},
    ]
    for r in rows:
        r["updated_at"] = "2024-06-01T00:00:00Z"
    c = helpdesk.companies(raw(spark, "fd_companies_raw", rows))
    got = {r.company_id: r.company_arr for r in c.collect()}
    assert got == {"1": Decimal("0.00"), "2": None, "3": Decimal("12.50"), "4": None, "5": None}


def test_empty_tags_are_null(spark):
    t = helpdesk.tickets(raw(spark, "fd_tickets_raw", [ticket("1", "2024-03-05T10:11:12Z", tags="[]"),
                                                        ticket("2", "2024-03-05T10:11:12Z", tags='["a"]')]))
    assert {r.ticket_id: r.ticket_tags for r in t.collect()} == {"1": None, "2": ["a"]}


def test_defaults(spark):
    df = spark.createDataFrame([("",), (None,)], "v string")
    got = df.select(blank_to_default("v").alias("a"), null_to_default("v").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("NA", ""), ("NA", "N/A")]


def test_latest_version_ties_and_null_versions(spark):
    rows = [
        {"id": "1", "type": "old", "updated_at": "2024-03-04T00:00:00Z"},
        {"id": "1", "type": "new", "updated_at": "2024-03-05T00:00:00Z"},
        {"id": "2", "type": "a", "updated_at": "2024-03-05T00:00:00Z"},
        {"id": "2", "type": "b", "updated_at": "2024-03-05T00:00:00Z"},
        {"id": "3", "type": "x", "updated_at": "not a time"},
    ]
    a = helpdesk.agents(raw(spark, "fd_agents_raw", rows))
    got = {r.agent_id: r.agent_type for r in a.collect()}
    assert got == {"1": "new", "2": "b"}
    again = helpdesk.agents(raw(spark, "fd_agents_raw", rows[::-1]).repartition(3))
    assert {r.agent_id: r.agent_type for r in again.collect()} == got


def test_last_load_wins_even_when_older(spark):
    stored = spark.createDataFrame([("1", dt.datetime(2024, 3, 5))], "ticket_id string, last_update timestamp_ntz")
    batch = spark.createDataFrame([("1", dt.datetime(2024, 3, 4))], "ticket_id string, last_update timestamp_ntz")
    assert upsert(stored, batch, ["ticket_id"]).collect()[0].last_update == dt.datetime(2024, 3, 4)


def test_missing_from_next_load(spark):
    first = helpdesk.agents(raw(spark, "fd_agents_raw", [
        {"id": "1", "updated_at": "2024-03-04T00:00:00Z"}, {"id": "2", "updated_at": "2024-03-04T00:00:00Z"}]))
    second = helpdesk.agents(raw(spark, "fd_agents_raw", [{"id": "1", "updated_at": "2024-03-05T00:00:00Z"}]))
    assert sorted(r.agent_id for r in upsert(first, second, ["agent_id"]).collect()) == ["1", "2"]
    comp = helpdesk.companies(raw(spark, "fd_companies_raw", [
        {"id": "1", "updated_at": "2024-06-01T00:00:00Z", "inserted_time": "20240601060000"},
        {"id": "2", "updated_at": "2024-06-01T00:00:00Z", "inserted_time": "20240601060000"},
        {"id": "1", "updated_at": "2024-06-01T00:00:00Z", "inserted_time": "20240608060000"},
    ]))
    assert [r.company_id for r in comp.collect()] == ["1"]


def _customers(spark, table, rows):
    return raw(spark, table, [dict(r, account_stage__c="Customer", attributes="{}") for r in rows])


def test_prospects_only_without_a_customer_name(spark):
    managed = crm.managed_customers(_customers(spark, "sf_managed_customers_raw", [{"id": "001A", "name": "A"}, {"id": "001N"}]))
    unmanaged = crm.unmanaged_customers(_customers(spark, "sf_unmanaged_customers_raw", []))
    pr = crm.prospects(raw(spark, "sf_prospects_raw", [
        {"id": "006A", "account": '{"Name": "A"}', "attributes": "{}"},
        {"id": "006B", "account": '{"Name": "B"}', "attributes": "{}"},
        {"id": "006N", "account": '{"Name": null}', "attributes": "{}"},
    ]))
    acc = crm.accounts(managed, unmanaged, pr)
    prospects = [r.account_name for r in acc.where(F.col("account_type") == "Prospect").collect()]
    assert prospects == ["B"]


def test_names_match_without_case_and_accents_but_with_spaces(spark):
    managed = crm.managed_customers(_customers(spark, "sf_managed_customers_raw", [
        {"id": "001A", "name": "CAFE"}, {"id": "001B", "name": "a "}]))
    unmanaged = crm.unmanaged_customers(_customers(spark, "sf_unmanaged_customers_raw", []))
    prospects = crm.prospects(raw(spark, "sf_prospects_raw", []))
    acc = crm.accounts(managed, unmanaged, prospects)
    comp = helpdesk.companies(raw(spark, "fd_companies_raw", [
        {"id": "1", "name": "Café", "updated_at": "2024-06-01T00:00:00Z"},
        {"id": "2", "name": "a", "updated_at": "2024-06-01T00:00:00Z"}]))
    empty = spark.createDataFrame([], "company_id string, domains array<string>")
    s = sync.company_sync(comp, acc, empty)
    assert [r.company_id for r in s.collect()] == ["1"]


def test_history_keys(spark):
    rows = [
        ticket("101", "2024-03-04T09:00:00Z", inserted_time="20240304060000"),
        ticket("101", "2024-03-05T09:00:00Z", inserted_time="20240305060000"),
        ticket("101", "2024-03-05T18:00:00Z", inserted_time="20240306060000"),
    ]
    h = loads.history_day_rows(raw(spark, "fd_tickets_raw", rows)).collect()
    assert sorted(r.id for r in h) == ["529fbe0cffa701b15ae4201ba3790edd", "ba8f75142a26ebe170de2b681cacc4c4"]
    assert {r.last_update for r in h} == {dt.datetime(2024, 3, 4, 9), dt.datetime(2024, 3, 5, 18)}


def _view(spark, tickets_rows, companies_rows=()):
    t = helpdesk.tickets(raw(spark, "fd_tickets_raw", tickets_rows))
    c = helpdesk.companies(raw(spark, "fd_companies_raw", list(companies_rows)) if companies_rows else raw(spark, "fd_companies_raw", []))
    a = helpdesk.agents(raw(spark, "fd_agents_raw", []))
    g = helpdesk.groups(raw(spark, "fd_groups_raw", []))
    f = helpdesk.ticket_fields(raw(spark, "fd_ticket_fields_raw", FIELDS))
    return ticket_view.ticket_details(t, c, a, g, f)


def test_unknown_codes(spark):
    d = _view(spark, [
        ticket("1", "2024-03-05T00:00:00Z", status="99"),
        ticket("2", "2024-03-05T00:00:00Z", priority="5"),
        ticket("3", "2024-03-05T00:00:00Z", company_id="404", status="2.0", priority="4"),
    ])
    got = {r.ticket_id: (r.priority, r.company_name, r.status) for r in d.collect()}
    assert got == {"2": (None, "NA", "Open"), "3": ("P0-Urgent", "NA", "Open")}


def test_domain_owner_and_filters(spark):
    comp = helpdesk.companies(raw(spark, "fd_companies_raw", [
        {"id": "2", "name": "Beta", "domains": '["acme.example", "GMAIL.com", "null", "nullable.example"]',
         "updated_at": "2024-06-01T00:00:00Z"},
        {"id": "1", "name": "Acme", "updated_at": "2024-06-01T00:00:00Z"},
    ]))
    contacts = helpdesk.contacts(raw(spark, "fd_contacts_raw", [
        {"id": "9", "email": "x@ACME.example", "company_id": "1.0", "updated_at": "2024-06-01T00:00:00Z"}]))
    acc = spark.createDataFrame([], "account_name string, domain string")
    cc = spark.createDataFrame([], "contact_account_name string, contact_email string")
    d = {r.company_id: r.domains for r in domains.company_domains(comp, contacts, acc, cc).collect()}
    assert d == {"1": ["acme.example"], "2": ["nullable.example"]}


def test_sync_document_keeps_raw_values(spark):
    comp = helpdesk.companies(raw(spark, "fd_companies_raw", [{"id": "1", "name": "Acme", "updated_at": "2024-06-01T00:00:00Z"}]))
    acc = spark.createDataFrame(
        [("ACME", "001", None, "Managed Customer", Decimal("2.5"), None, Decimal("-2.5"), dt.date(1999, 5, 1), None, None, None, None)],
        "account_name string, account_id string, assigned_csm_se string, account_type string, arr decimal(10,1), "
        "band string, risk_rating decimal(10,1), renewal_date date, account_stage string, account_stage_detail string, "
        "customer_won_date date, domain string",
    )
    empty = spark.createDataFrame([], "company_id string, domains array<string>")
    r = sync.company_sync(comp, acc, empty).collect()[0]
    assert (r.band, r.renewal_date, r.arr, r.risk_rating) == ("N/A", dt.date(2000, 1, 1), 3, -3)
    doc = json.loads(r.fields_to_update)
    assert doc["renewal_date"] == "1999-05-01" and doc["custom_fields"]["band2"] is None and doc["note"] == ""


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("-2.5"),)], "v decimal(10,1)")
    assert [r[0] for r in df.select(round_to_integer("v")).collect()] == [3, -3]


def test_active_rows_window(spark):
    df = spark.createDataFrame(
        [("a", "Resolved", dt.date(2024, 3, 8), None), ("b", "Resolved", dt.date(2024, 3, 7), dt.date(2024, 3, 10)),
         ("c", "Open", None, None)],
        "company_name string, status string, resolved_date date, closed_date date",
    )
    kept = sync.active_rows(df, "2024-03-10T00:00:00Z").collect()
    assert sorted(r.company_name for r in kept) == ["a", "c"]


def test_chunk_sizes(spark):
    for n_rows, n, sizes in [(7, 3, [3, 2, 2]), (2, 4, [1, 1])]:
        df = spark.range(n_rows).select(F.col("id").cast("string").alias("k"))
        got = contiguous_chunks(df, n, [F.col("k")]).groupBy("payload_no").count().orderBy("payload_no").collect()
        assert [r["count"] for r in got] == sizes


def test_offsets_become_utc(spark):
    df = spark.createDataFrame([("2024-03-05 10:11:12+02:00",), ("2024-03-05T10:11:12Z",), ("2024-03-05",)], "v string")
    got = [r[0] for r in df.select(parse_instant("v")).collect()]
    assert got == [dt.datetime(2024, 3, 5, 8, 11, 12), dt.datetime(2024, 3, 5, 10, 11, 12), None]


def test_calendar_first_day(spark):
    r = calendar_between(spark, "2022-01-01", "2022-01-01").collect()[0]
    assert (r.calendar_day_name, r.calendar_day_of_week, r.calendar_week_day, r.calendar_week_of_year) == ("Saturday", 7, 5, 52)
    assert (r.calendar_week_first_day, r.calendar_week_last_day) == (dt.date(2021, 12, 26), dt.date(2022, 1, 1))
    assert r.calendar_unix_timestamp == 1640995200
    assert calendar_between(spark, "2022-01-01", "2030-12-31").count() == 3287
    assert calendar_between(spark, "2022-01-02", "2022-01-01").count() == 0
