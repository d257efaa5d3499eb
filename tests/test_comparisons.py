"""Snapshots, feeds and names compared with each other, over small tables made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import raw, ticket
from supportlake.functions import first_element_or_self
from supportlake.functions.legacy import repair_staged_json
from supportlake.functions.names import plain_name
from supportlake.plans import churn, crm_objects, feeds, jobs, matching, quality, revenue, sync_changes

DAYS = ("20240609060000", "20240616060000", "20240623060000")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_names_are_all_found(spark, distance):
    draw = random.Random(distance)
    names = ["", "a", "ab", "ba", "x" * 90, "x" * 88 + "y"] + ["".join(draw.choices("abc ", k=draw.randint(1, 14))) + " gmbh" for _ in range(60)]
    for _ in range(80):
        name = list(draw.choice(names))
        for _ in range(draw.randint(1, 3)):
            at = draw.randint(0, len(name))
            name[at : at + draw.randint(0, 1)] = draw.choice(["", "b", "é"])
        names.append("".join(name))
    left, right = names[::2], names[1::2]
    found = matching.near_names(spark.createDataFrame([(n,) for n in [*left, None]], "a string"), spark.createDataFrame([(n,) for n in [*right, None]], "b string"), distance)
    assert {tuple(r) for r in found.collect()} == {(a, b) for a in left for b in right if _edits(a, b) <= distance}


def test_account_suggestions(spark):
    companies = spark.createDataFrame([
        ("1", "Zürich  Labs ", ["a.example", "gmail.com"]), ("2", "Known Ltd", ["b.example"]), ("3", None, ["B.example"]), ("4", "Zurich Lab", None),
        ("5", "Far away", ["GMAIL.com"]),
    ], "company_id string, company_name string, company_domains array<string>")
    accounts = spark.createDataFrame([
        ("a", "zurich labs", "A.Example"), ("b", "KNOWN LTD", "b.example"), ("c", "Zorich Lab", "gmail.com"), ("d", None, None),
    ], "account_id string, account_name string, domain string")
    found = matching.account_suggestions(companies, accounts)
    assert {tuple(r) for r in found.collect()} == {
        ("1", "a", 0, True), ("1", "c", 2, False), ("3", "b", None, True), ("4", "a", 1, False), ("4", "c", 1, False)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "Join Inner\n" not in plan


def _customer(id_, arr, day, stage="Customer", **kw):
    return {"id": id_, "arr__c": arr, "account_stage__c": stage, "inserted_time": day, "attributes": "{}", **kw}


def test_revenue_movements_add_up(spark):
    managed = [_customer("a", "10.5", DAYS[0]), _customer("a", "20", DAYS[1]), _customer("b", "5", DAYS[0]), _customer("b", "5", DAYS[1]),
               _customer("c", "7", DAYS[0]), _customer("c", "7", DAYS[2]), _customer("d", "nan", DAYS[0]), _customer("null", "9", DAYS[1]),
               _customer("e", "4", DAYS[1]), _customer("f", "3", DAYS[1], stage="Past Customer"), _customer("b", "9", DAYS[2])]
    unmanaged = [_customer("a", "15", DAYS[2]), _customer("b", "2", DAYS[2])]
    found = revenue.arr_movements(raw(spark, "sf_managed_customers_raw", managed), raw(spark, "sf_unmanaged_customers_raw", unmanaged))
    second, third = dt.date(2024, 6, 16), dt.date(2024, 6, 23)
    assert {tuple(r) for r in found.collect()} == {
        (second, "expansion", 1, Decimal("9.5")), (second, "unchanged", 1, Decimal("0.0")), (second, "churned", 1, Decimal("-7.0")),
        (second, "new", 1, Decimal("4.0")), (third, "contraction", 2, Decimal("-8.0")), (third, "new", 1, Decimal("7.0")),
        (third, "churned", 1, Decimal("-4.0"))}


def test_extract_selection_puts_accounts_in_one_segment(spark):
    owner, stages = json.dumps({"Name": "Ann"}), ("Customer", "Past Customer", "Lead")
    managed = [_customer("a", "1", DAYS[0], name="A", cs_owner2__r=owner), _customer("b", "1", DAYS[0], cs_owner2__r=owner, name="B"),
               _customer("c", "1", DAYS[0], stages[2], name="C"), _customer("d", "1", DAYS[0], stages[1], cs_owner2__r='{"Name": "nan"}')]
    unmanaged = [_customer("a", "1", DAYS[0], name="A2")]
    deals = [{"id": "o", "account": json.dumps({"Name": "P", "Account_Stage__c": s}), "inserted_time": d} for s, d in (("Lead", DAYS[0]), ("Connected", DAYS[1]))]
    people = [{"id": str(i), "email": e, "accountid": a} for i, (e, a) in enumerate(
        [("x@firm.example", "a"), ("x@GMAIL.com", "a"), ("", "a"), (None, "a"), ("nan", "a"), ("no-at", "c"), ("y@firm.example", "zzz")])]
    extracts = crm_objects.select_extracts(raw(spark, "sf_managed_customers_raw", managed), raw(spark, "sf_unmanaged_customers_raw", unmanaged),
                                           raw(spark, "sf_prospects_raw", deals + [{"id": "p", "account": "null"}]), raw(spark, "sf_contacts_raw", people))
    assert {tuple(r) for r in crm_objects.selected_records(extracts).collect()} == {
        ("sf_managed_customers", "b", "Ann"), ("sf_unmanaged_customers", "a", None), ("sf_unmanaged_customers", "d", None),
        ("sf_prospects", "o", "P"), ("sf_contacts", "0", "A2"), ("sf_contacts", "5", "C"), ("sf_contacts", "6", None)}
    assert {r.id: r.account for r in extracts["sf_contacts"].collect()}["6"] is None


def test_feeds_keep_the_order_of_their_query(spark):
    numbers = spark.range(1000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("place"), F.lit(float("nan")).alias("nan")).repartition(7)
    some = feeds.Feed("some", "SELECT * FROM numbers WHERE id < 10 ORDER BY place DESC", 3)
    every = feeds.Feed("every", "SELECT place, nan FROM numbers ORDER BY place", 13)
    both = {(r.feed, r.payload_no): (r.row_count, r.body) for r in feeds.feed_payloads(spark, [some, every], {"numbers": numbers}).collect()}
    rows = [row for n in range(1, 14) for row in json.loads(both["every", n][1])["data"]]
    assert rows == [{"place": i, "nan": None} for i in range(1000)]
    assert [both["some", n][0] for n in (1, 2, 3)] == [4, 3, 3]
    alone = {(r.feed, r.payload_no): (r.row_count, r.body) for r in feeds.feed_payloads(spark, [some], {"numbers": numbers}).collect()}
    assert alone == {k: v for k, v in both.items() if k[0] == "some"}


def test_configured_feeds_match_the_sync_tables(spark, data_root):
    small = f"{data_root}/sf0.001"
    sent = {}
    for r in sorted(jobs.configured_sql_feeds(spark, small).collect(), key=lambda r: (r.feed, r.payload_no)):
        sent.setdefault(r.feed, []).extend(row["company_id"] for row in json.loads(r.body)["data"])
    for name, table in (("all_companies", jobs.company_sync(spark, small)), ("recent_tickets", jobs.active_company_sync(spark, small))):
        assert sent[name] == [r.company_id for r in sorted(table.collect(), key=lambda r: (r.company_name, r.company_id))]


def _document(**changes):
    custom = dict.fromkeys(sync_changes.CUSTOM_FIELDS) | {k: v for k, v in changes.items() if k in sync_changes.CUSTOM_FIELDS}
    return {"note": "", "domains": changes.get("domains"), "renewal_date": changes.get("renewal_date"), "custom_fields": custom}


def test_feed_changes_compare_members(spark):
    same, schema = _document(arr=5, domains=["a"]), "company_id string, fields_to_update string"
    old = spark.createDataFrame([("1", json.dumps(same)), ("2", json.dumps(_document(arr=5, domains=["a"]))), ("3", json.dumps(same))], schema)
    turned = json.dumps(dict(reversed(same.items())), indent=2)
    new = spark.createDataFrame([("1", turned), ("2", json.dumps(_document(arr=6, band2="B"))), ("4", json.dumps(same))], schema)
    found = {r.company_id: (r.change, r.changed_fields, r.fields_to_update is None) for r in sync_changes.feed_changes(old, new).collect()}
    assert found == {"2": ("changed", ["arr", "band2", "domains"], False), "3": ("removed", None, True), "4": ("added", None, False)}


def test_changes_follow_the_stored_feed(spark, data_root, scratch):
    run = lambda: jobs.company_sync_changes(spark, f"{data_root}/sf0.001", tables_root=scratch).count()
    assert run() > 0 and run() == 0


def test_drift_lists_each_differing_field(spark):
    sent = spark.createDataFrame([("1", json.dumps(_document(arr=100, risk_rating=12.5, domains=["b.x", "A.x", None], band2="B ", account_stage="S"))),
                                  ("2", json.dumps(_document()))], "company_id string, fields_to_update string")
    columns = (sync_changes.TEXT_FIELDS | sync_changes.DATE_FIELDS).values()
    companies = spark.createDataFrame([("1", Decimal("90"), Decimal("12.50"), ["a.x", "B.x"], "B"), ("2", None, Decimal("0"), None, None), ("3", None, None, None, None)],
                                      "company_id string, company_arr decimal(10,2), company_risk_rating decimal(10,2), company_domains array<string>, company_band string")
    companies = companies.withColumns({c: F.lit(None).cast("string") for c in (*columns, "company_renewal_date") if c != "company_band"})
    assert {tuple(r) for r in sync_changes.sync_drift(sent, companies).collect()} == {
        ("1", "arr", "100", "90"), ("1", "band2", "B ", "B"), ("1", "account_stage", "S", None)}


def test_churn_is_learned_from_past_snapshots(spark):
    draw, managed, tickets = random.Random(6), [], []
    for i in range(300):
        unhappy = draw.random() < 0.4  # in these made-up tables, customers with many tickets leave
        gone = draw.randrange(1, 3) if unhappy else 9
        managed += [_customer(f"{i}", "100", day, name=f"Firm {i}") for n, day in enumerate(DAYS) if n < gone]
        tickets += [ticket(f"{i}-{n}", "2024-06-01T00:00:00Z", company_id=f"{i}.0", created_at="2024-06-01T00:00:00Z", inserted_time="20240602000000")
                    for n in range(9 if unhappy else 1)]
    tickets += [ticket("late", "2024-06-20T00:00:00Z", company_id="0", created_at="2024-06-01T00:00:00Z", inserted_time="20240620000000")]
    companies = spark.createDataFrame([(f"{i}", f"FIRM {i}") for i in range(300)], "company_id string, company_name string")
    tables = raw(spark, "sf_managed_customers_raw", managed), raw(spark, "sf_unmanaged_customers_raw", []), raw(spark, "fd_tickets_raw", tickets), companies
    seen = {r.snapshot: r.tickets for r in churn.recent_tickets(tables[2], revenue.snapshots(*tables[:2])).where("company_id = '0'").collect()}
    assert seen[3] == seen[1] + 1 == seen[2] + 1  # the late ticket is known to the last snapshot only
    scored = churn.score_customers(*tables).collect()
    assert {r.account_id for r in scored} == {m["id"] for m in managed if m["inserted_time"] == DAYS[2]}
    assert all(r.model_auc > 0.9 and 0 <= r.churn_probability <= 1 for r in scored)
    first = churn.score_customers(tables[0].where(f"inserted_time = '{DAYS[0]}'"), *tables[1:]).collect()
    assert len(first) == 300 and {r.churn_probability for r in first} == {None}


def test_odd_values(spark):
    texts = ['["a","b"]', "[]", '[null,"x"]', "plain", "[x", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in frame.orderBy("i").select(first_element_or_self(F.col("t"))).collect()] == ["a", None, None, "plain", "[x", None]
    values = [{"a": "\U000e0001 \U000e0001é\\U000e0001"}, ["x", None, "it's"], {"b": "\U0001f600"}]
    staged = spark.createDataFrame([(i, repr(v)) for i, v in enumerate(values)], "i int, t string")
    assert [json.loads(r[0]) for r in staged.orderBy("i").select(repair_staged_json("t")).collect()] == values
    names = spark.createDataFrame([(" É  \t b ",)], "n string")
    assert names.select(plain_name("n")).first()[0] == "e b"


def test_every_ticket_row_is_loaded_or_set_aside(spark):
    rows = raw(spark, "fd_tickets_raw", [ticket("1", "2024-13-45T10:00:00Z"), ticket("2", "2024-02-30T10:00:00Z"), ticket("3", "2024-02-28T10:00:00Z"), ticket(None, "x")])
    valid, bad = quality.split_invalid_ticket_rows(rows)
    assert [r.id for r in valid.collect()] == ["3"]
    assert {(r.id, r.reason) for r in bad.collect()} == {("1", "bad_updated_at"), ("2", "bad_updated_at"), (None, "missing_id")}
