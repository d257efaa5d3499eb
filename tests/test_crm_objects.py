"""Selecting CRM extracts from whole object tables, checked against plain Python.

All ids, names and addresses below are made up for the tests.
"""

import math

from supportlake.plans.crm_objects import filter_business_emails, filter_prospects, nest_parent, segment_customers
from supportlake.sources.query import query_scan

ACCOUNT_DDL = "Id string, Name string, Account_Stage__c string, CS_Owner2__r struct<Name: string>"
ACCOUNTS = [
    ("001A", "Acme", "Customer", ("Dana",)),
    ("001B", "Birch", "Past Customer", None),
    ("001C", "Cobalt", "Customer", (None,)),
    ("001D", "Dune", "Opportunity", ("Eli",)),
    ("001E", None, None, ("Fay",)),
    ("001F", "Acme", "customer", ("Gus",)),
    ("001G", "Gale", "Past Customer", ("Hal",)),
]


def _ids(df, col="Id"):
    return sorted(r[col] for r in df.collect())


def test_segment_customers_matches_brute_force(spark):
    accounts = spark.createDataFrame(ACCOUNTS, ACCOUNT_DDL)
    managed, unmanaged = segment_customers(accounts)
    is_customer = [a for a in ACCOUNTS if a[2] in ("Customer", "Past Customer")]
    assert _ids(managed) == sorted(a[0] for a in is_customer if a[3] is not None and a[3][0] is not None)
    assert _ids(unmanaged) == sorted(a[0] for a in is_customer if a[3] is None or a[3][0] is None)
    assert set(_ids(managed)).isdisjoint(_ids(unmanaged))


def test_filter_prospects_reads_the_parent_stage(spark):
    rows = [
        ("006A", ("Acme", "Opportunity")),
        ("006B", ("Birch", "Connected")),
        ("006C", ("Cobalt", "Customer")),
        ("006D", None),
        ("006E", ("Dune", None)),
        ("006F", ("Ember", "Attempted")),
    ]
    opps = spark.createDataFrame(rows, "Id string, Account struct<Name: string, Account_Stage__c: string>")
    assert _ids(filter_prospects(opps)) == ["006A", "006B", "006F"]


def test_filter_business_emails(spark):
    rows = [
        ("003A", "ann@acme.example"),
        ("003B", "bob@GMAIL.com"),
        ("003C", ""),
        ("003D", None),
        ("003E", "cy@mail.gmail.com.example"),
        ("003F", "dee@outlook.com"),
        ("003G", "no-at-sign"),
        ("003H", "eve@icloud.COM"),
    ]
    df = spark.createDataFrame(rows, "Id string, Email string")
    assert _ids(filter_business_emails(df)) == ["003A", "003E", "003G"]


def test_nest_parent_keeps_every_child_once(spark):
    contacts = spark.createDataFrame(
        [("003A", "001A"), ("003B", "001B"), ("003C", None), ("003D", "001Z"), ("003E", "001A")],
        "Id string, AccountId string",
    )
    accounts = spark.createDataFrame(
        [("001A", "Acme", "acme.example"), ("001B", None, "birch.example")],
        "Id string, Name string, Email_Domain__c string",
    )
    out = nest_parent(contacts, accounts, "AccountId", "Id", ["Name", "Email_Domain__c"], "Account")
    assert out.columns == ["Id", "AccountId", "Account"]
    got = {r.Id: (r.Account.asDict() if r.Account is not None else None) for r in out.collect()}
    assert got == {
        "003A": {"Name": "Acme", "Email_Domain__c": "acme.example"},
        "003B": {"Name": None, "Email_Domain__c": "birch.example"},
        "003C": None,
        "003D": None,
        "003E": {"Name": "Acme", "Email_Domain__c": "acme.example"},
    }


def test_query_scan_turns_nan_into_null(spark):
    spark.createDataFrame(
        [("a", 1.5, 2), ("b", float("nan"), 3), ("c", None, None)], "k string, x double, n int"
    ).createOrReplaceTempView("query_scan_input")
    rows = {r.k: (r.x, r.n) for r in query_scan(spark, "SELECT k, x, n FROM query_scan_input").collect()}
    assert rows == {"a": (1.5, 2), "b": (None, 3), "c": (None, None)}
    assert not any(isinstance(x, float) and math.isnan(x) for x, _ in rows.values())
