"""Churn signals on hand-built companies and tickets, with the run clock at 2024-07-01T00:00:00Z."""

import datetime as dt

from supportlake.plans.reports import company_churn_signals

SYNC = "company_id string, company_name string, account_type string, arr double, risk_rating string, renewal_date date"
TICKETS = "ticket_id string, ticket_company_id string, ticket_created_at timestamp_ntz, ticket_is_escalated boolean, ticket_status string"


def test_windows_reopens_and_quiet_companies(spark):
    sync = spark.createDataFrame([
        ("c1", "Acme", "managed", 1000.0, "3", dt.date(2024, 7, 31)),
        ("c2", "Quiet", "unmanaged", None, None, None),
        ("c3", "Lapsed", "managed", 10.0, "5", dt.date(2024, 6, 1)),
    ], SYNC)
    tickets = spark.createDataFrame([
        ("t1", "c1", dt.datetime(2024, 6, 1, 0, 0), True, "2"),    # exactly 30 days before: inside both windows
        ("t2", "c1", dt.datetime(2024, 5, 31, 23, 59), True, "4"),  # just outside 30 days, inside 90
        ("t3", "c1", dt.datetime(2024, 4, 2, 0, 0), False, None),   # exactly 90 days before; no status is not counted open
        ("t4", "c1", dt.datetime(2024, 7, 1, 0, 0), True, "5"),     # at the run instant: outside both windows
        ("t5", "c3", None, None, "5"),
        ("t6", "c9", dt.datetime(2024, 6, 20), False, "2"),         # company not in the feed
    ], TICKETS)
    reopened = spark.createDataFrame([("t2",), ("t5",), ("t5",)], "ticket_id string")
    got = {r.company_id: r.asDict() for r in company_churn_signals(sync, tickets, reopened).collect()}
    assert set(got) == {"c1", "c2", "c3"}
    c1 = got["c1"]
    assert (c1["tickets_30d"], c1["tickets_90d"], c1["escalated_90d"]) == (1, 3, 2)
    assert (c1["open_tickets"], c1["reopened_tickets"], c1["days_to_renewal"]) == (1, 1, 30)
    c2 = got["c2"]
    assert [c2[k] for k in ("tickets_30d", "tickets_90d", "escalated_90d", "open_tickets", "reopened_tickets")] == [0] * 5
    assert c2["days_to_renewal"] is None
    c3 = got["c3"]
    assert (c3["reopened_tickets"], c3["open_tickets"], c3["days_to_renewal"]) == (1, 0, -30)
