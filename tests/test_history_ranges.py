"""Status validity ranges against a plain-Python fold of the same history rows."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from supportlake.plans import jobs
from supportlake.plans.history_ranges import RANGE_COLUMNS, status_ranges


def _ts(day, hour=12):
    return dt.datetime(2024, 6, day, hour, 0, 0)


HISTORY = [
    # a ticket that opens, waits, flips back to open and resolves
    ("t1", _ts(1), "2"),
    ("t1", _ts(2), "2"),
    ("t1", _ts(4), "3"),
    ("t1", _ts(5, 23), "2"),
    ("t1", _ts(9), "4"),
    # one recorded day only
    ("t2", _ts(3), "5"),
    # NULL status counts as its own state and equals itself
    ("t3", _ts(1), None),
    ("t3", _ts(2), None),
    ("t3", _ts(3), "2"),
    ("t3", _ts(6), None),
]


def brute_force(rows):
    by_ticket = defaultdict(list)
    for tid, ts, status in rows:
        by_ticket[tid].append((ts.date(), ts, status))
    out = []
    for tid, days in by_ticket.items():
        days.sort()
        ranges = []
        for day, ts, status in days:
            if ranges and ranges[-1]["status"] == status:
                r = ranges[-1]
                r["last_update"] = max(r["last_update"], ts)
                r["days_recorded"] += 1
            else:
                ranges.append({"status": status, "valid_from": day, "last_update": ts, "days_recorded": 1})
        for i, r in enumerate(ranges):
            nxt = ranges[i + 1]["valid_from"] if i + 1 < len(ranges) else None
            out.append((tid, r["status"], r["valid_from"], nxt - dt.timedelta(days=1) if nxt else None,
                        r["last_update"], r["days_recorded"], nxt is None))
    return sorted(out, key=repr)


def test_ranges_match_brute_force(spark):
    df = spark.createDataFrame(HISTORY, "ticket_id string, last_update timestamp_ntz, status string")
    got = status_ranges(df)
    assert tuple(got.columns) == RANGE_COLUMNS
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == brute_force(HISTORY)


def test_ranges_tile_each_ticket_over_odd_tables(spark, data_root):
    ranges = jobs.ticket_history_scd(spark, f"{data_root}/odd").cache()
    per_ticket = ranges.groupBy("ticket_id").agg(
        F.sum(F.col("is_current").cast("int")).alias("current"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("valid_from").alias("starts"),
    )
    assert per_ticket.where((F.col("current") != 1) | (F.col("n") != F.col("starts"))).count() == 0
    # each closed range ends the day before the ticket's next range starts
    nxt = ranges.alias("a").join(
        ranges.alias("b"),
        (F.col("a.ticket_id") == F.col("b.ticket_id")) & (F.col("b.valid_from") == F.date_add("a.valid_to", 1)),
        "left",
    )
    assert nxt.where(F.col("a.valid_to").isNotNull() & F.col("b.ticket_id").isNull()).count() == 0
    assert ranges.where(F.col("valid_to") < F.col("valid_from")).count() == 0
    ranges.unpersist()
