"""Versioned Parquet stores: empty versions keep their columns, tables live on, upserts touch only their partitions."""

import os

from rows import raw, ticket
from supportlake.plans import jobs
from supportlake.sources.store import VersionedTable


def test_empty_partitioned_version_reads_back(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/empty", partition_by=["day"])
    empty = spark.createDataFrame([], "id string, day date, status string")
    out = store.write(empty, "001")
    assert out.columns == ["id", "day", "status"] and out.count() == 0
    batch = spark.createDataFrame([("a", None, "2")], "id string, day date, status string")
    merged = store.upsert(batch, ["id"], "002")
    assert [tuple(r) for r in merged.collect()] == [("a", None, "2")]
    again = store.upsert(empty, ["id"], "003")
    assert [tuple(r) for r in again.collect()] == [("a", None, "2")]


def _parquet_files(root):
    return [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]


def test_partitioned_write_keeps_file_count_near_tasks_plus_days(spark, scratch):
    from pyspark.sql import functions as F

    days, tasks = 40, 8
    rows = (
        spark.range(0, 4000)
        .select(F.col("id").cast("string").alias("id"), F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % days).cast("int")).alias("day"))
        .repartition(tasks, "id")
    )
    store = VersionedTable(spark, f"{scratch}/days", partition_by=["day"])
    out = store.upsert(rows, ["id"], "001")
    assert out.count() == 4000
    assert len(_parquet_files(store.path("001"))) <= tasks + days


def test_partitioned_write_splits_one_hot_day(spark, scratch):
    from pyspark.sql import functions as F

    # one day holds most rows; the key column spreads it over several tasks
    rows = spark.range(0, 6000).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 10 < 8, F.lit("2024-03-01")).otherwise(F.lit("2024-03-02")).cast("date").alias("day"),
    )
    store = VersionedTable(spark, f"{scratch}/hot", partition_by=["day"])
    # adaptive execution would merge these tiny range partitions into one
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert store.upsert(rows, ["id"], "001").count() == 6000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot = _parquet_files(f"{store.path('001')}/day=2024-03-01")
    assert len(hot) > 1


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    columns = "id string, day string, status string"
    store = VersionedTable(spark, f"{scratch}/touched", partition_by=["day"])
    store.upsert(spark.createDataFrame([("a", "d1", "2"), ("b", "d1", "2"), ("c", "d2", "2"), ("n", None, "2")], columns), ["id"], "001")
    store.upsert(spark.createDataFrame([("b", "d1", "3"), ("e", "d3", "3")], columns), ["id"], "002")
    out = store.upsert(spark.createDataFrame([("n", None, "4"), ("e", "d3", "4")], columns), ["id"], "003")
    expected = {("a", "d1", "2"), ("b", "d1", "3"), ("c", "d2", "2"), ("e", "d3", "4"), ("n", None, "4")}
    assert {tuple(r) for r in out.collect()} == expected and out.count() == 5
    assert {tuple(r) for r in store.current().select("id", "day", "status").collect()} == expected
    folders = {name for name in os.listdir(store.path("002-update")) if "=" in name}
    assert folders == {"day=d1", "day=d3"}
    # a rebuild hides everything before it
    assert store.write(out.where("id = 'a'"), "004").count() == store.current().count() == 1


def test_tables_live_across_runs(spark, scratch):
    def run(day, tickets):
        folder = f"{scratch}/{day}"
        raw(spark, "fd_tickets_raw", tickets, f"202403{day}060000").write.parquet(f"{folder}/fd_tickets_raw.parquet")
        jobs.ticket_history_days(spark, folder, f"{scratch}/tables")
        return jobs.ticket_core_current(spark, folder, f"{scratch}/tables")

    run("05", [ticket("1", "2024-03-04T10:00:00Z"), ticket("2", "2024-03-04T11:00:00Z")])
    now = run("06", [ticket("2", "2024-03-05T09:00:00Z", status="4"), ticket("3", "2024-03-05T12:00:00Z")])
    assert sorted(r["ticket_id"] for r in now.collect()) == ["1", "2", "3"]
    history = VersionedTable(spark, f"{scratch}/tables/fd_tickets_history_days", ["last_update_day"]).current()
    days = {(r["ticket_id"], str(r["last_update_day"]), r["status"]) for r in history.collect()}
    assert days == {("1", "2024-03-04", "2"), ("2", "2024-03-04", "2"), ("2", "2024-03-05", "4"), ("3", "2024-03-05", "2")}
