"""Stream jobs over landed loads: stop and restart neither skips nor repeats a load."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rows import raw as raw_rows, ticket
from supportlake.plans import loads
from supportlake.sources.raw import read_raw
from supportlake.sources.store import VersionedTable
from supportlake.streaming.files import MergeBatches
from supportlake.streaming.tickets import (TICKET_COLUMNS, LandedStreamJob, current_ticket_batch, history_batch, hourly_counts,
                                          hourly_updates, on_time_versions)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_gives_the_replayed_table(spark, data_root, scratch):
    raw = read_raw(spark, f"{data_root}/sf0.001", "fd_tickets_raw")
    stamps = sorted(r[0] for r in raw.select("inserted_time").distinct().collect())
    cut = stamps[len(stamps) // 2]
    job = LandedStreamJob(spark, scratch, "fd_tickets", TICKET_COLUMNS)
    store = VersionedTable(spark, f"{scratch}/tickets")
    handler = MergeBatches(store, current_ticket_batch, ["ticket_id"])

    job.land(raw.where(F.col("inserted_time") < cut))
    job.run(handler, max_files_per_trigger=5)
    first_versions = store.versions()
    job.run(handler)
    assert store.versions() == first_versions

    job.land(raw.where(F.col("inserted_time") >= cut))
    job.run(handler, max_files_per_trigger=7)
    expect = loads.upsert_rows(loads.collapse_loads(raw))
    assert _rows(store.current()) == _rows(expect)
    assert sorted(os.listdir(f"{scratch}/archive")) == [f"fd_tickets_{stamp}" for stamp in stamps]
    assert not os.listdir(f"{scratch}/landing"), "every processed load leaves the landing folder"


def test_history_stream_equals_replay(spark, data_root, scratch):
    raw = read_raw(spark, f"{data_root}/sf0.001", "fd_tickets_raw")
    job = LandedStreamJob(spark, scratch, "fd_tickets", TICKET_COLUMNS)
    store = VersionedTable(spark, f"{scratch}/history", ["last_update_day"])
    job.land(raw)
    job.run(MergeBatches(store, history_batch, ["id"]), max_files_per_trigger=40)
    got = store.current().select("id", "ticket_id", "last_update", "status")
    expect = loads.history_day_rows(raw).select("id", "ticket_id", "last_update", "status")
    assert _rows(got) == _rows(expect)


def test_hourly_stream_emits_every_hour(spark, data_root, scratch):
    raw = read_raw(spark, f"{data_root}/sf0.001", "fd_tickets_raw")
    got = hourly_updates(spark, raw, scratch)
    expect = _rows(hourly_counts(on_time_versions(raw)))
    assert _rows(got) == expect

    closed = spark.read.parquet(*[f"{scratch}/hourly/{v}" for v in os.listdir(f"{scratch}/hourly")])
    newest = on_time_versions(raw).agg(F.max("updated")).first()[0]
    assert _rows(closed) == [r for r in expect if r[0] + dt.timedelta(hours=1, days=8) <= newest], "hours close eight days later"


def test_hours_stay_open_between_runs(spark, scratch):
    early = [ticket("1", "2024-03-01T10:10:00Z"), ticket("1", "2024-03-01T10:20:00Z"), ticket("2", "2024-03-01T10:30:00Z"), ticket("3", "2024-02-01T10:30:00Z")]
    late = [ticket("1", "2024-03-01T10:20:00Z"), ticket("4", "2024-03-01T10:50:00Z"), ticket("4", "2024-03-05T10:50:00Z")]
    hour, later = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 5, 10)
    assert _rows(hourly_updates(spark, raw_rows(spark, "fd_tickets_raw", early, "20240302000000"), scratch)) == [(hour, 3, 2)]
    assert _rows(hourly_updates(spark, raw_rows(spark, "fd_tickets_raw", late, "20240306000000"), scratch)) == [(hour, 4, 3), (later, 1, 1)]
    assert _rows(hourly_updates(spark, raw_rows(spark, "fd_tickets_raw", [], "20240307000000"), scratch)) == [(hour, 4, 3), (later, 1, 1)]
