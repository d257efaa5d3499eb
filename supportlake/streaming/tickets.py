"""Streaming jobs over landed ticket and contact loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.functions import normalize_id, parse_instant, parse_load_stamp
from supportlake.operators.latest import latest_per_key
from supportlake.plans import loads
from supportlake.plans.ticket_view import history_key
from supportlake.sources import files
from supportlake.sources.landing import DAMAGED, LandingZone
from supportlake.sources.raw import RAW_COLUMNS
from supportlake.sources.store import VersionedTable
from supportlake.streaming.files import MergeBatches, landed_stream, run_available

TICKET_COLUMNS = RAW_COLUMNS["fd_tickets_raw"]
CONTACT_COLUMNS = RAW_COLUMNS["fd_contacts_raw"]


def current_ticket_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch of landed ticket rows collapsed to one stored row per ticket."""
    return loads.upsert_rows(loads.collapse_loads(loads.deciding_columns(batch, "status")))


def current_contact_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch of landed contact rows collapsed to one stored row per contact."""
    return loads.contact_upsert_rows(loads.collapse_loads(loads.deciding_columns(batch, "email", "company_id")))


def history_batch(batch: DataFrame) -> DataFrame:
    """History keys written by the loads of one micro-batch, with the writing load's stamp."""
    per_load = loads.rows_per_load(loads.deciding_columns(batch, "status")).withColumn("_day", F.to_date("_updated"))
    keys = latest_per_key(per_load, ["_id", "_day"], [F.col("_loaded").desc_nulls_last()])
    return keys.select(
        history_key(F.col("_id"), F.col("_day")).alias("id"),
        F.col("_id").alias("ticket_id"),
        F.col("_updated").alias("last_update"),
        F.col("status"),
        F.col("_loaded").alias("record_inserted_time"),
        F.col("_day").alias("last_update_day"),
    )


class LandedStreamJob:
    """Lands loads into a run folder and keeps a store current from them as a stream.

    Loads that a finished run has taken in move to the archive, so no later run lists them again.
    """

    def __init__(self, spark: SparkSession, root: str, entity: str, columns):
        self.spark = spark
        self.root = root.rstrip("/")
        self.entity = entity
        self.columns = list(columns)
        self.zone = LandingZone(spark, f"{self.root}/landing")
        self.checkpoint = f"{self.root}/checkpoint"
        self.archive = f"{self.root}/archive"

    def land(self, raw: DataFrame) -> list[str]:
        return self.zone.land(raw, self.entity)

    def run(self, handler, max_files_per_trigger: int | None = None) -> None:
        waiting = [name for name in files.list_dirs(self.spark, self.zone.root) if name.startswith(f"{self.entity}_")]
        stream = landed_stream(self.spark, self.zone.root, self.entity, self.columns, max_files_per_trigger)
        run_available(stream, handler, self.checkpoint)
        for name in waiting:
            files.rename(self.spark, f"{self.zone.root}/{name}", f"{self.archive}/{name}")


def ingest_ticket_loads(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Stream landed ticket loads into the current-ticket store; returns the final table."""
    job = LandedStreamJob(spark, root, "fd_tickets", TICKET_COLUMNS)
    job.land(raw)
    store = VersionedTable(spark, f"{root}/tickets")
    job.run(MergeBatches(store, current_ticket_batch, ["ticket_id"]))
    return store.current()


def ingest_contact_loads(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Stream landed contact loads into the current-contact store; returns the final table."""
    job = LandedStreamJob(spark, root, "fd_contacts", CONTACT_COLUMNS)
    job.land(raw)
    store = VersionedTable(spark, f"{root}/contacts")
    job.run(MergeBatches(store, current_contact_batch, ["contact_id"]))
    return store.current()


def stream_history(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Stream landed ticket loads into the day-grain history store; returns the final history."""
    job = LandedStreamJob(spark, root, "fd_tickets", TICKET_COLUMNS)
    job.land(raw)
    store = VersionedTable(spark, f"{root}/history", ["last_update_day"])
    job.run(MergeBatches(store, history_batch, ["id"]))
    return store.current().select("id", "ticket_id", "last_update", "status")


# ---- hourly updates ---------------------------------------------------------------

LATE_LIMIT = "8 days"


def on_time_versions(rows: DataFrame) -> DataFrame:
    """Ticket rows whose load came no more than eight days after their update."""
    r = rows.select(
        normalize_id("id").alias("ticket_id"),
        parse_instant("updated_at").alias("updated"),
        parse_load_stamp("inserted_time").alias("loaded"),
    ).where(F.col("ticket_id").isNotNull() & F.col("updated").isNotNull())
    return r.where(F.col("loaded") <= F.col("updated") + F.expr(f"INTERVAL {LATE_LIMIT}")).withColumn(
        "event_time", F.col("updated").cast("timestamp")
    )


def hourly_counts(versions: DataFrame) -> DataFrame:
    """Per UTC hour: distinct on-time versions and distinct tickets among them.

    Exact counts without collecting an hour's versions into one value: versions
    are first deduplicated (keyed by their event time, so a watermark can evict
    the state), then counted per hour and ticket, and the hour's row sums those
    counts and counts its tickets. No state or group grows with the size of an
    hour, and the same plan runs in batch and as a stream.
    """
    v = versions.dropDuplicates(["ticket_id", "event_time"])
    per_ticket = v.groupBy(F.window("event_time", "1 hour").alias("w"), "ticket_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    g = per_ticket.groupBy(F.window(F.window_time("w"), "1 hour").alias("w")).agg(
        F.sum("n").cast("long").alias("versions"),
        F.count(F.lit(1)).cast("long").alias("tickets"),
    )
    return g.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "versions", "tickets")


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts so far of the hours that a stopped :func:`hourly_counts` stream still holds open, read from its state."""

    def state(operator: int) -> DataFrame:
        return spark.read.format("statestore").option("operatorId", operator).load(checkpoint)

    start = F.col("key.window.start").cast("timestamp_ntz").alias("window_start")
    # Operator 1 counts per hour and ticket. Operator 0 takes an hour over once its end has passed, and may hold it for a batch.
    hours = state(1).select(start, F.col("value.count").alias("versions"), F.lit(1).alias("tickets"))
    passed = state(0).select(start, F.col("value.sum").alias("versions"), F.col("value.count").alias("tickets"))
    return hours.unionByName(passed).groupBy("window_start").agg(F.sum("versions").alias("versions"), F.sum("tickets").alias("tickets"))


def hourly_updates(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Hourly update counts computed as a stream with an eight-day watermark.

    Each hour is emitted once, when the watermark passes its end, and stored under ``root/hourly``. A version
    that passes the on-time rule is never behind the watermark (loads arrive in
    stamp order and updates precede their load), so the watermark drops only
    rows the rule drops as well. The counts of hours that are still open when
    the input is exhausted come from the stream's state.
    """
    job = LandedStreamJob(spark, root, "fd_tickets", TICKET_COLUMNS)
    job.land(raw)
    store = VersionedTable(spark, f"{root}/hourly")
    stream = landed_stream(spark, job.zone.root, job.entity, ["id", "updated_at"])
    counts = hourly_counts(on_time_versions(stream.where(F.col(DAMAGED).isNull())).withWatermark("event_time", LATE_LIMIT))

    def emit(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, f"{batch_id:012d}")

    run_available(counts, emit, job.checkpoint)
    versions = store.versions()
    if not versions:  # nothing has landed yet
        return spark.createDataFrame([], counts.schema)
    closed = spark.read.schema(counts.schema).parquet(*[store.path(v) for v in versions])
    return closed.unionByName(open_hours(spark, job.checkpoint))
