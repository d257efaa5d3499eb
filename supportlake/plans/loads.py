"""Replaying extract loads: last-load-wins upserts and the day-grain history.

Applying loads one after another with replace-into semantics is associative:
the outcome for a ticket is its row in the latest load that contains it. So
any run of pending loads can be collapsed into one batch (per ticket, the
newest load's row) and applied as a single upsert, which is equivalent to
replaying them in stamp order but costs one pass instead of one per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import normalize_id, null_sentinels, parse_instant, parse_load_stamp
from supportlake.operators.latest import latest_per_key, raw_tiebreak
from supportlake.plans.ticket_view import history_key
from supportlake.sources.store import VersionedTable, batch_id_now


def _keyed(raw: DataFrame) -> DataFrame:
    return (
        raw.withColumn("_id", normalize_id("id"))
        .withColumn("_updated", parse_instant("updated_at"))
        .withColumn("_loaded", parse_load_stamp("inserted_time"))
        .where(F.col("_id").isNotNull() & F.col("_updated").isNotNull())
    )


def deciding_columns(raw: DataFrame, *wanted: str) -> DataFrame:
    """``raw`` without the columns that have no say in the ``wanted`` ones of the row that a key keeps.

    Ties go by the columns in table order. Rows that agree up to the last wanted column hold the same values there, so
    later columns, among them the long nested ones, need not be moved to choose between them.
    """
    last = max(raw.columns.index(c) for c in wanted)
    return raw.select(*[c for i, c in enumerate(raw.columns) if i <= last or c in ("id", "updated_at", "inserted_time")])


def rows_per_load(raw: DataFrame) -> DataFrame:
    """Per (id, load): the load's row with the greatest ``updated_at`` (ties: other raw text)."""
    df = _keyed(raw)
    order = [F.col("_updated").desc_nulls_last(), *raw_tiebreak(raw, ("updated_at", "inserted_time"))]
    return latest_per_key(df, ["_id", "inserted_time"], order)


def collapse_loads(raw: DataFrame) -> DataFrame:
    """One batch equivalent to applying every load in ``raw`` in ascending stamp order."""
    df = _keyed(raw)
    order = [
        F.col("_loaded").desc_nulls_last(),
        F.col("inserted_time").desc_nulls_last(),
        F.col("_updated").desc_nulls_last(),
        *raw_tiebreak(raw, ("updated_at", "inserted_time")),
    ]
    return latest_per_key(df, ["_id"], order)


def upsert_rows(batch: DataFrame) -> DataFrame:
    """Stored-ticket columns of a collapsed batch."""
    return batch.select(
        F.col("_id").alias("ticket_id"),
        F.col("_updated").alias("last_update"),
        F.col("_loaded").alias("record_inserted_time"),
        F.col("status").alias("ticket_status"),
    )


def contact_upsert_rows(batch: DataFrame) -> DataFrame:
    """Stored-contact columns of a collapsed contact batch."""
    return batch.select(
        F.col("_id").alias("contact_id"),
        null_sentinels("email").alias("contact_email"),
        normalize_id("company_id").alias("contact_company_id"),
        F.col("_updated").alias("last_update"),
        F.col("_loaded").alias("record_inserted_time"),
    )


def history_day_rows(raw: DataFrame) -> DataFrame:
    """History keys written by replaying the loads in ``raw``.

    After each load every stored ticket writes the key (ticket, day of its
    stored ``updated_at``). A key's last write therefore comes from the newest
    load whose row for the ticket falls on that day.
    """
    per_load = rows_per_load(deciding_columns(raw, "status")).withColumn("_day", F.to_date("_updated"))
    order = [F.col("_loaded").desc_nulls_last(), F.col("inserted_time").desc_nulls_last()]
    keys = latest_per_key(per_load, ["_id", "_day"], order)
    return keys.select(
        history_key(F.col("_id"), F.col("_day")).alias("id"),
        F.col("_id").alias("ticket_id"),
        F.col("_updated").alias("last_update"),
        F.col("status"),
        F.col("_day").alias("last_update_day"),
    )


def withdraw_load(raw: DataFrame, bad_load: str, tickets: VersionedTable, history: VersionedTable) -> DataFrame:
    """Bring stored tickets and their day-grain history to what replaying all loads but ``bad_load`` gives.

    Only tickets that the load holds can change: they are replayed from the other loads, and all others stay as stored.
    Returns one row per ticket stored before: ``change`` (removed, restored or unchanged) and the values stored now.
    """
    raw = deciding_columns(raw, "status")
    faulty = F.col("inserted_time").eqNullSafe(F.lit(bad_load))
    ids = _keyed(raw.where(faulty)).select("_id").distinct()
    touched = raw.withColumn("_id", normalize_id("id")).join(ids, "_id", "left_semi").select(*raw.columns)
    others = touched.where(~faulty)
    stored = tickets.current()
    ticket_ids = ids.select(F.col("_id").alias("ticket_id"))
    left = stored.join(ticket_ids, "ticket_id", "left_anti")
    now = tickets.write(left.unionByName(upsert_rows(collapse_loads(others)).select(*stored.columns)), batch_id_now())

    days = history.current()
    kept = days.join(ticket_ids, "ticket_id", "left_anti")
    history.write(kept.unionByName(history_day_rows(others).select(*days.columns)), batch_id_now(), ["id"])

    from_bad = stored.select("ticket_id", (F.col("record_inserted_time") == parse_load_stamp(F.lit(bad_load))).alias("_bad"))
    change = F.when(F.col("last_update").isNull(), "removed").when(F.col("_bad"), "restored").otherwise("unchanged")
    return from_bad.join(now, "ticket_id", "left").select("ticket_id", change.alias("change"), "last_update", "record_inserted_time", "ticket_status")
