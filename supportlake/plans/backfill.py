"""Backfilling the stored tables from every extract load, with a ledger of what each load changed.

Loads apply in stamp order. A load adds or replaces the records that it contains, even by an older version, and leaves the
others as they are; only companies are rebuilt by each load. What a chain of loads leaves behind is therefore each
record's row in the last load that holds it, and what a load changed follows from where its records appear first (for
companies: whether the load before holds them too). So all waiting loads are applied in one pass instead of one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlake.functions import normalize_id, null_sentinels, parse_instant
from supportlake.operators.latest import latest_per_key, raw_tiebreak
from supportlake.plans import crm, helpdesk
from supportlake.plans.refresh import all_at_once
from supportlake.sources.store import VersionedTable, batch_id_now


@dataclass(frozen=True)
class Target:
    """A stored table: how a raw extract becomes its rows, its key, and whether each load rebuilds it."""

    build: Callable[[DataFrame], DataFrame]
    key: str
    rebuilt: bool = False


TARGETS = {
    "fd_tickets": Target(helpdesk.tickets, "ticket_id"),
    "fd_contacts": Target(helpdesk.contacts, "contact_id"),
    "fd_companies": Target(helpdesk.companies, "company_id", rebuilt=True),
    "fd_agents": Target(helpdesk.agents, "agent_id"),
    "fd_groups": Target(helpdesk.groups, "group_id"),
    "fd_ticket_fields": Target(helpdesk.ticket_fields, "ticket_field_id"),
    "sf_managed_customers": Target(crm.managed_customers, "sf_managed_customer_account_id"),
    "sf_unmanaged_customers": Target(crm.unmanaged_customers, "sf_unmanaged_customer_account_id"),
    "sf_prospects": Target(crm.prospects, "sf_prospects_account_id"),
    "sf_contacts": Target(crm.crm_contacts, "contact_id"),
}


def records(raw: DataFrame) -> DataFrame:
    """Usable rows of an extract with ``_record``, the record's id; helpdesk rows also need a valid ``updated_at``."""
    if "updated_at" not in raw.columns:
        return raw.withColumn("_record", null_sentinels("id")).where("_record is not null")
    rows = raw.withColumn("_record", normalize_id("id")).withColumn("_version", parse_instant("updated_at"))
    return rows.where("_record is not null and _version is not null")


def last_rows(raw: DataFrame) -> DataFrame:
    """Each record's row in the last load that holds it; of several there, the one with the newest version."""
    rows = records(raw)
    version = [F.col("_version").desc()] if "_version" in rows.columns else []
    order = [F.col("inserted_time").desc_nulls_last(), *version, *raw_tiebreak(raw, ("inserted_time", "updated_at"))]
    return latest_per_key(rows, ["_record"], order).select(*raw.columns)


def apply_loads(store: VersionedTable, target: Target, raw: DataFrame) -> DataFrame:
    """Brings a stored table up to the last load in ``raw``; loads that it already holds change nothing."""
    if target.rebuilt:
        return store.write(target.build(raw), batch_id_now())
    return store.upsert(target.build(last_rows(raw)), [target.key], batch_id_now())


def changes(raw: DataFrame, name: str, rebuilt: bool, stored: DataFrame | None = None) -> DataFrame:
    """One row per load of ``raw``: records ``added``, ``replaced`` and ``removed``, and the ``total`` stored afterwards.

    ``stored`` holds the ids (``_record``) that the table had before. Loads whose rows are all unusable count as well.
    """
    in_order = Window.partitionBy("table_name").orderBy("load_stamp")  # one row per load
    loads = raw.select(F.lit(name).alias("table_name"), F.col("inserted_time").alias("load_stamp")).distinct()
    loads = loads.withColumn("load", F.row_number().over(in_order))
    held = records(raw).select("_record", F.col("inserted_time").alias("load_stamp")).distinct().join(loads, "load_stamp").select("_record", "load")
    before = 0
    if stored is not None:
        held, before = held.unionByName(stored.select("_record", F.lit(0).alias("load"))), stored.count()
    if rebuilt:
        last = F.lag("load").over(Window.partitionBy("_record").orderBy("load"))
        held = held.withColumn("new", F.coalesce(last != F.col("load") - 1, F.lit(True)))
    else:
        first = held.groupBy("_record").agg(F.min("load").alias("first"))
        held = held.join(first, "_record").withColumn("new", F.col("load") == F.col("first"))
    counts = held.groupBy("load").agg(F.count_if("new").alias("added"), F.count_if(~F.col("new")).alias("replaced"))
    counts = loads.join(counts, "load", "left").na.fill(0, ["added", "replaced"])
    if rebuilt:
        total = F.col("added") + F.col("replaced")
        counts = counts.withColumn("total", total).withColumn("removed", F.lag("total", 1, before).over(in_order) - F.col("replaced"))
    else:
        counts = counts.withColumn("total", F.sum("added").over(in_order) + before).withColumn("removed", F.lit(0))
    whole = [F.col(c).cast("long").alias(c) for c in ("added", "replaced", "removed", "total")]
    return counts.select("table_name", "load_stamp", *whole)


def backfill(spark: SparkSession, raw_tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Applies every load that the ledger under ``root`` does not list yet, and returns the whole ledger."""
    ledger = VersionedTable(spark, f"{root}/ledger")
    done = ledger.current()

    def run(name: str) -> DataFrame:
        target, raw = TARGETS[name], raw_tables[f"{name}_raw"]
        store = VersionedTable(spark, f"{root}/{name}")
        stored = store.current()
        if done is not None:
            listed = done.where(F.col("table_name") == name).select(F.col("load_stamp").alias("inserted_time"))
            raw = raw.join(F.broadcast(listed), "inserted_time", "left_anti").select(*raw.columns)  # one row per load
            if raw.isEmpty():
                return done.limit(0)
        ids = None if stored is None else stored.select(F.col(target.key).alias("_record"))
        changed = changes(raw, name, target.rebuilt, ids)
        changed = spark.createDataFrame(changed.collect(), changed.schema)  # one row per load, taken before the table changes
        apply_loads(store, target, raw)
        return changed

    found = all_at_once(spark, {name: lambda name=name: run(name) for name in TARGETS})
    new = None
    for part in found.values():
        new = part if new is None else new.unionByName(part)
    return ledger.upsert(new, ["table_name", "load_stamp"], batch_id_now())
