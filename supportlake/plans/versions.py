"""Ticket versions across all loads, for history-style reports.

A version is a distinct ``(ticket_id, updated_at)``; when rows of one version
disagree on status the greatest status text counts. Repeated rows and repeated
loads of a version collapse into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions import normalize_id, parse_instant, parse_load_stamp


def ticket_rows(raw: DataFrame) -> DataFrame:
    """Raw ticket rows with ``ticket_id``, ``updated`` and ``loaded`` parsed; unusable rows dropped."""
    return (
        raw.select(
            normalize_id("id").alias("ticket_id"),
            parse_instant("updated_at").alias("updated"),
            parse_load_stamp("inserted_time").alias("loaded"),
            F.col("status"),
            *[F.col(c) for c in raw.columns],
        )
        .where(F.col("ticket_id").isNotNull() & F.col("updated").isNotNull())
    )


def ticket_versions(raw: DataFrame) -> DataFrame:
    """``(ticket_id, updated, status)``, one row per version."""
    r = raw.select(
        normalize_id("id").alias("ticket_id"),
        parse_instant("updated_at").alias("updated"),
        F.col("status"),
    ).where(F.col("ticket_id").isNotNull() & F.col("updated").isNotNull())
    return r.groupBy("ticket_id", "updated").agg(F.max("status").alias("status"))


def with_previous(versions: DataFrame) -> DataFrame:
    """Adds ``prev_status`` and ``prev_updated``: the ticket's version just before."""
    w = Window.partitionBy("ticket_id").orderBy("updated")
    return versions.withColumn("prev_status", F.lag("status").over(w)).withColumn(
        "prev_updated", F.lag("updated").over(w)
    )
