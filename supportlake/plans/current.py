"""Shared shape of every current-state table.

Each raw extract keeps many versions of a record. The current-state table keeps
one row per id: the newest version, with ties broken by load time, landing file
and then the remaining raw text, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions import normalize_id, null_sentinels, parse_instant, parse_load_stamp
from supportlake.operators.latest import latest_per_key, raw_tiebreak


def latest_helpdesk_rows(raw: DataFrame, *, by_load_first: bool = False) -> DataFrame:
    """Newest raw row per helpdesk id, with ``_id``, ``_updated`` and ``_loaded`` added.

    Rows with a NULL id or an unparseable ``updated_at`` are ignored. The order is
    ``updated_at`` (UTC), then load stamp, then file, then the other raw columns
    as text, all descending.
    """
    df = (
        raw.withColumn("_id", normalize_id("id"))
        .withColumn("_updated", parse_instant("updated_at"))
        .withColumn("_loaded", parse_load_stamp("inserted_time"))
        .where(F.col("_id").isNotNull() & F.col("_updated").isNotNull())
    )
    order: list[Column] = [
        F.col("_updated").desc_nulls_last(),
        F.col("_loaded").desc_nulls_last(),
        F.col("file").desc_nulls_last(),
        *raw_tiebreak(raw, ("updated_at", "file")),
    ]
    if by_load_first:
        order = [F.col("_loaded").desc_nulls_last(), *order]
    return latest_per_key(df, ["_id"], order)


def latest_crm_rows(raw: DataFrame) -> DataFrame:
    """Newest raw row per CRM id by load stamp; ties by file, then other raw text."""
    df = (
        raw.withColumn("_id", null_sentinels("id"))
        .withColumn("_loaded", parse_load_stamp("inserted_time"))
        .where(F.col("_id").isNotNull())
    )
    order = [
        F.col("_loaded").desc_nulls_last(),
        F.col("inserted_time").desc_nulls_last(),
        F.col("file").desc_nulls_last(),
        *raw_tiebreak(raw, ("inserted_time", "file")),
    ]
    return latest_per_key(df, ["_id"], order)


def text(c: str) -> Column:
    """A raw text column with null texts as NULL."""
    return null_sentinels(c)


def select_as(df: DataFrame, mapping: Sequence[tuple[str, Column]]) -> DataFrame:
    return df.select(*[expr.alias(name) for name, expr in mapping])
