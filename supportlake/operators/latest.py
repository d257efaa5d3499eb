"""Keep one row per key: the newest version, with a full tie-break.

Raw extracts re-land the same record in many loads, so every current-state
table keeps exactly one row per id. The ordering is explicit and total, which
makes the chosen row independent of input order and partitioning.

Implemented as ``row_number() == 1`` over a key-partitioned window. Catalyst
plans this with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per key: a hot key costs no more shuffle than a
cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows with the first position per ``keys`` under ``order`` (sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def raw_tiebreak(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Descending order over the raw columns not in ``used``, in table order."""
    return [F.col(c).desc_nulls_last() for c in df.columns if c not in used and not c.startswith("_")]


def max_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Greatest ``version`` per key (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.max(version).alias(version))


def rows_at_latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """All rows sitting at their key's greatest version; ties are all kept."""
    mx = max_version(df.where(F.col(version).isNotNull()), keys, version)
    return df.join(mx, [*keys, version], "inner")
