"""How recurring revenue moved between CRM snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions import null_sentinels, number_or_zero
from supportlake.operators.latest import latest_per_key


def _day() -> Column:
    """The day of a load."""
    return F.try_to_timestamp(F.substring("inserted_time", 1, 8), F.lit("yyyyMMdd")).cast("date")


def snapshot_accounts(managed: DataFrame, unmanaged: DataFrame) -> DataFrame:
    """The last row of every account on each day with a load, of both customer tables, with ``snapshot_date`` and ``revenue``.

    Only accounts in stage ``Customer`` have revenue; an amount that is missing or does not fit counts as 0.
    """
    rows = managed.withColumn("_managed", F.lit(1)).unionByName(unmanaged.withColumn("_managed", F.lit(0)))
    rows = rows.withColumn("account_id", null_sentinels("id")).withColumn("snapshot_date", _day()).where("account_id is not null and snapshot_date is not null")
    last = latest_per_key(rows, ["account_id", "snapshot_date"], [F.col("inserted_time").desc(), F.col("_managed"), F.col("arr__c").desc_nulls_last()])
    amount = F.coalesce(number_or_zero("arr__c", "decimal(10,1)"), F.lit(0).cast("decimal(10,1)"))
    return last.withColumn("revenue", F.when(F.col("account_stage__c") == "Customer", amount).otherwise(F.lit(0).cast("decimal(10,1)")))


def snapshots(managed: DataFrame, unmanaged: DataFrame) -> DataFrame:
    """The days with a load, one row each, numbered from 1 as ``snapshot``."""
    stamps = managed.select("inserted_time").unionByName(unmanaged.select("inserted_time")).distinct()
    days = stamps.select(_day().alias("snapshot_date")).where("snapshot_date is not null").distinct()
    return days.withColumn("snapshot", F.row_number().over(Window.orderBy("snapshot_date")))


def arr_movements(managed: DataFrame, unmanaged: DataFrame) -> DataFrame:
    """``snapshot_date``, ``movement``, ``accounts``, ``arr_change``: each snapshot against the one before it.

    Every record counts twice, as the new state of its own snapshot and as the old one of the next, so accounts that
    appear, vanish and return need no special care.
    """
    days = snapshots(managed, unmanaged)
    accounts = snapshot_accounts(managed, unmanaged).select("account_id", "snapshot_date", "revenue").join(days, "snapshot_date")
    days = days.select(F.col("snapshot").alias("snapshot"), F.col("snapshot_date").alias("snapshot_date")).where("snapshot > 1")
    none = F.lit(0).cast("decimal(10,1)")
    new = accounts.select("account_id", "snapshot", F.col("revenue").alias("new"), none.alias("old"))
    old = accounts.select("account_id", (F.col("snapshot") + 1).alias("snapshot"), none.alias("new"), F.col("revenue").alias("old"))
    moves = new.unionByName(old).groupBy("account_id", "snapshot").agg(F.sum("new").alias("new"), F.sum("old").alias("old")).where("new != 0 or old != 0")
    kind = (F.when(F.col("old") == 0, "new").when(F.col("new") == 0, "churned").when(F.col("new") > F.col("old"), "expansion")
            .when(F.col("new") < F.col("old"), "contraction").otherwise("unchanged"))
    return moves.join(days, "snapshot").groupBy("snapshot_date", kind.alias("movement")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(F.col("new") - F.col("old")).cast("decimal(20,1)").alias("arr_change"))
