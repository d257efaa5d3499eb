"""Shared row handling: intermediate tables that survive lost executors, gapless ranks, dropping copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.session import ensure_checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str], rank: str, rows_per_block: int = 20_000) -> DataFrame:
    """Adds ``rank``: the position of each row among the rows of equal ``keys``, gapless from 0.

    A key may hold any share of the rows. Its rows are dealt by a hash of ``order`` into blocks that are ranked
    side by side, and each block starts where the earlier ones end. Rows that agree in ``order`` take their places
    in any order, so pass stored rows (see ``settled``) when the result is read more than once.
    """
    largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, -(-largest // rows_per_block))
    placed = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = placed.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_block").alias("_b"),
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    same: Column = F.col("_block") == F.col("_b")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (
        placed.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, same)
        .withColumn(rank, F.col("_start") + F.col("_row"))
        .drop("_block", "_row", "_b", "_start", *[f"_k{i}" for i in range(len(keys))])
    )


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``text`` and ``key``, the id and a digest of the text.

    Rows of one key are copies, whatever their ids are worth. No column of ``docs`` can clash with those added later.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return docs.select(F.struct(F.col(id_col).alias("id"), digest.alias("digest")).alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))


def without(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The documents in ``rows`` (see ``keyed``) less the keys that ``marks`` (``key``, ``kept``) never keeps.

    Of rows with one kept key, one stays.
    """
    keys = marks.groupBy(F.col("key").alias("_k")).agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    keys = settled(keys.where("_rows > 1 or not _kept"))
    rows = rows.select("key", "row")
    rest = rows.join(keys, F.col("key") == F.col("_k"), "left_anti")
    repeated = rows.join(keys.where("_kept"), F.col("key") == F.col("_k"), "left_semi").dropDuplicates(["key"])
    return rest.unionByName(repeated).select("row.*")
