"""Exact duplicates of texts, with the most frequent texts settled apart.

A Misra-Gries sketch finds digests that hold a notable share of all rows. Their winners are computed exactly with
map-side aggregation and broadcast, so the many copies of a frequent text never meet in one task. All other digests
go through an ordinary shuffle of digests; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.rows import keyed, settled, without

#: The characters that do not count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"

#: Digests that the sketch may name, and entries that it tracks. The winners of the named ones are broadcast.
FREQUENT, TRACKED = 1000, 20_000


def squeezed(text: Column) -> Column:
    """``text`` without blanks; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they agree without blanks. The row with the most code points stays, then the one with the
    smallest id (a null id is smallest). Of rows that repeat both id and length, one is kept. Null texts equal empty
    ones; an empty table gives no rows; other columns are ignored.
    """
    rows = settled(docs.select(
        F.col(id_col).alias("_id"),
        F.sha2(squeezed(F.col(text_col)), 256).alias("text_sha256"),
        F.struct((-F.length(F.coalesce(F.col(text_col), F.lit("")))).alias("shorter"), F.col(id_col).alias("id"),
                 F.monotonically_increasing_id().alias("row")).alias("_order"),
    ))
    winner = [F.min("_order").alias("_best"), F.count(F.lit(1)).alias("group_size")]
    named = rows.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("n"))
    named = named.select("n", F.explode("top").alias("t")).where(F.col("t.count") * FREQUENT >= F.col("n"))
    named = named.select(F.col("t.item").alias("text_sha256"))
    frequent = rows.join(F.broadcast(named), "text_sha256", "left_semi").groupBy("text_sha256").agg(*winner)
    frequent = settled(frequent)  # FREQUENT rows at most

    hot = rows.join(F.broadcast(frequent), "text_sha256")
    others = rows.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti")
    cold = others.join(others.groupBy("text_sha256").agg(*winner), "text_sha256")
    return hot.unionByName(cold).select(
        F.col("_id").alias(id_col),
        F.col("_best.id").alias("keep_id"),
        "group_size",
        (F.col("_order") == F.col("_best")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``mark_copies``; all columns stay as they are."""
    rows = keyed(docs, id_col, text_col)
    return without(rows, mark_copies(rows, "key"))
