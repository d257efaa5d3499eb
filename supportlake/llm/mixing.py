"""Mixing of sources to target weights along a tree such as domain, language, source.

A budget of tokens flows from the root down by the weights of the nodes. A node that holds less than its share gives
the shortage back to its siblings, and only what a whole branch cannot use goes to the branches beside it. Each leaf
then spends its share on seeded epochs: whole passes over its documents, and of the last pass the prefix, in an order
drawn for that epoch, that holds the tokens still due.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.llm.rows import settled

Path = tuple[str | None, ...]

#: Rows that one task puts in order.
ROWS_PER_BIN = 20_000


def budgets(supply: Mapping[Path, int], total: float, weights: Mapping[Path, float], temper: float, epochs: int) -> dict[Path, float]:
    """Tokens for each leaf of ``supply``, which maps full paths to the tokens that they hold.

    ``weights`` maps a path, full or not, to its weight among its siblings; a node without one weighs its supply to
    the power ``temper``. No leaf gets more than ``epochs`` times its supply.
    """
    out: dict[Path, float] = {}

    def share(prefix: Path, leaves: list[Path], budget: float) -> None:
        if leaves == [prefix]:
            out[prefix] = budget
            return
        children: dict[Path, list[Path]] = {}
        for leaf in leaves:
            children.setdefault(leaf[: len(prefix) + 1], []).append(leaf)
        held = {child: sum(supply[leaf] for leaf in below) for child, below in children.items()}
        weight = {child: weights.get(child, held[child] ** temper) for child in children}
        due, rest = {}, budget
        waiting = sorted(children, key=lambda c: held[c] * epochs / weight[c] if weight[c] else float("inf"))
        for i, child in enumerate(waiting):  # those that run short first
            heavy = sum(weight[c] for c in waiting[i:])
            due[child] = min(held[child] * epochs, rest * weight[child] / heavy) if heavy else 0.0
            rest -= due[child]
        for child, below in children.items():
            share(child, below, due[child])

    if supply:
        share((), list(supply), min(total, epochs * sum(supply.values())))
    return out


def mixture(
    docs: DataFrame,
    levels: Sequence[str],
    tokens: str,
    total: float | None = None,
    weights: Mapping[Path, float] | None = None,
    temper: float = 0.7,
    epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per id of ``docs``: id, ``levels``, ``tokens``, ``copies``: how often the mixture holds its rows.

    ``total`` defaults to the tokens at hand. The leaves of the tree, not the documents, pass through the driver.
    Null levels are nodes of their own. Rows that share an id (null included) are chosen together, under their
    smallest path. Rows without tokens come along with whole passes and never end one. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*levels).alias("leaf"), F.col(tokens).cast("long").alias("tokens"))
    units = rows.groupBy("id").agg(F.min("leaf").alias("leaf"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    units = settled(units)
    leaves = units.groupBy("leaf").agg(F.sum("tokens"), F.count(F.lit(1))).collect()
    supply = {tuple(leaf): held for leaf, held, _ in leaves}
    due = budgets(supply, sum(supply.values()) if total is None else total, weights or {}, temper, epochs)
    plan = [(*path, int(due[path] // held) if held else 1, due[path] % held if held else 0.0) for path, held in supply.items()]
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in units.schema["leaf"].dataType]
    plan = docs.sparkSession.createDataFrame(plan, ", ".join([*kinds, "_whole int, _rest double"]))
    plan = plan.select(F.struct(*levels).alias("_leaf"), "_whole", "_rest")
    largest = max((n for _, _, n in leaves), default=0)
    bits = max(1, (largest // ROWS_PER_BIN).bit_length())

    placed = units.join(plan, F.col("leaf").eqNullSafe(F.col("_leaf"))).withColumn("_turn", F.xxhash64(F.lit(seed), "_whole", "id"))
    placed = placed.withColumn("_bin", F.shiftrightunsigned("_turn", 64 - bits))
    sums = placed.groupBy(F.col("leaf").alias("_l"), F.col("_bin").alias("_b")).agg(F.sum("tokens").alias("_held"))
    before = Window.partitionBy("_l").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_l", "_b", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("leaf", "_bin").orderBy("_turn", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("_so_far", F.sum("tokens").over(within) - F.col("tokens"))
    placed = placed.join(sums, F.col("leaf").eqNullSafe(F.col("_l")) & (F.col("_bin") == F.col("_b")))
    extra = (F.col("_before") + F.col("_so_far") < F.col("_rest")).cast("int")
    return placed.select(F.col("id").alias(id_col), "leaf.*", "tokens", (F.col("_whole") + extra).alias("copies"))


def mixed(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``chosen`` (see ``mixture``) says, whatever their texts hold. All columns stay as they are."""
    times = chosen.where("copies > 0").select(F.col(id_col).alias("chosen"), "copies")
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")).join(times, F.col("id").eqNullSafe(F.col("chosen")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
