"""Connected components by alternating star contractions.

Links are pairs of nodes. Each round points every node's larger neighbours, then its smaller ones, at the smallest
neighbour it knows. Paths shrink by a constant factor, so the rounds grow with the logarithm of the longest chain,
and the number of links never grows. Every step is a ``min`` aggregation that Spark combines before the shuffle, so a
node that holds a large share of all links does not gather them in one task.

Every round is checkpointed to the shared checkpoint folder, so the lineage stays short and a lost executor
recomputes one round at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.session import ensure_checkpoint_dir


def _to_smallest(sides: DataFrame, larger_only: bool) -> DataFrame:
    """``sides`` has (u, v) for each neighbour v of u; links them to u's smallest neighbour or u itself."""
    least = sides.groupBy("u").agg(F.min("v").alias("_m")).select(F.col("u").alias("_u"), F.least("u", "_m").alias("m"))
    moved = sides.join(least, F.col("u") == F.col("_u"))
    if larger_only:
        return moved.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    own = least.select(F.col("m").alias("a"), F.col("_u").alias("b"))
    return moved.select(F.col("m").alias("a"), F.col("v").alias("b")).unionByName(own).where("a < b")


def linked_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``: the smallest node that links ``(a, b)`` connect it to.

    Links count in either direction and may repeat; those with a null end are ignored. Nodes may be of any
    orderable type.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.where("a is not null and b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    ends = ends.distinct().checkpoint(eager=True)
    loops = ends.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges, before = ends.where("a < b"), None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _to_smallest(both, larger_only=True).distinct()
        small = _to_smallest(large.select(F.col("b").alias("u"), F.col("a").alias("v")), larger_only=False).distinct()
        edges = small.checkpoint(eager=True)
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        state = tuple(edges.agg(F.count(F.lit(1)), digest).first())
        if state == before:
            break
        before = state
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))


def connected_components(nodes: DataFrame, memberships: list[DataFrame]) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node label in the node's component.

    ``nodes`` has a string column ``node``. Each membership frame has ``node`` and ``key``; two nodes are linked when
    they share a key, and frames may use different key types (a folded name, a plain domain). Every node links to the
    smallest node of its key, so a key shared by many nodes gives one link per node. Nodes without memberships are
    their own component.
    """
    stars = []
    for m in memberships:
        pairs = m.select("node", "key").where(F.col("key").isNotNull()).distinct()
        first = pairs.groupBy("key").agg(F.min("node").alias("a"))
        stars.append(pairs.join(first, "key").select("a", F.col("node").alias("b")))
    own = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    return linked_components(reduce(DataFrame.unionByName, stars, own)).join(
        nodes.select("node").distinct(), "node", "left_semi")
