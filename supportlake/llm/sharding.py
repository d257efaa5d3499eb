"""Shards of nearly equal bytes that never split a group of equal texts.

Groups are ordered by the digest of their text, and the order is cut into shards of the smallest capacity for which greedy
filling needs no more than the shards at hand. No machine sees all groups for that: neighbouring digests are gathered into
cells, and only cells in which a cut may fall are opened, digit by digit, until just single groups are left there. A group
as large as a fair share of what is left takes a shard of its own first, so that it does not set the capacity of all others.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.rows import ranked, settled

#: Hexadecimal digits of a digest that name its cell at first: 65,536 cells.
CELL_DIGITS = 4


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Start indices of the runs that greedy filling makes of ``sizes``; none may exceed ``capacity``."""
    ends, starts, at = [0, *accumulate(sizes)], [], 0
    while at < len(sizes):
        starts.append(at)
        at = bisect_right(ends, ends[at] + capacity) - 1
    return starts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Start indices of at most ``shards`` contiguous runs of ``sizes`` whose largest sum is as small as possible."""
    if not sizes:
        return []
    low = max(max(sizes), -(-sum(sizes) // shards))
    high = max(low, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(sizes, low)


def undecided(sizes: list[int], shards: int, low: int, high: int) -> list[int]:
    """Indices of ``sizes`` in which greedy filling may end a shard, for a capacity from ``low`` to ``high``, if they can be split."""
    ends, first, last, found = [0, *accumulate(sizes)], 0, 0, set()
    for _ in range(shards):
        cell = min(bisect_right(ends, first + low) - 1, len(sizes))
        first, last = ends[cell], min(last + high, ends[-1])
        found.update(range(cell, bisect_left(ends, last)))
    return sorted(found)


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``text_sha256``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; a null text counts as an empty one. Equal texts share a
    shard. ``slot`` numbers the rows of a shard from 0 without gaps; repeated rows take slots of their own. An empty
    table gives no rows, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = settled(docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("text_sha256"),
    ))
    groups = settled(rows.groupBy("text_sha256").agg(F.sum("size").alias("bytes")))
    left, free, alone = groups.agg(F.sum("bytes")).first()[0] or 0, shards, []
    for digest, size in groups.orderBy(F.desc("bytes"), "text_sha256").limit(shards).collect():
        if free < 2 or size * free < left:
            break
        alone.append(digest)
        left, free = left - size, free - 1

    groups = groups.where(~F.col("text_sha256").isin(alone))
    largest = groups.agg(F.max("bytes")).first()[0] or 0

    def cells(some: DataFrame, digits: int) -> dict[str, tuple[int, int]]:
        """Bytes and groups by the first digits of a digest."""
        prefix = F.substring("text_sha256", 1, digits).alias("prefix")
        return {c: (size, count) for c, size, count in some.groupBy(prefix).agg(F.sum("bytes"), F.count(F.lit(1))).collect()}

    digits, known = CELL_DIGITS, cells(groups, CELL_DIGITS)
    while True:
        order = sorted(known)
        sizes = [known[c][0] for c in order]
        cuts = minimax_cuts(sizes, free)
        high = max((sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)])), default=0)
        open_ = [order[i] for i in undecided(sizes, free, max(largest, -(-left // free)), high) if known[order[i]][1] > 1]
        if not open_:
            break
        # Some cells for each shard, whatever the table's size, as finer cells leave less room for the cuts.
        inside = groups.where(F.substring("text_sha256", 1, digits).isin(open_))
        for c in open_:
            del known[c]
        digits += 1
        known |= cells(inside, digits)

    # A group's shard is the number of cuts at or below it, less one.
    starts = [order[i] for i in cuts]
    shard = F.size(F.filter(F.array(*map(F.lit, starts)), lambda cut: cut <= F.col("text_sha256"))) - 1 if cuts else F.lit(0)
    if alone:
        own = F.create_map(*map(F.lit, chain.from_iterable((d, free + i) for i, d in enumerate(alone))))
        shard = F.coalesce(F.element_at(own, F.col("text_sha256")), shard)
    placed = rows.withColumn("shard", shard.cast("int"))
    return ranked(placed, ["shard"], ["_id", "text_sha256"], "slot").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "text_sha256", "shard", "slot")
