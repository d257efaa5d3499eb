"""Near duplicates by SimHash fingerprints, found with BK-trees.

Texts become 64-bit fingerprints; two texts are near duplicates when their fingerprints differ in a few bits.
Distinct fingerprints are cut into blocks of bits, two more than may differ, so that two near ones agree in at least
two whole blocks. Fingerprints that agree there form a shard, and each shard is a BK-tree: a child hangs on the edge
that bears its Hamming distance to the parent, and a search follows only edges within the radius of its own distance.
A large shard is split into several trees; each is sent all later members of the shard as queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.rows import keyed, settled, without
from supportlake.operators.components import linked_components

#: Words hashed at once, so that a very long text takes no more memory than a short one.
STRETCH = 50_000

#: Members of one tree.
TREE_SIZE = 2000


def fingerprint(text: str | None, shingle: int) -> bytes:
    """SimHash over XXH64 (seed 42) of all ``shingle``-word windows, repeats included; no words give zero.

    Words are split at ASCII blanks, with A-Z in lower case. A text of fewer words is one window.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return bytes(8)
    windows = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, windows, STRETCH):
        some = words[start : start + STRETCH + shingle - 1]
        grams = map(b" ".join, zip(*(some[i:] for i in range(shingle)))) if len(some) >= shingle else [b" ".join(some)]
        digests = b"".join(map(xxhash.xxh64_digest, grams, repeat(42)))
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > windows).tobytes()


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, fp)`` per row of ``docs``; ``fp`` holds the fingerprint's 64 bits as a long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(x.as_py(), shingle) for x in batch.column(1))
            fp = np.frombuffer(found, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp)], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


class BKTree:
    """Integers under Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Indices of the stored values at ``radius`` or fewer bits from ``value``."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)
        return found

    def add(self, value: int) -> None:
        """Stores ``value``, which the tree must not hold yet."""
        if self.values:
            node = 0
            while (child := self.children[node].get(edge := (self.values[node] ^ value).bit_count())) is not None:
                node = child
            self.children[node][edge] = len(self.values)
        self.values.append(value)
        self.children.append({})


def _root(parents: list[int], i: int) -> int:
    while parents[i] != i:
        parents[i] = i = parents[parents[i]]
    return i


def tree_links(values: list[int], stored: list[bool], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs of indices that connect all near values of one tree, at most one fewer than there are values.

    Values that are ``stored`` form the tree; the others, which come last, are only searched for.
    """
    tree, parents = BKTree(), list(range(len(values)))
    for i, (value, keep) in enumerate(zip(values, stored)):
        for j in tree.within(value, radius):
            if (a := _root(parents, i)) != (b := _root(parents, j)):
                parents[a] = b
                yield i, j
        if keep:
            tree.add(value)


def _shards(fp: Column, radius: int) -> Column:
    """One key for each way to choose the two blocks in which near fingerprints agree."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*[
        F.shiftleft(F.shiftleft(part[i], 24) + part[j], 6) + F.lit(n) if radius >= 2 else F.xxhash64(part[i], part[j], F.lit(n))
        for n, (i, j) in enumerate(combinations(range(blocks), 2))
    ])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between ids of ``prints`` (id, fp; no fp twice) that connect all fingerprints within ``radius``."""
    members = prints.select("id", "fp", F.explode(_shards(F.col("fp"), radius)).alias("shard"))
    sizes = members.groupBy("shard").count().where("count > 1").withColumnRenamed("shard", "_shard")
    members = members.join(sizes, F.col("shard") == F.col("_shard"))
    trees = F.ceil(F.col("count") / TREE_SIZE)
    members = members.withColumn("own", F.pmod(F.xxhash64("fp"), trees).cast("int"))
    members = members.select("id", "fp", "shard", "own", F.explode(F.sequence(F.lit(0), "own")).alias("tree"))
    members = members.select("id", "fp", "shard", "tree", (F.col("own") == F.col("tree")).alias("stored"))
    dealt = members.repartition("shard", "tree").sortWithinPartitions("shard", "tree", F.desc("stored"), "fp")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = ((batch["shard"] == batch["shard"].iat[-1]) & (batch["tree"] == batch["tree"].iat[-1])).to_numpy()
            rest = batch[last].reset_index(drop=True)  # may go on in the next batch
            yield links(batch[~last])
        if rest is not None:
            yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids, fps, stored = rows["id"].to_numpy(), rows["fp"].to_numpy(np.int64).view(np.uint64).tolist(), rows["stored"].tolist()
        keys = rows[["shard", "tree"]].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
        pairs = [(a + i, a + j) for a, b in zip(cuts, cuts[1:]) for i, j in tree_links(fps[a:b], stored[a:b], radius)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    kind = prints.schema["id"].dataType.simpleString()
    return dealt.mapInPandas(run, f"a {kind}, b {kind}")


def near_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hexadecimal digits), ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints at most ``radius`` bits apart. Null,
    empty and blank texts share fingerprint zero and are linked like any other. Rows without an id get a component
    but never name one. An empty table gives no rows, and other columns are ignored.
    """
    rows = settled(fingerprints(docs, shingle, id_col, text_col))
    prints = settled(rows.groupBy("fp").agg(F.min("id").alias("id")))
    groups = linked_components(near_links(prints.where("id is not null"), radius))
    prints = prints.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("fp").alias("_fp"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(prints, F.col("fp") == F.col("_fp")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id, or one without an id if none has any.

    Null, empty and blank texts are one group. An empty table gives no rows, and all columns stay as they are.
    """
    keys = keyed(docs, id_col, text_col)
    rows = settled(fingerprints(keys, shingle, "key", "text"))
    first = F.min(F.struct(F.col("id.id").isNull().alias("no_id"), "id")).alias("first")
    prints = settled(rows.groupBy("fp").agg(first))
    groups = linked_components(near_links(prints.select(F.col("fp").alias("id"), "fp"), radius))
    stay = prints.join(groups, F.col("fp") == F.col("node"), "left").groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first"))
    stay = settled(stay.select(F.col("first.id").alias("_stays")))
    marks = rows.join(stay, F.col("id") == F.col("_stays"), "left")
    return without(keys, marks.select(F.col("id").alias("key"), F.col("_stays").isNotNull().alias("kept")))
