"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is quantised to centroids of its own, so few centroids make many cells.
A query visits the pairs of centroids in order of their summed distance, taken from a heap, until it has met its share
of all entries; those are ranked by their exact score. Nearness is the inner product, so distance is its negative.

Centroids come from a bounded sample. So does the share: the least at which queries of the sample find the wanted part
of their true neighbours, which is small for clustered vectors and large for vectors without structure.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.llm.rows import settled

#: Vectors that centroids are fitted to, and queries among them that the share of entries is measured with.
SAMPLE, TRIALS = 20_000, 200

#: Entries and queries that meet in one task.
BLOCK, QUERIES = 4000, 20_000


def k_means(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` centroids of ``points``, starting from points spread evenly over the table."""
    centroids = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=k)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass
class MultiIndex:
    """Centroids of both halves."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: the nearest centroid of either half."""
        half = self.first.shape[1]
        near = [((c**2).sum(axis=1) - 2 * part @ c.T).argmin(axis=1)
                for c, part in ((self.first, vectors[:, :half]), (self.second, vectors[:, half:]))]
        return near[0] * len(self.second) + near[1]

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All cells, by the summed distance of their centroids from ``query``."""
        half = self.first.shape[1]
        a, b = -(self.first @ query[:half]), -(self.second @ query[half:])
        i_order, j_order = a.argsort(kind="stable").tolist(), b.argsort(kind="stable").tolist()
        a, b, width = a[i_order].tolist(), b[j_order].tolist(), len(j_order)
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield i_order[i] * width + j_order[j]
            if j + 1 < width:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))

    def share(self, vectors: np.ndarray, k: int, recall: float) -> float:
        """The least share of ``vectors`` to visit for ``recall`` of the ``k`` nearest, measured on some of them."""
        cells, met = self.cells(vectors), []
        sizes = np.bincount(cells, minlength=len(self.first) * len(self.second))
        for i in np.linspace(0, len(vectors) - 1, min(TRIALS, len(vectors))).astype(int):
            scores = vectors @ vectors[i]
            scores[i] = -np.inf
            nearest = np.argsort(-scores)[: min(k, len(vectors) - 1)]
            order = np.fromiter(self.visit(vectors[i]), np.int64, len(sizes))
            so_far = np.empty(len(sizes))
            so_far[order] = sizes[order].cumsum()
            met.extend(so_far[cells[nearest]] / len(vectors))
        return float(np.quantile(met, recall)) if met else 1.0


def usable(vector: Column, size: int) -> Column:
    """Whether ``vector`` has ``size`` finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for each row that meets ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``recall`` is what the fitting sample must reach. Rows never find themselves; ties go to the smaller id. Null and
    zero vectors, vectors with null or non-finite components, those of another length than most, and rows without an
    id take no part. Of equal vectors only the ``k + 1`` smallest ids can be found, as no result has room for more. An
    empty table gives no rows.
    """
    empty = f"query_id {vectors.schema[id_col].dataType.simpleString()}, rank int, vec_id {vectors.schema[id_col].dataType.simpleString()}, score double"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where("id is not null")
    size = rows.where("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(usable(F.col("vector"), size[0] if size else 0))
    copies = Window.partitionBy("vector").orderBy("id")
    entries = settled(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector"))
    sample = entries.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], empty)

    total = entries.count()
    points = np.stack(sample["vector"].to_list())
    half = points.shape[1] // 2
    centroids = min(len(points), 256, max(2, int((total / 8) ** 0.5)))
    index = MultiIndex(k_means(points[:, :half], centroids), k_means(points[:, half:], centroids))
    enough = max(k + 1, index.share(points, k, recall) * total)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=index.cells(np.stack(batch["vector"].to_list())))

    kind = rows.schema["id"].dataType.simpleString()
    placed = settled(entries.mapInPandas(place, f"id {kind}, vector array<double>, cell long"))
    sizes = np.zeros(centroids**2, np.int64)
    for cell, n in placed.groupBy("cell").count().collect():  # at most one row per pair of centroids
        sizes[cell] = n
    # Neighbouring cells share a block of entries; a cell too large for one is dealt over several.
    pieces = np.maximum(1, -(-sizes // BLOCK))
    starts = np.zeros(len(sizes), np.int64)
    block = filled = 0
    for cell, n in enumerate(sizes.tolist()):
        if filled and filled + n > BLOCK:
            block, filled = block + 1, 0
        starts[cell] = block
        filled += n
        if pieces[cell] > 1:
            block, filled = block + int(pieces[cell]), 0

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            turn = pd.util.hash_pandas_object(batch["id"], index=False).to_numpy() % pieces[cell].astype(np.uint64)
            yield batch.assign(block=starts[cell] + turn.astype(np.int64))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for query, vector in zip(batch["id"], batch["vector"]):
                met, visits = 0, {}
                for cell in index.visit(np.asarray(vector)):
                    if sizes[cell]:
                        for b in range(starts[cell], starts[cell] + pieces[cell]):
                            visits.setdefault(b, []).append(cell)
                        met += sizes[cell]
                        if met >= enough:
                            break
                found.extend((query, vector, cells, b) for b, cells in visits.items())
            yield pd.DataFrame(found, columns=["id", "vector", "cells", "block"])

    def rank(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, cells = found["id"].to_numpy(), found["cell"].to_numpy()
        matrix = np.stack(found["vector"].to_list()) if len(found) else np.zeros((0, 1))
        largest = np.linalg.norm(matrix, axis=1).max(initial=0)
        visited, out = np.zeros(len(sizes), bool), [[], [], []]
        for query, vector, visits in zip(asked["id"], asked["vector"], asked["cells"]):
            visited[visits] = True
            some = np.flatnonzero(visited[cells] & (ids != query))
            visited[visits] = False
            if len(some) > k:  # only those near the k-th score or above it are summed exactly
                rough, slack = (matrix @ vector)[some], 1e-10 * largest * np.linalg.norm(vector)
                some = some[rough >= np.partition(rough, -k)[-k] - slack]
            if len(some):
                # Summed row by row, so that equal vectors tie exactly.
                scores = (matrix[some] * vector).sum(axis=1)
                best = np.lexsort((ids[some], -scores))[:k]
                for column, values in zip(out, (np.repeat(query, len(best)), ids[some][best], scores[best])):
                    column.append(values)
        return pd.DataFrame({name: np.concatenate(column) if column else [] for name, column in zip(("query_id", "vec_id", "score"), out)})

    # Queries beyond one task's share meet the same entries in tasks of their own.
    turns = -(-rows.where("asks").count() // QUERIES) or 1
    dealt = placed.mapInPandas(deal, f"id {kind}, vector array<double>, cell long, block long")
    dealt = dealt.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asked = rows.where("asks").select("id", "vector").mapInPandas(
        ask, f"id {kind}, vector array<double>, cells array<long>, block long")
    asked = asked.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"))
    found = dealt.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn")).applyInPandas(
        rank, f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
