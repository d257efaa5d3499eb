"""k-means over vectors of small integers, with distances looked up instead of computed.

Vectors are stored in blocks. For every dimension a block lists the integers that occur there once and keeps their places
in one or two bytes a vector. Each round tabulates the squared difference between every listed integer and every
centroid; the distances of all vectors of the block are then gathers from these tables and sums. All arithmetic is on
whole numbers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.rows import settled

#: Vectors of a block.
BLOCK = 4096

#: Bound of a scaled component, below which no sum of squares overflows.
LARGEST = 1 << 27


def occurring(vectors: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """For each dimension how many integers occur and which, and each vector's place among them."""
    listed, places = zip(*(np.unique(column, return_inverse=True) for column in vectors.T))
    counts = np.array([len(x) for x in listed], "<i8")
    return counts.tobytes(), np.concatenate(listed).astype("<i8").tobytes(), np.stack(places).astype("<u2").tobytes()


def opened(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each dimension of a stored block the integers that occur and each vector's place among them."""
    counts = np.frombuffer(row["counts"], "<i8")
    listed = np.split(np.frombuffer(row["listed"], "<i8"), np.cumsum(counts)[:-1])
    return zip(listed, np.frombuffer(row["places"], "<u2").reshape(len(counts), -1))


def assigned(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a block, the first among equals, and its squared distance."""
    distances = np.zeros((len(row["ids"]), len(centroids)), np.int64)
    for (listed, places), of_centroids in zip(opened(row), centroids.T):
        table = (listed[:, None] - of_centroids) ** 2
        distances += table[places]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def clusters(
    vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """One row per usable row of ``vectors``: id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    Components are multiplied by ``scale`` and rounded down. Centroids start as the ``k`` vectors whose ids, after the
    seed, have the smallest SHA-256; each round assigns all vectors and moves every centroid to the rounded-down mean of
    its own. Distances are squared; ties go to the smaller cluster, and a cluster without vectors keeps its centroid.

    Vectors of another length than ``size`` or with null or non-finite components take no part. Repeated rows count as
    often as they occur. Fewer than ``k`` vectors start as many clusters. Scaled components beyond 2**27 count as that. An
    empty table gives no rows, and other columns are ignored.
    """
    wide = F.col(vector_col).cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(wide, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    rows = vectors.where((F.size(wide) == size) & finite).select(F.col(id_col).alias("id"), whole.alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                matrix = part.column(1).flatten().to_numpy().reshape(len(part), size)
                columns = [pa.array([part.column(0).to_pylist()], pa.list_(part.schema.field(0).type)), *(pa.array([x]) for x in occurring(matrix))]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "counts", "listed", "places"])

    blocks = settled(rows.mapInArrow(block, f"ids array<{kind}>, counts binary, listed binary, places binary"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(len(first), size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a task's vectors add to each cluster: their number and, per dimension, their sum."""
        total = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                nearest, _ = assigned(row, centroids)
                total[:, size] += np.bincount(nearest, minlength=len(centroids))
                for dimension, (listed, places) in enumerate(opened(row)):
                    np.add.at(total[:, dimension], nearest, listed[places])
        cluster, dimension = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, dimension, total[cluster, dimension])], ["cluster", "dimension", "total"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids in zip(batch.to_pylist(), batch.column("ids")):
                yield pa.RecordBatch.from_arrays([ids.values, *map(pa.array, assigned(row, centroids))], ["id", "cluster", "distance"])

    for _ in range(rounds if len(first) else 0):
        moved = blocks.mapInArrow(sums, "cluster long, dimension long, total long").groupBy("cluster", "dimension").agg(F.sum("total"))
        total = np.zeros((len(centroids), size + 1), np.int64)
        for cluster, dimension, value in moved.collect():  # at most one row per component of a centroid
            total[cluster, dimension] = value
        filled = total[:, size] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :size] // total[filled, size:]

    placed = settled(blocks.mapInArrow(assign, f"id {kind}, cluster long, distance long"))
    inertia = dict(map(tuple, placed.groupBy("cluster").agg(F.sum("distance")).collect()))  # one row per cluster
    named = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
             for c, centroid in enumerate(centroids.tolist())]
    about = vectors.sparkSession.createDataFrame(named, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
