"""Contiguous chunking of an ordered table, and table-schema JSON documents.

A global ``ntile`` or ``row_number`` without ``partitionBy`` runs in a single
task. Here the rows are range-partitioned on the sort keys instead, each
partition counts its rows, and the (tiny, one row per partition) offset table
turns local positions into global ones without a second shuffle of the rows.
Every step stays distributed; only the per-partition counts, bounded by the
partition count, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.session import ensure_checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Adds ``_pos``: the 0-based position of each row under the total order ``order``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialise the input once: range partitioning samples it before shuffling it.
    rows = df.checkpoint(eager=True)
    return positions_in_order(rows.repartitionByRange(n, *order).sortWithinPartitions(*order))


def positions_in_order(df: DataFrame) -> DataFrame:
    """Adds ``_pos``: the 0-based position of each row of a sorted frame, in the order that it already has."""
    ensure_checkpoint_dir(df.sparkSession)
    # A row's local position is its index in its partition: monotonically_increasing_id()
    # minus the partition's base (pid << 33). The checkpoint stores it, so a recomputed
    # task cannot renumber rows.
    pid = F.spark_partition_id()
    ranged = (
        df.withColumn("_pid", pid)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn("_pos", F.col("_offset") + F.col("_local"))
        .drop("_pid", "_offset", "_local")
    )


def contiguous_chunks(df: DataFrame, n: int, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Adds ``_pos`` and ``payload_no`` (1-based): ``n`` contiguous chunks in ``order``.

    With ``r`` rows the first ``r mod n`` chunks hold ``r div n + 1`` rows and
    the rest ``r div n``, as ``ntile(n)`` does; empty chunks do not appear.
    """
    return chunks_in_order(global_positions(df, order, partitions), n)


def chunks_in_order(pos: DataFrame, n: int) -> DataFrame:
    """Adds ``payload_no`` to rows that know their ``_pos``; see :func:`contiguous_chunks`."""
    total = pos.agg(F.count(F.lit(1))).scalar()
    q = F.floor(total / F.lit(n))
    rem = total - q * F.lit(n)
    big = rem * (q + 1)
    p = F.col("_pos")
    chunk = F.when(p < big, F.floor(p / (q + 1))).otherwise(rem + F.floor((p - big) / q))
    return pos.withColumn("payload_no", (chunk + 1).cast("int"))


def table_json_payloads(chunked: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """One ``(payload_no, row_count, body)`` per chunk.

    ``body`` is ``{"schema": {"fields": [{"name", "type"}...]}, "data": [row objects]}``
    with rows in chunk order and null members kept.
    """
    dtypes = dict(chunked.select(*columns).dtypes)
    fields = F.array(*[
        F.struct(F.lit(c).alias("name"), F.lit((types or {}).get(c, dtypes[c])).alias("type")) for c in columns
    ])
    rows = F.struct(*[F.col(c) for c in columns])
    grouped = chunked.groupBy("payload_no").agg(
        F.count(F.lit(1)).cast("int").alias("row_count"),
        F.sort_array(F.collect_list(F.struct(F.col("_pos").alias("p"), rows.alias("r")))).alias("_rows"),
    )
    doc = F.struct(
        F.struct(fields.alias("fields")).alias("schema"),
        F.transform("_rows", lambda x: x["r"]).alias("data"),
    )
    return grouped.select(
        "payload_no",
        "row_count",
        F.to_json(doc, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("body"),
    )
