"""Structured Streaming over landed extract folders.

Landed loads (``<root>/<entity>_<stamp>/``) are read as a file stream with a
declared text schema. The stream checkpoint records which files each micro-batch took, so a restart
neither skips nor repeats a load.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.operators.latest import latest_per_key
from supportlake.sources.landing import DAMAGED, landed_records
from supportlake.sources.store import VersionedTable


def landed_stream(
    spark: SparkSession,
    root: str,
    entity: str,
    columns: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of every landed row of ``entity``; see :func:`~supportlake.sources.landing.landed_records`."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return landed_records(reader.text(f"{root.rstrip('/')}/{entity}_*"), entity, columns)


def merge_by_load(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Keep, per key, the row from the newest load; on equal stamps the batch wins.

    With loads arriving in stamp order this is exactly replace-into; a
    replayed or late batch cannot roll a key back to an older load.
    """
    b = batch.withColumn("_from_batch", F.lit(1))
    if stored is None:
        both = b
    else:
        both = stored.select(*batch.columns).withColumn("_from_batch", F.lit(0)).unionByName(b)
    order = [F.col(stamp).desc_nulls_last(), F.col("_from_batch").desc()]
    return latest_per_key(both, list(keys), order).drop("_from_batch")


class MergeBatches:
    """``foreachBatch`` handler: transform a micro-batch and merge it into a versioned store.

    Version ``n`` is always built from the newest version older than ``n``, so
    re-running a batch after a failure rewrites the same result. Of a
    partitioned store, a batch reads and writes only the partitions that it
    has rows for. Damaged records are set aside beside the store, with their
    text and file.
    """

    def __init__(
        self,
        store: VersionedTable,
        transform: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        stamp: str = "record_inserted_time",
    ):
        self.store = store
        self.damaged = VersionedTable(store.spark, f"{store.root}_damaged")
        self.transform = transform
        self.keys = list(keys)
        self.stamp = stamp

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        damaged = batch_df.where(F.col(DAMAGED).isNotNull()).select(F.col(DAMAGED).alias("text"), "file", "inserted_time")
        if not damaged.isEmpty():
            self.damaged.write(damaged, version)
        rows = self.transform(batch_df.where(F.col(DAMAGED).isNull()).drop(DAMAGED))
        self.store.upsert(rows, self.keys, version, partial(merge_by_load, stamp=self.stamp))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
