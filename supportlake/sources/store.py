"""Versioned Parquet tables.

Each write goes to a new folder ``<root>/batch=<id>``; readers take the newest
complete version (one with Spark's ``_SUCCESS`` marker). A failed or half
written batch is never visible, the previous version stays as it was, and
earlier versions remain as backups. This gives upsert and rebuild semantics on
plain Parquet without overwriting a table that is being read.

An upsert into a partitioned table stores only the partitions that the batch
touches. Such a version (``batch=<id>-update``) builds on the ones before it:
of every partition folder, the newest is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from supportlake.operators.upsert import upsert
from supportlake.session import ensure_checkpoint_dir
from supportlake.sources import files

Merge = Callable[[DataFrame | None, DataFrame, Sequence[str]], DataFrame]

#: Ends the name of a version that holds only the partitions it changed.
UPDATE = "-update"


class VersionedTable:
    """A table stored as immutable, numbered Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = tuple(partition_by)

    def versions(self) -> list[str]:
        out = []
        for name in files.list_dirs(self.spark, self.root):
            if name.startswith("batch=") and files.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(name[len("batch="):])
        return sorted(out)

    def path(self, batch_id: str) -> str:
        return f"{self.root}/batch={batch_id}"

    def read(self, batch_id: str, schema: StructType | None = None) -> DataFrame:
        """Version ``batch_id``; with ``schema`` given, an empty version still has its columns.

        An empty partitioned version holds no data file to take a schema from.
        """
        if schema is None:
            return self.spark.read.parquet(self.path(batch_id))
        # Spark lays out partition columns after the data columns.
        data = [f for f in schema.fields if f.name not in self.partition_by]
        parts = [f for f in schema.fields if f.name in self.partition_by]
        df = self.spark.read.schema(StructType(data + parts)).parquet(self.path(batch_id))
        return df.select(*[f"`{f.name}`" for f in schema.fields])

    def current(self, before: str | None = None, schema: StructType | None = None) -> DataFrame | None:
        """The table as of its newest complete version (older than ``before`` if given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        if not vs[-1].endswith(UPDATE):
            return self.read(vs[-1], schema)
        whole = max(i for i, v in enumerate(vs) if not v.endswith(UPDATE))
        newest = {folder: self.path(v) for v in vs[whole:] for folder in files.list_dirs(self.spark, self.path(v)) if "=" in folder}
        if not newest:
            return self.read(vs[whole], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.option("basePath", self.root).parquet(*[f"{path}/{folder}" for folder, path in newest.items()])
        return df.drop("batch") if schema is None else df.select(*[f"`{f.name}`" for f in schema.fields])

    def write(self, df: DataFrame, batch_id: str, keys: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as version ``batch_id`` and return it read back.

        Rewriting the same ``batch_id`` (a retried batch) replaces that version.

        A partitioned table is range-partitioned on its partition columns, then
        ``keys`` (or a row hash without keys), before the write. Each task then
        covers a contiguous run of partition values and writes a few files,
        instead of every task writing one small file into every partition
        folder; the second sort column splits a hot partition value over
        several tasks.
        """
        if self.partition_by:
            hashable = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, MapType)]
            split = [F.col(k) for k in keys] or ([F.xxhash64(*hashable)] if hashable else [])
            df = df.repartitionByRange(*[F.col(c) for c in self.partition_by], *split)
        w = df.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(self.path(batch_id))
        return self.read(batch_id, df.schema).select(*df.columns)

    def upsert(self, batch: DataFrame, keys: Sequence[str], batch_id: str, merge: Merge = upsert) -> DataFrame:
        """Replace-into by ``keys`` and store the result as a new version.

        ``merge`` takes the stored rows (None at first), the batch and the keys, and decides which row of a key stays.

        In a partitioned table a key must never change its partition; only the
        partitions that ``batch`` has rows for are read and written.
        """
        stored = self.current(before=batch_id, schema=batch.schema)
        if stored is None or not self.partition_by:
            return self.write(merge(stored, batch, keys), batch_id, keys)
        ensure_checkpoint_dir(self.spark)
        batch = batch.checkpoint()  # read twice: for its partitions and for its rows
        part = F.col(self.partition_by[0])
        values = [row[0] for row in batch.select(part).distinct().collect()]  # one per folder
        touched = part.isin([v for v in values if v is not None])
        if None in values:
            touched = touched | part.isNull()
        self.write(merge(stored.where(touched), batch, keys), batch_id + UPDATE, keys)
        return self.current(schema=batch.schema)


def batch_id_now() -> str:
    """A sortable batch id from the wall clock, for runs without a natural id."""
    import datetime as _dt

    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
