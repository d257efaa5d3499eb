"""Reading extract files whose column sets drift between loads.

Older extracts may lack columns that later ones carry. One JSON scan over all
files unions their keys (a column missing from a file is NULL for its rows);
the result is then put in the requested column order, adding any requested
column that no file holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_drifting_json(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All JSON-lines files under ``path`` as text columns, matched by name across files.

    With ``columns`` the schema is declared and no inference pass is made.
    """
    if columns:
        return spark.read.schema(", ".join(f"`{c}` string" for c in columns)).json(path)
    df = spark.read.option("primitivesAsString", "true").json(path)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def union_drifting(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Union frames by column name; columns missing from a frame are NULL."""
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    if columns:
        present = set(out.columns)
        out = out.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])
    return out
