"""Reading the result of a configured SQL query as a source.

Feeds and reports are often defined as SQL over published views (the ticket
view, the sync table). ``query_scan`` runs such a query and turns
floating-point NaN into NULL, so a feed never carries ``NaN`` into JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point columns with NaN replaced by NULL; other columns unchanged."""
    cols = [
        F.nanvl(F.col(f"`{f.name}`"), F.lit(None).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def query_scan(spark: SparkSession, query: str) -> DataFrame:
    """The result of ``query`` (Spark SQL over registered views), NaN as NULL."""
    return nan_to_null(spark.sql(query))
