"""Data-quality checks over the raw extracts and current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions import is_json_object, normalize_id, parse_instant, parse_load_stamp


def sentinel_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``raw``: rows, NULLs, exact ``null`` and ``nan`` texts and empty strings.

    One scan computes every column's counts; the wide result is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in raw.columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(col == "null").alias(f"{c}__null_texts"),
            F.count_if(col == "nan").alias(f"{c}__nan_texts"),
            F.count_if(col == "").alias(f"{c}__empty"),
        ]
    wide = raw.agg(*aggs)
    per_col = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}__nulls`").alias("nulls"),
            F.col(f"`{c}__null_texts`").alias("null_texts"),
            F.col(f"`{c}__nan_texts`").alias("nan_texts"),
            F.col(f"`{c}__empty`").alias("empty"),
        )
        for c in raw.columns
    ]
    return wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*per_col)).alias("_c")).select(
        F.lit(table_name).alias("table_name"),
        "_c.column_name",
        "rows",
        "_c.nulls",
        "_c.null_texts",
        "_c.nan_texts",
        "_c.empty",
    )


def raw_sentinel_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`sentinel_profile` of every raw table, unioned."""
    out = None
    for name, df in tables.items():
        part = sentinel_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, surplus copies and ``(id, inserted_time)`` keys in several rows."""
    # Rows are told apart by a digest, so that tasks hold and move 32 bytes of each instead of its whole text.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}), 256)).alias("_row")
    copies = raw.select(digest).groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
    rows = copies.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    keys = raw.groupBy("id", "inserted_time").agg(F.count(F.lit(1)).alias("_n"))
    repeated = keys.agg(F.count_if(F.col("_n") > 1)).scalar()
    return rows.withColumn("repeated_keys", repeated).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("surplus"),
        F.col("repeated_keys").cast("long"),
    )


def duplicate_load_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_profile` of every raw table, unioned."""
    out = None
    for name, df in tables.items():
        part = duplicate_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def stale_version_arrivals(raw_tickets: DataFrame) -> DataFrame:
    """Ticket versions landed after a newer version of the same ticket was already loaded."""
    r = raw_tickets.select(
        normalize_id("id").alias("ticket_id"),
        parse_instant("updated_at").alias("last_update"),
        parse_load_stamp("inserted_time").alias("record_inserted_time"),
    ).where(
        F.col("ticket_id").isNotNull() & F.col("last_update").isNotNull() & F.col("record_inserted_time").isNotNull()
    )
    per_load = r.groupBy("ticket_id", "record_inserted_time").agg(F.max("last_update").alias("_load_max"))
    w = Window.partitionBy("ticket_id").orderBy("record_inserted_time").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_load.withColumn("newest_seen", F.max("_load_max").over(w)).select(
        "ticket_id", "record_inserted_time", "newest_seen"
    )
    return (
        r.distinct()
        .join(seen, ["ticket_id", "record_inserted_time"], "inner")
        .where(F.col("last_update") < F.col("newest_seen"))
        .select("ticket_id", "record_inserted_time", "last_update", "newest_seen")
    )


def _missing_text(c):
    return c.isNull() | c.isin("null", "nan")


def quarantine_reason(raw_tickets: DataFrame):
    """The first failed check of a raw ticket row, or NULL when the row is usable."""
    ident = F.col("id")
    cf, st = F.col("custom_fields"), F.col("stats")
    return (
        F.when(ident.isNull() | (ident == "") | ident.isin("null", "nan"), F.lit("missing_id"))
        .when(parse_instant("updated_at").isNull(), F.lit("bad_updated_at"))
        .when(~_missing_text(cf) & ~F.coalesce(is_json_object(cf), F.lit(False)), F.lit("bad_custom_fields"))
        .when(~_missing_text(st) & ~F.coalesce(is_json_object(st), F.lit(False)), F.lit("bad_stats"))
    )


def split_invalid_ticket_rows(raw_tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, failing rows with reason)`` of a staged ticket extract."""
    tagged = raw_tickets.withColumn("reason", quarantine_reason(raw_tickets))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad
