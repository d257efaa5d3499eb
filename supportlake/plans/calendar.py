"""Calendar dimension: one row per day between two dates, ends included.

Weeks run Sunday to Saturday (``day_of_week`` 1 is Sunday) but are numbered by
ISO week; ``week_day`` counts from Monday as 0; day and month names are in
full. The range is generated with ``spark.range``, so it is distributed like
any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_COLUMNS = (
    "calendar_date", "calendar_day_name", "calendar_day_of_week", "calendar_day_of_month", "calendar_day_of_year",
    "calendar_week_day", "calendar_week_of_year", "calendar_week_first_day", "calendar_week_last_day",
    "calendar_month", "calendar_month_name", "calendar_month_first_day", "calendar_month_last_day",
    "calendar_quarter", "calendar_quarter_first_day", "calendar_quarter_last_day", "calendar_year",
    "calendar_year_first_day", "calendar_year_last_day", "calendar_unix_timestamp",
)


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """``calendar_date`` for every day from ``start`` to ``end`` (empty if start is after end)."""
    import datetime as _dt

    first, last = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    days = max((last - first).days + 1, 0)
    return spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("calendar_date"))


def calendar(spine: DataFrame) -> DataFrame:
    """All calendar attributes of each ``calendar_date``."""
    d = F.col("calendar_date")
    quarter_start = F.trunc(d, "quarter")
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    return spine.select(
        d.alias("calendar_date"),
        F.date_format(d, "EEEE").alias("calendar_day_name"),
        F.dayofweek(d).alias("calendar_day_of_week"),
        F.dayofmonth(d).alias("calendar_day_of_month"),
        F.dayofyear(d).alias("calendar_day_of_year"),
        F.weekday(d).alias("calendar_week_day"),
        F.weekofyear(d).alias("calendar_week_of_year"),
        week_start.alias("calendar_week_first_day"),
        F.date_add(week_start, 6).alias("calendar_week_last_day"),
        F.month(d).alias("calendar_month"),
        F.date_format(d, "MMMM").alias("calendar_month_name"),
        F.trunc(d, "month").alias("calendar_month_first_day"),
        F.last_day(d).alias("calendar_month_last_day"),
        F.quarter(d).alias("calendar_quarter"),
        quarter_start.alias("calendar_quarter_first_day"),
        F.last_day(F.add_months(quarter_start, 2)).alias("calendar_quarter_last_day"),
        F.year(d).alias("calendar_year"),
        F.trunc(d, "year").alias("calendar_year_first_day"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("calendar_year_last_day"),
        (F.unix_date(d).cast("long") * 86400).alias("calendar_unix_timestamp"),
    )


def calendar_between(spark: SparkSession, start: str, end: str) -> DataFrame:
    """The calendar from ``start`` to ``end`` (``yyyy-MM-dd``), ends included."""
    return calendar(date_spine(spark, start, end))
