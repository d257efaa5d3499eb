"""The day-grain ticket history as status validity ranges.

The history table holds one row per ticket and update day. Reports that ask
"what state was this ticket in on day D" need the row of the latest recorded
day on or before D; this module turns the rows into ranges so that question
becomes a range lookup (``valid_from <= D`` and ``valid_to`` unset or
``>= D``).

Consecutive recorded days with the same status fold into one range (a
gaps-and-islands pass): a range starts at a ticket's first recorded day and
wherever the status differs from the previous recorded day. A range ends the
day before the next range starts; the last range of a ticket is open.

Every step is partitioned by ticket, so the rows move through one shuffle on
the ticket id and each task sees whole tickets. Rows per ticket are bounded by
the days on which the ticket was updated, not by the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_COLUMNS = ("ticket_id", "status", "valid_from", "valid_to", "last_update", "days_recorded", "is_current")


def status_ranges(history: DataFrame) -> DataFrame:
    """Validity ranges from history rows with ``ticket_id``, ``last_update`` and ``status``."""
    days = history.select("ticket_id", "status", "last_update", F.to_date("last_update").alias("_day"))
    by_day = Window.partitionBy("ticket_id").orderBy("_day")
    starts = days.withColumn(
        "_start",
        F.when(F.lag("_day").over(by_day).isNull(), 1)
        .when(~F.lag("status").over(by_day).eqNullSafe(F.col("status")), 1)
        .otherwise(0),
    )
    numbered = starts.withColumn(
        "_range", F.sum("_start").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # The status is constant within a range; grouping on it keeps a hash aggregate.
    ranges = numbered.groupBy("ticket_id", "_range", "status").agg(
        F.min("_day").alias("valid_from"),
        F.max("last_update").alias("last_update"),
        F.count(F.lit(1)).alias("days_recorded"),
    )
    by_start = Window.partitionBy("ticket_id").orderBy("valid_from")
    next_from = F.lead("valid_from").over(by_start)
    return ranges.select(
        "ticket_id",
        "status",
        "valid_from",
        F.date_sub(next_from, 1).alias("valid_to"),
        "last_update",
        "days_recorded",
        next_from.isNull().alias("is_current"),
    )

