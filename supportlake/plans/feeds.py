"""Outbound feeds that users define as SQL text.

A feed is a name, a query and a number of payloads. Queries read the published tables ``company_sync`` and
``ticket_details`` and may use ``name_key(text)``, under which names that differ in case or accents are equal. Rows keep
the query's own order: its sort already lays them out over ordered partitions, and their places are counted there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.functions.names import NAME_KEY_SQL
from supportlake.operators.chunking import chunks_in_order, positions_in_order, table_json_payloads
from supportlake.sources.query import query_scan


@dataclass(frozen=True)
class Feed:
    """The rows of ``query``, sent in ``payloads`` parts."""

    name: str
    query: str
    payloads: int


ALL_COMPANIES = "SELECT * FROM company_sync ORDER BY company_name, company_id"

# Companies with a ticket that is open, or was resolved or closed in the two days before July 2024.
RECENT_TICKETS = """
SELECT * FROM company_sync
WHERE name_key(company_name) IN (
    SELECT name_key(company_name) FROM ticket_details
    WHERE lower(status) NOT IN ('closed', 'resolved') OR coalesce(resolved_date, closed_date) >= DATE'2024-06-29')
ORDER BY company_name, company_id
"""

DEFAULT_FEEDS = (Feed("all_companies", ALL_COMPANIES, 100), Feed("recent_tickets", RECENT_TICKETS, 1))


def feed_payloads(spark: SparkSession, feeds: Sequence[Feed], published: dict[str, DataFrame]) -> DataFrame:
    """``feed``, ``payload_no``, ``row_count`` and ``body`` of every feed; ``published`` become views under their names."""
    for name, table in published.items():
        table.createOrReplaceTempView(name)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION name_key(name STRING) RETURNS STRING RETURN {NAME_KEY_SQL.format('name')}")

    def payloads(feed: Feed) -> DataFrame:
        rows = query_scan(spark, feed.query)
        chunks = chunks_in_order(positions_in_order(rows), feed.payloads)
        return table_json_payloads(chunks, rows.columns).select(F.lit(feed.name).alias("feed"), "payload_no", "row_count", "body")

    return reduce(DataFrame.unionByName, map(payloads, feeds))
