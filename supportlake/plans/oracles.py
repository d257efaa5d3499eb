"""Reference SQL (DuckDB dialect) stating what some queries return.

The SQL lives beside each domain's code (``*_sql.py``); this module gathers
it by query name. The raw tables are read as views named after them.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    from supportlake.plans import crm_sql, helpdesk_sql, reports_sql, view_sql
    from supportlake.streaming import streaming_sql

    out: dict[str, str] = {}
    for mod in (helpdesk_sql, crm_sql, view_sql, reports_sql, streaming_sql):
        out.update(mod.REFERENCE_SQL)
    return out
