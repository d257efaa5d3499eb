"""Builders for small raw tables made up inside the tests."""

from __future__ import annotations

from supportlake.sources.raw import RAW_COLUMNS, raw_schema_ddl


def raw(spark, table: str, rows: list[dict], stamp: str = "20240305060000"):
    """A raw table with the given values; unspecified columns are NULL."""
    cols = RAW_COLUMNS[table] + ("file", "inserted_time")
    entity = table[: -len("_raw")]
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault("inserted_time", stamp)
        r.setdefault("file", f"{entity}_{r['inserted_time']}.json")
        data.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(data, raw_schema_ddl(table))


def ticket(id_, updated_at, **kw):
    base = {"id": id_, "updated_at": updated_at, "created_at": "2024-03-01T00:00:00Z", "priority": "1", "status": "2"}
    base.update(kw)
    return base
