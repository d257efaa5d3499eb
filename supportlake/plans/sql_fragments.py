"""DuckDB SQL fragments for the reference queries that test the Spark jobs.

The reference SQL restates each query's rules in another engine, so a mistake
in the Spark code is not shared by its check. Raw tables are DuckDB views
named after them.
"""

from __future__ import annotations

from supportlake.sources.raw import RAW_COLUMNS

ISO_INSTANT_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def clean(c: str) -> str:
    """NULL for the exact texts 'null' and 'nan'."""
    return f"(CASE WHEN {c} IN ('null', 'nan') THEN NULL ELSE {c} END)"


def nid(c: str) -> str:
    """Id text before the first '.'."""
    return f"split_part({clean(c)}, '.', 1)"


def instant(c: str) -> str:
    """ISO text with Z or an offset to a UTC timestamp in whole seconds."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '{ISO_INSTANT_RE}') "
        f"THEN date_trunc('second', timezone('UTC', try_cast({c} AS TIMESTAMPTZ))) END)"
    )


def stamp(c: str) -> str:
    """14-digit load stamp to a timestamp."""
    return f"(CASE WHEN regexp_full_match({c}, '\\d{{14}}') THEN try_strptime({c}, '%Y%m%d%H%M%S') END)"


def day(c: str) -> str:
    """yyyy-MM-dd text to a date."""
    return f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({c} AS DATE) END)"


def is_object(j: str) -> str:
    return f"(CASE WHEN json_valid({j}) THEN json_type({j}) = 'OBJECT' ELSE FALSE END)"


def member(j: str, key: str) -> str:
    """A text member of a JSON object; NULL when absent, null, a null text or not an object."""
    return f"(CASE WHEN {is_object(j)} THEN {clean(f'({j} ->> ' + repr('$.' + key) + ')')} END)"


def has_key(j: str, key: str) -> str:
    return f"(CASE WHEN {is_object(j)} THEN list_contains(json_keys({j}), '{key}') END)"


def string_array(c: str) -> str:
    """A JSON array of strings; NULL for '[]', null texts or invalid text."""
    x = clean(c)
    return (
        f"(CASE WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' AND json_array_length({x}) > 0 "
        f"THEN CAST(json({x}) AS VARCHAR[]) END)"
    )


def spaces(c: str) -> str:
    """CRLF, LF and no-break space each become one space."""
    return f"replace(replace(replace({c}, chr(13) || chr(10), ' '), chr(10), ' '), chr(160), ' ')"


def name_key(c: str) -> str:
    """Case- and accent-insensitive comparison key, untrimmed."""
    return f"lower(strip_accents({c}))"


def rest_desc(table: str, used: tuple[str, ...]) -> str:
    cols = [c for c in RAW_COLUMNS[table] + ("file", "inserted_time") if c not in used]
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def latest_helpdesk(table: str, where: str = "TRUE") -> str:
    """CTE body: the raw table with _id, _updated, _loaded, keeping the newest row per id."""
    order = f"_updated DESC NULLS LAST, _loaded DESC NULLS LAST, file DESC NULLS LAST, {rest_desc(table, ('updated_at', 'file'))}"
    return f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY {order}) AS _rn
        FROM (SELECT *, {nid('id')} AS _id, {instant('updated_at')} AS _updated, {stamp('inserted_time')} AS _loaded
              FROM {table} WHERE {where})
        WHERE _id IS NOT NULL AND _updated IS NOT NULL
    ) WHERE _rn = 1"""


def latest_crm(table: str) -> str:
    order = f"_loaded DESC NULLS LAST, inserted_time DESC NULLS LAST, file DESC NULLS LAST, {rest_desc(table, ('inserted_time', 'file'))}"
    return f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY {order}) AS _rn
        FROM (SELECT *, {clean('id')} AS _id, {stamp('inserted_time')} AS _loaded FROM {table})
        WHERE _id IS NOT NULL
    ) WHERE _rn = 1"""


def amount(c: str, data_type: str) -> str:
    """NULL or a null text gives 0; otherwise the value if it fits, else NULL."""
    return f"try_cast(coalesce({clean(c)}, '0') AS {data_type})"
