"""JSON helpers for nested values that raw extracts carry as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlake.functions.clean import NULL_TEXTS, null_sentinels

# A JSON string literal, or a run of characters that are neither space nor quote. Possessive, as a pattern that can
# back off recurses once per character and overflows the stack on long strings.
_JSON_TOKEN = r'("(?:[^"\\]++|\\.)*+"|[^\s"]++)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(c: Column | str) -> Column:
    """True when the text is a complete, valid JSON object: double quotes only and nothing after the last brace."""
    c = _col(c)
    # Outside double-quoted strings a valid object has no quotes, and its braces close only at the end of the text.
    bare = F.regexp_replace(c, r'"(?:[^"\\]++|\\.)*+"', "")

    def whole(text: Column) -> Column:
        opened = F.length(text) - F.length(F.replace(text, F.lit("{"), F.lit("")))
        closed = F.length(text) - F.length(F.replace(text, F.lit("}"), F.lit("")))
        return text.rlike(r"^\s*\{[^'\"]*\}\s*$") & (opened == closed) & ~text.rlike(r"\}\s*[^\s,\]}]")

    # As an array element, the text without strings is computed once for all its uses.
    return F.json_object_keys(c).isNotNull() & F.exists(F.array(bare), whole)


def json_members(c: Column | str, names: list[str]) -> Column:
    """Parse a JSON object once into a struct of text members.

    Text that is not a valid object gives a struct of NULLs; members that are
    JSON null, absent, or one of the null texts give NULL.
    """
    c = _col(c)
    schema = ", ".join(f"`{n}` string" for n in names)
    parsed = F.from_json(c, schema)
    return F.when(is_json_object(c), parsed)


def member(struct_col: Column, name: str) -> Column:
    """One text member of a parsed object, null texts as NULL."""
    return null_sentinels(struct_col.getField(name))


def has_key(c: Column | str, key: str) -> Column:
    """True if the JSON object text has ``key`` (even with a null value)."""
    return F.array_contains(F.json_object_keys(_col(c)), key)


def json_array_or_null(c: Column | str) -> Column:
    """Parse a JSON array of strings; ``[]``, sentinels and invalid text give NULL."""
    c = null_sentinels(c)
    parsed = F.from_json(c, "array<string>")
    return F.when(F.size(parsed) > 0, parsed)


def compact_json(c: Column | str) -> Column:
    """Valid JSON text without insignificant whitespace, members in their order.

    NULL for NULL, a null text, ``[]`` or text that is not valid JSON.
    """
    c = null_sentinels(c)
    object_like = F.ltrim(c).startswith("{")
    valid = F.try_parse_json(c).isNotNull() & (F.trim(c) != F.lit("[]")) & (~object_like | is_json_object(c))
    tokens = F.regexp_extract_all(c, F.lit(_JSON_TOKEN), 1)
    return F.when(valid, F.array_join(tokens, ""))


def first_element_or_self(value_text: Column) -> Column:
    """Element 0 of a JSON array text, NULL if there is none; a value that is not an array stays itself."""
    elements = F.from_json(value_text, "array<string>")
    is_array = F.ltrim(value_text).startswith("[") & elements.isNotNull()
    return F.when(is_array, F.get(elements, F.lit(0))).otherwise(value_text)


def choices_map(c: Column | str) -> Column:
    """A JSON object of choices as ``map<string,string>`` (nested values as JSON text)."""
    return F.from_json(_col(c), "map<string,string>")


__all__ = [
    "NULL_TEXTS",
    "choices_map",
    "compact_json",
    "first_element_or_self",
    "has_key",
    "is_json_object",
    "json_array_or_null",
    "json_members",
    "member",
]
