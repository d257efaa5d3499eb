"""Repair of nested values that an older staging process wrote as Python literals.

That process stored dicts and lists with Python's ``repr``: single-quoted
strings, ``None``, ``True`` and ``False``. The repair tokenises the text into
string literals and the parts between them with one regular expression, turns
each part into its JSON spelling and joins them again, all as Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single-quoted literal, a double-quoted literal, or a run without quotes. Possessive, so that long literals do not
# overflow the stack.
_TOKEN = r"""('(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++)"""


def _hex_escapes(c: Column) -> Column:
    # Only an odd backslash starts an escape: pairs of them before it are skipped.
    return F.when(c.contains("\\x"), F.regexp_replace(c, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")).otherwise(c)


def _wide_escapes(c: Column) -> Column:
    """Python's eight-digit escapes, which JSON lacks, as the characters that they stand for."""
    odd = r"(?<!\\)((?:\\\\)*+)\\U"
    codes = F.array_distinct(F.regexp_extract_all(c, F.lit(odd + "([0-9a-fA-F]{8})"), 2))
    return F.aggregate(codes, c, lambda text, code: F.regexp_replace(
        text, F.concat(F.lit(odd), code), F.concat(F.lit("$1"), F.decode(F.unhex(code), "UTF-32"))))


def _convert(token: Column) -> Column:
    first = F.substring(token, 1, 1)
    body = F.substring(token, 2, F.length(token) - 2)
    single = F.concat(
        F.lit('"'),
        _hex_escapes(F.replace(F.replace(body, F.lit("\\'"), F.lit("'")), F.lit('"'), F.lit('\\"'))),
        F.lit('"'),
    )
    double = F.concat(F.lit('"'), _hex_escapes(body), F.lit('"'))
    bare = F.when(token.rlike("[NTF]"), F.regexp_replace(
        F.regexp_replace(F.regexp_replace(token, r"\bNone\b", "null"), r"\bTrue\b", "true"), r"\bFalse\b", "false"
    )).otherwise(token)
    return F.when(first == "'", single).when(first == '"', double).otherwise(bare)


def repair_staged_json(c: Column | str) -> Column:
    """Python-literal text of a dict or list as JSON text; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    tokens = F.regexp_extract_all(c, F.lit(_TOKEN), 1)
    text = F.array_join(F.transform(tokens, _convert), "")
    # Few values hold wide escapes, and looking for them computes the text twice.
    return F.when(c.contains("\\U"), _wide_escapes(text)).otherwise(text)
