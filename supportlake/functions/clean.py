"""Cleaning expressions for raw extract text.

Raw extracts hold every value as text. Absent values arrive as SQL NULL or as
the literal texts below, and ids that passed through floating point read
``123.0``. These helpers turn that text into clean, typed values while staying
inside Spark's built-in expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that stand for a missing value in the raw extracts (exact, lower case).
NULL_TEXTS = ("null", "nan")

# Free-mail and vendor domains that never identify a customer company.
BLOCKED_DOMAINS = ("gmail.com", "outlook.com", "yahoo.com", "freshdesk.com", "icloud.com")

# Helpdesk priority labels and the report labels they map to.
PRIORITY_LABELS = {
    "Urgent": "P0-Urgent",
    "High": "P1-High",
    "Medium": "P2-Medium",
    "Low": "P3-Low",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinels(c: Column | str) -> Column:
    """NULL for the exact texts ``null`` and ``nan``; any other value unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TEXTS), c)


def clean_all(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply :func:`null_sentinels` to every string column except ``keep``."""
    cols = []
    for f in df.schema.fields:
        if f.name in keep or f.dataType.simpleString() != "string":
            cols.append(F.col(f.name))
        else:
            cols.append(null_sentinels(f.name).alias(f.name))
    return df.select(*cols)


def normalize_id(c: Column | str) -> Column:
    """Id text before the first ``.`` (``'123.0'`` becomes ``'123'``); sentinels give NULL."""
    return F.substring_index(null_sentinels(c), ".", 1)


def number_or_zero(c: Column | str, data_type: str) -> Column:
    """NULL or a sentinel becomes 0; other text is cast, NULL if it does not fit."""
    return F.coalesce(null_sentinels(c), F.lit("0")).try_cast(data_type)


def to_flag(c: Column | str) -> Column:
    """True only for ``'1'`` or ``'true'``; anything else, NULL included, is false."""
    return F.coalesce(_col(c).isin("1", "true"), F.lit(False))


def blank_to_default(c: Column | str, default: str = "NA") -> Column:
    """NULL or the empty string becomes ``default``."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def null_to_default(c: Column | str, default: str = "N/A") -> Column:
    """Only NULL becomes ``default``; the empty string stays."""
    return F.coalesce(_col(c), F.lit(default))


def clean_whitespace(c: Column | str) -> Column:
    """Each CRLF, LF and no-break space becomes one space; nothing else changes."""
    return F.regexp_replace(_col(c), "\r\n|\n|\u00a0", " ")


def scrub_quotes(c: Column | str) -> Column:
    """Legacy staging damage: apostrophes become ``^`` and double quotes are removed."""
    return F.translate(_col(c), "'\"", "^")


def email_domain(c: Column | str) -> Column:
    """Text after the last ``@``, or the whole value if there is none."""
    return F.substring_index(_col(c), "@", -1)


def usable_domain(domain: Column, blocked: tuple[str, ...] = BLOCKED_DOMAINS) -> Column:
    """True for a lower-cased domain that can identify a company."""
    return domain.isNotNull() & ~domain.isin(*NULL_TEXTS) & ~domain.isin(*blocked)


def is_business_email(c: Column | str, blocked: tuple[str, ...] = BLOCKED_DOMAINS) -> Column:
    """Not NULL, not empty, and not ending in ``@`` plus a blocked domain (any case)."""
    c = _col(c)
    low = F.lower(c)
    cond = c.isNotNull() & (c != F.lit(""))
    for d in blocked:
        cond = cond & ~low.endswith("@" + d)
    return cond


def relabel_priority(c: Column | str) -> Column:
    """Map helpdesk priority labels to report labels; other labels give NULL."""
    c = _col(c)
    out = None
    for label, target in PRIORITY_LABELS.items():
        out = F.when(c == label, target) if out is None else out.when(c == label, target)
    return out


def round_to_integer(c: Column | str) -> Column:
    """Decimal to a whole number, rounding half away from zero."""
    return F.round(_col(c), 0).cast("long")


def floor_date(c: Column | str, floor: str = "2000-01-01") -> Column:
    """Dates before ``floor`` are raised to it; NULL stays NULL."""
    c = _col(c)
    lit = F.lit(floor).cast("date")
    return F.when(c < lit, lit).otherwise(c)
