"""Time parsing for raw extract text.

Helpdesk times are ISO-8601 text with ``Z`` or an explicit offset; load stamps
are 14-digit ``yyyyMMddHHmmss`` UTC text. Typed tables hold UTC wall-clock
values as ``timestamp_ntz`` cut to whole seconds. Parsing checks the shape
first, so dates without a time or times without a zone are rejected instead of
being read in some local zone. The session zone must be UTC
(:func:`supportlake.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
LOAD_STAMP = r"^\d{14}$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(c: Column | str) -> Column:
    """True when the text is an ISO date-time with ``Z`` or an offset."""
    return _col(c).rlike(ISO_INSTANT)


def parse_instant(c: Column | str) -> Column:
    """ISO date-time text to UTC ``timestamp_ntz`` in whole seconds; NULL if unparseable."""
    c = _col(c)
    ts = F.date_trunc("second", F.try_to_timestamp(c))
    return F.when(c.rlike(ISO_INSTANT), ts).cast("timestamp_ntz")


def parse_load_stamp(c: Column | str) -> Column:
    """14-digit ``yyyyMMddHHmmss`` UTC stamp to ``timestamp_ntz``; NULL if unparseable."""
    c = _col(c)
    ts = F.try_to_timestamp(c, F.lit("yyyyMMddHHmmss"))
    return F.when(c.rlike(LOAD_STAMP), ts).cast("timestamp_ntz")


def parse_day(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL if it is not a valid calendar day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def start_of_day(as_of: str, days: int = 0) -> Column:
    """Midnight UTC of ``as_of``'s date shifted by ``days``, as ``timestamp_ntz``."""
    day = F.date_add(F.to_date(parse_instant(F.lit(as_of))), days)
    return day.cast("timestamp_ntz")


def as_of_instant(as_of: str) -> Column:
    """The run clock ``as_of`` (ISO text) as a UTC ``timestamp_ntz`` literal."""
    return parse_instant(F.lit(as_of))


def as_of_date(as_of: str) -> Column:
    """The UTC date of the run clock."""
    return F.to_date(as_of_instant(as_of))
