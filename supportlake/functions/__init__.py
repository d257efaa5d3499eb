"""Column expressions used by every model."""

from supportlake.functions.clean import (
    BLOCKED_DOMAINS,
    NULL_TEXTS,
    PRIORITY_LABELS,
    blank_to_default,
    clean_all,
    clean_whitespace,
    email_domain,
    floor_date,
    is_business_email,
    normalize_id,
    null_sentinels,
    null_to_default,
    number_or_zero,
    relabel_priority,
    round_to_integer,
    scrub_quotes,
    to_flag,
    usable_domain,
)
from supportlake.functions.jsonf import (
    choices_map,
    compact_json,
    first_element_or_self,
    has_key,
    is_json_object,
    json_array_or_null,
    json_members,
    member,
)
from supportlake.functions.names import name_contains_label, name_key
from supportlake.functions.times import (
    as_of_date,
    as_of_instant,
    is_iso_instant,
    parse_day,
    parse_instant,
    parse_load_stamp,
    start_of_day,
)

__all__ = [n for n in dir() if not n.startswith("_")]
