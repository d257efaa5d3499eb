"""Name matching across systems.

Helpdesk and CRM records meet only by company name. Names compare ignoring
case and accents but not spaces. The comparison key is plain text computed by
built-in expressions: accented letters are replaced by their base letter, then
the text is lower-cased. Joins, windows and aggregations on the key are
ordinary binary-string operations, so they keep hash aggregation and
whole-stage code generation (a collated key would fall back to sort-based
aggregation with a collator comparison per row). Stored columns keep the
original names.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks whose letters carry accents: Latin-1 Supplement to Latin
# Extended-B, Greek and Coptic, Cyrillic, Latin Extended Additional and Greek Extended.
ACCENT_BLOCKS = ((0x00C0, 0x024F), (0x0370, 0x03FF), (0x0400, 0x04FF), (0x1E00, 0x1FFF))


def accent_table(blocks=ACCENT_BLOCKS) -> tuple[str, str]:
    """``(accented, base)``: each letter whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database rather than listed: a character maps to
    what remains of its canonical (NFD) decomposition once combining marks are
    dropped, when that is a single, different character.
    """
    accented, base = [], []
    for lo, hi in blocks:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            rest = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(rest) == 1 and rest != ch:
                accented.append(ch)
                base.append(rest)
    return "".join(accented), "".join(base)


_ACCENTED, _BASE = accent_table()


def fold_accents(c: Column | str) -> Column:
    """Accented letters replaced by their base letter, accents stored as marks of their own dropped; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.regexp_replace(c, r"\p{Mn}+", ""), _ACCENTED, _BASE)


def name_key(c: Column | str) -> Column:
    """Key for case- and accent-insensitive name equality, untrimmed; NULL stays NULL."""
    return F.lower(fold_accents(c))


def name_contains_label(name: Column, domain: Column) -> Column:
    """True if the lower-case name contains the domain's text before the first ``.``."""
    label = F.substring_index(domain, ".", 1)
    return F.coalesce(F.lower(name).contains(label), F.lit(False))


#: :func:`name_key` as Spark SQL text, with a place for the name.
NAME_KEY_SQL = rf"lower(translate(regexp_replace({{}}, r'\p{{{{Mn}}}}+', ''), '{_ACCENTED}', '{_BASE}'))"


def plain_name(c: Column | str) -> Column:
    """:func:`name_key` without outer spaces, and with one space for each run of white space."""
    return F.trim(F.regexp_replace(name_key(c), r"[\s\p{Z}]+", " "))
