"""The audit of sources against sums over all terms, computed one by one."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from supportlake.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count string"


def expected(rows, spread=10, top=10):
    terms = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
             for _, text, lang, source, *_ in rows]
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, words in terms:
        documents[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    out = set()
    for lang in documents.keys() | {lang for lang, _, _ in terms}:
        kept = [t for t, n in documents[lang].items() if n >= spread]
        shares = {}
        for group in [g for g in counts if g[0] == lang]:
            total = sum(counts[group][t] for t in kept)
            shares[group[1]] = {t: 1 + 10**9 * (counts[group][t] + 2) // (total + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in shares.items():
            if source is None:
                continue
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other.encode(), other) for other, q in shares.items() if other not in (source, None)]
            whole = shares[None]
            own = [(-apart(p[t], whole[t]), t.encode(), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = Random(3)  # made-up words, some with signs, digits and letters of several bytes
    words = ["Apfel", "apfel", "über", "x1y", "don't", "Ünit", "straße", "漢字", "end.", "a-b", "\x00", "ten", "of it", "one"]
    made = [(i, " ".join(draw.choices(words, range(1, 15), k=draw.randint(0, 30))), ("en", "de", None)[i % 3], ("a", "b", "c", None)[i % 7 % 4], "t", "c")
            for i in range(150)]
    return made + [(200, None, "en", "silent", "t", "c"), (201, "42 !", "fr", "one", "t", "c"), (202, "", "fr", "two", "t", "c"), made[0], made[0]]


def test_matches_sums_over_all_terms(spark, rows, monkeypatch):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = expected(rows)
    assert {tuple(r) for r in divergence.audit(frame).collect()} == want
    for name, small in (("STRETCH", 7), ("HELD", 3), ("BLOCK_COUNTS", 5), ("CELLS", 9)):
        monkeypatch.setattr(divergence, name, small)
    assert {tuple(r) for r in divergence.audit(frame).collect()} == want


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0
