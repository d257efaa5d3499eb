"""Groups of similar texts against all pairs, compared one by one."""

from random import Random

import numpy as np
import pytest

from supportlake.llm import jaccard


def expected(rows, width=5, percent=80):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((row_id, len(s), min(r for (r, _), h in zip(rows, group) if h == g)) for (row_id, _), s, g in zip(rows, sets, group))


def changed(draw, words, changes):
    words = list(words)
    for place in draw.sample(range(len(words)), changes):
        words[place] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies of all degrees, a line that stands in many, copies, short and blank ones."""
    draw = Random(11)
    some = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    texts, line = [" ".join(some(draw.randint(1, 60))) for _ in range(60)], some(12)
    for _ in range(12):
        base = some(draw.choice((30, 90, 240, 700)))
        texts += [changed(draw, base, draw.randint(0, len(base) // 20 + 1)) for _ in range(6)]
    hot = some(150)
    texts += [changed(draw, hot, draw.randint(1, 9)) for _ in range(80)]
    texts += [" ".join([*some(3), *line]) for _ in range(30)] + [" ".join([*line, *some(40)]) for _ in range(30)]
    texts += [None, "", " \n\t", None, "One two", "one  TWO", "one two three", "a b c d e", "A b\x0bc d e", "é ü", "É ü", *texts[:5]]
    return list(enumerate(texts))


def test_matches_all_pairs(spark, rows, monkeypatch):
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, `set` int, `group` int").repartition(3)
    want = expected(rows)
    assert sorted(map(tuple, jaccard.jaccard_groups(frame).collect())) == want
    monkeypatch.setattr(jaccard, "MEMBERS", 5)
    assert sorted(map(tuple, jaccard.jaccard_groups(frame).collect())) == want


def test_rows_without_ids_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "x"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, jaccard.jaccard_groups(frame).collect())) == sorted(map(str, frame.sparkSession.createDataFrame(
        [(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 1, None), (None, 0, None)], "doc_id long, n_shingles long, component_id long").collect()))
    assert jaccard.jaccard_groups(frame.where("doc_id > 9")).count() == 0


def test_links_connect_what_is_similar():
    sets = [np.arange(a, a + 20, dtype=np.uint64) for a in (0, 1, 2, 40, 41)]
    assert len(list(jaccard.similar(sets, sets, list(range(5)), 80))) == 3
    assert list(jaccard.similar(sets[:3], sets[3:], [-1, -1], 80)) == []


def test_near_copies_do_not_search_for_each_other(spark, monkeypatch):
    """Made-up near copies of one text fill twelve groups, yet few sets open another group than their own."""
    draw, opened, settled = Random(5), [], jaccard.settled

    def counted(frame):
        stored = settled(frame)
        if stored.columns == ["set", "group"]:
            opened.append(stored.count())
        return stored

    base = [f"w{i}" for i in range(200)]
    frame = spark.createDataFrame([(i, changed(draw, base, 2 if i else 0)) for i in range(60)], "doc_id long, text string")
    monkeypatch.setattr(jaccard, "MEMBERS", 5)
    monkeypatch.setattr(jaccard, "settled", counted)
    assert {row.component_id for row in jaccard.jaccard_groups(frame).collect()} == {0}
    assert 0 < sum(opened) < 2 * 60
