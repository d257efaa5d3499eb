"""Operators for training data against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from supportlake.llm import (exact_dedup, language_model, mixing, neighbours, packing, quality, repeats, sharding,
                             simhash, token_counts)
from supportlake.llm.elias_fano import LEVELS, EliasFano, NgramTrie

SCHEMA = "doc_id long, text string, lang string, source string, batch string, shard string"


def made_up_texts() -> list[str | None]:
    """Invented words: long and short texts, copies, shared passages, blanks, nulls and letters of several bytes."""
    draw = random.Random(5)
    words = [f"{a}{b}é" if draw.random() < 0.1 else a + b for a in ("ta", "ri", "Mo", "ske", "lun") for b in ("ro", "si", "vek", "na")]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=30))
    texts += [f"{t} {passage} {u}" for t, u in zip(texts[:8], texts[20:28])]
    texts += texts[:6] + [t.replace(" ", "\n ") for t in texts[3:6]]
    return texts + [None, "", " \t", "x", "x", None, " ".join(draw.choices(words, k=9000))]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those that the operators use inside.
    rows = [(i, t, ("en", "de", None)[i % 3], f"web{i % 4}" if i % 5 else "book1", "b", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.mark_copies(docs).collect()} == want
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_repeated_rows_keep_one(spark):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab")], "doc_id long, text string")
    assert exact_dedup.drop_copies(twice).collect() == [(1, "a b")]


def test_columns_of_any_name_stay(spark):
    names = ["key", "row", "id", "_k", "_kept", "_rows", "kept", "_id", "_copies", "_epoch", "copies", "chosen", "col", "_key"]
    docs = spark.createDataFrame([(1, "a b", *names), (2, "ab", *names), (3, "c", *names)], ["doc_id", "text", *names])
    assert {r[0]: r[2:] for r in exact_dedup.drop_copies(docs).collect()} == {1: tuple(names), 3: tuple(names)}
    assert {r[0]: r[2:] for r in simhash.drop_near_copies(docs).collect()} == {i: tuple(names) for i in (1, 2, 3)}
    twice = mixing.mixed(docs, spark.createDataFrame([(1, 2), (2, 0)], "doc_id long, copies int"))
    assert [tuple(r) for r in twice.collect()] == [(1, "a b", *names)] * 2 and twice.columns == docs.columns


def test_rows_with_missing_or_shared_ids_are_judged_by_their_texts(spark):
    # Made-up texts; "zonk" marks the ones to leave out.
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ale", "ore", "uni")]
    one, two, three = (" ".join(random.Random(i).choices(words, k=200)) for i in range(3))
    rows = [(None, one), (None, one), (None, one + " "), (7, two), (7, three), (7, three), (8, two), (None, two + " zonk"), (7, "zonk")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    known: dict[str, int] = {}
    quality.features("zonk", known)
    model = quality.OrdinalModel({known["zonk"]: -9.0}, np.array([-5.0]))
    good = quality.of_quality(docs, model, 1)
    assert Counter(map(tuple, good.collect())) == Counter(rows[:7])
    assert Counter(map(tuple, exact_dedup.drop_copies(good).collect())) == Counter([(None, one + " "), (7, two), (7, three)])
    capitals = good.unionByName(good.select(F.lit(None).cast("long").alias("doc_id"), F.upper("text").alias("text")))
    near = simhash.drop_near_copies(capitals).collect()
    assert sorted((r.doc_id or 0, r.text.lower().strip()) for r in near) == sorted([(0, one), (7, two), (7, three)])


def test_shards_hold_whole_groups_and_even_bytes(docs, texts):
    rows = sharding.balanced_shards(docs, 4).collect()
    held, slots, home = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
        home[texts[r.doc_id] or ""].add(r.shard)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in home.values())
    others = sorted(held.values())[:-1]  # the longest text alone is more than a fair share
    assert max(others) - min(others) < 1200


def smallest_capacity(sizes, shards):
    """By trying every way to cut."""
    if shards == 1 or len(sizes) < 2:
        return sum(sizes)
    return min(max(sum(sizes[:i]), smallest_capacity(sizes[i:], shards - 1)) for i in range(1, len(sizes) + 1))


def test_minimax_cuts_are_the_best():
    draw = random.Random(2)
    for _ in range(50):
        sizes, shards = [draw.randint(1, 9) for _ in range(8)], draw.randint(1, 4)
        cuts = sharding.minimax_cuts(sizes, shards)
        assert len(cuts) <= shards and max(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], 8])) == smallest_capacity(sizes, shards)


@pytest.mark.parametrize("digits", [1, 4])
def test_shards_are_cut_between_groups(spark, monkeypatch, digits):
    monkeypatch.setattr(sharding, "CELL_DIGITS", digits)
    draw = random.Random(digits)
    texts = [f"{i} " * draw.randint(1, 30) for i in range(90)] * 2
    held, groups = Counter(), Counter()
    for r in sharding.balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3).collect():
        text = texts[r.doc_id]
        assert (r.size, r.text_crc32, r.text_sha256) == (len(text) + 16, zlib.crc32(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        held[r.shard] += r.size
        groups[r.text_sha256] += r.size
    assert max(held.values()) == smallest_capacity([groups[d] for d in sorted(groups)], 3)


def test_near_groups(docs, texts):
    prints = {}
    for i, t in enumerate(texts):
        words = (t or "").encode().lower().split()
        grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        ones = [sum(xxhash.xxh64_intdigest(g, 42) >> b & 1 for g in grams) for b in range(64)]
        prints[i] = sum(1 << b for b in range(64) if 2 * ones[b] > len(grams))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.drop_near_copies(docs).count() == len(set(group.values()))


def test_near_links_across_trees(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 3)
    near = spark.createDataFrame([(i, (1 << i) | (1 << i + 20)) for i in range(12)] + [(99, -1)], "id long, fp long")
    links = simhash.linked_components(simhash.near_links(near, 4)).collect()
    assert {r.node: r.component for r in links} == dict.fromkeys(range(12), 0)


def test_piece_counts_match_greedy_matching():
    pieces = [b" ", b" a", b" ab", b"b", b"abcd", b"bc", b"c", b"d", b"cde", b"a"]
    counter, draw = token_counts.PieceCounter(pieces), random.Random(1)

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            fits = [p for p in pieces if word.startswith(p)]
            if not fits:
                return 1
            word, n = word[len(max(fits, key=len)) :], n + 1
        return n

    for _ in range(3000):
        word = b" " + bytes(draw.choices(b"abcde", k=draw.randint(1, 9)))
        assert counter.count(word) == greedy(word), word


def test_budgets_pass_shortages_to_siblings_first():
    supply = {("w", "en", "a"): 10, ("w", "en", "b"): 1000, ("w", "de", "c"): 1000, ("k", "en", "d"): 1000}
    even = {p[:n]: 1.0 for p in supply for n in (1, 2, 3)}
    due = mixing.budgets(supply, 800, even, 1.0, 1)
    assert due == {("w", "en", "a"): 10, ("w", "en", "b"): 190, ("w", "de", "c"): 200, ("k", "en", "d"): 400}


def test_mixture_meets_its_budgets(docs):
    sized = docs.withColumn("tokens", F.lit(10))
    rows = mixing.mixture(sized, ["lang", "source"], "tokens", weights={("en",): 1.0, ("de",): 1.0, (None,): 0.0}, epochs=3).collect()
    held = Counter()
    for r in rows:
        held[r.lang] += 10 * r.copies
    assert held[None] == 0 and abs(held["en"] - held["de"]) <= 60 and abs(sum(held.values()) - 10 * docs.count()) <= 60
    assert mixing.mixed(docs, docs.sparkSession.createDataFrame(rows)).count() == sum(r.copies for r in rows)


def test_packing_fills_sequences(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = packing.Tokenizer.from_file(path), packing.packed(docs, path, capacity=512).collect()
    whole, sequences = Counter(), defaultdict(list)
    for r in rows:
        whole[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert whole == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(parts[-1]) <= 512
    assert len(sequences) <= -(-sum(whole.values()) // 512) + 1


def test_nearest_vectors(spark):
    points = np.random.default_rng(0).normal(size=(400, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)  # so that copies are the nearest
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(400 + i, points[0].tolist()) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0, None] * 4), (903, [float("nan")] * 8)]
    got = defaultdict(list)
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=5).collect():
        got[r.query_id].append((r["rank"], r.vec_id))
    table, found = np.array([p for _, p in rows], np.float32).astype(float), 0
    assert set(got) == set(range(0, 430, 20))
    for query, hits in got.items():
        scores = table @ table[query]
        scores[query] = -np.inf
        found += len({v for _, v in hits} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
        assert sorted(r for r, _ in hits) == [1, 2, 3, 4, 5]
    assert found >= 0.9 * 5 * len(got)
    assert [v for _, v in sorted(got[0])] == [400, 401, 402, 403, 404]


def first_occurrences(texts) -> dict[int, bytes]:
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        starts = range(len(data) - 49)
        gone = {p for s in starts if data[s : s + 50] in seen for p in range(s, s + 50)}
        seen.update(data[s : s + 50] for s in starts)
        want[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    return want


def test_repeats_leave_first_occurrences(docs, texts):
    rows = repeats.without_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == first_occurrences(texts)
    assert all(r.n_bytes - sum(s.length for s in r.spans) == len(r.kept) for r in rows)


def test_a_line_in_every_document_is_no_single_task(spark, monkeypatch):
    draw = random.Random(8)
    line = "This made-up line of 53 bytes stands in each document"
    texts = ["".join(draw.choices("abcdefgh ", k=60)) + line + "".join(draw.choices("abcdefgh ", k=60)) for _ in range(400)]

    def bounded(data, starts, owners, window, search=repeats.occurs_earlier):
        assert len(starts) < 4000, f"one task got {len(starts)} windows"
        return search(data, starts, owners, window)

    monkeypatch.setattr(repeats, "occurs_earlier", bounded)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    monkeypatch.setattr(repeats, "PER_ANCHOR", 50, raising=False)
    rows = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == first_occurrences(texts)


def test_elias_fano_round_trip_and_trie():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 38, 5000))
    coded = EliasFano.from_buffer(EliasFano.of(keys, 3).to_bytes())
    assert (coded.values() == keys.astype(np.uint64)).all()
    counts = np.arange(1, len(keys) + 1)
    trie = NgramTrie(keys[::2], counts[::2])
    found = LEVELS[trie.look_up(keys)]
    assert (found[1::2] == 0).all() and (found[::2] <= counts[::2]).all() and (found[::2] >= 0.85 * counts[::2]).all()


def test_language_model_prefers_what_it_learned(docs, texts):
    rows = {r.doc_id: r for r in language_model.scores(docs, F.col("doc_id") % 4 == 1).collect()}
    words = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i in words if i % 4 != 1 for w in words[i])
    total = sum(counts.values())
    for i, r in rows.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[i])
        assert r.train_tokens == total and r.n_tokens == len(words[i]) and abs(r.base_score - base) < 1e-6 * max(1, -base)
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def test_scores_match_plain_counts(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choices(["so", "Um", "ka", "le", "é"], k=draw.randint(0, 12))) for _ in range(60)]
    train, end = [i for i in range(60) if i % 4 != 1], None
    tokens = [[w.lower() if w.isascii() else w for w in t.split()] + [end] for t in texts]
    ones = Counter(w for i in train for w in tokens[i])
    pairs = Counter(p for i in train for p in zip([end, *tokens[i]], tokens[i]))
    triples = Counter(p for i in train for p in zip([end, *tokens[i]], tokens[i], tokens[i][1:]))
    n, v = sum(ones.values()), len(ones)

    def blend(seen, before, weight, shorter):
        added = weight * before ** (np.log(v) / np.log(n))
        return (seen + added * shorter) / (before + added) if before else shorter

    got = {r.doc_id: r.score for r in language_model.scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 4 == 1).collect()}
    for i, words in enumerate(tokens):
        total, history = 0.0, [end, *words]
        for at, word in enumerate(words):
            one = (ones[word] + 0.5) / (n + 0.5 * (v + 1))
            two = blend(pairs[history[at], word], ones[history[at]], language_model.PRIOR[2], one)
            before = pairs[history[at - 1], history[at]] if at else 0
            total += np.log10(blend(triples[history[at - 1], history[at], word] if at else 0, before, language_model.LONGER, two))
        assert abs(got[i] - total) < 0.02 * max(1, -total), (i, got[i], total)


def test_unseen_pairs_are_not_taken_for_seen():
    draw = np.random.default_rng(0)
    words = draw.integers(0, 1 << 63, 20_000, np.uint64)
    text = np.where(draw.random(2_000_000) < 0.2, words[0], draw.choice(words, 2_000_000))  # one word stands before a fifth of all
    keys = language_model.ngram_keys(text, np.array([len(text)]), 2, 1)
    pairs = np.stack([np.roll(text, 1), text])[:, 1:]
    seen, half = pairs[:, :1_000_000], pairs[:, 1_000_000:]
    known = np.isin(half[0] * np.uint64(3) + half[1], seen[0] * np.uint64(3) + seen[1])
    assert np.isin(keys[1_000_001:], keys[1:1_000_001])[~known].mean() < 1e-4


def test_capitals_are_counted_over_the_whole_text():
    for text, tenths in (("Abcdefghijkl", 0), ("aBCDEFGhIJKL", 8), ("", 0)):
        quality.features(text, known := {})
        assert f" capitals {tenths}" in known


def test_quality_grades_on_held_out_texts(spark):
    draw = random.Random(4)
    plain = [f"word{i}" for i in "abcdefghijklmnopqrst"]
    # Made-up texts: "zonk" marks the worst grade, runs of signs the middle one.
    made = [(i, " ".join(draw.choices(plain, k=30)) + {0: " zonk", 1: " %%% ###", 2: ""}[i % 3], i % 3) for i in range(600)]
    frame = spark.createDataFrame(made, "doc_id long, text string, grade int")
    model = quality.learn(frame, frame.where("doc_id < 400"), 3)
    rows = quality.graded(frame.where("doc_id >= 400").drop("grade"), model).collect()
    assert np.mean([(r.p_2 >= 0.5) == (r.doc_id % 3 == 2) for r in rows]) > 0.97
    assert np.mean([(r.p_1 >= 0.5) == (r.doc_id % 3 > 0) for r in rows]) > 0.9


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    results = [
        exact_dedup.mark_copies(none), sharding.balanced_shards(none, 4), simhash.near_groups(none),
        token_counts.count_pieces(none, f"{folder}/byte_bpe_50k.tiktoken"), packing.packed(none, f"{folder}/word_bpe_49k.json"),
        mixing.mixture(none.withColumn("tokens", F.lit(1)), ["lang"], "tokens"), repeats.without_repeats(none),
        language_model.scores(none, F.lit(False)), quality.graded(none, quality.learn(none, none.withColumn("grade", F.lit(1)), 3)),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
