"""N-gram language-model scores of texts, from Elias-Fano tries that hold the whole training corpus.

Counts of n-grams are gathered and looked up in one exchange: every batch of texts sends each shard the n-grams that it
holds, with their counts in its training texts. The shard builds its trie of all training n-grams and answers with one
byte for each n-gram asked for. No part of the model is ever whole in one place, so it grows with the corpus.

A token's probability blends the orders: of each longer context, the counts seen are topped up by a prior that follows
the next shorter one, down to single tokens, for which unknown ones count as half an occurrence. The more varied the
words after a context, the more its prior weighs. That variety is not counted for each context but follows from how
often it occurs, by the law that ties the corpus' vocabulary to its length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.batches import pack, pack_counts, text_batches, texts_of, unpack, unpack_counts
from supportlake.llm.elias_fano import CONTEXT_BITS, LEVELS, WORD_BITS, EliasFano, NgramTrie
from supportlake.llm.rows import settled

#: Weight of the next shorter context, by order; see ``prior``.
PRIOR = {2: 10.0}
LONGER = 3.0

#: Bytes of text whose n-grams share a shard.
SHARD_BYTES = 16_000_000

#: Ends every text; no word is blank.
END = b"\n"

KEY_BITS = CONTEXT_BITS + WORD_BITS


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


class _Digests(dict):
    """The hash of each word that was asked for."""

    def __missing__(self, word: bytes) -> bytes:
        digest = self[word] = xxhash.xxh64_digest(word)
        return digest


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, each closed by ``END``, and the tokens of each text."""
    words, sizes = [], []
    for text in texts:
        split = text.lower().split()
        words += split
        words.append(END)
        sizes.append(len(split) + 1)
    known = _Digests()
    return np.frombuffer(b"".join(map(known.__getitem__, words)), ">u8").astype(np.uint64), np.array(sizes)


def ngram_keys(hashes: np.ndarray, sizes: np.ndarray, order: int, shards: int) -> np.ndarray:
    """Shard and key, in one integer, of the n-gram of ``order`` that ends at each token; -1 before the text began.

    A context's followers are spread over an eighth of the shards, so a frequent context fills none of them. Within a
    shard they are spread over 64 places, and each is known by a hash of itself and its whole context: contexts that share
    a place do not mix, and the followers of a frequent one do not crowd it.
    """
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    end = np.uint64(xxhash.xxh64_intdigest(END))
    context = np.full(len(hashes), order, np.uint64)
    for back in range(1, order):
        before = np.where(place >= back, np.roll(hashes, back), end)
        context = _mixed(context * np.uint64(31) + before)
    word = _mixed(hashes)
    spread = np.uint64(-(-shards // 8))
    shard = ((context >> np.uint64(40)) + (word >> np.uint64(20)) % spread) % np.uint64(shards)
    place_in_shard = context & np.uint64((1 << CONTEXT_BITS) - 64) | word & np.uint64(63)
    follower = _mixed(context ^ word * np.uint64(31))
    key = place_in_shard << np.uint64(WORD_BITS) | follower >> np.uint64(64 - WORD_BITS)
    return np.where(place >= order - 2, (shard << np.uint64(KEY_BITS) | key).astype(np.int64), -1)


def prior(order: int, occurrences: np.ndarray, heaps: float) -> np.ndarray:
    """Occurrences that the next shorter context adds to contexts of so many; ``heaps`` is the vocabulary's exponent."""
    return PRIOR.get(order, LONGER) * occurrences.astype(float) ** heaps


def _distinct(hashes: np.ndarray, sizes: np.ndarray, longest: int, shards: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of single tokens and of longer n-grams: the distinct keys, the shard of each, and where each token's keys are."""
    word_at, words = pd.factorize(hashes)  # tokens repeat, so only the distinct ones are sorted
    order = np.argsort(words)
    words, word_at = words[order], np.argsort(order)[word_at]
    word_shards = ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    grams, gram_at = np.unique(np.stack([ngram_keys(hashes, sizes, n, shards) for n in range(2, longest + 1)]), return_inverse=True)
    known = int(np.searchsorted(grams, 0))  # keys of -1 ask for nothing
    return [(words, word_shards, word_at), (grams[known:] & ((1 << KEY_BITS) - 1), grams[known:] >> KEY_BITS, gram_at - known)]


def scores(
    docs: DataFrame, held_out: Column, order: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows that are not ``held_out`` (null counts as not) and scores all. ``base_score`` is the
    log10 probability of the text under single tokens, ``score`` that under all orders. Null texts count as empty and
    have one token, the end. Repeated rows count as often as they occur. An empty table gives no rows.
    """
    state = text_batches(docs, id_col, text_col, F.coalesce(held_out, F.lit(False)))
    shards = max(1, -(-(state.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0) // SHARD_BYTES))
    message = ["batch", "level", "shard", "keys", "counts"]

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes, sizes = tokens(texts_of(row["sizes"], row["body"]))
                learn = ~np.repeat(np.array(row["marks"], bool), sizes)
                out = []
                for level, (keys, shard, at) in enumerate(_distinct(hashes, sizes, order, shards)):
                    at = at.reshape(-1, len(hashes))[:, learn]
                    counts = np.bincount(at[at >= 0], minlength=len(keys))
                    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(keys)]
                    for a, b in zip(cuts, cuts[1:]):
                        if a < b:
                            coded = EliasFano.of(keys[a:b], 3 if level else 6).to_bytes()
                            out.append((row["batch"], level, int(shard[a]), pack(coded), pack_counts(counts[a:b])))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], message)

    def answer(table: pa.Table) -> pa.Table:
        asked = [EliasFano.from_buffer(unpack(x.as_py())).values() for x in table["keys"]]
        counts = [unpack_counts(x.as_py()) for x in table["counts"]]
        seen = np.concatenate([k[c > 0] for k, c in zip(asked, counts)])
        keys, at = np.unique(seen, return_inverse=True)
        held = np.bincount(at, np.concatenate([c[c > 0] for c in counts]), len(keys)).astype(np.int64)
        if table["level"][0].as_py():
            trie = NgramTrie(keys.astype(np.int64), held)
            found = [pack(trie.look_up(k.astype(np.int64)).tobytes()) for k in asked]
        else:
            root, held = EliasFano.of(keys, 6), np.append(held, 0)
            found = [pack_counts(np.where(there, held[at], 0)) for at, there in map(root.matches, asked)]
        n = pa.array([int(held.sum())] * len(table)), pa.array([len(keys)] * len(table))
        return pa.table([table["batch"], table["level"], table["shard"], pa.array(found), *n],
                        ["batch", "level", "shard", "found", "total", "distinct"])

    asked = state.select("batch", "marks", "sizes", "body").mapInArrow(ask, "batch long, level long, shard long, keys binary, counts binary")
    answers = settled(asked.groupBy("level", "shard").applyInArrow(
        answer, "batch long, level long, shard long, found binary, total long, distinct long"))
    sums = answers.where("level = 0").groupBy("shard").agg(F.max("total").alias("n"), F.max("distinct").alias("v"))
    train, vocabulary = (x or 0 for x in sums.agg(F.sum("n"), F.sum("v")).first())
    heaps = float(np.log(vocabulary) / np.log(train)) if vocabulary > 1 else 1.0

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        hashes, sizes = tokens(texts_of(row["sizes"], row["body"]))
        found = sorted(found.select(["level", "shard", "found"]).to_pylist(), key=lambda x: (x["level"], x["shard"]))
        words = np.concatenate([unpack_counts(x["found"]) for x in found if x["level"] == 0])
        grams = b"".join(unpack(x["found"]) for x in found if x["level"] == 1)
        (_, _, word_at), (_, _, gram_at) = _distinct(hashes, sizes, order, shards)
        counts = words[word_at]
        codes = np.append(np.frombuffer(grams, np.uint8), 0)[gram_at.reshape(-1, len(hashes))]
        chance = base = (counts + 0.5) / (train + 0.5 * (vocabulary + 1))
        # How often the context occurred: known for single tokens, at most the next level for longer ones.
        starts = np.cumsum(sizes) - sizes
        before = np.roll(counts, 1)
        before[starts] = words[word_at[starts + sizes - 1]]  # texts begin after an end
        for n, code in enumerate(codes, 2):
            seen = np.minimum(LEVELS[code], before)
            added = prior(n, before, heaps)
            chance = np.where(before > 0, (seen + added * chance) / np.maximum(before + added, 1), chance)
            before = np.roll(np.append(LEVELS[1:] - 1, LEVELS[-1])[code], 1)
            before[starts] = 0
        log = [np.add.reduceat(x, starts) for x in (np.log10(base), np.log10(chance), (counts > 0).astype(np.int64))]
        columns = [texts["ids"].combine_chunks().flatten(), texts["marks"].combine_chunks().flatten(), sizes, log[2],
                   np.full(len(sizes), train), log[0], log[1]]
        return pa.table([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names)

    names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema[id_col].dataType.simpleString()
    scored = state.groupBy("batch").cogroup(answers.select("batch", "level", "shard", "found").groupBy("batch")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
