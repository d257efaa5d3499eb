"""Removal of long passages that an earlier document also holds, by longest-previous-factor arrays.

Sorting every suffix of a corpus in one piece does not scale, so equal passages are brought together first. Each window
of the wanted length has an anchor, the 16 bytes in it with the smallest hash, and equal windows have equal anchors.
Texts are cut into stretches of neighbouring windows with one anchor. Anchors that occur in a single document are
settled by a first exchange; the stretches of all others go to the shard of their anchor. There their suffixes are
sorted, and in that order the previous and the next suffix of a smaller document tell whether a window occurs earlier.

A line that very many documents hold has other text around it in each, so its anchors have as many different stretches.
Those are taken apart into single windows, which are dealt to several shards by their own bytes.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.batches import pack, pack_counts, text_batches, texts_of, unpack, unpack_counts
from supportlake.llm.elias_fano import EliasFano
from supportlake.llm.rows import settled

#: Bytes of an anchor; bits of its hash that a shard sees; bytes of text whose anchors share a shard.
ANCHOR, KEY_BITS, SHARD_BYTES = 16, 38, 16_000_000

#: Stretches of one anchor that may go to one shard.
PER_ANCHOR = 20_000

#: Bytes of text that are cut into stretches at once.
AT_ONCE = 1 << 15

#: Stands for a missing id, which comes after all others.
LAST = np.iinfo(np.int64).max


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts as they do; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) // 8 * 8 + 8, np.uint64)
    for shift in range(8):
        out[shift::8] = padded[shift : shift + len(out)].view(">u8")[: len(out) // 8]
    return out[: len(data)]


def stretches(data: np.ndarray, sizes: np.ndarray, window: int, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring windows with one anchor: first window, windows, text, and the anchor's shard and key.

    ``data`` holds texts of ``sizes`` bytes. No window spans two texts; shorter texts have none.
    """
    ends, found, text = np.cumsum(sizes), [], 0
    while text < len(sizes):  # a few texts at a time, as their arrays fit a processor's cache
        at = int(ends[text] - sizes[text])
        stop = max(text + 1, int(np.searchsorted(ends, at + AT_ONCE, "right")))
        first, windows, texts, key = _stretches(data[at : ends[stop - 1]], sizes[text:stop], window, shards)
        found.append((first + at, windows, texts + text, key))
        text = stop
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _stretches(data: np.ndarray, sizes: np.ndarray, window: int, shards: int) -> tuple[np.ndarray, ...]:
    words = _words(data)
    mixed = (words ^ words >> np.uint64(33)) * np.uint64(0x9E3779B97F4A7C15)
    mixed[:-8] += np.roll(words, -8)[:-8] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    # The place in the low bits makes the smallest value name its anchor, the first one among equals.
    least = mixed >> np.uint64(32) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
    span, width = window - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    least = np.minimum(least[: max(len(least) - (span - width), 0)], least[span - width :])

    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    valid = np.flatnonzero(np.arange(len(data)) + window <= ends[text])
    anchor = (least[valid] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text[valid]) != 0)])) if len(valid) else valid
    found = mixed[anchor[first]]
    shard = (found >> np.uint64(KEY_BITS)).astype(np.int64) % shards
    key = shard << KEY_BITS | (found & np.uint64((1 << KEY_BITS) - 1)).astype(np.int64)
    return valid[first], np.diff(np.append(first, len(valid))), text[valid[first]], key


def _nearest_smaller(values: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each place, whether an earlier place of its run holds a smaller value; runs are neighbours with one number.

    Every place points at one before it such that all between are no smaller; pointers are followed until they settle.
    """
    before = np.arange(len(values)) - 1
    open_ = np.flatnonzero((before >= 0) & (runs[before] == runs) & (values[before] >= values))
    while len(open_):
        before[open_] = before[before[open_]]
        at = before[open_]
        open_ = open_[(at >= 0) & (runs[at] == runs[open_]) & (values[at] >= values[open_])]
    return (before >= 0) & (runs[before] == runs)


def occurs_earlier(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """Whether the ``window`` bytes from each of ``starts`` also start in a text of a smaller owner.

    This is the longest-previous-factor array cut off at ``window``: suffixes are sorted eight bytes at a time, and in
    that order the nearest ones of smaller owners are looked for on both sides, as far as all bytes agree.
    """
    words = _words(data)
    order, runs = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, window, 8):
        part = words[starts[order] + at] >> np.uint64(8 * max(0, at + 8 - window))
        turn = np.lexsort((part, runs))
        order, runs, part = order[turn], runs[turn], part[turn]
        new = np.concatenate([[True], (np.diff(runs) != 0) | (part[1:] != part[:-1])]) if len(order) else np.zeros(0, bool)
        alone = new & np.append(new[1:], True)  # such a suffix has no equal, whatever follows
        order, runs = order[~alone], np.cumsum(new)[~alone]
    values = owners[order]
    earlier = np.zeros(len(starts), bool)
    earlier[order] = _nearest_smaller(values, runs) | _nearest_smaller(values[::-1], runs[::-1])[::-1]
    return earlier


def _offsets(sizes: np.ndarray) -> np.ndarray:
    """0 to ``size - 1`` for each of ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``spans`` removed (start, length), ``kept`` bytes.

    A byte goes when any ``window`` bytes that cover it also start in a row with a smaller id, which must be a whole
    number. Rows with one id do not affect each other; a missing id comes after all others. Null texts count as
    empty. ``kept`` may split a character. An empty table gives no rows.
    """
    if not ANCHOR <= window <= ANCHOR + 63:
        raise ValueError(f"window must be from {ANCHOR} to {ANCHOR + 63}")
    state = text_batches(docs, id_col, text_col, F.lit(True))
    shards = max(1, -(-(state.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0) // SHARD_BYTES))
    texts = state.select("batch", "ids", "sizes", "body")

    def opened(row: dict) -> tuple:
        data = np.frombuffer(unpack(row["body"]), np.uint8)
        ids = np.array([LAST if x is None else x for x in row["ids"]], np.int64)
        first, windows, text, key = stretches(data, np.array(row["sizes"], np.int64), window, shards)
        return data, ids[text], first, windows, key, *np.unique(key, return_inverse=True)

    def by_shard(shard: np.ndarray) -> list[tuple[int, int, int]]:
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        return [(int(shard[a]), a, b) for a, b in zip(cuts, cuts[1:]) if a < b]

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, owner, _, _, _, keys, at = opened(row)
                low, high = np.full(len(keys), LAST), np.full(len(keys), np.iinfo(np.int64).min)
                np.minimum.at(low, at, owner)
                np.maximum.at(high, at, owner)
                held = np.bincount(at, minlength=len(keys))
                out = [(row["batch"], shard, pack(EliasFano.of(keys[a:b] & ((1 << KEY_BITS) - 1), 3).to_bytes()),
                        pack_counts(low[a:b]), pack(np.packbits(low[a:b] < high[a:b]).tobytes()), pack_counts(held[a:b]))
                       for shard, a, b in by_shard(keys >> KEY_BITS)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["batch", "shard", "keys", "least", "several", "held"])

    def find_shared(table: pa.Table) -> pa.Table:
        """For each anchor the number of shards that its stretches go to, 0 if no documents of different ids hold it."""
        asked = [EliasFano.from_buffer(unpack(x.as_py())).values() for x in table["keys"]]
        several = [np.unpackbits(np.frombuffer(unpack(x.as_py()), np.uint8))[: len(k)] for x, k in zip(table["several"], asked)]
        least = np.concatenate([unpack_counts(x.as_py()) for x in table["least"]])
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        low, high = np.full(len(keys), LAST), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(low, at, least)
        np.maximum.at(high, at, least)
        shared = (np.bincount(at, np.concatenate(several), len(keys)) > 0) | (low < high)
        held = np.bincount(at, np.concatenate([unpack_counts(x.as_py()) for x in table["held"]]), len(keys))
        parts = np.where(shared, np.ceil(held / PER_ANCHOR), 0).astype(np.int64)
        cuts = np.cumsum([len(k) for k in asked])[:-1]
        found = [pack_counts(x) for x in np.split(parts[at], cuts)]
        return pa.table([table["batch"], table["shard"], pa.array(found)], ["batch", "shard", "parts"])

    def candidates(row: dict, answers: list[dict]) -> tuple:
        """A batch's stretches with a shared anchor, by shard and owner, and for each the first one that equals it.

        Those of an anchor with several shards come as single windows.
        """
        data, owner, first, windows, key, keys, at = opened(row)
        found = {x["shard"]: x["parts"] for x in answers if x["parts"] is not None}
        parts = [unpack_counts(found[shard]) for shard, _, _ in by_shard(keys >> KEY_BITS)]
        parts = np.concatenate(parts)[at] if parts else np.zeros(0, np.int64)
        whole, shard = data.tobytes(), key >> KEY_BITS
        kept, split = np.flatnonzero(parts == 1), np.flatnonzero(parts > 1)
        each = np.repeat(split, windows[split])
        single = first[each] + _offsets(windows[split])
        turn = np.array([crc32(whole[start : start + window]) for start in single.tolist()], np.int64) % parts[each]
        first, windows = np.append(first[kept], single), np.append(windows[kept], np.ones_like(single))
        owner, shard = np.append(owner[kept], owner[each]), np.append(shard[kept], shards + (shard[each] + turn) % shards)
        order = np.lexsort((owner, shard))
        first, windows, owner, shard = first[order], windows[order], owner[order], shard[order]
        distinct, same = {}, np.empty(len(order), np.int64)
        for i, (start, count) in enumerate(zip(first.tolist(), windows.tolist())):
            same[i] = distinct.setdefault(whole[start : start + count + window - 1], i)
        return data, owner, first, windows, shard, same

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        data, owner, first, windows, shards_of, same = candidates(row, answers.to_pylist())
        own = np.flatnonzero(same == np.arange(len(same)))
        out = []
        for shard, a, b in by_shard(shards_of[own]):
            part = own[a:b]
            size = windows[part] + window - 1
            text = data[np.repeat(first[part], size) + _offsets(size)]
            out.append((row["batch"], shard, pack(text.tobytes()), pack_counts(windows[part]), pack_counts(owner[part])))
        columns = zip(*out) if out else ([], [], [], [], [])
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                        ["batch", "shard", "body", "windows", "owners"])

    def judge(table: pa.Table) -> pa.Table:
        """For each stretch a bit for each of its windows: whether a smaller owner has it too."""
        windows = [unpack_counts(x.as_py()) for x in table["windows"]]
        counts = np.concatenate(windows)
        owners = np.concatenate([unpack_counts(x.as_py()) for x in table["owners"]])
        data = np.frombuffer(b"".join(unpack(x.as_py()) for x in table["body"]), np.uint8)
        sizes, place = counts + window - 1, _offsets(counts)
        earlier = occurs_earlier(data, np.repeat(np.cumsum(sizes) - sizes, counts) + place, np.repeat(owners, counts), window)
        bits = np.bitwise_or.reduceat(earlier.astype(np.int64) << place, np.cumsum(counts) - counts)
        found = [pack_counts(x) for x in np.split(bits, np.cumsum([len(x) for x in windows])[:-1])]
        return pa.table([table["batch"], table["shard"], pa.array(found)], ["batch", "shard", "earlier"])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = table.to_pylist()[0], answers.to_pylist()
        data, owner, first, windows, _, same = candidates(row, answers)
        bits = {x["shard"]: x["earlier"] for x in answers if x["earlier"] is not None}
        own = same == np.arange(len(same))
        found = np.zeros(len(same), np.int64)
        if bits:
            found[own] = np.concatenate([unpack_counts(bits[shard]) for shard in sorted(bits)])
        # A copy of a stretch that a smaller owner of this batch has goes whole.
        found = np.where(owner > owner[same], -1, found[same])
        place = _offsets(windows)
        hit = np.repeat(found, windows) >> place & 1 > 0
        starts = np.zeros(len(data) + window, np.int64)
        starts[window + (np.repeat(first, windows) + place)[hit]] = 1
        so_far = np.cumsum(starts)
        gone = so_far[window:] > so_far[:-window]
        out, at = [], 0
        for size in row["sizes"]:
            part = gone[at : at + size]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], part, [False]]))).reshape(-1, 2)
            spans = [{"start": a, "length": b - a} for a, b in edges.tolist()]
            out.append((size, spans, data[at : at + size][~part].tobytes()))
            at += size
        n_bytes, spans, kept = zip(*out)
        spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
        return pa.table([table["ids"].combine_chunks().flatten(), pa.array(n_bytes, pa.int64()), spans, pa.array(kept)],
                        ["id", "n_bytes", "spans", "kept"])

    asked = texts.mapInArrow(ask, "batch long, shard long, keys binary, least binary, several binary, held binary")
    shared = settled(asked.groupBy("shard").applyInArrow(find_shared, "batch long, shard long, parts binary"))
    sent = texts.groupBy("batch").cogroup(shared.groupBy("batch")).applyInArrow(
        send, "batch long, shard long, body binary, windows binary, owners binary")
    earlier = sent.groupBy("shard").applyInArrow(judge, "batch long, shard long, earlier binary")
    answers = shared.unionByName(earlier, allowMissingColumns=True)
    kind = docs.schema[id_col].dataType.simpleString()
    out = texts.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        cut, f"id {kind}, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")
    return out.withColumnRenamed("id", id_col)
