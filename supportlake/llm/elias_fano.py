"""Elias-Fano coding of sorted integers, and a trie of n-grams made of such levels."""

from __future__ import annotations

import tempfile

import numpy as np

#: Bits of a context's place in its shard, and of a word that follows there.
CONTEXT_BITS, WORD_BITS = 20, 18

#: Counts that one byte can stand for: exact at first, then about 12 % apart. Others are rounded down.
LEVELS = np.unique(np.concatenate([np.arange(30), np.round(30 * 1.12 ** np.arange(226))]).astype(np.int64))[:256]


class EliasFano:
    """Sorted integers: the low bytes of each as they are, the rest in unary, one bit per value and per step."""

    def __init__(self, size: int, low_bytes: int, low: np.ndarray, high: np.ndarray) -> None:
        self.size, self.low_bytes, self.low, self.high = size, low_bytes, low.reshape(size, low_bytes), high
        self._starts: np.ndarray | None = None

    @classmethod
    def of(cls, values: np.ndarray, low_bytes: int) -> EliasFano:
        values = np.ascontiguousarray(values, "<u8")
        low = values.view(np.uint8).reshape(-1, 8)[:, :low_bytes].copy()
        high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
        bits = np.zeros(len(values) + (int(high[-1]) if len(values) else 0) + 1, np.uint8)
        bits[high + np.arange(len(values))] = 1
        return cls(len(values), low_bytes, low, np.packbits(bits))

    def to_bytes(self) -> bytes:
        return np.array([self.size, self.low_bytes], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_buffer(cls, data: bytes | np.ndarray) -> EliasFano:
        data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        size, low_bytes = data[:16].view("<i8").tolist()
        return cls(size, low_bytes, data[16 : 16 + size * low_bytes], data[16 + size * low_bytes :])

    def _low(self, at: np.ndarray | slice) -> np.ndarray:
        part = self.low[at]
        wide = np.zeros((len(part), 8), np.uint8)
        wide[:, : self.low_bytes] = part
        return wide.view("<u8")[:, 0]

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))[: self.size]
        return (ones - np.arange(self.size)).astype(np.uint64) << np.uint64(8 * self.low_bytes) | self._low(slice(None))

    def successors(self, wanted: np.ndarray, first: np.ndarray | int = 0, last: np.ndarray | None = None) -> np.ndarray:
        """Index of the first value not below each of ``wanted``, looked for from ``first`` to before ``last``."""
        if self._starts is None:  # where the values of each high part begin
            zeros = np.flatnonzero(np.unpackbits(self.high) == 0)
            self._starts = np.minimum(np.concatenate([[0], zeros - np.arange(len(zeros))]), self.size)
        wanted = wanted.astype(np.uint64)
        part = np.minimum((wanted >> np.uint64(8 * self.low_bytes)).astype(np.int64), len(self._starts) - 1)
        a = np.maximum(self._starts[part], first)
        b = np.maximum(a, np.minimum(self._starts[np.minimum(part + 1, len(self._starts) - 1)], self.size if last is None else last))
        low = wanted & np.uint64((1 << 8 * self.low_bytes) - 1)
        while (open_ := np.flatnonzero(a < b)).size:
            middle = (a[open_] + b[open_]) // 2
            below = self._low(middle) < low[open_]
            a[open_] = np.where(below, middle + 1, a[open_])
            b[open_] = np.where(below, b[open_], middle)
        return a

    def matches(self, wanted: np.ndarray, first: np.ndarray | int = 0, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``wanted`` its index and whether it is there."""
        at = self.successors(wanted, first, last)
        safe = np.minimum(at, max(self.size - 1, 0))
        if not self.size:
            return safe, np.zeros(len(wanted), bool)
        part = np.minimum((wanted.astype(np.uint64) >> np.uint64(8 * self.low_bytes)).astype(np.int64), len(self._starts) - 2)
        inside = (at >= self._starts[part]) & (at < self._starts[part + 1])
        low = wanted.astype(np.uint64) & np.uint64((1 << 8 * self.low_bytes) - 1)
        return safe, inside & (self._low(safe) == low) & (at < (self.size if last is None else last))


class NgramTrie:
    """Probabilities of n-grams: contexts, monotone pointers to their followers, the followers, one byte for each.

    A follower is stored relative to its context and made monotone by the context's place. The levels lie in an
    unnamed file that is mapped into memory, so they take up cache, not heap, and vanish with the task.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """``keys`` are distinct and sorted: a context's bits above those of the word that follows it."""
        contexts, pointers = np.unique(keys >> WORD_BITS, return_index=True)
        place = np.repeat(np.arange(len(contexts)), np.diff(np.append(pointers, len(keys))))
        followers = place << WORD_BITS | keys & ((1 << WORD_BITS) - 1)
        levels = [EliasFano.of(contexts, 1), EliasFano.of(np.append(pointers, len(keys)), 1), EliasFano.of(followers, 2)]
        codes = (np.searchsorted(LEVELS, counts, "right") - 1).astype(np.uint8)
        with tempfile.TemporaryFile() as file:
            edges = [0]
            for part in (*(level.to_bytes() for level in levels), codes.tobytes()):
                file.write(part + bytes(-len(part) % 8))
                edges.append(file.tell())
            file.flush()
            mapped = np.memmap(file, np.uint8, "r") if edges[-1] else np.zeros(0, np.uint8)
        parts = [mapped[a:b] for a, b in zip(edges, edges[1:])]
        self.contexts, self.pointers, self.followers = map(EliasFano.from_buffer, parts[:3])
        self.codes = parts[3]
        self._ranges = self.pointers.values().astype(np.int64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key's count; 0 for unknown ones."""
        if not self.contexts.size:
            return np.zeros(len(keys), np.uint8)
        place, known = self.contexts.matches(keys >> WORD_BITS)
        wanted = place << WORD_BITS | keys & ((1 << WORD_BITS) - 1)
        found, there = self.followers.matches(wanted, self._ranges[place], self._ranges[place + 1])
        return np.where(known & there, self.codes[found], 0).astype(np.uint8)
