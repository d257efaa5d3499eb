"""Word-piece counts by linear longest match.

A word is cut greedily into the longest pieces that a vocabulary holds. The vocabulary is a trie over bytes whose
nodes carry failure links: where no edge goes on, the pieces that are certain by then are popped and matching goes on
at the link, so each byte is read once. Only the number of popped pieces is kept; pieces are never built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose counts a task remembers.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the pieces of greedy longest matching.

    ``pieces`` that begin with a space start a word; the others go on inside one. A word that cannot be cut into
    pieces counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                nxt = self.edges[node].get(byte)
                if nxt is None:
                    nxt = self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    whole.append(False)
                node = nxt
            whole[node] = node > 0
        #: Where matching goes on after popping; -1 where nothing can be popped.
        self.fail = [-1] * len(self.edges)
        self.popped = [0] * len(self.edges)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.edges[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    count, at = self.popped[parent], self.fail[parent]
                    while at >= 0 and byte not in self.edges[at]:
                        count, at = count + self.popped[at], self.fail[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.edges[at][byte], count
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of ``word``, which starts with the space that marks a word's start."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (nxt := edges[node].get(byte)) is None:
                total, node = total + popped[node], fail[node]
                if node < 0:
                    return 1
            node = nxt
        while node:
            total, node = total + popped[node], fail[node]
            if node < 0:
                return 1
        return total


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@lru_cache(maxsize=1)
def _counter(pieces: tuple[bytes, ...]) -> PieceCounter:
    return PieceCounter(pieces)


def count_pieces(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per row of ``docs``: id, the columns to ``carry`` along, ``n_words``, ``n_tokens``.

    ``vocabulary`` is the path of a rank file on the machine that starts the job; the pieces travel with the tasks.
    Words are split at ASCII blanks. Null and blank texts have no tokens; an empty table gives no rows.
    """
    pieces = tuple(read_pieces(vocabulary))
    rows = docs.select(F.col(text_col).alias("_text"), id_col, *carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(pieces), {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(0):
                split = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                for word in set(split).difference(known):
                    known[word] = counter.count(b" " + word)
                words.append(len(split))
                tokens.append(sum(map(known.__getitem__, split)))
                if len(known) > REMEMBERED:
                    known.clear()
            columns = [*batch.columns[1:], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[1:], "n_words", "n_tokens"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema][1:]
    return rows.mapInArrow(run, ", ".join([*kinds, "n_words long", "n_tokens long"]))
