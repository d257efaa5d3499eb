"""Packing of tokenised documents into sequences of fixed capacity by linear grouping.

Lengths are whole numbers up to the capacity, so the number of pieces of each length says all that a packing needs,
however many documents there are. The plan is made from those counts alone: large lengths form groups of equal
cardinality, each rounded up to its largest member; configurations of the few rounded sizes are chosen for fullness;
actual lengths take the places of the rounded ones; small lengths then go where they fit best. The plan is a list of
runs, "pieces of this length from this rank on go to sequences from this one on", and every piece finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from supportlake.llm.rows import ranked, settled

#: Lengths above this share of the capacity are large; groups of large lengths.
LARGE, GROUPS = 1 / 8, 24

#: Distinct words whose ids a task remembers.
REMEMBERED = 600_000

#: Western letters, which have a single spelling and lower case, then signs that open no contraction or special token.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")

#: The letters that stand for the bytes of an accented one.
BYTES = {code: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0] for code in range(ord("ß"), ord("ÿ") + 1)}


class Run(NamedTuple):
    """``count`` pieces of one length, ``each`` to a sequence, at ``offset`` in sequences from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


def fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Indices of ``sizes``, at most ``left`` of each, that hold the first size left and fill ``capacity`` best."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    items = [i for i, n in enumerate(left) for _ in range(min(n - (i == first), room // sizes[i]))]
    reach = [np.zeros(room + 1, bool)]
    reach[0][0] = True
    for i in items:
        step = reach[-1].copy()
        step[sizes[i] :] |= reach[-1][: room + 1 - sizes[i]]
        reach.append(step)
    at, chosen = int(np.flatnonzero(reach[-1])[-1]), [first]
    for n in range(len(items), 0, -1):
        if not reach[n - 1][at]:
            chosen.append(items[n - 1])
            at -= sizes[items[n - 1]]
    return chosen


def _take(group: list[list[int]], count: int) -> list[tuple[int, int, int]]:
    """Takes ``count`` pieces off ``group``, a stack of [length, rank, count]."""
    taken = []
    while count:
        length, rank, n = group[-1]
        some = min(n, count)
        taken.append((length, rank, some))
        count -= some
        if some == n:
            group.pop()
        else:
            group[-1][1:] = rank + some, n - some
    return taken


def pack(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place ``counts[length]`` pieces of each length; the work depends on the distinct lengths alone."""
    lengths = sorted((n for n in counts if counts[n]), reverse=True)
    large = [n for n in lengths if n > capacity * LARGE]
    per_group = max(1, -(-sum(counts[n] for n in large) // GROUPS))
    groups: list[list[list[int]]] = []
    room = 0
    for length in large:
        rank = 0
        while rank < counts[length]:
            if not room:
                groups.append([])
                room = per_group
            some = min(room, counts[length] - rank)
            groups[-1].insert(0, [length, rank, some])
            rank, room = rank + some, room - some

    runs: list[Run] = []
    used = 0  # sequences so far
    open_at: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    free: list[int] = []  # the keys of open_at, in order

    def leave(space: int, sequence: int, count: int) -> None:
        if space and count:
            if space not in open_at:
                open_at[space] = []
                insort(free, space)
            open_at[space].append((sequence, count))

    sizes = [group[-1][0] for group in groups]
    left = [sum(n for _, _, n in group) for group in groups]
    while any(left):
        chosen = fullest(sizes, left, capacity)
        times = min(left[i] // chosen.count(i) for i in set(chosen))
        places = [_take(groups[i], times) for i in chosen]
        for i in chosen:
            left[i] -= times
        while places[0]:
            some = min(place[0][2] for place in places)
            offset = 0
            for place in places:
                length, rank, n = place[0]
                runs.append(Run(length, rank, some, used, 1, offset))
                offset += length
                place[:1] = [(length, rank + some, n - some)] if n > some else []
            leave(capacity - offset, used, some)
            used += some

    for length in lengths[len(large) :]:
        rank, count = 0, counts[length]
        while rank < count:
            at = bisect_left(free, length)
            if at == len(free):
                new = -(-(count - rank) // (capacity // length))
                leave(capacity, used, new)
                used += new
                continue
            space = free[at]
            sequence, n = open_at[space].pop()
            if not open_at[space]:
                del open_at[space], free[at]
            each = min(space // length, count - rank)
            some = min(n, (count - rank) // each)
            runs.append(Run(length, rank, some * each, sequence, each, capacity - space))
            rank += some * each
            leave(space - each * length, sequence, some)
            leave(space, sequence + some, n - some)
    return runs


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def word_ids(word: bytes, tokenizer: Tokenizer, model: Model) -> bytes:
    """The ids of a word, as little-endian 32-bit numbers.

    Words of plain letters, the most of all, go straight to the ``model``, which is several times faster: to the
    ``tokenizer`` they are one token in lower case, and the signs after them are another.
    """
    text = word.decode("utf-8")
    plain = PLAIN.fullmatch(text)
    if not plain:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    letters = plain[1].lower()
    found = model.tokenize(letters if letters.isascii() else letters.translate(BYTES))
    if plain[2]:
        found += model.tokenize(plain[2])
    return b"".join([token.id.to_bytes(4, "little") for token in found])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces ``(id, piece, start, length, ids_crc32)`` of each row's token ids, closed by the id ``end``.

    ``tokenizer`` is the path of a definition that lower-cases, splits letters from signs, drops blanks and works on bytes, so the ids
    of a text are those of its words and each distinct word is tokenised once. Only texts of over ``capacity`` ids are cut.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    closing = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, known = _tokenizer(definition), {}
        model = made.model
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode("utf-8").split()
                for word in set(words).difference(known):
                    known[word] = word_ids(word, made, model)
                ids = b"".join(map(known.__getitem__, words)) + closing
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    found.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                if len(known) > REMEMBERED:
                    known.clear()
            row, *columns = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, columns)],
                                             ["id", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece long, start long, length long, ids_crc32 long")


def packed(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    Pieces lie in their sequence without gaps from offset 0. Null and blank texts are the closing id alone; repeated
    rows are packed as often as they occur; an empty table gives no rows, and other columns are ignored.
    """
    pieces = settled(token_pieces(docs, tokenizer, capacity, end, id_col, text_col))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # capacity rows at most
    runs = np.array(sorted(pack(counts, capacity)), np.int64).reshape(-1, 6)
    placed = ranked(pieces, ["length"], ["id", "piece", "ids_crc32"], "rank")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            _, first, _, sequence, each, offset = runs[np.searchsorted(starts, length << 44 | rank, "right") - 1].T
            yield batch.assign(sequence_id=sequence + (rank - first) // each, offset=offset + (rank - first) % each * length)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    out = placed.select(*pieces.columns, "rank").mapInPandas(run, f"{schema}, sequence_id long, offset long")
    return out.withColumn("piece", F.col("piece").cast("int")).withColumnRenamed("id", id_col)
