"""Batches of whole texts that ask questions of shards and get answers back.

Some operators must compare every text with all others but need only a few bits about each part of it. They gather
texts into stored batches; a batch sends every shard one compact message, a shard answers each message, and the batch
goes on with its answers. Messages hold sorted keys, so their size is a few bytes a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.rows import settled

#: UTF-8 bytes of text that close a batch.
BATCH_BYTES = 4_000_000


def text_batches(docs: DataFrame, id_col: str, text_col: str, mark: Column) -> DataFrame:
    """Stored batches ``(batch, ids, marks, sizes, body)`` of the rows of ``docs``; null texts count as empty.

    ``sizes`` are the UTF-8 bytes of each text, which follow one another in ``body``.
    """
    rows = docs.select(F.col(id_col).alias("id"), mark.alias("mark"), F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, marks, texts, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            columns = [pa.array([x]) for x in ([*map(len, texts)], pack(b"".join(texts)))]
            return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(id_type)), pa.array([marks], pa.list_(pa.bool_())), *columns],
                                              ["ids", "marks", "sizes", "body"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for row_id, row_mark, text in zip(*batch.columns):
                ids.append(row_id.as_py())
                marks.append(bool(row_mark.as_py()))
                texts.append(text.as_py())
                held += len(texts[-1])
                if held >= BATCH_BYTES:
                    yield close()
                    ids, marks, texts, held = [], [], [], 0
        if ids:
            yield close()

    made = rows.mapInArrow(run, f"ids array<{kind}>, marks array<boolean>, sizes array<long>, body binary")
    return settled(made.select(F.monotonically_increasing_id().alias("batch"), "*"))


def pack(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def pack_counts(counts: np.ndarray) -> bytes:
    """Whole numbers with the bytes of equal worth together, as most of the upper ones are zero."""
    return pack(np.ascontiguousarray(counts, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(unpack(data), np.uint8).reshape(8, -1).T.copy().view("<i8")[:, 0]


def texts_of(sizes: np.ndarray, body: bytes) -> list[bytes]:
    """The texts of a batch."""
    ends = np.cumsum(sizes).tolist()
    body = unpack(body)
    return [body[a:b] for a, b in zip([0, *ends], ends)]
