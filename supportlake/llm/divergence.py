"""How far the sources of each language differ in their words.

A text is lower-cased and freed from separators by one pass of ``bytes.translate``, split, and counted on its own. Tasks
add these counts up before they send them on, so a word that every document holds costs one row per task and source.
Absent words matter too, as every source gives them a small share. Sources are therefore compared in blocks of words,
each a small table of words by sources, and only the sums over a block leave its task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.llm.rows import settled

#: Lower-cases A-Z and turns every other ASCII character but a-z into a blank. Bytes of longer characters stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Bytes of a text that are split at once, and counts that a task holds before it sends them on.
STRETCH, HELD = 1 << 22, 300_000

#: Counts that share a block of words, and cells of the table that is compared at once.
BLOCK_COUNTS, CELLS = 200_000, 1_000_000

#: What all shares add up to.
WHOLE = 1_000_000_000


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each run of letters and non-ASCII characters occurs in a UTF-8 text, A-Z in lower case."""
    blanked, counts, start = text.translate(LETTERS), Counter(), 0
    while start < len(blanked):
        end = blanked.find(b" ", start + STRETCH)
        end = len(blanked) if end < 0 else end
        counts.update(blanked[start:end].split())
        start = end
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: defaultdict[tuple, list[int]] = defaultdict(lambda: [0, 0])

    def sent() -> pa.RecordBatch:
        columns = [*zip(*held), *zip(*held.values())]
        kinds = [pa.binary()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            lang, source = lang.as_py(), source.as_py()
            for term, count in term_counts(text.as_py()).items():
                sums = held[lang, source, term]
                sums[0] += count
                sums[1] += 1
            if len(held) >= HELD:
                yield sent()
                held.clear()
    if held:
        yield sent()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, rounded down, plus one; every term counts as occurring twice more."""
    part = (count + 2).cast("decimal(20,0)") * F.lit(WHOLE)
    return F.call_function("div", part, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(sources: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """For each pair of ``sources`` the distances of their shares, summed over the terms of a block."""
    names, absent = sources["source"].to_numpy(), sources["absent"].to_numpy(np.int64)
    column = pd.Index(names).get_indexer(counts["source"])
    row, terms = pd.factorize(counts["term"])
    order = np.argsort(row, kind="stable")
    row, column, share = row[order], column[order], counts["p"].to_numpy(np.int64)[order]
    sums, height = np.zeros((len(names), len(names)), np.int64), max(1, CELLS // len(names))
    for start in range(0, len(terms), height):
        a, b = np.searchsorted(row, [start, start + height])
        shares = np.tile(absent, (min(height, len(terms) - start), 1))
        shares[row[a:b] - start, column[a:b]] = share[a:b]
        for i in range(1, len(names)):
            p, q = shares[:, :i], shares[:, i : i + 1]
            sums[i, :i] += ((p - q) ** 2 // (p + q)).sum(axis=0)
    sums += sums.T
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iat[0], "source": names[i], "item": names[j], "value": sums[i, j]})


def audit(
    docs: DataFrame, spread: int = 10, top: int = 10, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms in at least ``spread`` documents of a language count. Rows of part ``pair`` hold the source's distance from each
    other source of the language, over all terms; those of part ``term`` the ``top`` terms that it uses more than its
    language as a whole. Ranks start from 1 at the largest value; ties go to the smaller item.

    Null languages, sources and texts count as empty. Repeated rows count as often as they occur. A source without terms
    has distances but no terms of its own, the only source of a language no distances. An empty table gives no rows, and
    other columns are ignored. Distances are rows for every two sources of a language, which is what bounds their number.
    """
    plain = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)]
    rows = docs.select(*[c.alias(name) for c, name in zip(plain, ("lang", "source", "text"))])
    counts = rows.select(*[F.col(c).cast("binary") for c in rows.columns]).mapInArrow(
        _count, "lang binary, source binary, term binary, count long, documents long")
    counts = counts.select(*[F.col(c).cast("string") for c in ("lang", "source", "term")], "count", "documents")
    # One exchange serves the sums per source and those per language.
    of_term = Window.partitionBy("lang", "term")
    counts = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    counts = counts.withColumn("spread", F.sum("documents").over(of_term)).withColumn("in_lang", F.sum("count").over(of_term))
    counts = settled(counts.where(F.col("spread") >= spread).select("lang", "source", "term", "count", "in_lang"))

    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    langs = counts.groupBy("lang").agg(F.sum("count").alias("n_lang"), F.count_distinct("term").alias("terms"))
    sources = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = settled(sources.na.fill(0, ["n", "n_lang", "terms"]))
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("count"), F.col("n"), F.col("terms")))

    own = shares.withColumn("q", _share(F.col("in_lang"), F.col("n_lang"), F.col("terms"))).where("p > q")
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    blocks = max(1, -(-counts.count() // BLOCK_COUNTS))
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("n"), F.col("terms"))).otherwise(1)
    everywhere = sources.select("lang", "source", absent.alias("absent"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    pairs = everywhere.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block")).applyInPandas(
        _pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(own.withColumn("rank", place).where(F.col("rank") <= top))
