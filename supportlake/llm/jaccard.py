"""Groups of texts that share most of their word shingles, found with a token-group matrix.

Two texts link when their sets of shingles agree to a given part. A set whose shingles largely occur in no other set can
have no partner, and that is settled first: every shingle is sent out once, and sets with too many of their own drop out.

Of the rest, similar sets are gathered into groups of bounded size. The matrix holds each group's union of shingles. How
many shingles of a set occur in a group's union bounds its overlap with every member, so only groups where enough do are
opened, and their members compared exactly. The rarest shingles name the groups for which the bound is worth taking.

A large crowd of near copies fills many groups. Its members are linked through a few typical ones first, and what is linked
then counts as one group, so the search does not grow with the square of a crowd.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.llm.batches import pack, unpack
from supportlake.llm.rows import settled
from supportlake.operators.components import linked_components

#: Part of all hashes that is sent out to find shingles of a single set.
PROBED = 0.4

#: Sets of up to so many shingles enter the matrix with all of them, longer ones with half of all hashes.
SHORT = 128

#: An odd number whose powers tell the places of a shingle's words apart.
FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Sets of a group.
MEMBERS = 256


class _Words(dict):
    """The hash of each word that was asked for."""

    def __missing__(self, word: bytes) -> bytes:
        digest = self[word] = xxhash.xxh64_digest(word)
        return digest


class Shingler:
    """Sets of hashed shingles of ``width`` words; keeps the hashes of words it met."""

    def __init__(self, width: int) -> None:
        self.width, self.known = width, _Words()

    def __call__(self, text: bytes) -> np.ndarray:
        """The distinct shingles of a text, sorted. Fewer words than ``width`` make one shingle."""
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > 500_000:
            self.known.clear()
        hashes = np.frombuffer(b"".join(map(self.known.__getitem__, words)), ">u8").astype(np.uint64)
        width = min(self.width, len(words))
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            mixed *= FACTOR
            mixed += hashes[i : i + len(mixed)]
        mixed.sort()
        return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def _spare(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many shingles a set of ``size`` may have that its partner lacks."""
    return size - -(-size * percent // 100)


def similar(sets: list[np.ndarray], asked: list[np.ndarray], own: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links ``(i, j)`` from ``asked`` to ``sets`` that connect all similar pairs; ``own`` is where an asked set is itself, or -1.

    Links that earlier ones imply are left out.
    """
    sizes = np.array([len(s) for s in sets])
    union, at = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(at, kind="stable")
    holder = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = np.append(np.searchsorted(at[order], np.arange(len(union))), len(order))
    parents = list(range(len(sets) + len(asked)))

    def root(i: int) -> int:
        while parents[i] != i:
            parents[i] = i = parents[parents[i]]
        return i

    for i, (wanted, itself) in enumerate(zip(asked, own)):
        place = np.minimum(np.searchsorted(union, wanted), len(union) - 1)
        place = place[union[place] == wanted]
        if len(wanted) - len(place) > _spare(len(wanted), percent):
            continue  # the union of all members lacks too much of it
        held = starts[place + 1] - starts[place]
        hits = np.arange(held.sum()) + np.repeat(starts[place] - np.cumsum(held) + held, held)
        common = np.bincount(holder[hits], minlength=len(sets))
        node = itself if itself >= 0 else len(sets) + i
        for j in np.flatnonzero(100 * common >= percent * (sizes + len(wanted) - common)).tolist():
            if (a := root(node)) != (b := root(j)):
                parents[a] = b
                yield i, j


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` (distinct ones), ``component_id``.

    Two texts link when at least ``percent`` (over 50) of the distinct ``width``-word shingles of both occur in either.
    Words are split at ASCII blanks, with A-Z in lower case; fewer words make one shingle. ``component_id`` is the
    smallest id that links reach. Null, empty and blank texts have no shingles and link with nothing, not even each
    other. Rows without an id get a component but never name one. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def each(rows: DataFrame, schema: str, columns: Callable) -> DataFrame:
        """Runs ``columns`` on the other values and the shingles of every text; it returns arrays of equal length or None."""
        names = [part.split()[0] for part in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shingles = Shingler(width)
            for batch in batches:
                found = []
                for *values, text in zip(*batch.columns):
                    text = text.as_py()
                    if (made := columns(shingles(text), text, *values)) is not None:
                        found.append(made)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) if isinstance(c[0], np.ndarray) else pa.array(c) for c in zip(*found)], names)

        return rows.mapInArrow(run, schema)

    def name(shingles: np.ndarray) -> int:
        """Stands for the whole set: equal sets have one name."""
        return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)))

    def probes(shingles: np.ndarray, text: bytes, row_id: pa.Scalar) -> tuple | None:
        some = shingles[: np.searchsorted(shingles, np.uint64(PROBED * 2**64))].view(np.int64)
        return (some, np.full(len(some), name(shingles))) if len(some) else None

    def described(shingles: np.ndarray, text: bytes, row_id: pa.Scalar) -> tuple:
        return row_id.as_py(), name(shingles) if len(shingles) else None, len(shingles)

    def stored(shingles: np.ndarray, text: bytes, row_id: pa.Scalar) -> tuple | None:
        return (name(shingles), len(shingles), pack(text)) if len(shingles) else None

    members = settled(each(texts, f"id {kind}, set long, size long", described))

    # Sets with too many shingles of their own can have no partner.
    alone = each(texts, "shingle long, set long", probes).groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("last"))
    alone = alone.where("set = last").groupBy("set").agg(F.count(F.lit(1)).alias("alone"))
    spare = F.expr(f"size - ceil(size * {percent} / 100)")
    sizes = members.where("set is not null").groupBy("set").agg(F.min("size").alias("size"))
    left = settled(sizes.join(alone, "set", "left").where(F.coalesce("alone", F.lit(0)) <= spare).select(F.col("set").alias("_set")))
    bodies = each(texts, "set long, size long, body binary", stored).join(left, F.col("set") == F.col("_set"), "left_semi")
    sets = settled(bodies.groupBy("set").agg(F.first("size").alias("size"), F.first("body").alias("body")))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles with which a set enters the matrix, and whether it looks for them too.

        Sets of nearly ``SHORT`` shingles may have partners that are longer, so these enter with all of theirs as well.
        """
        shingles = Shingler(width)
        for batch in batches:
            for key, size, body in zip(*(c.to_pylist() for c in batch.columns)):
                found = shingles(unpack(body))
                lower = found < np.uint64(1 << 63)
                asks = lower | (size <= SHORT)
                if size * percent > 100 * SHORT:
                    found, asks = found[lower], asks[lower]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), key)), pa.array(asks)],
                                                 ["shingle", "set", "asks"])

    held = settled(sets.select("set", "size", "body").mapInArrow(entries, "shingle long, set long, asks boolean"))
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    rows = settled(held.join(shared, "shingle"))

    # Similar sets mostly agree in the shingle that most sets hold, so few of a large crowd end up elsewhere.
    homes = rows.groupBy("set").agg(F.max(F.struct("sets", "shingle")).alias("home"), F.sum("sets").alias("common")).join(sets.select("set", "size"), "set")
    homes = homes.select("set", "size", F.col("home.shingle").alias("home"), (F.col("common") / F.col("size")).alias("common"))
    crowds = homes.groupBy("home").agg(F.count(F.lit(1)).alias("crowd"))
    homes = settled(homes.join(crowds, "home").withColumn("group", F.xxhash64("home", F.pmod(F.xxhash64("set"), F.ceil(F.col("crowd") / MEMBERS)))))

    def with_texts(rows: DataFrame) -> DataFrame:
        texts_of = sets.select(F.col("set").alias("_set"), F.col("body").alias("text"))
        return rows.join(texts_of, F.col("set") == F.col("_set")).select(*[F.col(c).alias(c) for c in ("set", "group", "turn", "text")])

    def compare(groups: pa.Table, queries: pa.Table) -> pa.Table:
        shingles, links = Shingler(width), []
        if len(groups) and len(queries):
            keys = groups["set"].to_pylist()
            place = {key: i for i, key in enumerate(keys)}
            asks = queries["set"].to_pylist()
            found = similar([shingles(unpack(b.as_py())) for b in groups["text"]], [shingles(unpack(b.as_py())) for b in queries["text"]],
                            [place.get(key, -1) for key in asks], percent)
            links = [(asks[i], keys[j]) for i, j in found]
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def compared(opened: DataFrame) -> DataFrame:
        """Links between each ``set`` and the members of the ``group`` it opens. A group that very many sets open is compared in several tasks."""
        turns = opened.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / (4 * MEMBERS)).alias("turns"))
        inside = homes.join(turns, "group").select("set", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"))
        asked = opened.join(turns, "group").select("set", "group", F.pmod(F.xxhash64("set"), "turns").alias("turn"))
        return with_texts(inside).groupBy("group", "turn").cogroup(with_texts(asked).groupBy("group", "turn")).applyInArrow(compare, "a long, b long")

    # Members of a group are compared with each other. Where a crowd fills several groups, its most typical set of each
    # length is compared with all of them, which links most near copies of one text without a search.
    several = homes.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("group")
    large = homes.where(F.col("crowd") > MEMBERS)
    typical = large.groupBy("home", F.floor(F.log(1.25, "size")).alias("length")).agg(F.max(F.struct("common", "set", "group")).alias("best"))
    typical = typical.select("home", F.col("best.set").alias("set"), F.col("best.group").alias("own"))
    typical = typical.join(large.select("home", "group").distinct(), "home").where("own != group").select("set", "group")
    first = linked_components(compared(settled(homes.join(several, "group").select("set", "group").unionByName(typical))))

    # What is linked across groups makes one block; all else of a group makes another. Such classes come last in the order
    # of blocks, and only sets of earlier blocks look for later ones, so members of a class never look for each other.
    classes = homes.join(first, F.col("set") == F.col("node"), "left").select("set", "size", "group", F.coalesce("component", "set").alias("class"))
    spread = classes.groupBy("class").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("class", F.lit(True).alias("spread"))
    block = F.when(F.col("spread"), F.shiftrightunsigned("class", 1)).otherwise(-1 - F.shiftrightunsigned("group", 1))
    classes = settled(classes.join(spread, "class", "left").select("set", "size", "group", "class", block.alias("block")))

    # Shingles of one block find no other one. A set looks for those in the fewest blocks first. If a partner has none of
    # the first few, these are missing from what both share, and so are all shingles of one block: ``common`` is what can
    # be left. It has to do for the sizes of both, of which the block's smallest set with that shingle gives the least.
    matrix = rows.join(classes, "set").groupBy("shingle", "block").agg(F.min("size").alias("least"))
    wide = matrix.groupBy("shingle").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1")
    asking = rows.where("asks").join(wide, "shingle").select("shingle", "set", "blocks")
    asking = settled(asking.withColumn("turn", F.row_number().over(Window.partitionBy("set").orderBy("blocks", "shingle"))))
    asked = held.where("asks").groupBy("set").agg(F.count(F.lit(1)).alias("asked"))
    shares = asking.groupBy("set").agg(F.count(F.lit(1)).alias("found")).join(asked, "set").join(classes, "set")
    shares = shares.select("set", "size", F.col("block").alias("own"), (F.col("size") - F.col("asked") + F.col("found")).alias("most"))
    shares = shares.where(100 * F.col("most") >= percent * F.col("size"))
    looked = asking.join(shares, "set").select("shingle", "set", "size", "own", (F.col("most") - F.col("turn") + 1).alias("common"))
    looked = looked.where(100 * F.col("common") >= percent * F.col("size"))
    enough = (100 + percent) * F.col("common") >= percent * (F.col("size") + F.col("least"))
    opened = looked.join(matrix.join(wide.select("shingle"), "shingle", "left_semi"), "shingle").where((F.col("own") < F.col("block")) & enough)
    opened = opened.select("set", "block").distinct().join(classes.select("block", "group").distinct(), "block")
    opened = opened.select("set", "group").distinct()

    class_of = lambda end: classes.select(F.col("set").alias(end), F.col("class").alias(f"class_{end}"))
    links = compared(settled(opened)).join(class_of("a"), "a").join(class_of("b"), "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    linked = linked_components(links)
    whole = members.join(classes.select(F.col("set").alias("_set"), "class"), F.col("set") == F.col("_set"), "left").select("id", "size", F.coalesce("class", "set").alias("class"))
    whole = whole.join(linked, F.col("class") == F.col("node"), "left").select("id", "size", F.coalesce("component", "class").alias("component"))
    least = whole.where("component is not null").groupBy("component").agg(F.min("id").alias("least")).withColumnRenamed("component", "_component")
    return whole.join(least, F.col("component") == F.col("_component"), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
