"""Suggesting CRM accounts for helpdesk companies that no account matches by name.

Names at most ``d`` edits apart are found through an index of name pieces. A name is cut into ``d + 2`` pieces; ``d``
edits leave at least two of them as they are, shifted by no more than the edits around them. Accounts enter the index once
for every two pieces, companies look every possible pair up, and both meet in an equi-join. Two pieces are asked for
since one alone, such as a trailing "GmbH", is shared by too many names.

The pieces of a name take many times its own size, which Spark's estimate leaves out. Joins are therefore marked as merges:
by the estimate, Spark would gather one side in the driver and send it to all executors.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions import BLOCKED_DOMAINS, name_key, usable_domain
from supportlake.functions.names import plain_name
from supportlake.session import ensure_checkpoint_dir


def _literals(names: str, rows: list[tuple[int, ...]]) -> Column:
    return F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows]))


def near_names(left: DataFrame, right: DataFrame, distance: int) -> DataFrame:
    """Distinct ``(a, b)`` of names in ``left.a`` and ``right.b`` that are at most ``distance`` edits apart."""
    pieces = distance + 2

    def edge(k: Column, size: Column) -> Column:
        return F.floor(k * size / pieces).cast("int")

    def piece(name: str, k: Column, shift: Column) -> Column:
        start, end = edge(k, F.col("size")), edge(k + 1, F.col("size"))
        return F.substring(name, start + shift + 1, end - start)

    def key(name: str, shift_i: Column, shift_j: Column) -> Column:
        i, j = F.col("p.i"), F.col("p.j")
        return F.xxhash64("size", i, j, piece(name, i, shift_i), piece(name, j, shift_j))

    pairs = list(combinations(range(pieces), 2))
    none = F.lit(0)
    index = right.select("b").where("b is not null").distinct().withColumn("size", F.char_length("b")).select("*", _literals("ij", pairs).alias("p"))
    index = index.select("b", key("b", none, none).alias("key"))

    # x, y and z: by how much edits before, between and after the two pieces move what follows.
    moves = [m for m in product(range(-distance, distance + 1), repeat=3) if sum(map(abs, m)) <= distance]
    asked = left.select("a").where("a is not null").distinct().select("a", _literals("ijxyz", [p + m for p in pairs for m in moves]).alias("p"))
    asked = asked.withColumn("size", F.char_length("a") - F.col("p.x") - F.col("p.y") - F.col("p.z"))
    x, y = F.col("p.x"), F.col("p.y")
    asked = asked.where((F.col("size") >= 0) & (edge(F.col("p.i"), F.col("size")) + x >= 0) & (edge(F.col("p.j"), F.col("size")) + x + y >= 0))
    asked = asked.select("a", key("a", x, x + y).alias("key")).distinct()
    return asked.join(index.hint("merge"), "key").where(F.levenshtein("a", "b", distance) >= 0).select("a", "b").distinct()


def account_suggestions(companies: DataFrame, accounts: DataFrame, distance: int = 2, blocked: tuple[str, ...] = BLOCKED_DOMAINS) -> DataFrame:
    """``company_id``, ``account_id``, ``name_distance``, ``shares_domain`` for companies that no account matches by name.

    All accounts with a name at most ``distance`` edits away or a domain that the company lists.
    """
    ensure_checkpoint_dir(companies.sparkSession)
    called = accounts.select("account_id", name_key("account_name").alias("_name"), plain_name("account_name").alias("b"), F.lower("domain").alias("domain"))
    called = called.checkpoint()  # read for names, for domains and for the result
    open_ = companies.withColumn("_name", name_key("company_name")).join(called.select("_name").hint("merge"), "_name", "left_anti")
    named = open_.select("company_id", plain_name("company_name").alias("a"), "company_domains").checkpoint()
    close = near_names(named, called, distance).join(named.select("company_id", "a").hint("merge"), "a")
    close = close.join(called.select("account_id", "b").hint("merge"), "b").select("company_id", "account_id", F.lit(False).alias("shares"))

    listed = named.select("company_id", F.explode("company_domains").alias("domain")).select("company_id", F.lower("domain").alias("domain"))
    owned = called.select("account_id", "domain").where(usable_domain(F.col("domain"), blocked))
    shared = listed.join(owned.hint("merge"), "domain").select("company_id", "account_id", F.lit(True).alias("shares"))

    pairs = close.unionByName(shared).groupBy("company_id", "account_id").agg(F.max("shares").alias("shares_domain"))
    pairs = pairs.join(named.select("company_id", "a").hint("merge"), "company_id").join(called.select("account_id", "b").hint("merge"), "account_id")
    return pairs.select("company_id", "account_id", F.levenshtein("a", "b").alias("name_distance"), "shares_domain")
