"""Ordinal quality grades by cumulative-link regression on hashed text.

A text's score is the sum of the weights of its distinct features, shared by all grades; ordered thresholds on that
score separate the grades. That gives the probability of every grade, and from it the expected grade and the
probability of a grade or better, by which documents are selected.

Features are lower-case words, runs of signs, and two marks of the whole text: how much of it is in capitals and how
varied its words are. The weights are fitted with an L1 penalty, so words that say nothing about quality weigh nothing
and long texts are not judged by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed features; rated texts that a model is fitted to; distinct features that a task remembers.
WIDTH, SAMPLE, REMEMBERED = 1 << 20, 10_000, 500_000

TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]{2,}|[^\w\s.,;:!?'\"()-]")


def features(text: str | None, known: dict[str, int]) -> list[int]:
    """The hashed distinct features of a whole text; ``known`` remembers hashes. An empty text has one feature."""
    text = text or ""
    tokens = TOKEN.findall(text.lower())
    distinct = set(tokens)
    capitals = sum(map(str.isupper, text))
    distinct.add(f" capitals {10 * capitals // max(len(text), 1)}")
    distinct.add(f" varied {10 * len(distinct) // (len(tokens) + 1) if len(tokens) > 20 else 'short'}")
    for token in distinct.difference(known):
        known[token] = xxhash.xxh32_intdigest(token.encode("utf-8", "surrogatepass")) % WIDTH
    return [known[token] for token in distinct]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class OrdinalModel:
    """Weights by feature, and the ascending thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def score(self, found: list[int]) -> float:
        return sum(map(self.weights.get, self.weights.keys() & found))

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities of grade 1 or better, 2 or better, and so on."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit(texts: list[np.ndarray], grades: np.ndarray, levels: int, penalty: float = 2e-4, rounds: int = 300) -> OrdinalModel:
    """Fits by proximal gradient steps, scaled for each weight. ``grades`` run from 0 to ``levels - 1``."""
    sizes = np.array([len(t) for t in texts])
    found, column = np.unique(np.concatenate(texts), return_inverse=True)
    common = np.bincount(column) >= 3
    row = np.repeat(np.arange(len(texts)), sizes)[common[column]]
    column, found = (np.cumsum(common) - 1)[column[common[column]]], found[common]
    weights, past = np.zeros(len(found)), np.full(len(found), 1e-8)
    below = np.array([(grades < k).mean() for k in range(1, levels)]).clip(0.001, 0.999)
    thresholds, bend = np.maximum.accumulate(np.log(below / (1 - below)) + 1e-3 * np.arange(levels - 1)), np.full(levels - 1, 1e-8)
    for _ in range(rounds):
        scores = np.bincount(row, weights[column], len(texts))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = _sigmoid(edges[grades] - scores), _sigmoid(edges[grades + 1] - scores)
        chance = np.maximum(high - low, 1e-12)
        up, down = high * (1 - high) / chance, low * (1 - low) / chance  # slopes of log chance at either edge
        slope = np.bincount(column, ((up - down) / len(texts))[row], len(found))
        past += slope**2
        step = 0.3 / np.sqrt(past)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        pull = np.array([(down[grades == k].sum() - up[grades == k - 1].sum()) / len(texts) for k in range(1, levels)])
        bend += pull**2
        thresholds = np.maximum.accumulate(thresholds - 0.3 / np.sqrt(bend) * pull)
    used = np.flatnonzero(weights)
    return OrdinalModel(dict(zip(found[used].tolist(), weights[used].tolist())), thresholds)


def learn(docs: DataFrame, ratings: DataFrame, levels: int, id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """A model of the ``grade`` (0 to ``levels - 1``) that ``ratings`` gives to rows of ``docs``.

    At most ``SAMPLE`` rated rows are used, drawn by a hash of their id. Null grades are left out. Without two
    different grades the model has no weights.
    """
    rated = ratings.select(F.col(id_col).alias("_id"), F.col("grade").cast("int").alias("grade"))
    rated = rated.where("_id is not null and grade is not null").orderBy(F.xxhash64("_id"), "_id", "grade").limit(SAMPLE)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(rated), F.col("id") == F.col("_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, int] = {}
            hashed = [np.array(features(text, known), "<i4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["_id"], "grade": batch["grade"], "features": hashed})

    kind = rated.schema["_id"].dataType.simpleString()
    rows = rows.select("_id", "grade", "text").mapInPandas(run, f"id {kind}, grade int, features binary").toPandas()
    rows = rows.sort_values(["id", "grade"])
    if rows["grade"].nunique() < 2:
        return OrdinalModel({}, np.where(np.arange(1, levels) > rows["grade"].max(), 35.0, -35.0) if len(rows) else np.zeros(levels - 1))
    return fit([np.frombuffer(x, "<i4") for x in rows["features"]], rows["grade"].to_numpy(), levels)


def graded(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``score``, ``expected_grade``, ``p_1`` to the probability of the best grade.

    ``p_k`` is the probability of grade k or better. Null texts count as empty; an empty table gives no rows; other
    columns are ignored.
    """
    names = [f"p_{k}" for k in range(1, len(model.thresholds) + 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            scores = np.array([model.score(features(text, known)) for text in batch["text"]], float)
            if len(known) > REMEMBERED:
                known.clear()
            yield pd.DataFrame({"id": batch["id"], "score": scores} | dict(zip(names, model.tails(scores).T)))

    schema = ", ".join([f"id {rows.schema['id'].dataType.simpleString()}, score double", *(f"{n} double" for n in names)])
    expected: Column = reduce(lambda a, b: a + b, map(F.col, names))
    return rows.mapInPandas(run, schema).select(F.col("id").alias(id_col), "score", expected.alias("expected_grade"), *names)


def of_quality(docs: DataFrame, model: OrdinalModel, grade: int, chance: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` less the rows whose probability of ``grade`` or better is under ``chance``.

    Every row is judged by its own whole text, null as an empty one, so repeated rows stay or go together.
    """

    @F.pandas_udf("boolean")
    def good(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            scores = np.array([model.score(features(text, known)) for text in texts], float)
            if len(known) > REMEMBERED:
                known.clear()
            yield pd.Series(model.tails(scores)[:, grade - 1] >= chance)

    return docs.where(good(F.col(text_col)))
