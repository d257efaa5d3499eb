"""A corpus made ready for training: graded, deduplicated, mixed and packed.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the one before it kept. ``run`` applies them
to the table ``documents`` of a data folder, storing what each stage returns in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlake.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from supportlake.session import workspace


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a model of the labelled ones finds toxic or poor."""
    model = quality.learn(docs, jobs.ratings(spark, data_dir), levels=3)
    return quality.of_quality(docs, model, jobs.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_copies(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Brings sources to their target weights; documents of small sources may repeat."""
    return mixing.mixed(docs, mixing.mixture(jobs.with_tokens(docs), jobs.TREE, "tokens"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's pieces in training sequences."""
    return packing.packed(docs, jobs.tokenizer_file("word_bpe_49k.json"), capacity=4096, end=1)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    folder = workspace(spark, "corpus")
    docs = jobs.documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
