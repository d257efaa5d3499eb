"""Runnable jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.llm import (clustering, divergence, exact_dedup, jaccard, language_model, mixing, neighbours, packing, quality,
                             repeats, sharding, simhash, token_counts)

#: Grades of a document, worst first; documents of the best are kept.
TOXIC, POOR, GOOD = 0, 1, 2

#: The tree that budgets flow through.
TREE = ("domain", "lang", "source")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``grade`` from the labels. A missing label leaves the grade open unless the other one settles it."""
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when((F.col("toxic") == 0) & (F.col("quality") == 0), POOR)
        .when((F.col("toxic") == 0) & (F.col("quality") == 1), GOOD)
    )
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", grade.alias("grade"))


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, the probabilities behind it, and whether it would be kept."""
    docs = documents(spark, data_dir)
    model = quality.learn(docs, ratings(spark, data_dir), levels=3)
    return quality.graded(docs, model).withColumn("kept", F.col(f"p_{GOOD}") >= 0.5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_groups(documents(spark, data_dir), shingle=3, radius=3)


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_pieces(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def with_tokens(docs: DataFrame) -> DataFrame:
    """``docs`` as id, ``domain``, ``lang``, ``source`` and ``tokens``; a domain is what a source's name begins with."""
    counts = token_counts.count_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), carry=("lang", "source"))
    return counts.select("doc_id", F.regexp_extract("source", "^[^0-9]*", 0).alias("domain"), "lang", "source",
                         F.col("n_tokens").alias("tokens"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mixture of the corpus' own size in which small sources weigh more."""
    return mixing.mixture(with_tokens(documents(spark, data_dir)), TREE, "tokens")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes that keep equal texts together."""
    placed = sharding.balanced_shards(documents(spark, data_dir), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 4096 tokens."""
    return packing.packed(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), capacity=4096, end=1)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return neighbours.nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    return exact_dedup.mark_copies(documents(spark, data_dir))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them, drawn by id, is kept out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.scores(documents(spark, data_dir), held_out)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier document holds."""
    cut = repeats.without_repeats(documents(spark, data_dir), window=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off."""
    return divergence.audit(documents(spark, data_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector among 40 after five rounds."""
    return clustering.clusters(spark.read.parquet(f"{data_dir}/embeddings.parquet"), k=40, rounds=5, size=64)


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their five-word shingles."""
    return jaccard.jaccard_groups(documents(spark, data_dir), width=5, percent=80)
