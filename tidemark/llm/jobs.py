"""Corpus jobs: each reads the tables of a corpus folder and returns one operator's results per document or vector."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    language,
    mixing,
    near_copies,
    neighbours,
    packing,
    phrases,
    pii,
    quality,
    token_files,
    toxicity,
    vector_copies,
)
from tidemark.llm.frames import table
from tidemark.session import new_work_dir


def _fold(folds: int) -> Column:
    """Stable fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 0 of 5: doc_id, held_out, score, predicted."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, table(spark, folder, "labels").filter(_fold(5) != 0))
    return quality.with_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2, 1 in turn and repeats none over twice."""
    return mixing.mix_sources(table(spark, folder, "documents"))[0]


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"))


def tokenizer_file(path: str | None = None) -> str:
    """Content of a tokenizer file, by default the lower-case word tokenizer in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def token_file_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the corpus as token files and reads from them where every document starts, its length and its checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file(tokenizer), end_id=1)
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 512 to 8192 tokens."""
    return packing.pack_texts(table(spark, folder, "documents"), tokenizer_file(tokenizer))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 1 of 3: doc_id, held_out, score, predicted, offending."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels").filter(_fold(3) != 1))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the checked spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pii.with_pii(docs, pii.train_pii(docs)).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), lambda vec_id: vec_id % 20 == 0)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more."""
    return vector_copies.near_vectors(table(spark, folder, "embeddings"))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of those outside fold 2 of 7, and under plain word counts."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = language.train_language_model(docs.filter(_fold(7) != 2))
    return language.with_language_scores(docs, model).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
