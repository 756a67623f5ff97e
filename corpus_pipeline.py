"""A corpus from raw documents to packed training sequences, stage by stage.

    STAGES            (name, function) in order
    run(spark, folder) applies them all to the folder's documents

Each stage takes (spark, docs, folder) and returns a table that is written before the
next one reads it, so a lost executor never repeats an earlier stage. All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jobs, mixing, near_copies, packing, pii, quality
from tidemark.llm.frames import table, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score, learned from all labels, is 0.3 or more."""
    return quality.keep_good(docs, quality.train_quality(docs, table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits or fewer."""
    return near_copies.keep_first_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind; n_chars follows the new text."""
    redacted = pii.redact_pii(docs, pii.train_pii(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_mixed(docs, mixing.mix_sources(docs)[1])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack_texts(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the folder's documents after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
