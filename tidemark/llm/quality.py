"""Quality scores by nearest-neighbour voting among labelled documents.

Every document becomes a short latent-semantic vector: TF-IDF weights of its
terms, reduced by a singular value decomposition that is fitted on labelled
documents. The labelled vectors are few by construction (`max_labelled`), so
they are broadcast; each task multiplies its documents' vectors with all of
them in blocks, and the most similar ones vote with their similarity.

Terms are hashed words, marks for a word that repeats its predecessor, and
three-character patterns of upper case, lower case, digits, spaces and the
single punctuation marks, which carry layout and spelling habits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.frames import free_name, with_columns
from tidemark.llm.words import Block, block_words, text_blocks

WORD_TERMS, PATTERN_TERMS = 1024, 2048
TERMS = WORD_TERMS + PATTERN_TERMS + 1

_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_marks = [b for b in range(128) if not chr(b).isalnum()]
_KINDS[_marks] = 3 + np.arange(len(_marks)) % 61
_PATTERN = (np.arange(1 << 18) * 40503 % 65521 % PATTERN_TERMS).astype(np.int16)


class QualityModel(NamedTuple):
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float


def term_counts(block: Block) -> np.ndarray:
    """Dense counts of every term in every text of a block."""
    texts = len(block.edges) - 1
    words = block_words(block)
    counts = np.bincount(words.text * TERMS + (words.hash % np.uint64(WORD_TERMS)).astype(np.int64), minlength=texts * TERMS)
    again = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    counts += np.bincount(words.text[1:][again] * TERMS + TERMS - 1, minlength=texts * TERMS)
    if len(block.data) > 2:
        kind = _KINDS[block.data]
        pattern = _PATTERN[kind[:-2] * 4096 + kind[1:-1] * 64 + kind[2:]]
        text = np.repeat(np.arange(texts), np.diff(block.edges))
        whole = text[:-2] == text[2:]
        counts += np.bincount(text[:-2][whole] * TERMS + WORD_TERMS + pattern[whole], minlength=texts * TERMS)
    return counts.reshape(texts, TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]
    return rows


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    rows = np.sqrt(counts, dtype=np.float32, casting="unsafe")
    rows *= idf
    return _unit(rows)


def fit_quality(counts: np.ndarray, labels: np.ndarray, dimensions: int = 32, neighbours: int = 15) -> QualityModel:
    """Latent-semantic axes and vectors of labelled texts, given their term counts."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _weighted(counts, idf)
    axes = np.random.default_rng(42).standard_normal((rows.shape[1], dimensions + 10)).astype(np.float32)
    for _ in range(8):  # subspace iteration: the leading right singular vectors, without a square matrix of all terms
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    turn = np.linalg.svd(rows @ axes, full_matrices=False)[2][:dimensions].T
    axes = np.ascontiguousarray(axes @ turn)
    return QualityModel(idf, axes, _unit(rows @ axes), labels.astype(np.float32), min(neighbours, len(labels)), float(labels.mean()))


def vote(model: QualityModel, block: Block) -> np.ndarray:
    """Score of every text: the neighbours' labels weighted by their cosine. A text without terms gets the labels' mean."""
    vectors = _unit(_weighted(term_counts(block), model.idf) @ model.axes)
    cosines = vectors @ model.vectors.T
    nearest = np.argpartition(-cosines, model.neighbours - 1, axis=1)[:, :model.neighbours]
    weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** 8
    total = weight.sum(axis=1)
    score = (weight * model.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
    return np.where(total > 1e-9, np.clip(score, 0, 1), model.prior)


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
                  max_labelled: int = 4000) -> QualityModel:
    """A model from at most `max_labelled` labelled documents, chosen by a hash of their id.

    Only term counts of fixed size reach the driver, never texts. Null labels and
    labels without a document are ignored.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
    ).orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = batch.slice(block.first, len(block.edges) - 1)
                counts = [row.tobytes() for row in np.minimum(term_counts(block), 65535).astype(np.uint16)]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(counts, pa.binary())],
                                                 names=["id", "label", "counts"])

    schema = T.StructType([rows.schema["id"], rows.schema["label"], T.StructField("counts", T.BinaryType())])
    found = rows.select("id", "text", "label").mapInArrow(count, schema).toArrow().sort_by([("id", "ascending")])
    if not len(found):
        raise ValueError("no labelled documents to learn from")
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.uint16).reshape(-1, TERMS)
    return fit_quality(counts, found["label"].to_numpy())


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds the score (0 to 1, higher is better) of every whole text; null texts count as empty and get the labels' mean."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        return [np.concatenate([vote(shared.value, block) for block in text_blocks(batch.column(text))])]

    return with_columns(docs, [T.StructField(score, T.DoubleType())], compute)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of `docs` whose score reaches `least`, columns unchanged."""
    score = free_name(docs, "score")
    return with_quality(docs, model, text, score).filter(F.col(score) >= least).select(docs.columns)
