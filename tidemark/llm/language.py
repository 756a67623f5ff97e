"""Log-probability of whole texts under a recurrent language model of the corpus.

Every word of the training texts is counted. The most frequent ones form the network's
vocabulary; the others share one entry, whose probability the network gives and their
counts divide, so each word of the corpus has a probability of its own. Counts of
frequent words are sent to all tasks, those of rare words are joined to the texts.

The network learns from all training texts, a share of them in each round. A round starts
all tasks from the same weights, lets each learn from its own texts, and averages what
they return, weighted by tokens.

Words are runs of anything but white space, lower-cased in ASCII; every text ends with an
end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import recurrent as R
from tidemark.llm.frames import free_name, written
from tidemark.llm.words import NOT_SPACE, block_words, text_blocks

#: Entries of the network's vocabulary, and words whose counts every task holds (16 bytes each).
VOCABULARY, KNOWN_WORDS = 2048, 1 << 18
#: Least rounds of learning, and the share of the training texts that each of them reads.
ROUNDS, SHARE = 4, 1 / 4
#: Tokens that run through the network together.
GROUP_TOKENS = 1_000_000
END, OTHER = 0, 1


class WordIndex:
    """Finds hashes in a sorted array: their leading bits lead to within a few places of them."""

    def __init__(self, hashes: np.ndarray):
        self.shift = np.uint64(44)
        self.first = np.searchsorted(hashes >> self.shift, np.arange((1 << 20) + 1, dtype=np.uint64))
        self.steps = int(np.diff(self.first).max())
        self.hashes = np.append(hashes, np.uint64(0xFFFFFFFFFFFFFFFF))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, whether the hash stands there)"""
        at = self.first[(hashes >> self.shift).astype(np.int64)]
        for _ in range(self.steps):
            at += self.hashes[at] < hashes
        return at, (self.hashes[at] == hashes) & (at < len(self.hashes) - 1)


@dataclass
class LanguageModel:
    """`hashes` (sorted), `counts` and `entries` describe the known words; `shared` is the mass of those outside the vocabulary."""

    hashes: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    weights: bytes
    like: R.Weights
    edges: np.ndarray
    end: int
    other: int
    end_count: int
    tokens: int
    types: int
    shared: int
    words: DataFrame | None

    def network(self) -> R.Network:
        return R.Network(R.unpack(self.weights, self.like), self.edges, self.end)

    def look_up(self, hashes: np.ndarray, index: WordIndex) -> tuple[np.ndarray, np.ndarray]:
        """(vocabulary entry, count) of words; the count is -1 where only the table of all words knows it."""
        at, known = index.find(hashes)
        at[~known] = len(self.hashes)
        return np.append(self.entries, self.other)[at], np.append(self.counts, -1)[at]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """(rows, hashes of all words, words of each row) for groups of whole texts; the text is the last column."""
    rows, hashes, sizes, waiting = [], [], [], 0
    for batch in batches:
        at = 0
        for block in text_blocks(batch.column(batch.num_columns - 1)):
            words, n = block_words(block, NOT_SPACE), len(block.edges) - 1
            rows.append(batch.slice(at, n).select(range(batch.num_columns - 1)))
            hashes.append(words.hash)
            sizes.append(np.bincount(words.text, minlength=n))
            at, waiting = at + n, waiting + len(words.hash)
            if waiting >= GROUP_TOKENS:
                yield pa.Table.from_batches(rows), np.concatenate(hashes), np.concatenate(sizes)
                rows, hashes, sizes, waiting = [], [], [], 0
    if rows:
        yield pa.Table.from_batches(rows), np.concatenate(hashes), np.concatenate(sizes)


def _sequences(entries: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries with the end token after each text, and their number per text."""
    return np.insert(entries, np.cumsum(sizes), end), sizes + 1


def count_words(texts: DataFrame) -> DataFrame:
    """(hash, n) of every word in a table whose only column is a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, _ in _groups(batches):
            found, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["hash", "n"])

    rows = texts.select(F.lit(0).alias("row"), F.col(texts.columns[0]))
    return rows.mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _most_frequent(words: DataFrame, limit: int) -> pa.Table:
    """Words above the frequency that at most `limit` words reach."""
    step = F.floor(F.log("n") * 50)
    total, least = 0, 0
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if total + row["count"] > limit:
            least = row.step + 1
            break
        total += row["count"]
    return words.filter(step >= least).toArrow()


def train_language_model(texts: DataFrame, text: str = "text", vocabulary: int = VOCABULARY, known_words: int = KNOWN_WORDS,
                         rounds: int = ROUNDS, share: float = SHARE) -> LanguageModel:
    """Counts all words of the texts and lets the network learn from every text.

    A round reads `share` of the texts; there are at least `rounds`, and as many as it takes to read all texts.
    Null texts are empty; without texts all words are equally new.
    """
    texts = texts.select(F.col(text).alias("text"))
    words, texts_n = written(count_words(texts), "language-words"), texts.count()
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = _most_frequent(words, known_words)
    hashes, counts = known.column("hash").to_numpy().view(np.uint64), known.column("n").to_numpy()
    order = np.lexsort((hashes, -counts))[:vocabulary - 2]
    listed = np.concatenate([[texts_n, tokens - counts[order].sum()], counts[order]])
    rank = np.argsort(-listed, kind="stable")
    entry = np.argsort(rank)
    entries = np.full(len(hashes), entry[OTHER])
    entries[order] = entry[2:]
    edges = R.class_edges(listed[rank])
    weights = R.new_weights(listed[rank], edges)
    sort = np.argsort(hashes)
    model = LanguageModel(
        hashes[sort], counts[sort], entries[sort], weights.pack(), weights, edges, int(entry[END]), int(entry[OTHER]), texts_n,
        tokens + texts_n, types + (texts_n > 0), int(tokens - counts[order].sum()) + types - len(order) + 1, None)
    shares = max(1, round(1 / share))
    bucket = F.pmod(F.xxhash64("text"), F.lit(shares))
    for number in range(max(rounds, shares)):
        model.weights = _learned(texts.filter(bucket == number % shares), model) or model.weights
    model.words = words
    return model


def _learned(texts: DataFrame, model: LanguageModel) -> bytes | None:
    """Weights after every task has learned from its texts, averaged in two steps so that no task holds more than one sum."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, index, seen = model.network(), WordIndex(model.hashes), 0
        for _, hashes, sizes in _groups(batches):
            tokens, sizes = _sequences(model.look_up(hashes, index)[0], sizes, model.end)
            network.learn(R.in_lanes(tokens, sizes, R.learning_lanes(len(tokens))))
            seen += len(tokens)
        if seen:
            yield pa.RecordBatch.from_pydict({"weights": pa.array([network.w.pack()], pa.binary()), "seen": [seen]})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0.0, 0
        for batch in batches:
            for weights, n in zip(batch.column(0), batch.column(1).to_pylist()):
                total = total + np.frombuffer(weights.as_buffer(), "<f4").astype(np.float64) * n
                seen += n
        if seen:
            yield pa.RecordBatch.from_pydict({"weights": pa.array([(total / seen).astype("<f4").tobytes()], pa.binary()), "seen": [seen]})

    schema = "weights binary, seen bigint"
    rows = texts.select(F.lit(0).alias("row"), "text")
    found = rows.mapInArrow(learn, schema).repartition(16).mapInArrow(average, schema).repartition(1).mapInArrow(average, schema).first()
    return bytes(found.weights) if found else None


def with_language_scores(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replaces every whole text by its length and its log10 probabilities.

    New columns: `n_tokens` and `n_known` (tokens, and those among them that the training texts
    hold), `base_score` (every word by its own smoothed count) and `score` (the network's).
    Null texts are empty and hold the end token only; repeated rows are scored like others.
    Other columns stay, but for those with the names of new ones.
    """
    added = T._parse_datatype_string("n_tokens bigint, n_known bigint, base_score double, score double").fields
    names = {f.name for f in added} | {text.lower()}
    kept = docs.select([c for c in docs.columns if c.lower() not in names])
    row, rare = free_name(docs, "row_key"), free_name(docs, "rare_words")
    schema = T.StructType([*kept.schema.fields, *added, *T._parse_datatype_string(f"{row} bigint, {rare} array<bigint>").fields])
    arrays, words = LanguageModel(**{**model.__dict__, "words": None}), model.words
    everything = np.log10(model.tokens + model.types + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, index = arrays.network(), WordIndex(arrays.hashes)
        number = TaskContext.get().partitionId() << 40
        for rows, hashes, sizes in _groups(batches):
            entries, counts = arrays.look_up(hashes, index)
            own = np.repeat(np.arange(len(sizes)), sizes)
            tokens, lengths = _sequences(entries, sizes, arrays.end)
            smoothed = np.log10(np.maximum(counts, 0) + 1.0)
            outside = entries == arrays.other
            base = np.bincount(own, smoothed, len(sizes)) + np.log10(arrays.end_count + 1) - lengths * everything
            inside = np.bincount(own[outside], smoothed[outside] - np.log10(arrays.shared), len(sizes))
            found = network.score(R.in_lanes(tokens, lengths, R.LANES), len(sizes)) / np.log(10) + inside
            known = np.bincount(own, counts > 0, len(sizes)).astype(np.int64) + (arrays.end_count > 0)
            missing = counts < 0
            offsets = np.concatenate([[0], np.cumsum(np.bincount(own[missing], minlength=len(sizes)))]).astype(np.int32)
            keys = number + np.arange(len(sizes))
            number += len(sizes)
            yield from pa.Table.from_arrays(
                [*rows.columns, pa.array(lengths), pa.array(known), pa.array(base), pa.array(found), pa.array(keys),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[missing].view(np.int64)))], names=schema.names).combine_chunks().to_batches()

    scored = written(docs.select(*kept.columns, F.col(text).alias("text")).mapInArrow(score, schema), "language-scores")
    found = scored.select(F.col(row).alias("own"), F.explode(rare).alias("hash")).join(words, "hash").groupBy("own").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    joined = scored.join(found, scored[row] == found["own"], "left")
    gain = F.coalesce("gain", F.lit(0.0))
    return joined.select(*kept.columns, "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                         (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))
