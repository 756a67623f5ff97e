"""Toxic spans and document scores from a linear-chain conditional random field.

The chain labels every word clean or toxic. It is learned from labelled tokens,
which come from labelled documents: a word is a toxic token where its document is
toxic and the word stands in toxic documents far more often than chance allows.
Occurrences count once per pair of neighbours, so copies of one document are not
taken for evidence. Forward-backward marginals then give each word's probability.
A document's score comes from their sum and their share of the text by a logistic
curve: one doubtful word in a long text weighs little, the same in a short one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.frames import with_columns
from tidemark.llm.words import Block, Words, block_words, text_blocks


#: In training, chances are computed for about this many words at a time.
PIECE_WORDS = 1 << 18


class ToxicityModel(NamedTuple):
    """exp of the chain's weights: `odds` per known word hash and `default` for others, `steps` between states.

    `curve` weighs a constant and the two document features.
    """

    known: np.ndarray
    odds: np.ndarray
    default: float
    steps: np.ndarray
    curve: np.ndarray


def _running(steps: np.ndarray) -> np.ndarray:
    """The row vector (1, 1) after each of n 2 x 2 matrices, scaled to sum 1.

    The sequence is cut into rows of about sqrt(n) matrices that advance together:
    first the product of each row, then the vectors that enter the rows, then all steps.
    """
    n = len(steps)
    width = int(np.sqrt(n)) + 1
    rows = -(-n // width)
    cut = np.tile(np.eye(2), (rows * width, 1, 1))
    cut[:n] = steps
    cut = cut.reshape(rows, width, 2, 2).transpose(1, 2, 3, 0).copy()
    (a, b), (c, d) = np.ones((2, rows)) * [[1], [0]], np.ones((2, rows)) * [[0], [1]]
    for (p, q), (r, s) in cut:
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    entering, x = np.empty((2, rows)), 0.5
    for i, (p, q, r, s) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        entering[:, i] = x, 1 - x
        x, y = x * p + (1 - x) * r, x * q + (1 - x) * s
        x /= x + y
    out, (x, y) = np.empty((width, 2, rows)), entering
    for k, ((p, q), (r, s)) in enumerate(cut):
        x, y = x * p + y * r, x * q + y * s
        scale = 1 / (x + y)
        x, y = x * scale, y * scale
        out[k] = x, y
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(odds: np.ndarray, steps: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and of each pair of states with the word before it.

    `odds` are the words' own odds and `first` marks where a new text begins.
    """
    moves = np.where(first[:, None, None], 1.0, steps) * np.stack([np.ones_like(odds), odds], axis=1)[:, None, :]
    forward = _running(moves)
    backward = np.full((len(odds), 2), 0.5)
    backward[:-1] = _running(moves[:0:-1].transpose(0, 2, 1))[::-1]
    both = forward * backward
    before = np.concatenate([[[0.5, 0.5]], forward[:-1]])
    pairs = before[:, :, None] * moves * backward[:, None, :]
    return both[:, 1] / both.sum(axis=1), pairs / pairs.sum(axis=(1, 2), keepdims=True)


def toxic_tokens(words: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Token labels: in toxic texts, the words that are significantly tied to them."""
    middle = np.flatnonzero(text[:-2] == text[2:]) + 1
    bad = toxic[text[middle]].astype(np.uint64)
    context = (words[middle - 1] * np.uint64(3) ^ words[middle + 1]) * np.uint64(0x9E3779B97F4A7C15) + bad
    once = middle[np.unique(context ^ words[middle], return_index=True)[1]]
    known, own = np.unique(words[once], return_inverse=True)
    bad = np.bincount(own, toxic[text[once]], len(known))
    total = np.bincount(own, minlength=len(known)).astype(float)
    base, rate = bad.sum() / max(1, len(once)), bad / total
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.where(bad > 0, bad * np.log(rate / base), 0) + np.where(bad < total, (total - bad) * np.log((1 - rate) / (1 - base)), 0)
    marked = known[(rate > 0.5) & (surprise > np.log(max(1, len(known))) + 1)]
    return np.isin(words, marked) & toxic[text].astype(bool)


def _pieces(text: np.ndarray) -> Iterator[slice]:
    """Ranges of whole texts with about PIECE_WORDS words each, or one longer text."""
    ends, start = np.append(np.flatnonzero(np.diff(text)) + 1, len(text)), 0
    while start < len(text):
        end = int(ends[min(np.searchsorted(ends, start + PIECE_WORDS), len(ends) - 1)])
        yield slice(start, end)
        start = end


def _fit_chain(words: np.ndarray, text: np.ndarray, truth: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Known words, their odds, other words' odds and the steps, by regularised likelihood."""
    known, own, count = np.unique(words, return_inverse=True, return_counts=True)
    common = count >= 3
    slot = np.where(common[own], np.cumsum(common)[own], 0)  # slot 0: all rare words together
    first = np.concatenate([[True], text[1:] != text[:-1]])
    state = truth.astype(int)
    seen = np.bincount((state[:-1] * 2 + state[1:])[~first[1:]], minlength=4)
    slots = int(common.sum()) + 1
    aim = np.concatenate([np.bincount(slot, truth, slots), [truth.sum()], seen[1:]])
    weight, speed, last = np.zeros(len(aim)), np.full(len(aim), 0.5), np.zeros(len(aim))
    weight[slots] = np.log((truth.sum() + 1) / len(truth))
    pieces = list(_pieces(text))
    for _ in range(rounds):  # each weight's step grows while its slope keeps its sign
        steps = np.exp([[0, weight[-3]], [weight[-2], weight[-1]]])
        expected = np.zeros(len(aim))
        for piece in pieces:
            chance, pairs = marginals(np.exp(weight[:slots][slot[piece]] + weight[slots]), steps, first[piece])
            expected += np.concatenate([np.bincount(slot[piece], chance, slots), [chance.sum()], pairs[~first[piece]].sum(axis=0).ravel()[1:]])
        slope = aim - expected - 0.05 * weight
        same = slope * last
        speed = np.clip(np.where(same > 0, speed * 1.2, np.where(same < 0, speed * 0.5, speed)), 1e-6, 1)
        last = np.where(same < 0, 0, slope)
        weight += speed * np.sign(last)
    steps = np.exp([[0, weight[-3]], [weight[-2], weight[-1]]])
    return known[common], np.exp(weight[1:slots] + weight[slots]), float(np.exp(weight[0] + weight[slots])), steps


def _features(chance: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """A constant, and how many toxic words each text has and what share they are, as logarithms.

    Chances below a tenth count as none, or ordinary words would add up in very long texts.
    """
    expected = np.bincount(text, np.where(chance >= 0.1, chance, 0), texts) + 0.02
    return np.stack([np.ones(texts), np.log(expected), np.log(expected / (np.bincount(text, minlength=texts) + 5))], axis=1)


def _fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method."""
    curve = np.zeros(features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))
        bend = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(curve))
        curve += np.linalg.solve(bend, features.T @ (toxic - chance) - 0.1 * curve)
    return curve


def fit_toxicity(words: np.ndarray, text: np.ndarray, toxic: np.ndarray, rounds: int = 60) -> ToxicityModel:
    """A model from word hashes; `text` numbers each word's document and `toxic` labels the documents."""
    truth = toxic_tokens(words, text, toxic)
    model = ToxicityModel(*_fit_chain(words, text, truth, rounds), np.zeros(3))
    chance = np.concatenate([_word_chances(model, words[piece], text[piece]) for piece in _pieces(text)])
    return model._replace(curve=_fit_curve(_features(chance, text, len(toxic)), toxic))


def _word_chances(model: ToxicityModel, words: np.ndarray, text: np.ndarray) -> np.ndarray:
    odds = np.full(len(words), model.default)
    if len(model.known):
        at = np.minimum(np.searchsorted(model.known, words), len(model.known) - 1)
        odds = np.where(model.known[at] == words, model.odds[at], odds)
    return marginals(odds, model.steps, np.concatenate([[True], text[1:] != text[:-1]]))[0]


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic",
                   max_labelled: int = 5000) -> ToxicityModel:
    """A model from all words of at most `max_labelled` labelled documents, chosen by a hash of their id.

    Null labels and labels without a document are ignored.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
    ).orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, texts = block_words(block), len(block.edges) - 1
                cuts = np.searchsorted(words.text, np.arange(texts + 1))
                own = [words.hash[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                part = batch.slice(block.first, texts)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(own, pa.binary())],
                                                 names=["id", "label", "words"])

    schema = T.StructType([rows.schema["id"], rows.schema["label"], T.StructField("words", T.BinaryType())])
    found = rows.select("id", "text", "label").mapInArrow(hashes, schema).toArrow().sort_by([("id", "ascending")])
    sequences = found["words"].to_pylist()
    words = np.frombuffer(b"".join(sequences), np.uint64)
    if len(words) < 3:
        raise ValueError("no labelled documents to learn from")
    text = np.repeat(np.arange(len(sequences)), [len(s) // 8 for s in sequences])
    return fit_toxicity(words, text, found["label"].to_numpy())


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score", spans: str = "offending") -> DataFrame:
    """Adds the score (0 to 1, higher is more toxic) of every whole text and its offending spans.

    Spans are arrays of (start, end) in code points, end exclusive: runs of words that
    are toxic with a chance of one half or more, in texts that score as much. Texts
    without words, null ones included, have the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        scores, found = [], []
        for block in text_blocks(batch.column(text)):
            words, texts = block_words(block), len(block.edges) - 1
            chance = _word_chances(shared.value, words.hash, words.text) if len(words.hash) else np.empty(0)
            part = 1 / (1 + np.exp(-np.clip(_features(chance, words.text, texts) @ shared.value.curve, -30, 30)))
            scores.append(part)
            found += _spans(block, words, np.flatnonzero((chance >= 0.5) & (part[words.text] >= 0.5)))
        return [np.concatenate(scores), found]

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    return with_columns(docs, [T.StructField(score, T.DoubleType()), T.StructField(spans, T.ArrayType(span))], compute)


def _spans(block: Block, words: Words, bad: np.ndarray) -> list[list[dict]]:
    """Runs of neighbouring words `bad` of each text, as code point ranges."""
    own: list[list[dict]] = [[] for _ in block.edges[1:]]
    breaks = np.flatnonzero((np.diff(bad) > 1) | (np.diff(words.text[bad]) > 0)) + 1
    for run in np.split(bad, breaks) if len(bad) else []:
        text = words.text[run[0]]
        begin, start, end = block.edges[text], words.start[run[0]], words.end[run[-1]]
        first = len(block.data[begin:start].tobytes().decode())
        own[text].append({"start": first, "end": first + len(block.data[start:end].tobytes().decode())})
    return own
