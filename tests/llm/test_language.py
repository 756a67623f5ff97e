import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import language
from tidemark.llm import recurrent as R
from tidemark.llm.language import train_language_model, with_language_scores


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in two vocabularies, so that the words before tell which one follows."""
    rng = random.Random(7)
    vocabularies = [[f"{start}{i}" for i in range(60)] for start in "pq"]
    return [" ".join(rng.choice(rng.choice([v[:5], v])) for _ in range(rng.randrange(5, 80))) for v in vocabularies * 400]


def test_probabilities_of_the_next_word_sum_to_one():
    counts = np.array([40, 30, 9, 5, 5, 4, 3, 1])
    edges = R.class_edges(counts, 3)
    network = R.Network(R.new_weights(counts, edges, 6), edges, 0)
    lanes = R.in_lanes(np.tile([1, 2, 3, 0], 200), np.full(200, 4), 8)
    before = network.score(lanes, 200)[0]
    network.learn(lanes)
    assert network.score(lanes, 200)[0] > before + 1
    every = np.array([[1, 2, w] for w in range(8)]).ravel()
    start = network.score(R.in_lanes(np.array([1, 2]), np.array([2]), 1), 1)[0]
    assert np.exp(network.score(R.in_lanes(every, np.full(8, 3), 3), 8) - start).sum() == pytest.approx(1, abs=1e-4)


def test_lanes_do_not_change_scores():
    rng = np.random.default_rng(4)
    counts, sizes = np.arange(50, 0, -1), rng.integers(1, 300, 40)
    edges = R.class_edges(counts, 7)
    weights = R.new_weights(counts, edges)
    network = R.Network(weights._replace(words=rng.normal(0, 0.5, weights.words.shape).astype(np.float32)), edges, 3)
    tokens = rng.integers(0, 50, sizes.sum())
    alone = [network.score(R.in_lanes(t, np.array([len(t)]), 1), 1)[0] for t in np.split(tokens, np.cumsum(sizes)[:-1])]
    assert np.allclose(network.score(R.in_lanes(tokens, sizes, 6), 40), alone, rtol=1e-5)


def test_scoring_keeps_no_more_than_one_step():
    counts = np.arange(50, 0, -1)
    edges = R.class_edges(counts, 7)
    network = R.Network(R.new_weights(counts, edges), edges, 3)
    inputs, keep, state = np.zeros((64, 512), int), np.ones((64, 512), np.float32), np.zeros((512, R.UNITS), np.float32)
    tracemalloc.start()
    states = network._run(inputs, keep, state)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * states.nbytes


@pytest.mark.parametrize("known_words", [1 << 18, 20])
def test_scores_match_plain_counts_and_context_helps(spark, texts, odd_docs, known_words):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    learned, held_out = docs.filter("doc_id % 8 > 1"), docs.filter("doc_id % 8 <= 1")
    model = train_language_model(learned, vocabulary=100, known_words=known_words, share=1 / 4)
    counts = Counter(w for i, t in enumerate(texts) if i % 8 > 1 for w in [*words_of(t), None])
    n, v = sum(counts.values()), len(counts)

    def plain(text):
        return sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*words_of(text), None])

    found = with_language_scores(held_out, model).collect()
    assert model.tokens == n and len(found) == 200
    for row in found:
        assert row.base_score == pytest.approx(plain(texts[row.doc_id]))
        assert row.n_tokens == row.n_known == len(words_of(texts[row.doc_id])) + 1
    if known_words > 100:
        assert sum(r.score for r in found) > 0.93 * sum(r.base_score for r in found)
    odd = with_language_scores(odd_docs, model)
    assert odd.columns == ["doc_id", "source", "bucket", "n_tokens", "n_known", "base_score", "score"]
    assert all(math.isfinite(r.score) for r in odd.collect())
    assert sorted(r.base_score for r in odd.collect()) == pytest.approx(sorted(plain(d.text) for d in odd_docs.collect()))


@pytest.mark.parametrize("options", [{}, {"share": 1 / 7}])
def test_the_network_learns_from_every_text(spark, texts, monkeypatch, options):
    read = []
    monkeypatch.setattr(language, "_learned", lambda rows, model: read.extend(r.text for r in rows.collect()))
    train_language_model(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"), **options)
    assert sorted(t or "" for t in read) == sorted([*texts, ""])


def test_without_texts_all_words_are_new(spark, no_docs, odd_docs):
    model = train_language_model(no_docs)
    rows = with_language_scores(odd_docs, model).collect()
    assert model.tokens == 0 and all(r.n_known == 0 and r.base_score == 0 and math.isfinite(r.score) for r in rows)
    assert with_language_scores(no_docs, model).count() == 0
