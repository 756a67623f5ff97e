import itertools
import random

import numpy as np

from tidemark.llm import toxicity
from tidemark.llm.toxicity import marginals, train_toxicity, with_toxicity


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    odds, steps = rng.gamma(1, 1, 9), rng.gamma(1, 1, (2, 2))
    first = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    total, toxic = 0.0, np.zeros(9)
    for states in itertools.product((0, 1), repeat=9):
        weight = np.prod(odds ** states) * np.prod([steps[a, b] for a, b, new in zip(states, states[1:], first[1:]) if not new])
        total, toxic = total + weight, toxic + weight * np.array(states)
    assert np.allclose(marginals(odds, steps, first)[0], toxic / total)


def _texts(n, seed):
    """Made-up texts; every fourth has made-up insults in new surroundings."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "ter", "un") for b in ("ra", "sen", "dol", "vi", "pe")]
    for i in range(n):
        own = [rng.choice(words) for _ in range(60)]
        for _ in range(4 if i % 4 == 0 else 0):
            own[rng.randrange(60)] = rng.choice(["blorf", "snarg"])
        yield i + seed * 10_000, " ".join(own), int(i % 4 == 0)


def test_long_texts_are_learned_from(spark):
    long = [(i, f"{text} {' '.join(text.split()[::-1] * 40)}", toxic) for i, text, toxic in _texts(120, 3)]
    known = spark.createDataFrame(long, "doc_id bigint, text string, toxic int")
    model = train_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"))
    assert all((row.score >= 0.5) == row.toxic for row in with_toxicity(known, model).collect())


def test_words_of_late_clean_texts_are_known():
    text, toxic = np.repeat(np.arange(100), 20), (np.arange(100) < 10).astype(int)
    words = np.random.default_rng(6).integers(1, 30, len(text)).astype(np.uint64)
    words[text >= 80] += np.uint64(100)
    assert set(range(101, 130)) <= set(toxicity.fit_toxicity(words, text, toxic, rounds=5).known.tolist())


def test_pieces_do_not_change_the_model(monkeypatch):
    rng = np.random.default_rng(4)
    text, toxic = np.repeat(np.arange(90), 40), (np.arange(90) % 3 == 0).astype(int)
    words = rng.integers(1, 30, len(text)).astype(np.uint64)
    words[(toxic[text] == 1) & (rng.random(len(text)) < 0.1)] = 99
    whole = toxicity.fit_toxicity(words, text, toxic, rounds=10)
    monkeypatch.setattr(toxicity, "PIECE_WORDS", 100)
    assert all(np.allclose(a, b) for a, b in zip(whole, toxicity.fit_toxicity(words, text, toxic, rounds=10)))


def test_toxic_texts_are_found_with_their_spans(spark, odd_docs, no_docs):
    known = spark.createDataFrame(list(_texts(240, 1)), "doc_id bigint, text string, toxic int")
    model = train_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"))
    new = spark.createDataFrame(list(_texts(80, 2)), "doc_id bigint, text string, toxic int")
    for row in with_toxicity(new, model).collect():
        assert (row.score >= 0.7) == row.toxic
        marked = " ".join(row.text[s.start:s.end] for s in row.offending).split()
        assert sorted(marked) == sorted(w for w in row.text.split() if w in ("blorf", "snarg"))
    odd = with_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(r.score < 0.7 and not r.offending for r in odd)
    assert with_toxicity(no_docs, model).count() == 0
