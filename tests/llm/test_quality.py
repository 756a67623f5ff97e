import random

import pytest

from tidemark.llm.quality import keep_good, train_quality, with_quality


def _texts(n, seed):
    """Made-up prose, and made-up shouting for every third text."""
    rng = random.Random(seed)
    words = ["river", "stone", "under", "light", "carries", "the", "old", "of", "a", "bridge"]
    for i in range(n):
        own = [rng.choice(words) for _ in range(40)]
        yield (i + seed * 10_000, " ".join(w.upper() + "!!" for w in own) if i % 3 == 0 else " ".join(own) + ".", int(i % 3 != 0))


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(list(_texts(150, 1)), "doc_id bigint, text string, quality int")
    return train_quality(rows.drop("quality"), rows.select("doc_id", "quality"))


def test_new_texts_are_told_apart(spark, model):
    rows = spark.createDataFrame(list(_texts(90, 2)), "doc_id bigint, text string, quality int")
    assert all((r.score >= 0.3) == r.quality for r in with_quality(rows, model).collect())


def test_odd_rows_get_a_score_and_keep_their_columns(odd_docs, no_docs, model):
    scored = with_quality(odd_docs, model, score="quality_score")
    assert scored.columns == [*odd_docs.columns, "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in scored.collect()) and scored.count() == odd_docs.count()
    assert keep_good(odd_docs, model, least=0.0).schema == odd_docs.schema
    assert with_quality(no_docs, model).count() == 0


def test_training_needs_labels(odd_docs):
    with pytest.raises(ValueError):
        train_quality(odd_docs, odd_docs.sparkSession.createDataFrame([(1, None)], "doc_id bigint, quality int"))
