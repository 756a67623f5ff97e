import random

import pytest

from tidemark.llm.mixing import mix_sources, repeat_mixed, source_targets


def _levels(sizes, weights, share, most):
    """Targets by repeated sharing, as one would do it by hand."""
    left, open_, target = share * sum(sizes), set(range(len(sizes))), {}
    while open_:
        unit = left / sum(weights[i % 3] for i in open_)
        full = {i for i in open_ if unit * weights[i % 3] > most * sizes[i]}
        for i in full or open_:
            target[i] = most * sizes[i] if full else unit * weights[i % 3]
        left -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return [target[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[10, 10, 10], [5, 100, 40, 0, 7], [1], [1000, 1, 1, 1]])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size bigint")
    found = [r.target for r in source_targets(rows).orderBy("source").collect()]
    assert found == pytest.approx(_levels(sizes, (5, 2, 1), 1.5, 2))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["hot", "hot", "hot", "b", "c", None])) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_sources_come_near_their_targets_and_reruns_agree(docs):
    mix, plan = mix_sources(docs)
    rows = mix.collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=60)
    assert all(r.taken <= 2 * r.size for r in rows)
    assert sorted(map(str, mix_sources(docs)[0].collect())) == sorted(map(str, rows))
    assert repeat_mixed(docs, plan).count() == sum(r.copies for r in rows)


def test_odd_rows(odd_docs, no_docs):
    mix, plan = mix_sources(odd_docs)
    assert mix.count() == odd_docs.count()
    assert {r.size for r in mix.collect()} == {9, 0, 5, 30_000}
    assert repeat_mixed(odd_docs, plan).schema == odd_docs.schema
    mix, plan = mix_sources(no_docs)
    assert mix.count() == repeat_mixed(no_docs, plan).count() == 0
