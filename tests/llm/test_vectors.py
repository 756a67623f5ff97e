import numpy as np
import pytest

from tidemark.llm import neighbours, vector_copies
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.vector_copies import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, bucket string"
ODD = [(9001, None, 1, "a"), (9002, [0.0] * 16, 1, "b"), (9003, [None] + [1.0] * 15, 1, "c"), (9004, [float("nan")] * 16, 1, "d"),
       (9005, [float("inf")] + [1.0] * 15, 1, "e"), (9006, [1.0, 2.0], 1, "f")]


@pytest.fixture(scope="module")
def points():
    """Random vectors of different lengths, a third of them close to one of the others or equal to it."""
    rng = np.random.default_rng(3)
    base = rng.standard_normal((600, 16))
    near = base[rng.integers(0, 30, 300)] + rng.standard_normal((300, 16)) * 0.08 * (np.arange(300) % 3 > 0)[:, None]
    return np.concatenate([base, near]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, points):
    return spark.createDataFrame([(i, p.tolist(), 0, "z") for i, p in enumerate(points)] + ODD, SCHEMA)


@pytest.mark.parametrize("part_rows", [8192, 40])
def test_links_and_groups_equal_brute_force(table, points, monkeypatch, part_rows):
    monkeypatch.setattr(vector_copies, "PART_ROWS", part_rows)
    monkeypatch.setattr(vector_copies, "CELL_ROWS", 200)
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(unit))
    for _ in range(20):
        root = np.where(linked, root[None], len(root)).min(axis=1)
    rows = {r.vec_id: r for r in near_vectors(table).collect()}
    assert len(rows) == len(points) + len(ODD)
    truth, found = linked.sum(axis=1) - 1, np.array([rows[i].n_links for i in range(len(points))])
    assert (found <= truth).all() and found.sum() >= 0.98 * truth.sum()
    assert np.mean([rows[i].component_id == root[i] for i in range(len(points))]) > 0.98
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True) for i, *_ in ODD)


def test_neighbours_equal_brute_force(table, points, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 20)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 128)
    products, hits = points.astype(float) @ points.astype(float).T, 0
    rows = nearest_neighbours(table, lambda i: i % 20 == 0, k=5).collect()
    for query in range(0, len(points), 20):
        own = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(products[query, r.vec_id], abs=1e-12) for r in own)
        order = np.lexsort([np.arange(len(points)), -products[query]])
        hits += len({r.vec_id for r in own} & set(order[order != query][:5].tolist()))
    assert hits >= 0.9 * 5 * len(range(0, len(points), 20)) and not {r.vec_id for r in rows} & {i for i, *_ in ODD}


def test_repeated_rows_take_no_places(table):
    once, twice = (sorted(nearest_neighbours(t, lambda i: i % 20 == 0, k=5).collect()) for t in (table, table.unionByName(table)))
    assert once == twice and len(once) == 5 * 45


def test_no_vectors(spark):
    for rows in ([], ODD[:4]):
        none = spark.createDataFrame(rows, SCHEMA)
        assert near_vectors(none).count() == len(rows)
        assert nearest_neighbours(none, lambda i: i % 20 == 0).count() == 0


def test_rare_lengths_are_compared_among_themselves(spark, table):
    short = [(8000 + 20 * i, [float(x), 1.0], 1, "s") for i, x in enumerate([2, 2, 5, -4])]
    both = table.unionByName(spark.createDataFrame(short, SCHEMA))
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(both).collect()}
    assert [found[i] for i, *_ in short] == [(2, 8000), (2, 8000), (2, 8000), (0, 8060)]
    rows = [r for r in nearest_neighbours(both, lambda i: i % 20 == 0, k=5).collect() if r.query_id == 8000]
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 8040, 11.0), (2, 8020, 5.0), (3, 9006, 4.0), (4, 8060, -7.0)]
