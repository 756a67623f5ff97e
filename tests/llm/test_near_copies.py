import random

import numpy as np
import xxhash

from tidemark.llm import near_copies
from tidemark.llm.near_copies import build_tree, fingerprint, keep_first_copies, link_forest, near_copy_groups, route


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two  three\nfour five".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert fingerprint(b"One two  three\nfour five") % 2 ** 64 == bits
    assert fingerprint(b"A b") % 2 ** 64 == xxhash.xxh64_intdigest("a b", 42) and fingerprint(b" \n") == 0


def _prints(n):
    """Random fingerprints, many with neighbours a few bits away."""
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2 ** 63, n, dtype=np.uint64)
    near = base[rng.integers(0, n, n)] ^ (np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64))
    return np.unique(np.concatenate([base, near, near ^ np.uint64(5)]))


def _groups(prints):
    root = np.arange(len(prints))
    for i, p in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 2):
            a, b = root[i], root[j]
            root[root == max(a, b)] = min(a, b)
    return root


def test_trees_lose_no_link():
    prints = _prints(700)
    assert (link_forest(prints, 2) == _groups(prints)).all()
    tree = build_tree(prints[::3], 60, 2)
    home = [set() for _ in prints]
    for leaf, part in route(tree, prints, 2):
        for p in np.searchsorted(prints, part):
            home[p].add(leaf)
    assert len(tree) > 3
    for i, p in enumerate(prints):
        assert all(home[i] & home[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 2))


def test_many_shards_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SHARD_ROWS", 300)
    monkeypatch.setattr(near_copies, "SAMPLE_PER_SHARD", 100)
    prints = _prints(500)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print bigint")
    found = {r.node: r.component for r in near_copies.link_fingerprints(rows, "print").collect()}
    truth = _groups(prints)
    own = [found.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len({*zip(own, truth.tolist())}) == len(set(own)) == len(set(truth.tolist()))


def test_a_dense_group_is_shared_out(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SHARD_ROWS", 100)
    bits = np.uint64(1) << np.arange(0, 60, 2, dtype=np.uint64)
    prints = np.unique(np.concatenate([bits, (bits[:, None] | bits).ravel()]))  # all near to each other by way of single bits
    met, own = (np.concatenate(x) for x in zip(*near_copies.meetings(prints, 5)))
    rooms = [set(met[own == p].tolist()) for p in prints]
    assert all(a & b for a in rooms for b in rooms) and np.bincount(met).max() < 0.6 * len(prints)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print bigint")
    assert {r.component for r in near_copies.link_fingerprints(rows, "print").collect()} == {1}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    text = [str(rng.random()) for _ in range(20_000)]
    changed = text.copy()
    changed[4000] = "other"
    rows = [(3, " ".join(text)), (7, " ".join(changed)), (5, " ".join(text)), (9, "something else entirely here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_copy_groups(docs).collect()} == {3: 3, 7: 3, 5: 3, 9: 9}
    assert sorted(r.doc_id for r in keep_first_copies(docs).collect()) == [3, 9]


def test_odd_rows(odd_docs, no_docs):
    rows = near_copy_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {2}
    kept = keep_first_copies(odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "5", "None"]
    assert near_copy_groups(no_docs).count() == keep_first_copies(no_docs).count() == 0
