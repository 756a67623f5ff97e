import random

from tidemark.llm.components import connected_components


def test_chains_stars_and_rings(spark):
    rng = random.Random(6)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((1000, i) for i in range(1001, 1300)), (1, 2), (2, 3), (3, 1), (5, 5), (None, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert {found[i] for i in chain if i != 100} == {100}
    assert {found[i] for i in range(1001, 1300)} == {1000}
    assert found[2] == found[3] == 1 and 5 not in found and 8 not in found
