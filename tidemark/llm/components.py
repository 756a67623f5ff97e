"""Connected components: of a link table by alternating star contractions, of a task's own links by union."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import written


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: every node's larger neighbours, then its smaller ones, move to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("root"))
    large = both.filter("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
    least = large.groupBy("node").agg(F.min("low").alias("root"))
    moved = large.join(least, "node").filter("low <> root").select(F.col("low").alias("node"), F.col("root").alias("low"))
    return moved.unionByName(least.withColumnRenamed("root", "low")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest reachable node.

    Links with a null end or with equal ends are ignored. The number of rounds
    grows with the logarithm of the longest chain; a node with very many links is
    aggregated before the shuffle and its joins may be split, so it does not
    gather in one task.
    """
    current = written(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(),
        "components",
    )
    state = None
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if mark == state or not mark[0]:
            return current.select("node", F.col("low").alias("component"))
        state = mark
        current = written(_stars(current), "components")


def join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union by smallest index of many pairs at once; `root` stays fully compressed."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]
