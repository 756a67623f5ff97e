"""Near copies among vectors by counting collisions on random projections.

Every vector is projected onto many random lines and sorted along each. Two vectors
collide on a line if the second lies in the window around the first. Near vectors
collide on many lines, others on few, so only pairs with enough collisions are
verified by their cosine. To keep windows from growing with the table, each line is cut
into cells by the signs of a few further projections, and only vectors of the same cell
are neighbours on it. The number of lines follows from the wanted recall for pairs
right at the threshold; closer pairs are found more surely.

All lines' positions of a vector are known wherever the vector is, so a pair's
collisions are counted where it first meets, and it is verified exactly once. Equal
vectors are one class from the start. A cell with very many different vectors is
divided into parts, and each two parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import acos, comb, erf, log2, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, join_sets
from tidemark.llm.frames import written
from tidemark.llm.vectors import as_matrix, by_length, usable_vectors

#: Collisions that make a pair a candidate; rows of a cell on average; rows of a part at most, about.
LEAST_COLLISIONS, CELL_ROWS, PART_ROWS = 2, 1_000, 8_192


class Lines(NamedTuple):
    """`along` has a direction per line, `signs` those that cut it into cells."""

    along: np.ndarray
    signs: np.ndarray
    window: float

    def positions(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and place of every unit vector on every line."""
        lines, bits, size = self.signs.shape
        above = (rows @ self.signs.reshape(-1, size).T > 0).reshape(len(rows), lines, bits)
        return above @ (1 << np.arange(bits)), rows @ self.along.T


def draw_lines(rows: int, size: int, cosine: float, recall: float = 0.995, seed: int = 42) -> Lines:
    """As many lines as give a pair at the threshold LEAST_COLLISIONS collisions with the wanted probability."""
    bits = max(0, round(log2(max(1, rows / CELL_ROWS))))
    spread = sqrt(2 - 2 * cosine)
    hit = (1 - acos(cosine) / pi) ** bits * erf(2.5 / sqrt(2))
    lines = LEAST_COLLISIONS
    while sum(comb(lines, i) * hit ** i * (1 - hit) ** (lines - i) for i in range(LEAST_COLLISIONS)) > 1 - recall:
        lines += 1
    rng = np.random.default_rng(seed)
    return Lines(rng.standard_normal((lines, size)), rng.standard_normal((lines, bits, size)), 2.5 * spread)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cell_links(lines: Lines, line: int, own: np.ndarray, other: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (in `own`, in `other`) of linked unit vectors whose first common line is this one."""
    (cells, at), (other_cells, other_at) = lines.positions(own), lines.positions(other)
    order, other_order = np.argsort(at[:, line]), np.argsort(other_at[:, line])
    sorted_at = other_at[other_order, line]
    step = max(1, (1 << 19) // max(1, len(other)))
    for i in range(0, len(own), step):
        a = order[i:i + step]
        first, last = np.searchsorted(sorted_at, [at[a[0], line] - lines.window, at[a[-1], line] + lines.window])
        b = other_order[first:last]
        count, earlier = np.zeros((len(a), len(b)), np.int16), np.zeros((len(a), len(b)), bool)
        for k in range(len(lines.along)):
            hit = (cells[a, None, k] == other_cells[None, b, k]) & (np.abs(at[a, None, k] - other_at[None, b, k]) <= lines.window)
            count += hit
            if k < line:
                earlier |= hit
            elif k == line:
                here = hit & ~earlier
                if not here.any():
                    break
        else:
            x, y = np.nonzero(here & (count >= LEAST_COLLISIONS) & (own[a] @ other[b].T >= cosine))
            yield a[x], b[y]


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    """(class, links, root) found on every line between different vectors of one length."""
    total, length = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    lines = draw_lines(total, length or 1, cosine)
    kind = classes.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = lines.positions(_unit(as_matrix(batch.column("vector"))))[0]
                for line in range(len(lines.along)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(cells), line, np.int32)), pa.array(cells[:, line]), *(batch.column(c) for c in ("class", "size", "vector"))],
                        names=["line", "cell", "class", "size", "vector"])

    placed = classes.mapInArrow(place, f"line int, cell bigint, class bigint, size bigint, vector {kind}")
    large = placed.groupBy("line", "cell").count().filter(F.col("count") > PART_ROWS)
    parts = {(r["line"], r["cell"]): -(-r["count"] // PART_ROWS) for r in large.collect()}  # one row per PART_ROWS rows at most

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.array([parts.get(key, 1) for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
            row = np.repeat(np.arange(len(n)), n)
            part = (batch.column(2).to_numpy() % n)[row]
            other = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            rows = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(part, other)), pa.array(np.maximum(part, other)), pa.array(part), *rows.columns],
                                             names=["low", "high", "part", *batch.schema.names])

    def search(cell: pa.Table) -> pa.Table:
        ids, size, part = (cell[c].to_numpy() for c in ("class", "size", "part"))
        order = np.argsort(ids)
        ids, size, part, rows = ids[order], size[order], part[order], _unit(as_matrix(cell["vector"]))[order]
        low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
        own, other = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in cell_links(lines, cell["line"][0].as_py(), rows[own], rows[other], cosine):
            a, b = own[a], other[b]
            a, b = a[a != b], b[a != b]
            np.add.at(links, a, size[b])
            if low != high:  # within one part every pair comes in both orders
                np.add.at(links, b, size[a])
            join_sets(root, a, b)
        found = links > 0
        return pa.table({"class": ids[found], "links": links[found], "root": ids[root[found]]})

    divided = placed.mapInArrow(divide, f"low bigint, high bigint, part bigint, line int, cell bigint, class bigint, size bigint, vector {kind}")
    return divided.groupBy("line", "cell", "low", "high").applyInArrow(search, "class bigint, links bigint, root bigint")


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of `vectors`.

    n_links counts the other vectors linked directly, component_id is the smallest id
    reachable through links and kept marks the row that has it. Vectors that are null,
    zero or not finite link with nothing, and so do rows without an id; others link with
    vectors of their own length. Repeated rows count once and each get the same result.
    """
    every = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    usable = usable_vectors(every, "id", "vector").distinct()
    classes = written(usable.groupBy("vector").agg(F.min("id").alias("class"), F.count("*").alias("size")), "vector-classes")
    links = written(reduce(DataFrame.unionByName, [_links(own, cosine) for own in by_length(classes)]), "vector-links")
    components = connected_components(links, "class", "root").withColumnRenamed("node", "class")
    totals = links.groupBy("class").agg(F.sum("links").alias("links"))
    named = classes.join(totals, "class", "left").join(components, "class", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    linked = every.filter("id is not null").join(named, "vector", "left").unionByName(every.filter("id is null"), allowMissingColumns=True)
    component = F.coalesce("component_id", "id")
    return linked.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
