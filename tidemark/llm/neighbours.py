"""Approximate nearest neighbours by multiprobe p-stable hashing.

Nearest means the largest inner product. An extra coordinate that fills every vector
up to the longest norm turns that into the smallest Euclidean distance, for which
p-stable projections are made: near vectors fall into the same slot of a random
projection, or the next. A table's bucket is the combination of a few slots.

A query visits buckets in the order of their estimated success, the squared distance
between its projections and the bucket's slots. How many it visits is measured: for a
few sampled queries the true neighbours are found in one exact pass, and the smallest
number of probes that would have met the wanted share of them is taken. Candidates of
all tables are merged and ranked by their exact products.

Buckets lie one after another in shards of bounded size, so a bucket with a large part
of all rows spans several shards, and each query goes to the shards it probes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import written
from tidemark.llm.vectors import BLOCK_ENTRIES, as_matrix, by_length, exact_products, usable_vectors

SLOTS, MOST_FUNCTIONS, TABLES = 4, 8, 2
#: Rows that a bucket holds on average until there are SLOTS ** MOST_FUNCTIONS of them, and rows of a shard.
BUCKET_ROWS, SHARD_ROWS = 200, 16_384
SAMPLED_QUERIES, SAMPLED_ROWS = 100, 2_000
BEST = "array<struct<far:double,id:bigint>>"


class Hashing(NamedTuple):
    """Per table a matrix of projections and the limits between their slots."""

    longest: float
    projections: np.ndarray
    limits: np.ndarray

    def filled(self, rows: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - (rows ** 2).sum(axis=1), 0)
        return np.column_stack([rows, np.sqrt(rest)])

    def buckets(self, rows: np.ndarray, table: int) -> np.ndarray:
        slots = (self.filled(rows) @ self.projections[table])[:, :, None] > self.limits[table]
        return slots.sum(axis=2) @ SLOTS ** np.arange(slots.shape[1])

    def slot_costs(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Squared distance from each query's projections to each slot; queries are not filled up."""
        at = (queries @ self.projections[table][:-1])[:, :, None]
        edges = np.pad(self.limits[table], ((0, 0), (1, 1)), constant_values=((0, 0), (-np.inf, np.inf)))
        return np.maximum(np.maximum(edges[:, :-1] - at, at - edges[:, 1:]), 0) ** 2

    def costs(self, queries: np.ndarray, table: int, buckets: np.ndarray) -> np.ndarray:
        """Cost of every given bucket for every query."""
        slots = self.slot_costs(queries, table)
        return sum(slots[:, f, buckets // SLOTS ** f % SLOTS] for f in range(slots.shape[1]))

    def probes(self, queries: np.ndarray, table: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The n buckets of least cost for every query, and their costs.

        Costs add up over functions, so the best n combinations extend the best n of one function fewer.
        """
        slots = self.slot_costs(queries, table)
        cost, bucket = slots[:, 0], np.tile(np.arange(SLOTS), (len(queries), 1))
        for f in range(1, slots.shape[1]):
            cost = (cost[:, :, None] + slots[:, f, None, :]).reshape(len(queries), -1)
            bucket = (bucket[:, :, None] + np.arange(SLOTS) * SLOTS ** f).reshape(len(queries), -1)
            if cost.shape[1] > n:
                keep = np.argpartition(cost, n - 1, axis=1)[:, :n]
                cost, bucket = np.take_along_axis(cost, keep, 1), np.take_along_axis(bucket, keep, 1)
        return bucket, cost


def fit_hashing(sample: np.ndarray, longest: float, rows: int, seed: int = 42) -> Hashing:
    """Random projections for a table of `rows` vectors; slots are one standard deviation wide, from a random start."""
    rng = np.random.default_rng(seed)
    functions = int(np.clip(np.round(np.log(max(1, rows / BUCKET_ROWS)) / np.log(SLOTS)), 1, MOST_FUNCTIONS))
    hashing = Hashing(longest, rng.standard_normal((TABLES, sample.shape[1] + 1, functions)), np.zeros((TABLES, functions, SLOTS - 1)))
    for table in range(TABLES):
        at = hashing.filled(sample) @ hashing.projections[table]
        start = at.mean(axis=0) + (rng.random(functions) - 0.5) * 0.5 * at.std(axis=0)
        hashing.limits[table] = start[:, None] + np.outer(at.std(axis=0), np.arange(SLOTS - 1) - (SLOTS - 2) / 2)
    return hashing


def best_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                  visited: np.ndarray | None = None) -> list[list[dict]]:
    """For each query its k largest products as (far = -product, id), ties to the smaller id, itself excluded."""
    best: list[list[dict]] = []
    step = max(1, BLOCK_ENTRIES // max(1, len(rows)))
    for i in range(0, len(queries), step):
        some = slice(i, i + step)
        products = queries[some] @ rows.T
        products[query_ids[some, None] == ids[None]] = -np.inf
        if visited is not None:
            products[~visited[some]] = -np.inf
        least = np.partition(products, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        q, r = np.nonzero((products >= (least - slack)[:, None]) & np.isfinite(products))
        far = 0.0 - exact_products(queries[some][q], rows[r])
        order = np.lexsort([ids[r], far, q])
        q, far, r = q[order], far[order], r[order]
        cuts = np.searchsorted(q, np.arange(len(products) + 1))
        best += [[{"far": float(far[j]), "id": int(ids[r[j]])} for j in range(a, min(b, a + k))] for a, b in zip(cuts[:-1], cuts[1:])]
    return best


def _merged(found: DataFrame, k: int) -> DataFrame:
    best = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("best")))), 1, k)
    return found.groupBy("query").agg(best.alias("best"))


def exact_neighbours(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """(query, best) for a few given queries in one exact pass over all rows."""
    wanted, wanted_ids = as_matrix(queries["vector"]), queries["id"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = best_products(wanted, wanted_ids, as_matrix(batch.column(1)), batch.column(0).to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(wanted_ids), pa.array(best, _best_type())], names=["query", "best"])

    return _merged(rows.select("id", "vector").mapInArrow(run, f"query bigint, best {BEST}"), k)


def _best_type() -> pa.DataType:
    return pa.list_(pa.struct([("far", pa.float64()), ("id", pa.int64())]))


def calibrate_probes(hashing: Hashing, rows: DataFrame, queries: pa.Table, k: int, recall: float) -> int:
    """Smallest number of probes per table that meets `recall` of the given queries' true neighbours."""
    truth = exact_neighbours(rows, queries, k).select("query", F.explode("best.id").alias("id")).join(rows, "id").toArrow()
    place = {q: i for i, q in enumerate(queries["id"].to_pylist())}
    query, found, wanted = np.array([place[q] for q in truth["query"].to_pylist()], int), as_matrix(truth["vector"]), as_matrix(queries["vector"])
    if not len(query):
        return 1
    buckets = np.arange(SLOTS ** hashing.projections.shape[2])
    ranks = []
    for table in range(TABLES):
        costs = hashing.costs(wanted, table, buckets)
        own = costs[query, hashing.buckets(found, table)]
        ordered = np.sort(costs, axis=1)
        ranks.append([np.searchsorted(ordered[q], c, "right") for q, c in zip(query, own)])
    needed = np.sort(np.min(ranks, axis=0))
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])


def nearest_neighbours(vectors: DataFrame, is_query: Callable[[Column], Column], id_column: str = "vec_id", vector: str = "embedding",
                       k: int = 20, recall: float = 0.95) -> DataFrame:
    """The k nearest rows found for every row whose id meets `is_query`: query_id, rank from 1, id, score.

    Rows whose vector is null, zero or not finite take no part; others are compared with
    vectors of their own length. Ties go to the smaller id; a query is not its own neighbour;
    with fewer than k other rows all are returned. Repeated rows of one id count once.
    """
    rows = written(usable_vectors(vectors.withColumn(id_column, F.col(id_column).cast("long")), id_column, vector).distinct(), "vectors")
    return reduce(DataFrame.unionByName, [_nearest(own, is_query, id_column, k, recall) for own in by_length(rows)])


def _nearest(rows: DataFrame, is_query: Callable[[Column], Column], id_column: str, k: int, recall: float) -> DataFrame:
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    total, longest = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    asking = rows.filter(is_query(F.col("id")))
    sampled = asking.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_QUERIES).toArrow()
    result = f"query bigint, best {BEST}"
    if not len(sampled):
        return _ranked(rows.sparkSession.createDataFrame([], result), id_column)
    sample = as_matrix(rows.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(SAMPLED_ROWS).toArrow()["vector"])
    hashing = fit_hashing(sample, longest, total)
    probes = calibrate_probes(hashing, rows, sampled, k, recall)
    buckets = SLOTS ** hashing.projections.shape[2]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = as_matrix(batch.column(1))
            for table in range(TABLES if len(own) else 0):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashing.buckets(own, table) + table * buckets), batch.column(1)],
                                                 names=["id", "bucket", "vector"])

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.select("id", "vector").mapInArrow(place, f"id bigint, bucket bigint, vector {kind}")
    counts = np.zeros(TABLES * buckets, np.int64)
    for bucket, n in placed.groupBy("bucket").count().collect():  # at most TABLES * SLOTS ** MOST_FUNCTIONS rows
        counts[bucket] = n
    ends = np.cumsum(counts)
    ends += np.arange(len(ends)) // buckets * (-total % SHARD_ROWS)  # each table begins a shard of its own
    starts = ends - counts

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, key = batch.column(1).to_numpy(), batch.column(0).to_numpy()
            spread = (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % counts[bucket].astype(np.uint64)
            yield _shard_rows((starts[bucket] + spread.astype(np.int64)) // SHARD_ROWS, 0, batch.column(0), bucket, batch.column(2))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                wanted, reached = as_matrix(part.column(1)), []
                for table in range(TABLES):
                    bucket = hashing.probes(wanted, table, probes)[0] + table * buckets
                    query = np.repeat(np.arange(len(wanted)), bucket.shape[1])
                    bucket = bucket.ravel()
                    query, bucket = query[counts[bucket] > 0], bucket[counts[bucket] > 0]
                    first, last = starts[bucket] // SHARD_ROWS, (ends[bucket] - 1) // SHARD_ROWS
                    span = last - first + 1
                    step = np.arange(span.sum()) - np.repeat(np.cumsum(span) - span, span)
                    reached.append(np.stack([np.repeat(query, span), np.repeat(first, span) + step], axis=1))
                query, shard = np.unique(np.concatenate(reached), axis=0).T
                rows_of = part.take(pa.array(query))
                yield _shard_rows(shard, 1, rows_of.column(0), np.zeros(len(query), np.int64), rows_of.column(1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            key = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            cuts = np.flatnonzero(np.diff(key)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(key)] if len(key) else []):
                if key[a] // 2 != current:
                    current, held, index = key[a] // 2, [], None
                if key[a] % 2 == 0:
                    held.append(batch.slice(a, b - a))
                elif held:
                    index = index or _index(held)
                    asked = batch.slice(a, b - a)
                    wanted, names = as_matrix(asked.column(4)), asked.column(2).to_numpy()
                    yield pa.RecordBatch.from_arrays([asked.column(2), pa.array(_answers(wanted, names, *index), _best_type())],
                                                     names=["query", "best"])

    def _answers(wanted: np.ndarray, names: np.ndarray, ids: np.ndarray, bucket: np.ndarray, own: np.ndarray) -> list[list[dict]]:
        distinct, column = np.unique(bucket, return_inverse=True)
        best: list[list[dict]] = []
        for i in range(0, len(wanted), 256):
            part = wanted[i:i + 256]
            open_ = np.empty((len(part), len(distinct)), bool)
            for table in np.unique(distinct // buckets):
                here = distinct // buckets == table
                limit = hashing.probes(part, table, probes)[1].max(axis=1) * (1 + 1e-12)
                open_[:, here] = hashing.costs(part, table, distinct[here] % buckets) <= limit[:, None]
            best += best_products(part, names[i:i + 256], own, ids, k, open_[:, column])
        return best

    columns = f"shard bigint, kind int, id bigint, bucket bigint, vector {kind}"
    both = placed.mapInArrow(deal, columns).unionByName(asking.select("id", "vector").mapInArrow(ask, columns))
    found = both.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(search, result)
    return _ranked(_merged(found, k), id_column)


def _index(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(parts)
    return rows["id"].to_numpy(), rows["bucket"].to_numpy(), as_matrix(rows["vector"])


def _shard_rows(shard: np.ndarray, kind: int, ids: pa.Array, bucket: np.ndarray, vector: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(shard.astype(np.int64)), pa.array(np.full(len(shard), kind, np.int32)), ids, pa.array(bucket.astype(np.int64)), vector],
        names=["shard", "kind", "id", "bucket", "vector"])


def _ranked(merged: DataFrame, id_column: str) -> DataFrame:
    return merged.select(F.col("query").alias("query_id"), F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_column), (0.0 - F.col("hit.far")).alias("score"))
