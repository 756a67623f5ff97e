"""Near-copy groups of documents from 64-bit similarity fingerprints.

A fingerprint takes a majority vote, bit by bit, over the hashes of a text's
word shingles, so texts that share most shingles differ in few bits. Linked are
fingerprints at a Hamming distance of at most `max_bits`, and none is missed:

* equal fingerprints are one class from the start, however many documents share it;
* a vantage-point tree over a bounded sample cuts the space of fingerprints into
  shards. At a node, fingerprints are divided by their distance to its vantage
  point; those within `max_bits` of the cut also go to the outer side. By the
  triangle inequality every linked pair then meets in some shard;
* each shard is divided further in the same way and the remaining small sets are
  compared in full. A shard reports a spanning forest, not all its pairs, so a
  dense group of thousands of variants stays linear in size;
* a shard that no cut could keep small is dealt into parts, and every two parts meet
  in a task of their own;
* the forests are joined by distributed connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components, join_sets
from tidemark.llm.frames import free_name, with_columns, written
from tidemark.llm.words import text_blocks

SEED = 42
#: Fingerprints that a shard holds on average, and the sampled ones that place the cuts.
SHARD_ROWS = 20_000
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 200_000
#: Sets of this size are compared in full.
SMALL_SET = 400


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = (ends - [len(w) for w in words])[:max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        part = zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in part])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprinted(docs: DataFrame, text: str, name: str, shingle_words: int = 3) -> DataFrame:
    """Replaces `text` by its fingerprint, a bigint column; null texts count as empty."""

    def compute(batch: pa.RecordBatch) -> list:
        return [[
            fingerprint(block.data[a:b].tobytes(), shingle_words)
            for block in text_blocks(batch.column(text)) for a, b in zip(block.edges[:-1], block.edges[1:])
        ]]

    return with_columns(docs, [T.StructField(name, T.LongType())], compute, without=(text,))


def _cut(prints: np.ndarray, max_bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """Vantage point and distance that divide a set best, or None if overlap would eat the gain."""
    best, choice = 0.8 * len(prints) ** 2, None
    for point in rng.choice(prints, min(8, len(prints)), replace=False):
        inner = np.cumsum(np.bincount(np.bitwise_count(prints ^ point), minlength=65))
        outer = len(prints) - np.concatenate([np.zeros(max_bits, np.int64), inner[:65 - max_bits]])
        cost = inner.astype(float) ** 2 + outer.astype(float) ** 2
        at = int(np.argmin(cost))
        if cost[at] < best:
            best, choice = cost[at], (point, at)
    return choice


def _sides(prints: np.ndarray, cut: tuple[np.uint64, int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count(prints ^ cut[0]).astype(np.int64)
    return distance <= cut[1], distance > cut[1] - max_bits


def build_tree(sample: np.ndarray, leaf: int, max_bits: int, seed: int = SEED) -> list:
    """Tree nodes as (vantage point, distance, inner node, outer node); leaves are None. Node 0 is the root."""
    rng, nodes, todo = np.random.default_rng(seed), [None], [(0, sample)]
    while todo:
        at, prints = todo.pop()
        cut = _cut(prints, max_bits, rng) if len(prints) > leaf else None
        if cut:
            nodes[at] = (*cut, len(nodes), len(nodes) + 1)
            todo += zip((len(nodes), len(nodes) + 1), (prints[side] for side in _sides(prints, cut, max_bits)))
            nodes += [None, None]
    return nodes


def route(nodes: list, prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, its fingerprints): each goes to every leaf whose boundary it overlaps."""
    todo = [(0, prints)]
    while todo:
        at, part = todo.pop()
        if not len(part):
            continue
        if nodes[at] is None:
            yield at, part
        else:
            point, distance, *below = nodes[at]
            todo += zip(below, (part[side] for side in _sides(part, (point, distance), max_bits)))


def link_forest(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the sorted distinct fingerprints the index of its group's first one."""
    root, rng, todo = np.arange(len(prints)), np.random.default_rng(SEED), [np.arange(len(prints))]
    while todo:
        own = todo.pop()
        part = prints[own]
        cut = _cut(part, max_bits, rng) if len(own) > SMALL_SET else None
        if cut:
            todo += [own[side] for side in _sides(part, cut, max_bits)]
            continue
        rows = max(1, (1 << 20) // max(1, len(own)))
        for i in range(0, len(own), rows):
            a, b = np.nonzero(np.bitwise_count(part[i:i + rows, None] ^ part[None, i:]) <= max_bits)
            join_sets(root, own[i + a], own[i + b])
    return root


def meetings(prints: np.ndarray, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(meeting, fingerprint): each belongs to one of `parts` parts and goes to that part's meetings with all others."""
    if parts < 2:
        yield np.zeros(len(prints), np.int64), prints
        return
    step = max(1, (1 << 20) // parts)
    for i in range(0, len(prints), step):
        some = prints[i:i + step]
        home = ((some * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)[:, None]
        other = np.arange(parts - 1) + (np.arange(parts - 1) >= home)
        yield (np.minimum(home, other) * parts + np.maximum(home, other)).ravel(), np.repeat(some, parts - 1)


def link_fingerprints(classes: DataFrame, name: str, max_bits: int = 2) -> DataFrame:
    """(node, component) of all distinct fingerprints in `classes` that have a near one."""
    prints = classes.select(F.col(name).alias("print"))
    shards = -(-prints.count() // SHARD_ROWS)
    nodes: list = [None]
    if shards > 1:
        share = min(SAMPLE_PER_SHARD / SHARD_ROWS, MAX_SAMPLE / (shards * SHARD_ROWS))
        sample = prints.filter(F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(share * 1_000_000)).toPandas()["print"]
        nodes = build_tree(np.sort(sample.to_numpy(np.int64)).view(np.uint64), max(16, len(sample) // shards), max_bits)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [(leaf, len(part)) for leaf, part in route(nodes, batch.column(0).to_numpy().view(np.uint64), max_bits)]
            yield pa.RecordBatch.from_pydict({"shard": pa.array([s[0] for s in sizes], pa.int32()), "rows": pa.array([s[1] for s in sizes], pa.int64())})

    parts = {}
    if shards > 1:
        sizes = prints.mapInArrow(measure, "shard int, rows bigint").groupBy("shard").agg(F.sum("rows").alias("rows"))
        parts = {shard: -(-rows // SHARD_ROWS) for shard, rows in sizes.filter(F.col("rows") > 2 * SHARD_ROWS).collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, part in route(nodes, batch.column(0).to_numpy().view(np.uint64), max_bits):
                for meeting, own in meetings(part, parts.get(leaf, 1)):
                    yield pa.RecordBatch.from_pydict({"shard": np.full(len(own), leaf, np.int32), "meeting": meeting, "print": own.view(np.int64)})

    def search(shard: pa.Table) -> pa.Table:
        own = np.unique(shard.column("print").to_numpy()).view(np.uint64)
        root = link_forest(own, max_bits)
        linked = root != np.arange(len(own))
        return pa.table({"a": own[linked].view(np.int64), "b": own[root[linked]].view(np.int64)})

    links = prints.mapInArrow(deal, "shard int, meeting bigint, print bigint").groupBy("shard", "meeting").applyInArrow(search, "a bigint, b bigint")
    return connected_components(links, "a", "b")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row of `docs`.

    component_id is the smallest id among all documents reachable through links.
    Texts without words share fingerprint 0. Null ids stay rows of their own and
    never name a component unless it has no other id; repeated rows give repeated
    results. Other columns are ignored, whatever their names.
    """
    own = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    prints = written(fingerprinted(own, "text", "print", shingle_words), "fingerprints")
    classes = written(prints.groupBy("print").agg(F.min("id").alias("least")), "fingerprint-classes")
    components = link_fingerprints(classes, "print", max_bits).withColumnRenamed("node", "print")
    classes = classes.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of `docs` without near copies: of each group the document with the smallest id stays.

    Rows that repeat an id count as copies of one document. Rows without an id stay.
    """
    groups = near_copy_groups(docs, id_column, text, shingle_words, max_bits)
    stay = groups.filter(F.col(id_column) == F.col("component_id")).select(id_column).distinct()
    turn = free_name(docs, "turn")
    order = Window.partitionBy(id_column).orderBy(F.xxhash64(text), F.xxhash64(*docs.columns))
    one = docs.join(stay, id_column, "left_semi").withColumn(turn, F.row_number().over(order)).filter(F.col(turn) == 1)
    return one.drop(turn).select(docs.columns).unionByName(docs.filter(F.col(id_column).isNull()))
