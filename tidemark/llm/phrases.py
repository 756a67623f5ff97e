"""Phrases whose words stand together far more often than apart, per language.

Phrases are paths in a suffix tree over the words of all texts, cut off at the length of
the longest phrase. The tree is never built whole. First the corpus is divided by what
its suffixes begin with: a word that begins more suffixes than a share of the memory
budget is extended by the word after it, and again if need be, and the prefixes are
gathered into groups that fit the budget. Then every task sorts the suffixes of its texts
into partial subtrees, one per group, in which equal suffixes are counted together. Each
group's parts meet in a task of their own, where sums over the leaves below a node give
its phrase's count. So a passage that fills a third of the corpus adds one leaf to a part.

Words travel as 64-bit hashes; only the words of reported phrases are looked up again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import written
from tidemark.llm.words import Block, Words, block_words, text_blocks, word_texts

LONGEST = 4
#: Suffixes in one group of subtrees (a task takes about 150 bytes for each), and suffixes sorted together before they leave a task.
GROUP_SUFFIXES, SORTED_SUFFIXES = 1_000_000, 1_000_000
#: Bytes that end a piece of text; no phrase reaches across them.
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_LETTERS = ~_ENDS
_LETTERS[list(b" \t")] = False
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _extend(prefix: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    """Key of a prefix with one more word; only used to deal prefixes out."""
    key = (prefix ^ word) * _MIX
    return key ^ (key >> np.uint64(32))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, np.uint64, Block, Words]]:
    """(language, its key, block, words) of a batch of languages and texts."""
    languages = batch.column(0).dictionary_encode()
    codes = np.asarray(languages.indices)
    for code, language in enumerate(languages.dictionary.to_pylist()):
        for block in text_blocks(batch.column(1).take(pa.array(np.flatnonzero(codes == code)))):
            words = block_words(block, _LETTERS)
            if len(words.hash):
                yield language, np.uint64(zlib.crc32(language.encode())), block, words


def _suffixes(block: Block, words: Words) -> np.ndarray:
    """The words from each word on, at most LONGEST, one row per place; 0 after the end of the piece."""
    piece = np.cumsum(_ENDS[block.data])[words.start] + words.text
    found = np.zeros((LONGEST, len(piece)), np.uint64)
    found[0] = np.maximum(words.hash, np.uint64(1))
    for d in range(1, min(LONGEST, len(piece))):
        found[d, :-d] = np.where(piece[d:] == piece[:-d], found[0, d:], np.uint64(0))
    return found


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _runs(rows: np.ndarray, depth: int) -> np.ndarray:
    """Where a new prefix of `depth` words begins in sorted suffixes."""
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:depth, 1:] != rows[:depth, :-1]).any(axis=0)
    return np.flatnonzero(new)


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, hash, prefix, n): how often every word occurs in a table of lang and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, key, block, words in _texts(batch):
                found, first, n = np.unique(np.maximum(words.hash, np.uint64(1)), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found)), word_texts(block, words.start[first], words.end[first]).cast(pa.string()),
                     _signed(found), _signed(_extend(key, found)), pa.array(n)], names=["lang", "word", "hash", "prefix", "n"])

    parts = docs.mapInArrow(count, "lang string, word string, hash bigint, prefix bigint, n bigint")
    return parts.groupBy("lang", "word", "hash", "prefix").agg(F.sum("n").alias("n"))


def _longer(batch: pa.RecordBatch, common: np.ndarray, depth: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(language, prefixes of `depth` words, their keys) of the suffixes that extend one of the common, sorted keys."""
    for language, key, block, words in _texts(batch):
        rows = _suffixes(block, words)
        for d in range(depth - 1):
            key = _extend(key, rows[d])
        rows, key = (x[..., np.isin(key, common) & (rows[depth - 1] > 0)] for x in (rows[:depth], key))
        yield language, rows, _extend(key, rows[-1])


def _slot_sizes(docs: DataFrame, common: np.ndarray, depth: int, slots: int) -> DataFrame:
    """(slot, n): how many suffixes extend a common prefix to one of `depth` words in each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(slots, np.int64)
        for batch in batches:
            for _, _, key in _longer(batch, common, depth):
                sizes += np.bincount(key.view(np.int64) % slots, minlength=slots)
        filled = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sizes[filled])], names=["slot", "n"])

    return docs.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))


def _longer_prefixes(docs: DataFrame, common: np.ndarray, depth: int, full: np.ndarray) -> DataFrame:
    """(lang, words, prefix, n) of the prefixes of `depth` words that extend a common one and fall into a full slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows, key in _longer(batch, common, depth):
                rows, key = (x[..., full[key.view(np.int64) % len(full)]] for x in (rows, key))
                found, first, n = np.unique(key, return_index=True, return_counts=True)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * depth), _signed(rows[:, first].T.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), listed, _signed(found), pa.array(n)],
                                                 names=["lang", "words", "prefix", "n"])

    parts = docs.mapInArrow(count, "lang string, words array<bigint>, prefix bigint, n bigint")
    return parts.groupBy("lang", "words", "prefix").agg(F.sum("n").alias("n"))


class Plan:
    """Which group every suffix belongs to: common prefixes are extended, all others dealt to groups by their key."""

    def __init__(self, common: list[np.ndarray], groups: np.ndarray):
        self.common, self.groups = common, groups

    def deal(self, key: np.uint64, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(group, words in the prefix that decided it) of every suffix."""
        key, depth = _extend(key, rows[0]), np.ones(rows.shape[1], np.int64)
        for d, common in enumerate(self.common, 1):
            longer = np.flatnonzero((depth == d) & np.isin(key, common))
            key[longer] = _extend(key[longer], rows[d, longer])
            depth[longer] += 1
        return self.groups[key.view(np.int64) % len(self.groups)], depth


def _plan(docs: DataFrame, words: DataFrame, group_suffixes: int) -> tuple[Plan, list[DataFrame]]:
    """The groups, and the counts of the common prefixes of two words and more.

    Prefixes share slots by their key. A common prefix fills its slot, so only prefixes in
    full slots are counted one by one; of all others the size of their slot is enough.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    slots, limit = 1 + 16 * total // group_suffixes, max(1, group_suffixes // 4)
    level, common, counted, sizes = words, [], [], np.zeros(slots, np.int64)
    for slot, n in words.groupBy(F.pmod("prefix", F.lit(slots))).agg(F.sum("n")).collect():
        sizes[slot] += n
    for depth in range(2, LONGEST + 1):
        heavy = level.filter(F.col("n") > limit).select("prefix", "n").collect()
        if not heavy:
            break
        for prefix, n in heavy:
            sizes[prefix % slots] -= n
        common.append(np.sort(np.array([r.prefix for r in heavy], np.int64).view(np.uint64)))
        added = np.zeros(slots, np.int64)
        for slot, n in _slot_sizes(docs, common[-1], depth, slots).collect():
            added[slot] = n
        sizes += added
        if depth == LONGEST or added.max() <= limit:
            break
        level = written(_longer_prefixes(docs, common[-1], depth, added > limit), "phrase-prefixes")
        counted.append(level.filter(F.col("n") > limit))  # their suffixes spread over groups, so no subtree holds their whole count
    groups, group, filled = np.zeros(slots, np.int32), 0, 0
    for slot, size in enumerate(sizes.tolist()):
        if filled and filled + size > group_suffixes:
            group, filled = group + 1, 0
        groups[slot] = group
        filled += size
    return Plan(common, groups), counted


def _subtree_parts(docs: DataFrame, plan: Plan) -> DataFrame:
    """(part, depth, lang, suffixes, counts): sorted suffixes of two words and more, equal ones counted together."""

    def sort(language: str, key: np.uint64, waiting: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(waiting, axis=1)
        part, depth = plan.deal(key, rows)
        order = np.lexsort((*rows[::-1], depth, part))
        rows, home = rows[:, order], (part * LONGEST + depth - 1)[order]
        first = _runs(rows, LONGEST)
        n = np.diff(first, append=rows.shape[1]).astype("<u4")
        rows, home = rows[:, first], home[first]
        cuts = np.flatnonzero(np.diff(home, prepend=-1))
        edges = [*cuts.tolist(), len(home)]
        spans = list(zip(edges, edges[1:]))
        return pa.RecordBatch.from_pydict({
            "part": pa.array(home[cuts] // LONGEST, pa.int32()), "depth": pa.array(home[cuts] % LONGEST + 1, pa.int32()),
            "lang": pa.array([language] * len(cuts), pa.string()),
            "suffixes": pa.array([rows[:, a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([n[a:b].tobytes() for a, b in spans], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}
        for batch in batches:
            for language, key, block, words in _texts(batch):
                rows = _suffixes(block, words)
                own = waiting.setdefault(language, [key, 0, []])
                own[2].append(rows[:, rows[1] > 0])
                own[1] += own[2][-1].shape[1]
                if sum(w[1] for w in waiting.values()) >= SORTED_SUFFIXES:
                    largest = max(waiting, key=lambda name: waiting[name][1])
                    key, _, rows = waiting.pop(largest)
                    yield sort(largest, key, rows)
        for language, (key, n, rows) in waiting.items():
            if n:
                yield sort(language, key, rows)

    return docs.mapInArrow(run, "part int, depth int, lang string, suffixes binary, counts binary")


def _group_nodes(depth: int, language: str, table: pa.Table, at_least: int) -> pa.Table:
    """(lang, words, n) of the frequent phrases of one group, whose subtrees decide on prefixes of `depth` words."""
    rows = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64).reshape(LONGEST, -1) for v in table.column("suffixes")], axis=1)
    n = np.concatenate([np.frombuffer(v.as_buffer(), "<u4") for v in table.column("counts")]).astype(np.int64)
    order = np.lexsort(rows[::-1])
    rows, n = rows[:, order], n[order]
    words, counts = [], []
    for d in range(max(2, depth), LONGEST + 1):
        first = _runs(rows, d)
        totals = np.add.reduceat(n, first)
        often = (totals >= at_least) & (rows[d - 1, first] > 0)
        words += rows[:d, first[often]].view(np.int64).T.tolist()
        counts.append(totals[often])
    return pa.table({"lang": pa.array([language] * len(words), pa.string()), "words": pa.array(words, pa.list_(pa.int64())),
                     "n": np.concatenate(counts)})


def _frequent_nodes(parts: DataFrame, at_least: int) -> DataFrame:
    """(lang, words, n) of the phrases that occur often enough, from the subtrees of every group."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        return _group_nodes(key[1].as_py(), key[2].as_py(), table, at_least)

    return parts.groupBy("part", "depth", "lang").applyInArrow(build, "lang string, words array<bigint>, n bigint")


def phrase_counts(docs: DataFrame, at_least: int, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to LONGEST words that occur `at_least` times, as (lang, words, n), and the counts of all words.

    `docs` has the columns lang and text, without nulls.
    """
    words = written(word_counts(docs), "phrase-words")
    plan, longer = _plan(docs, words, group_suffixes)
    found = _frequent_nodes(_subtree_parts(docs, plan), at_least).unionByName(
        words.filter(F.col("n") >= at_least).select("lang", F.array("hash").alias("words"), "n"))
    for level in longer:
        found = found.unionByName(level.filter(F.col("n") >= at_least).select("lang", "words", "n"))
    return written(found, "phrase-counts"), words


def _exact(value: Column | int) -> Column:
    return (F.lit(value) if isinstance(value, int) else value).cast("decimal(19,0)")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", at_least: int = 30, inside_pct: int = 80,
                 best: int = 2000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The `best` phrases of 2 to 4 words of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs a times is cut where its parts, which occur l and r times, hold together
    least: score is 2,000,000 a / (l + r), rounded down. Phrases inside a longer one that occurs at
    least `inside_pct` percent as often are left out. n counts the words of the language. Words are
    lower-cased in ASCII, separated by spaces and tabs, and no phrase crosses . , ; : ! ? or a line end.

    Null languages count as `und`, null texts as empty, repeated rows as often as they stand there.
    Without documents, or phrases that occur `at_least` times, there are no rows.
    """
    rows = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts, words = phrase_counts(rows, at_least, group_suffixes)
    phrases = counts.filter(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, F.size("words")).alias("rest"))
    parts = cuts.join(counts.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.call_function("div", _exact(2_000_000) * _exact(F.col("a")), _exact(F.col("l")) + _exact(F.col("r")))
    scored = parts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.filter(F.size("words") > 2).select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).select(
        "lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    longer = inner.groupBy("lang", F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("a").alias("longest"))
    whole = scored.join(longer, ["lang", "words"], "left").filter(
        F.col("longest").isNull() | (_exact(F.col("longest")) * 100 < _exact(F.col("a")) * inside_pct))

    order = [F.col("score").desc(), F.col("a").desc()]
    top = whole.select("lang", "words", "a", "cut.*").withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
    top = top.filter(F.col("place") <= best)
    spelled = top.select("*", F.posexplode("words").alias("at", "hash")).join(words.select("lang", "hash", "word"), ["lang", "hash"])
    named = spelled.groupBy("lang", "words", "a", "score", "l", "r").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return named.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= best).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
