"""Token ids of whole corpora in binary files with direct access to any token.

Ids are stored as directly addressable codes. Level 0 holds the lowest eight bits
of every id, one byte each, and a bitmap that marks the ids with more bits; level 1
holds the next eight bits of the marked ones, and so on. A rank directory over each
bitmap says where an id continues on the next level, so any token or any document
is read without decoding what lies before it.

A corpus is a folder of segment files in ascending document order. Spark's own
writer commits them and its binary reader reads them back, so they may lie in any
store the cluster reaches, and a repeated task replaces its files.

Segment layout, little endian: the four bytes DAC1; partition, number within the
partition, documents and levels as uint32; tokens as uint64; document ids as int64;
one byte per document that is 0 where its id is null; documents + 1 token offsets as
uint64; then for each level its length as uint64, its bytes, its bitmap (lowest bit
first) and the number of marks before every 512th entry as uint32. A line feed ends
the file.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import written
from tidemark.llm.words import LOWER, NOT_SPACE, SAME_CASE, block_words, text_blocks, word_texts

MAGIC = b"DAC1"
_HEAD = struct.Struct("<4sIIIIQ")
#: Entries between two ranks; tokens in a segment (a longer document makes a longer one).
STRIDE, SEGMENT_TOKENS = 512, 1 << 22
#: Signs that often follow a word; where a tokenizer takes them by themselves, the word is known with any of them.
SIGNS = ",.;:!?"
_SIGN, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_SIGN[list(SIGNS.encode())] = True
_LETTER[65:91] = _LETTER[97:123] = True
#: Words that an encoder remembers, twice over: a full generation replaces the one before.
KNOWN_WORDS = 400_000


class TokenEncoder:
    """Encodes whole texts with a tokenizer whose tokens never span white space.

    Such a tokenizer gives a text the ids of its words one after another, so each
    word is encoded once and remembered by its 64-bit hash: its ids, or with `counting`
    only their number. Special tokens are not added.
    """

    def __init__(self, tokenizer: str, counting: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = self.plain = Tokenizer.from_str(tokenizer)
        signs = "".join(map(chr, range(33, 127))).lower()
        if self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str(signs) == signs:
            # Lower-case ASCII words are normal already, and encoding them without that step is faster.
            self.plain = Tokenizer.from_str(json.dumps(json.loads(tokenizer) | {"normalizer": None}))
        self.counting = False
        one, two, both, lower = self._values(["Ab,", "cd", " Ab,\n cd ", "ab, cd"])
        if one + two != both:
            raise ValueError("this tokenizer's ids depend on white space")
        self.ignores_case = both == lower
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        pairs = [(chr(letter), sign) for letter in np.flatnonzero(_LETTER) for sign in SIGNS]
        alone = dict(zip(letters_and_signs := sorted({x for pair in pairs for x in pair}), self._values(letters_and_signs)))
        self.parts_signs = self._values([a + b for a, b in pairs]) == [alone[a] + alone[b] for a, b in pairs]
        self.counting = counting
        self.fresh: dict[int, bytes | int] = {}
        self.older: dict[int, bytes | int] = {}

    def _values(self, texts: list[str], plain: bool = False) -> list[bytes] | list[int]:
        found = (self.plain if plain else self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [len(e) if self.counting else struct.pack(f"<{len(e)}I", *e) for e in (x.ids for x in found)]

    def _blocks(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list, np.ndarray]]:
        """(texts' first words, last words + 1, values of the different words, which of them each word is) per block."""
        for block in text_blocks(column):
            folds = self.ignores_case
            if folds and self.special:  # special tokens keep their case
                data = block.data.tobytes().lower()
                folds = not any(s in data for s in self.special)
            case = LOWER if folds else SAME_CASE
            splits = np.flatnonzero(_SIGN[block.data[1:]] & _LETTER[block.data[:-1]]) + 1 if self.parts_signs else None
            words = block_words(block, NOT_SPACE, case, splits)
            different, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
            keys = different.tolist()
            values = [self.fresh.get(k) for k in keys]
            missing = [i for i, v in enumerate(values) if v is None]
            if len(self.fresh) + len(missing) > KNOWN_WORDS:
                self.older, self.fresh = self.fresh, {}
            new = []
            for i in missing:
                if (value := self.older.get(keys[i])) is None:
                    new.append(i)
                else:
                    values[i] = self.fresh[keys[i]] = value
            at = first[new]
            texts = list(zip(new, word_texts(block, words.start[at], words.end[at], case).to_pylist()))
            for plain in (True, False):
                group = [(i, t) for i, t in texts if (folds and t.isascii()) == plain]
                for (i, _), value in zip(group, self._values([t for _, t in group], plain)):
                    values[i] = self.fresh[keys[i]] = value
            edges = np.searchsorted(words.text, np.arange(len(block.edges)))
            yield edges[:-1], edges[1:], values, which

    def encode(self, column: pa.Array, end_id: int) -> Iterator[bytes]:
        """Ids of every text as little-endian uint32, each text closed by the end id; null texts are empty."""
        for first, last, values, which in self._blocks(column):
            sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
            ids, starts = np.frombuffer(b"".join(values), "<u4"), np.cumsum(sizes) - sizes
            own = sizes[which]
            after = np.concatenate([[0], np.cumsum(own)])
            tokens = ids[np.repeat(starts[which] - after[:-1], own) + np.arange(after[-1])]
            ends = after[last]
            data = np.insert(tokens, ends, end_id).astype("<u4").tobytes()
            for a, b in zip((4 * (after[first] + np.arange(len(first)))).tolist(), (4 * (ends + np.arange(1, len(ends) + 1))).tolist()):
                yield data[a:b]

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of ids that a counting encoder finds in every text, with one end id."""
        found = [np.empty(0, np.int64)]
        for first, last, values, which in self._blocks(column):
            before = np.concatenate([[0], np.cumsum(np.array(values, np.int64)[which])])
            found.append(before[last] - before[first] + 1)
        return np.concatenate(found)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, counting: bool = False) -> TokenEncoder:
    """The encoder of this Python process, which keeps the words it knows from task to task."""
    return TokenEncoder(tokenizer, counting)


def _level(values: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    more = values > 255
    ranks = np.concatenate([[0], np.cumsum(more)])[::STRIDE].astype("<u4")
    parts = [struct.pack("<Q", len(values)), values.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(),
             ranks.tobytes()]
    return parts, values[more] >> 8


def pack_segment(ids: list[int | None], tokens: list[bytes], partition: int = 0, number: int = 0) -> bytes:
    """One segment file's bytes, from document ids and their tokens as little-endian uint32."""
    offsets = np.concatenate([[0], np.cumsum([len(t) // 4 for t in tokens])]).astype("<u8")
    values, levels = np.frombuffer(b"".join(tokens), "<u4"), []
    while len(values) or not levels:
        parts, values = _level(values)
        levels.append(parts)
    head = _HEAD.pack(MAGIC, partition, number, len(ids), len(levels), int(offsets[-1]))
    known = np.array([i is not None for i in ids], np.uint8)
    return b"".join([head, np.array([i or 0 for i in ids], "<i8").tobytes(), known.tobytes(), offsets.tobytes(),
                     *(p for parts in levels for p in parts)])


class Segment:
    """Read access to one segment's documents and tokens."""

    def __init__(self, data: bytes):
        magic, self.partition, self.number, documents, levels, self.tokens = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at = _HEAD.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        ids, known = take("<i8", documents), take("u1", documents)
        self.ids = [int(i) if k else None for i, k in zip(ids, known)]
        self.offsets = take("<u8", documents + 1).astype(np.int64)
        self.levels = []
        for _ in range(levels):
            n = int(take("<u8", 1)[0])
            self.levels.append((take("u1", n), take("u1", -(-n // 8)), take("<u4", n // STRIDE + 1)))

    def _marks(self, level: int, start: int, end: int) -> np.ndarray:
        bits = np.unpackbits(self.levels[level][1][start // 8:-(-end // 8)], bitorder="little")
        return bits[start % 8:start % 8 + end - start].astype(bool)

    def _rank(self, level: int, at: int) -> int:
        """Marked entries of a level before entry `at`."""
        return int(self.levels[level][2][at // STRIDE]) + int(self._marks(level, at - at % STRIDE, at).sum())

    def read(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids of tokens `start` to `end` of the segment."""
        values = self.levels[level][0][start:end].astype(np.uint32)
        if level + 1 < len(self.levels) and end > start:
            values[self._marks(level, start, end)] += self.read(self._rank(level, start), self._rank(level, end), level + 1) << np.uint32(8)
        return values

    def document(self, number: int) -> np.ndarray:
        return self.read(int(self.offsets[number]), int(self.offsets[number + 1]))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text and writes the segments to the new folder `path`.

    `tokenizer` is the content of a tokenizer file. Documents stand in ascending id
    order, null ids first, repeated ids by a hash of their text; null texts hold the
    end id only.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = shared_encoder(tokenizer), TaskContext.get().partitionId()
        ids, tokens, size, number = [], [], 0, 0
        for batch in batches:
            for key, codes in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1), end_id)):
                ids.append(key)
                tokens.append(codes)
                size += len(codes) // 4
                if size >= SEGMENT_TOKENS:
                    yield pa.RecordBatch.from_pydict({"value": pa.array([pack_segment(ids, tokens, partition, number)], pa.binary())})
                    ids, tokens, size, number = [], [], 0, number + 1
        if ids:
            yield pa.RecordBatch.from_pydict({"value": pa.array([pack_segment(ids, tokens, partition, number)], pa.binary())})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    segments = rows.orderBy("id", F.xxhash64("text")).mapInArrow(encode, "value binary")
    segments.select(F.col("value").cast("string")).write.option("compression", "none").option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in the files under `path`.

    start counts the tokens of all documents before it, ids_crc32 is the checksum of
    its ids as little-endian uint32.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if data := content.as_buffer().to_pybytes().removesuffix(b"\n"):
                    part = Segment(data + b"\n")
                    n = len(part.ids)
                    yield pa.RecordBatch.from_pydict({
                        "partition": pa.array([part.partition] * n, pa.int32()), "number": pa.array([part.number] * n, pa.int32()),
                        "id": pa.array(part.ids, pa.int64()), "start": part.offsets[:-1], "n_tokens": np.diff(part.offsets),
                        "ids_crc32": pa.array([zlib.crc32(part.document(i).astype("<u4").tobytes()) for i in range(n)], pa.int64())})

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = written(files.mapInArrow(
        read, "partition int, number int, id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"), "token-index")
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("partition", "number").agg(F.sum("n_tokens").alias("tokens")).select(
        "partition", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, ["partition", "number"]).select("id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
