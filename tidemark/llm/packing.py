"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces go from long to short into the open sequence they fill best. Where none has
room, a new one opens in the permitted length with the least cost per token that it
can still be filled with, judged from the pieces left. At the end every sequence
shrinks to the smallest permitted length that holds its contents.

Rows are packed as they stream through a task, in sets of bounded size, so nothing
is shuffled; a set leaves a few part-filled sequences at most, and shrinking
recovers most of that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.token_files import shared_encoder

#: Permitted sequence lengths in tokens.
LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Pieces that are packed together.
SET_PIECES = 200_000


def cost(length: int | np.ndarray) -> float | np.ndarray:
    """Relative training cost of a sequence: a linear part and attention's square."""
    return length + length * length / 16384


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset in it, its length) for pieces of 1 to max(lengths) tokens."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    ordered = sizes[order]
    left = np.concatenate([np.cumsum(ordered[::-1])[::-1], [0]]).tolist()
    first_fitting = np.searchsorted(-ordered, -np.arange(lengths[-1] + 1), "left").tolist()
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    filled: list[int] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some open sequence has room for exactly r tokens
    for place, (piece, size) in enumerate(zip(order.tolist(), ordered.tolist())):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            own = len(filled)
            filled.append(0)
            room = min((x for x in lengths if x >= size), key=lambda x: cost(x) / min(x, size + left[max(place + 1, first_fitting[x - size])]))
        sequence[piece], offset[piece] = own, filled[own]
        filled[own] += size
        if room := room - size:
            with_room.setdefault(room, []).append(own)
            rooms |= 1 << room
    final = np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.empty(0, np.int64)
    return sequence, offset, final[sequence]


def pack_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Places every token of every whole text in a sequence, as `pack_documents` does.

    Counts and packs in one Python step per task. Null and empty texts hold their end token only.
    """
    rows = docs.select(F.col(id_column), F.col(text))
    return _packed(rows, lengths, lambda texts: shared_encoder(tokenizer, counting=True).count(texts))


def pack_documents(docs: DataFrame, id_column: str = "doc_id", size: str = "n_tokens", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Places every token of every document in a sequence.

    One row per piece: the document's id, `piece` (its number within the document),
    `first_token` (its place there), `n_tokens`, `sequence_id`, `offset` in the
    sequence and `sequence_length`. A document longer than the longest permitted
    length is cut into full pieces and a rest. Rows of size null or below 1 have
    nothing to place and are left out; null and repeated ids are packed like others.
    """
    rows = docs.select(F.col(id_column), F.col(size).cast("long").alias("n_tokens")).filter("n_tokens >= 1")
    return _packed(rows, lengths, lambda sizes: sizes.to_numpy())


def _packed(rows: DataFrame, lengths: Sequence[int], measure: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Packs rows of (id, what `measure` turns into sizes)."""
    longest = max(lengths)
    schema = T.StructType([
        T.StructField(rows.columns[0], rows.schema[0].dataType), T.StructField("piece", T.IntegerType()),
        *(T.StructField(n, T.LongType()) for n in ("first_token", "n_tokens", "sequence_id", "offset")),
        T.StructField("sequence_length", T.IntegerType())])

    def place(waiting: list[tuple[pa.Array, np.ndarray]], number: int) -> pa.RecordBatch:
        ids, sizes = pa.chunked_array([i for i, _ in waiting]).combine_chunks(), np.concatenate([s for _, s in waiting])
        pieces = -(-sizes // longest)
        row = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        own = np.minimum(longest, sizes[row] - piece * longest)
        sequence, offset, length = pack(own, lengths)
        sequence += (TaskContext.get().partitionId() << 40) + (number << 24)
        values = [ids.take(pa.array(row)), piece.astype(np.int32), piece * longest, own, sequence, offset, length.astype(np.int32)]
        return pa.RecordBatch.from_arrays([v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for v in values], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, pieces, number = [], 0, 0
        for batch in batches:
            waiting.append((batch.column(0), measure(batch.column(1))))
            pieces += int((-(-waiting[-1][1] // longest)).sum())
            if pieces >= SET_PIECES:
                yield place(waiting, number)
                waiting, pieces, number = [], 0, number + 1
        if pieces:
            yield place(waiting, number)

    return rows.mapInArrow(run, schema)
