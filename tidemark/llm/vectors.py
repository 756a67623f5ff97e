"""Vector columns: which take part, and their values as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Within a task, products of two blocks of rows have about this many entries.
BLOCK_ENTRIES = 1 << 22


def usable_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector) of the rows with an id and a vector that is not null or zero and has finite components only."""
    return vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).filter(
        "id is not null and vector is not null and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def by_length(rows: DataFrame) -> list[DataFrame]:
    """The rows in one table per length of `vector`, which can only be compared with their like; one empty table for no rows."""
    lengths = [r.n for r in rows.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    return [rows.filter(F.size("vector") == n) for n in lengths] if len(lengths) > 1 else [rows]


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow list column of equally long vectors as a matrix in double precision."""
    values = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, the same for the same pair wherever it is computed."""
    return (a * b).sum(axis=1)
