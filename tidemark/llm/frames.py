"""Helpers shared by the corpus operators: Arrow columns, written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read back from Parquet in the cluster's shared work folder.

    Cuts the lineage: a lost executor costs its tasks, not the steps before.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the table does not use yet."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def with_columns(df: DataFrame, fields: list[T.StructField], compute: Callable[[pa.RecordBatch], list],
                 without: tuple[str, ...] = ()) -> DataFrame:
    """Adds columns that `compute` derives from each Arrow batch; columns of the same names are replaced.

    Columns in `without` are read but not returned, which spares long texts the way back.
    """
    added = {name.lower() for name in (*(f.name for f in fields), *without)}
    kept = [f for f in df.schema.fields if f.name.lower() not in added]
    names = [f.name for f in kept]
    types = T.StructType(fields)
    schema = T.StructType([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        new = to_arrow_schema(types)
        for batch in batches:
            if batch.num_rows:
                values = [pa.array(v, f.type) if not isinstance(v, pa.Array) else v for v, f in zip(compute(batch), new)]
                yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + values, names=[*names, *new.names])

    return df.mapInArrow(run, schema)
