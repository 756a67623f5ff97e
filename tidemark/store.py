"""Versioned snapshots on plain Parquet.

Parquet has no MERGE, and a path being read must never be overwritten. A
snapshot store therefore writes every new state to its own version folder and
then appends one row to a small commit log naming that version and its
cursor. Readers take the newest logged version. Every attempt writes to a folder of its own, named in the
log, so a crash between the two steps leaves an unlogged folder, the previous
state current and the next attempt free to commit; a snapshot and its cursor
always change together. Writing a snapshot also cuts the lineage of
the plans that built it, so later stages restart from files, not from
recomputation, when an executor is lost.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.session import new_work_dir

LOG_SCHEMA = "version bigint, folder string, cursor string, meta string, committed_at timestamp"


def max_cursor(df: DataFrame, column: str) -> str | None:
    """Largest timestamp of a column as a cursor value (epoch microseconds, zone free)."""
    v = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if v is None else str(v)


def cursor_from_iso(text: str) -> str:
    """Cursor value of an ISO-8601 instant such as 2025-01-01T00:00:00Z."""
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return str((delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)


def cursor_lit(cursor: str | None):
    """Timestamp literal of a cursor value; NULL for no cursor."""
    if cursor is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(cursor)))


class SnapshotStore:
    """One keyed table kept as immutable versions plus a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._head: dict | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def head(self) -> dict | None:
        """Newest commit: version, cursor and metadata, or None before the first commit.

        The commit log is read once per store object; later commits through the
        same object keep the cached head current (one writer per store).
        """
        if self._head is not None:
            return self._head
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            row = log.orderBy(F.col("version").desc()).limit(1).collect()
        except AnalysisException:
            return None
        if not row:
            return None
        r = row[0]
        self._head = {"version": r.version, "folder": r.folder, "cursor": r.cursor, "meta": json.loads(r.meta or "{}")}
        return self._head

    def read(self) -> DataFrame | None:
        h = self.head()
        if h is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{h['folder']}")

    def cursor(self) -> str | None:
        h = self.head()
        return h["cursor"] if h else None

    def commit(self, df: DataFrame, cursor: str | None = None, meta: dict | None = None,
               partitions: int | None = None) -> int:
        """Write ``df`` as the next version, then log it with its cursor."""
        h = self.head()
        version = (h["version"] + 1) if h else 1
        folder = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
        out = df.repartition(partitions) if partitions else df
        out.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        row = [(version, folder, cursor, json.dumps(meta or {}, default=str), dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._head = {"version": version, "folder": folder, "cursor": cursor, "meta": json.loads(row[0][3])}
        return version


class AppendTable:
    """Append-only table (results, run logs, profiles) partitioned by run id.

    Writing a run replaces only that run's partitions, so a retried run leaves
    exactly one copy of its rows.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: tuple[str, ...] = ("run_id",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)

    def append(self, df: DataFrame) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(self.root))

    def read(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.root)
        except AnalysisException:
            return None


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to the shared work folder and read back, so that later steps start from files."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
