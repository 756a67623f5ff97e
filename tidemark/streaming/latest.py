"""Current versions kept over a stream of appended raw rows.

Spark's own streaming aggregate holds, per key, the newest version seen so far
(deleted or not) and the number of versions in its checkpointed state store. Each
micro-batch gives only the keys it touched, and appends them to a table of changes, so
its cost follows the batch and not the state. A deleted version stays in the state, so
an older one that arrives late never brings the record back. A batch that is replayed
after a restart replaces its own changes.

States that outgrow the executors' memory belong in RocksDB; set
spark.sql.streaming.stateStore.providerClass for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators.staging import KEY, STAMP, VERSIONS, needed_columns, tie_break, version_stamp
from tidemark.spec import ObjectSpec
from tidemark.store import AppendTable, SnapshotStore


def latest_updates(raw: DataFrame, spec: ObjectSpec, raw_columns: list[str]) -> DataFrame:
    """Newest version and number of versions per key; over a stream, of all rows so far.

    Versions are ordered as in the batch reduction, so stream and batch agree on exact ties.
    """
    run = F.col(spec.run_col) if spec.run_col else F.lit(None).cast("bigint")
    extracted = F.col(spec.extracted_col) if spec.extracted_col else F.lit(None).cast("timestamp")
    version = F.struct(version_stamp(spec).alias(STAMP), run.alias("run"), extracted.alias("extracted"),
                       tie_break(spec, needed_columns(spec, raw_columns)).alias("tie"), F.struct(*raw_columns).alias("row"))
    return raw.where(X.present(spec.id_col)).groupBy(X.record_key(spec.id_col).alias(KEY)).agg(
        F.max(version).alias("newest"), F.count("*").alias(VERSIONS)).select(KEY, "newest.row.*", f"newest.{STAMP}", VERSIONS)


def live(rows: DataFrame, spec: ObjectSpec) -> DataFrame:
    """Rows whose version is not soft-deleted."""
    return rows.where(~X.truthy(spec.deleted_col)) if spec.deleted_col else rows


class LatestState:
    """Takes the changed keys of every micro-batch (foreachBatch) and hands them to follow-up work."""

    def __init__(self, spark: SparkSession, root: str, spec: ObjectSpec, raw_columns: list[str],
                 on_change: Callable[[DataFrame, int], None] | None = None):
        self.changes = AppendTable(spark, f"{root}/changes", ("batch_id",))
        self.folded = SnapshotStore(spark, f"{root}/folded")
        self.spec, self.raw_columns, self.on_change = spec, raw_columns, on_change

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self.changes.append(updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        # Follow-up work may have failed after this batch was stored, or finished before a restart.
        if self.on_change is not None and getattr(self.on_change, "last_batch", lambda: -1)() < batch_id:
            self.on_change(self.changes.read().where(F.col("batch_id") == batch_id).drop("batch_id"), batch_id)

    def _rows(self) -> DataFrame | None:
        rows, head = self.changes.read(), self.folded.head()
        if rows is None:
            return None
        if head is not None:
            rows = rows.where(F.col("batch_id") > head["meta"]["batch_id"]).unionByName(self.folded.read())
        newest = F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("batch_id").desc()))
        return rows.withColumn("_place", newest).where("_place = 1").drop("_place")

    def read(self) -> DataFrame | None:
        """Current rows after all batches; None before the first."""
        rows = self._rows()
        return None if rows is None else live(rows.drop("batch_id"), self.spec)

    def compact(self) -> None:
        """Folds the changes so far into one table, so that later reads skip them. Run it now and then, between batches."""
        rows = self._rows()
        if rows is not None:
            self.folded.commit(rows, meta={"batch_id": rows.agg(F.max("batch_id")).first()[0]})


def run_file_stream(spark: SparkSession, source_dir: str, schema, state: LatestState, checkpoint: str, files_per_batch: int = 1) -> None:
    """Drain a folder of Parquet files as a stream into ``state``, then stop.

    Progress and state live in ``checkpoint``; a second call resumes with the files that
    arrived since.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (latest_updates(stream, state.spec, state.raw_columns).writeStream.outputMode("update").foreachBatch(state)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
