"""Records that vanished from the source without a delete flag: found by a full listing of its ids."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import ledger as L
from tidemark.operators.staging import KEY
from tidemark.plans.rule_jobs import REFERENCES
from tidemark.sources.lake import object_name
from tidemark.store import SnapshotStore, stored

VANISHED_SCOPE = 0
OWN_REFERENCES = [("raw_campaign", "ParentId", "raw_campaign")]


def sync_hard_deletes(spark: SparkSession, staging: Mapping[str, SnapshotStore], listing: DataFrame, ledger: L.ExceptionLedger,
                      clean: Mapping[str, SnapshotStore] | None = None) -> DataFrame:
    """Removes staged records that the listing (source_view, record_id) of the source no longer has.

    They leave staging and the clean tables, and their exceptions are resolved. Raw tables
    stay as they are, so a refresh brings a record back only with a new version. Returns
    one row per vanished record: the exceptions closed, and references to it that remain.
    """
    staged = {table: store.read() for table, store in staging.items()}
    keys = reduce(DataFrame.unionByName, [rows.select(F.lit(t).alias("source_view"), F.col(KEY).alias("record_id")) for t, rows in staged.items()])
    gone = stored(keys.join(listing, ["source_view", "record_id"], "left_anti"), "vanished")

    log = ledger.log()
    closed = None
    if log is not None:
        # A rule's name for its object may differ from its table's; ids are unique across objects.
        opened = stored(ledger.open().join(gone.select("record_id"), "record_id", "left_semi"), "vanished-exceptions")
        closed = opened.groupBy("record_id").agg(F.count("*").alias("exceptions_closed"))
        last = log.groupBy("rule_id").agg(F.max_by(F.struct(*log.columns), "seq").alias("c")).select("c.*").where("status <> 'ERROR'").collect()
        names = [f for f in L.Check.__dataclass_fields__]
        checks = [L.Check(**{n: getattr(r, n) for n in names} | {"scope": VANISHED_SCOPE}) for r in last]
        marks = opened.select("object_name", "record_id").distinct().select(
            "*", *[F.lit(None).cast(t).alias(c) for c, t in (("etl_run_id", "bigint"), ("rule_id", "bigint"), ("exception_value", "string"))],
            F.lit(VANISHED_SCOPE).alias("scope"))
        seq, at = ledger.last_check() + 1, dt.datetime.now(dt.timezone.utc)
        ledger.commit(checks, seq, at, ledger.write(marks, seq, at))

    for table, store in [*staging.items(), *(clean or {}).items()]:
        rows, lost = store.read(), gone.where(F.col("source_view") == table).select(F.col("record_id").alias("_gone"))
        if rows is not None:
            store.commit(rows.join(lost, F.col(KEY if KEY in rows.columns else "Id") == F.col("_gone"), "left_anti"), cursor=store.cursor())

    # References are counted per value first, so a record that very many others name meets them as one row.
    named = reduce(DataFrame.unionByName, [
        staging[child].read().groupBy(F.lit(parent).alias("source_view"), X.trimmed(column).alias("record_id")).agg(F.count("*").alias("n"))
        for child, column, parent in REFERENCES + OWN_REFERENCES if child in staging])
    left = named.groupBy("source_view", "record_id").agg(F.sum("n").alias("children_left"))
    found = gone.join(left, ["source_view", "record_id"], "left")
    found = found.withColumn("exceptions_closed", F.lit(0)) if closed is None else found.join(closed, "record_id", "left")
    names = F.create_map(*[F.lit(x) for t in staging for x in (t, object_name(t))])
    return found.select(names[F.col("source_view")].alias("object_name"), "record_id", F.coalesce("exceptions_closed", F.lit(0)).cast("bigint").alias("exceptions_closed"),
                        F.coalesce("children_left", F.lit(0)).cast("bigint").alias("children_left"))
