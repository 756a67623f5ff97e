"""Stream jobs built on the current-version state: technical counts, exception ledger, campaign chain."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import clean as C
from tidemark.operators import evaluate as E
from tidemark.operators import ledger as L
from tidemark.operators import rules as R
from tidemark.operators.staging import KEY
from tidemark.spec import ObjectSpec
from tidemark.store import SnapshotStore
from tidemark.streaming.latest import live


def technical_counts_stream(stream: DataFrame, spec: ObjectSpec) -> DataFrame:
    """Running technical-check counts over a raw stream, as one streaming aggregate.

    The counts live in the stream's checkpointed state store; every trigger
    emits the complete totals so far.
    """
    preds = E.technical_predicates(stream, spec)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(p).alias(f"_t{i}") for i, (_, p) in enumerate(preds)]
    return stream.agg(*aggs), [n for n, _ in preds]


def technical_rows(totals: DataFrame, names: list[str], object_name: str) -> DataFrame:
    items = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_t{i}").alias("failed_count"))
                      for i, n in enumerate(names)])
    return E.finish_technical(totals.select(F.lit(object_name).alias("object_name"),
                                            F.col("_rows").alias("rows_checked"), F.inline(items)))


class LedgerOnChange:
    """Re-checks an object's rules on the records a micro-batch changed and appends to the ledger.

    Records whose current version is now deleted have no current row, so
    their Open exceptions are resolved as well.
    """

    def __init__(self, spark: SparkSession, rules: list[R.Rule], tables: Mapping[str, DataFrame], spec: ObjectSpec,
                 ledger_root: str):
        self.spark = spark
        self.rules = [r for r in rules if r.is_active]
        self.tables = tables
        self.spec = spec
        self.ledger = L.ExceptionLedger(spark, ledger_root)

    def last_batch(self) -> int:
        """Last micro-batch whose ledger rows are committed (-1 before the first)."""
        return self.ledger.last_check() - 1

    def check(self, changed: DataFrame, batch_id: int) -> list[E.ObjectRun]:
        runs = E.prepare(self.rules, self.tables, self.spark, current={self.spec.table: live(changed, self.spec)})
        names = sorted({r.object_name for r in self.rules}) or [self.spec.name]
        looked_at = changed.select(
            F.explode(F.array(*map(F.lit, names))).alias("object_name"), F.col(KEY).alias("record_id"), F.lit(None).cast("bigint").alias("etl_run_id"),
            F.lit(0).alias("scope"), F.lit(None).cast("bigint").alias("rule_id"), F.lit(None).cast("string").alias("exception_value"))
        seq, at = batch_id + 1, dt.datetime.now(dt.timezone.utc)
        folder = E.without_failing_rules(runs, self.spark, lambda: self.ledger.write(
            reduce(DataFrame.unionByName, [E.found_rows(r) for r in runs if r.good], looked_at), seq, at))
        self.ledger.commit([L.Check(c.rule.rule_id, c.rule.object_name, c.rule.check_name, c.rule.severity, 0, None if c.ok else "ERROR", error=c.error)
                            for r in runs for c in r.compiled], seq, at, folder)
        return runs

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.check(changed, batch_id)


class CurateOnChange(LedgerOnChange):
    """The campaign chain per micro-batch: check and ledger, then, if the gate is open,
    upsert the changed keys into the clean table and refresh their alerts.

    Records that change while the gate is shut wait, and are upserted when it opens.
    """

    def __init__(self, spark: SparkSession, rules: list[R.Rule], tables: Mapping[str, DataFrame], spec: ObjectSpec,
                 work: str):
        super().__init__(spark, rules, tables, spec, f"{work}/ledger")
        self.clean = SnapshotStore(spark, f"{work}/clean")
        self.alerts = SnapshotStore(spark, f"{work}/alerts")
        self.waiting = SnapshotStore(spark, f"{work}/waiting")
        self.log = f"{work}/run_log"

    def last_batch(self) -> int:
        """Last micro-batch whose whole chain finished: its run-log row is written last."""
        try:
            v = self.spark.read.parquet(self.log).agg(F.max("batch_id")).first()[0]
        except Exception:
            return -1
        return -1 if v is None else int(v)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        runs = self.check(changed, batch_id)
        open_crit = self.ledger.open().where(F.upper("severity") == "CRITICAL").count()
        errored = any((c.rule.severity or "").upper() == "CRITICAL" for r in runs for c in r.errors)
        gate_open = open_crit == 0 and not errored
        now = F.current_timestamp()
        waiting = self.waiting.read()
        if waiting is not None:
            changed = changed.unionByName(waiting.join(changed, KEY, "left_anti"))
        current = live(changed, self.spec)
        if gate_open:
            rows = C.clean_rows(current)
            prev = self.clean.read()
            if prev is None:
                out = rows.withColumn("clean_created_at", now).withColumn("clean_updated_at", now)
            else:
                created = prev.select("Id", F.col("clean_created_at").alias("_created"))
                upserts = (rows.join(created, "Id", "left")
                           .withColumn("clean_created_at", F.coalesce(F.col("_created"), now)).drop("_created")
                           .withColumn("clean_updated_at", now))
                kept = prev.join(changed.select(F.col(KEY).alias("Id")), "Id", "left_anti")
                out = kept.unionByName(upserts.select(*kept.columns))
            self.clean.commit(out, meta={"batch_id": batch_id})
            self.alerts.commit(C.sync_alerts(self.alerts.read(), current, changed, now), meta={"batch_id": batch_id})
        if not gate_open or waiting is not None:
            self.waiting.commit(changed.limit(0) if gate_open else changed, meta={"batch_id": batch_id})
        log = self.spark.createDataFrame(
            [(batch_id, self.spec.name, "OPEN" if gate_open else "BLOCKED", open_crit)],
            "batch_id bigint, object_name string, gate string, open_critical bigint")
        log.write.mode("append").parquet(self.log)
