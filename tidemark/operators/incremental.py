"""Cursor-driven work: bounded rule batches and incremental staging refreshes.

Cursors are timestamps kept as epoch microseconds, so they mean the same
instant whatever the session time zone. A batch never splits rows that share
a stamp: the boundary is the stamp of the N-th oldest candidate and every
candidate at or below it is taken.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import evaluate as E
from tidemark.operators import ledger as L
from tidemark.operators import rules as R
from tidemark.operators import staging as S
from tidemark.operators.staging import KEY
from tidemark.spec import ObjectSpec
from tidemark.store import SnapshotStore, cursor_lit, max_cursor

BATCH_STAMP = "_batch_stamp"
#: Batches of an object that one job checks at most when a runner catches up.
BATCHES_AT_ONCE = 500


def with_batch_stamp(current: DataFrame) -> DataFrame:
    """Current rows with their batch stamp: parsed stamp, unparseable counted as year 1."""
    return current.withColumn(BATCH_STAMP, E.batch_stamp())


@dataclass
class Batch:
    rows: DataFrame
    boundary: str | None
    behind: int | None

    @property
    def empty(self) -> bool:
        return self.boundary is None


def next_batch(stamped: DataFrame, cursor: str | None, max_rows: int) -> Batch:
    """Oldest ``max_rows`` candidates past the cursor, widened to every row tied with the last.

    Only two numbers reach the driver: the boundary stamp and the backlog.
    The boundary comes from an ordered limit, so each task forwards at most
    ``max_rows`` stamps.
    """
    cand = _past(stamped, cursor)
    boundary = max_cursor(cand.select(BATCH_STAMP).orderBy(BATCH_STAMP).limit(max_rows), BATCH_STAMP)
    if boundary is None:
        return Batch(cand.limit(0), None, 0)
    later = _past(cand, boundary)
    return Batch(cand.where(F.col(BATCH_STAMP) <= cursor_lit(boundary)), boundary, later.count())


def _past(stamped: DataFrame, cursor: str | None) -> DataFrame:
    return stamped if cursor is None else stamped.where(F.col(BATCH_STAMP) > cursor_lit(cursor))


@dataclass
class Stretch:
    """Consecutive batches of an object: their rows, and the last stamp and number of rows of each batch."""

    rows: DataFrame
    batches: list[tuple[int, int]]


def batch_ends(stamped: DataFrame, max_rows: int) -> list[tuple[int, int]]:
    """Cuts rows into batches, oldest first: the last stamp of each, in microseconds, and its number of rows.

    A batch takes ``max_rows`` rows and every row tied with the last; the newest rows may fill less than one.
    Where a batch ends depends on the one before, so one task goes through the counted stamps in order.
    """

    def cut(counted: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled, last = 0, 0
        for stamps in counted:
            total, taken, found = stamps["n"].to_numpy().cumsum() + filled, 0, []
            while (at := total.searchsorted(taken + max_rows)) < len(total):
                found.append((stamps["stamp"].iat[at], total[at] - taken))
                taken = total[at]
            if len(total):
                filled, last = total[-1] - taken, stamps["stamp"].iat[-1]
            yield pd.DataFrame(found, columns=["stamp", "n"], dtype="int64")
        if filled:
            yield pd.DataFrame({"stamp": [last], "n": [filled]})

    counted = stamped.groupBy(F.unix_micros(BATCH_STAMP).alias("stamp")).agg(F.count("*").alias("n"))
    ends = counted.repartition(1).sortWithinPartitions("stamp").mapInPandas(cut, "stamp bigint, n bigint")
    return sorted((r.stamp, r.n) for r in ends.collect())


class StampIndex:
    """How many rows each hour holds, so that a job reads the hours of its batches only. A few thousand numbers a year."""

    def __init__(self, stamped: DataFrame):
        micros = F.unix_micros(BATCH_STAMP)
        hours = stamped.groupBy(F.floor(micros / 3_600_000_000).alias("hour")).agg(F.count("*").alias("n"), F.max(micros).alias("last"))
        self.hours = [(r.hour, r.n, r.last) for r in hours.orderBy("hour").collect()]

    @property
    def total(self) -> int:
        return sum(n for _, n, _ in self.hours)

    @property
    def last(self) -> str | None:
        return str(self.hours[-1][2]) if self.hours else None

    def until(self, cursor: str | None, rows: int) -> str | None:
        """A stamp by which at least `rows` rows lie past the cursor, or the last one."""
        past = None if cursor is None else int(cursor) // 3_600_000_000
        found = 0
        for hour, n, last in self.hours:
            if past is None or hour > past:
                found += n
                if found >= rows:
                    return str(last)
        return self.last


@dataclass
class RuleState:
    """Where a rule stands: its cursor, its last call, and how much this runner has checked for it.

    `looks_again` is set once records past the cursor may have exceptions of this rule from before.
    """

    rule_id: int
    object_name: str
    check_name: str
    severity: str | None = None
    cursor: str | None = None
    calls: int = 0
    status: str | None = None
    done: bool = False
    rows_checked: int = 0
    failed_count: int = 0
    error: str | None = None
    behind: int = 0
    is_new: bool = True
    review_pending: bool = False
    total_checked: int = 0
    looks_again: bool = False


class IncrementalRunner:
    """Runs active rules in bounded batches past per-rule cursors, from where the last runner stopped.

    Rules of one object that share a cursor share their batches. One job checks a
    bounded stretch of batches, so each row is read and checked once however many
    batches there are. It appends what it found to the exception ledger and then one
    log row per rule and batch with the new cursor; a job that broke off before these
    rows left no trace, so its batches run again.

    A rule whose signature differs from the stored one keeps its cursor and is
    flagged for review until `accept` clears the flag; a new rule starts without
    a cursor. ``signatures`` covers inactive rules as well.
    """

    def __init__(self, spark: SparkSession, rules: list[R.Rule], tables: dict[str, DataFrame],
                 current: dict[str, DataFrame], work: str, max_rows: int = 5000,
                 signatures: dict[int, str] | None = None):
        self.spark = spark
        self.rules = [r for r in rules if r.is_active]
        self.current = {k: with_batch_stamp(v) for k, v in current.items()}
        self.max_rows = max_rows
        self.signatures = signatures or {}
        self.ledger_store = L.ExceptionLedger(spark, f"{work}/ledger")
        self.call_no = 0
        self.failures: dict[tuple[int, ...], Column] = {}
        self.asleep: list[L.Check] = []
        self.states = self._load_states([r for r in rules if not r.is_active])
        self.runs = E.prepare(self.rules, tables, spark, current=self.current)
        sources = sorted({r.source_view for r in self.runs if r.good})
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(sources)))) as pool:
            self.index = dict(zip(sources, pool.map(lambda s: StampIndex(self.current[s]), sources)))
        self.backlog = {(number, None): self.index[r.source_view].total for number, r in enumerate(self.runs) if r.good}
        if self.call_no:
            self._resolve_vanished()

    def _load_states(self, inactive: list[R.Rule]) -> dict[int, RuleState]:
        log = self.ledger_store.log()
        stored = {}
        if log is not None:
            last = log.groupBy("rule_id").agg(F.max_by(F.struct(*log.columns), F.struct("seq", "calls")).alias("last")).select("last.*").collect()
            stored = {row.rule_id: row for row in last}
            self.call_no = max((row.seq for row in last), default=0)
        states = {}
        for r in self.rules:
            s = states[r.rule_id] = RuleState(r.rule_id, r.object_name, r.check_name, r.severity)
            if row := stored.get(r.rule_id):
                s.cursor, s.calls, s.status, s.is_new, s.looks_again = row.cursor, row.calls, row.status, False, True
                s.review_pending = row.review_pending or row.signature != self.signatures.get(r.rule_id)
        for r in inactive:
            row = stored.get(r.rule_id)
            if row is None or row.signature != self.signatures.get(r.rule_id):
                self.asleep.append(L.Check(r.rule_id, r.object_name, r.check_name, r.severity, L.NO_RECORD, "INACTIVE",
                                           cursor=row and row.cursor, calls=row.calls if row else 0,
                                           signature=self.signatures.get(r.rule_id), review_pending=row is not None))
        return states

    def reset(self, rule_ids: list[int]) -> None:
        """Clear the cursor of some rules, so their next call starts from the beginning."""
        for rid in rule_ids:
            if rid in self.states:
                self.states[rid].cursor = None
                self.states[rid].done = False
                self.states[rid].looks_again = True

    def accept(self, rule_ids: list[int]) -> None:
        """Clear the review flag of changed rules; stored with the next call."""
        for rid in rule_ids:
            self.states[rid].review_pending = False

    def _resolve_vanished(self) -> None:
        """Resolve exceptions of records that are no longer current, in a check that looks at these records only."""
        sources = {r.object_name: r.source_view for r in self.runs if r.source_view in self.current}
        if not sources:
            return
        keys = reduce(DataFrame.unionByName, [self.current[s].select(F.lit(o).alias("object_name"), F.col(KEY).alias("record_id"))
                                              for o, s in sources.items()])
        gone = self.ledger_store.open().where(F.col("object_name").isin(*sources)).join(keys, ["object_name", "record_id"], "left_anti")
        self.call_no += 1
        marks = gone.select("object_name", "record_id").distinct().select(
            "*", *[F.lit(None).cast(t).alias(c) for c, t in (("etl_run_id", "bigint"), ("rule_id", "bigint"), ("exception_value", "string"))],
            F.lit(0).alias("scope"))
        at = dt.datetime.now(dt.timezone.utc)
        folder = self.ledger_store.write(marks, self.call_no, at)
        self.ledger_store.commit([self._check(s, 0) for s in self.states.values()], self.call_no, at, folder)

    def _check(self, s: RuleState, scope: int) -> L.Check:
        return L.Check(s.rule_id, s.object_name, s.check_name, s.severity, scope, s.status, s.rows_checked, s.failed_count, s.error,
                       s.cursor, s.calls, self.signatures.get(s.rule_id), s.review_pending)

    def _take(self, number: int, cursor: str | None, at_most: int) -> Stretch:
        """Next batches of an object's rows past a cursor; no job runs where the index knows the answer."""
        rows, index = _past(self.runs[number].current, cursor), self.index[self.runs[number].source_view]
        behind = self.backlog.get((number, cursor))
        if behind is None:
            behind = self.backlog[number, cursor] = rows.count()
        if behind == 0:
            return Stretch(rows.limit(0), [])
        if behind <= self.max_rows:
            return Stretch(rows, [(int(index.last), behind)])
        until = index.until(cursor, at_most * self.max_rows)
        ends = batch_ends(rows.where(F.col(BATCH_STAMP) <= cursor_lit(until)), self.max_rows)
        if until != index.last and ends[-1][1] < self.max_rows:
            ends.pop()  # later rows belong to this batch too
        ends = ends[:at_most]
        return Stretch(rows.where(F.col(BATCH_STAMP) <= cursor_lit(str(ends[-1][0]))), ends)

    def _failures(self, folder: str, stretches: list[Stretch]) -> dict[tuple[int, int, int], int]:
        """Failures by scope, rule and batch, from what a job has written."""
        ends = [np.array([stamp for stamp, _ in s.batches], np.int64) for s in stretches]

        def count(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in found:
                for scope, own in rows.groupby("scope"):
                    own = own.assign(batch=ends[scope].searchsorted(own["stamp"].to_numpy()))
                    yield own.groupby(["scope", "rule_id", "batch"]).size().reset_index(name="n")

        rows = self.ledger_store.found(folder).where("rule_id is not null").select("scope", "rule_id", "stamp")
        parts = rows.mapInPandas(count, "scope int, rule_id bigint, batch int, n bigint")
        return {(r.scope, r.rule_id, r.batch): r.n for r in parts.groupBy("scope", "rule_id", "batch").agg(F.sum("n").alias("n")).collect()}

    def call(self, batches: int = 1) -> dict[int, RuleState]:
        """The next call of every rule not yet finished, or up to `batches` calls at once, with one batch each.

        The batches of all objects are checked in one job, which writes failures and
        a mark per record that may have exceptions from before; the numbers of failures come from what was written.
        """
        self.call_no += 1
        at = dt.datetime.now(dt.timezone.utc)
        groups: dict[tuple[int, str | None], list[R.Compiled]] = {}
        checks = []
        for number, run in enumerate(self.runs):
            for c in run.compiled:
                st = self.states[c.rule.rule_id]
                if st.done:
                    continue
                if c.ok:
                    groups.setdefault((number, st.cursor), []).append(c)
                else:
                    checks.append(self._failed(st, c.error))
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(groups)))) as pool:
            stretches = list(pool.map(lambda g: self._take(*g, batches), groups))
        parts = []
        for ((number, _), rules), stretch in zip(groups.items(), stretches):
            run = self.runs[number]
            parts.append(E.ObjectRun(run.object_name, run.source_view, stretch.rows, rules, self.failures))

        def check() -> str | None:
            found = E.all_found_rows([(part, scope, any(self.states[c.rule.rule_id].looks_again for c in part.good))
                                      for scope, (part, stretch) in enumerate(zip(parts, stretches)) if stretch.batches and part.good])
            return self.ledger_store.write(found, self.call_no, at) if found else None

        folder = E.without_failing_rules([p for p, s in zip(parts, stretches) if s.batches], self.spark, check)
        counts = {} if folder is None else self._failures(folder, stretches)
        for scope, ((number, cursor), stretch) in enumerate(zip(groups, stretches)):
            behind = self.backlog[number, cursor]
            left = [behind := behind - rows for _, rows in stretch.batches]
            if left:
                self.backlog[number, str(stretch.batches[-1][0])] = behind
            for c in groups[number, cursor]:
                st = self.states[c.rule.rule_id]
                if not c.ok:
                    checks.append(self._failed(st, c.error))
                    continue
                for batch, ((stamp, rows), st.behind) in enumerate(zip(stretch.batches, left)):
                    st.calls += 1
                    st.cursor, st.rows_checked, st.failed_count = str(stamp), rows, counts.get((scope, st.rule_id, batch), 0)
                    st.total_checked += rows
                    st.status = "BATCHED" if st.behind > 0 else ("CAUGHT_UP" if st.failed_count == 0 else "FAIL")
                    checks.append(self._check(st, scope))
                if behind == 0 and len(left) < batches:
                    st.calls += 1
                    st.status, st.done, st.rows_checked, st.failed_count, st.behind = "CAUGHT_UP", True, 0, 0, 0
                    checks.append(self._check(st, L.NO_RECORD))
        self.ledger_store.commit(checks + self.asleep, self.call_no, at, folder)
        self.asleep = []
        return self.states

    def _failed(self, st: RuleState, error: str | None) -> L.Check:
        st.calls += 1
        st.status, st.error, st.done, st.rows_checked, st.failed_count = "ERROR", error, True, 0, 0
        return self._check(st, L.NO_RECORD)

    def run_until_caught_up(self) -> int:
        """Check until every rule has finished (an empty batch, or an error); returns the number of jobs.

        Every job moves each unfinished rule's cursor forward, so this ends.
        """
        made = 0
        while not all(s.done for s in self.states.values()):
            self.call(BATCHES_AT_ONCE)
            made += 1
        return made


def refresh_latest(store: SnapshotStore, raw: DataFrame, spec: ObjectSpec, full_rebuild: bool = False) -> dict:
    """Incremental staging refresh, committed with its cursor.

    Keys having a version past the cursor are removed from the snapshot and
    their whole history is re-ranked; the live winners go back in. The cursor
    moves to the newest parsable stamp seen. A first run or a full rebuild
    ranks everything.
    """
    head = store.head()
    cursor = None if (head is None or full_rebuild) else head["cursor"]
    prev = None if (head is None or full_rebuild) else store.read()
    changed = S.changed_keys(raw, spec, None if cursor is None else cursor_lit(cursor)).select(KEY)
    history = raw.join(changed, X.record_key(spec.id_col) == F.col(KEY), "left_semi") if prev is not None else raw
    winners = S.latest(history, spec)
    if prev is None:
        out, deleted = winners, 0
    else:
        kept = prev.join(changed, KEY, "left_anti")
        deleted = prev.join(changed, KEY, "left_semi").count()
        out = kept.unionByName(winners.select(*kept.columns))
    inserted = winners.count()
    stamps = raw.select(X.iso_timestamp(spec.ts_col).alias("t"))
    new_cursor = max_cursor(stamps, "t") or cursor
    version = store.commit(out, cursor=new_cursor, meta={"deleted": deleted, "inserted": inserted})
    return {"version": version, "deleted": deleted, "inserted": inserted, "cursor": new_cursor}
