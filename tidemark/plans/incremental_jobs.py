"""Incremental jobs: rule batch windows, the cursor-driven rule runner and its progress."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import evaluate as E
from tidemark.operators import incremental as INC
from tidemark.operators import rules as R
from tidemark.operators import staging as S
from tidemark.operators.staging import KEY
from tidemark.plans import catalog_jobs
from tidemark.session import new_work_dir
from tidemark.sources.lake import RAW_TABLES, read_table, read_tables
from tidemark.spec import ObjectSpec
from tidemark.store import SnapshotStore, cursor_from_iso, cursor_lit


def rule_batch_window(spark: SparkSession, base: str, table: str = "raw_sponsorship_unit",
                      cursor: str = "2025-01-01T00:00:00Z", max_rows: int = 1000) -> DataFrame:
    """The next incremental batch of a rule: oldest rows past its cursor, ties never split."""
    raw = read_table(spark, base, table)
    cur = INC.with_batch_stamp(S.latest(raw, ObjectSpec.for_table(table, raw), ["Id"], versions=False))
    batch = INC.next_batch(cur, cursor_from_iso(cursor) if cursor else None, max_rows)
    return batch.rows.select(F.col(KEY).alias("record_id"), F.col(INC.BATCH_STAMP).alias("stamp"),
                             cursor_lit(batch.boundary).alias("new_cursor"),
                             F.lit(batch.behind).cast("bigint").alias("rows_behind"))


def stage_snapshots(spark: SparkSession, tables: dict[str, DataFrame], sources: set[str], work: str,
                    columns: dict[str, list[str] | None] | None = None) -> dict[str, DataFrame]:
    """Write the current rows of each source once, as the reduction leaves them.

    Ordering them by stamp would reduce and shuffle every table a second time.
    ``columns`` limits each snapshot to the columns its consumers need (None keeps all).
    """

    def write(src: str) -> tuple[str, DataFrame]:
        raw = tables[src]
        store = SnapshotStore(spark, f"{work}/staging/{src}")
        cols = (columns or {}).get(src)
        store.commit(S.latest(raw, ObjectSpec.for_table(src, raw), cols, versions=False))
        return src, store.read()

    # Objects are independent; their snapshot jobs run side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(sources)))) as pool:
        return dict(pool.map(write, sorted(sources)))


def runner(spark: SparkSession, catalog: DataFrame, tables: dict[str, DataFrame], work: str, max_rows: int = 5000) -> INC.IncrementalRunner:
    """A runner over the current rows of the tables that continues from the state in ``work``."""
    rules = R.rules_from_catalog(catalog)
    sources = {r.source_view for r in rules if r.is_active and r.source_view in tables}
    needed = {src: E.columns_for([r for r in rules if r.is_active and r.source_view == src], tables[src].columns)
              for src in sources}
    current = stage_snapshots(spark, tables, sources, work, columns=needed)
    sigs = {r.rule_id: r.signature for r in catalog.select(
        "rule_id", catalog_jobs.rule_signature(catalog).alias("signature")).collect()}
    return INC.IncrementalRunner(spark, rules, tables, current, work, max_rows=max_rows, signatures=sigs)


def _lake_runner(spark: SparkSession, base: str, job: str, max_rows: int) -> INC.IncrementalRunner:
    return runner(spark, read_table(spark, base, "rule_catalog"), read_tables(spark, base, RAW_TABLES), new_work_dir(spark, job), max_rows)


def _standings(run: INC.IncrementalRunner) -> DataFrame:
    """Where every active rule stands, with its open exceptions."""
    rows = [(s.rule_id, s.check_name, s.cursor and int(s.cursor), s.calls, s.status, s.is_new, s.review_pending, s.total_checked)
            for s in run.states.values()]
    states = run.spark.createDataFrame(rows, "rule_id bigint, check_name string, cursor bigint, calls int, status string, is_new boolean, "
                                             "review_pending boolean, rows_checked bigint")
    opened = run.ledger_store.open().groupBy("rule_id").agg(F.count("*").alias("open_exceptions"))
    return states.withColumn("cursor", F.timestamp_micros("cursor")).join(opened, "rule_id", "left").fillna(0, ["open_exceptions"])


def incremental_rule_run(spark: SparkSession, base: str, max_rows: int = 5000) -> DataFrame:
    """Run every active rule in bounded batches until caught up; final cursor, calls, open exceptions."""
    run = _lake_runner(spark, base, "incremental_rule_run", max_rows)
    run.run_until_caught_up()
    return _standings(run).select("rule_id", "check_name", "cursor", "calls", "open_exceptions")


def nightly_refresh(spark: SparkSession, catalog: DataFrame, tables: dict[str, DataFrame], work: str, max_rows: int = 5000) -> DataFrame:
    """One night's incremental run from the state that earlier nights left in ``work``.

    Exceptions of records that vanished are resolved first. Changed rules are flagged
    for review and check new rows only, new rules check all rows. Returns the rules that
    ran without error: what they checked tonight, their cursor and their open exceptions.
    """
    run = runner(spark, catalog, tables, work, max_rows)
    run.run_until_caught_up()
    return _standings(run).where("status <> 'ERROR'").select(
        "rule_id", "check_name", "is_new", "review_pending", "rows_checked", "cursor", "open_exceptions")


def rule_progress(spark: SparkSession, base: str, max_rows: int = 5000) -> DataFrame:
    """Per object, where the rules stand after one runner call from empty state."""
    states = _lake_runner(spark, base, "rule_progress", max_rows).call()
    rows = {}
    for s in states.values():
        r = rows.setdefault(s.object_name, {"caught_up": 0, "batched": 0, "failing": 0, "errored": 0, "behind": 0})
        key = {"CAUGHT_UP": "caught_up", "BATCHED": "batched", "FAIL": "failing", "ERROR": "errored"}[s.status]
        r[key] += 1
        if s.status == "BATCHED":
            r["behind"] = max(r["behind"], s.behind)
    data = [(o, v["caught_up"], v["batched"], v["failing"], v["errored"], v["behind"]) for o, v in sorted(rows.items())]
    return spark.createDataFrame(data, "object_name string, caught_up bigint, batched bigint, failing bigint, "
                                       "errored bigint, rows_behind bigint")


def _batch_window_sql() -> str:
    from tidemark.plans import sql_text as Q

    return f"""
WITH cand AS (SELECT rk, coalesce(vts, TIMESTAMP '0001-01-01 00:00:00') AS stamp
              FROM {Q.current_rows('raw_sponsorship_unit')}
              WHERE coalesce(vts, TIMESTAMP '0001-01-01 00:00:00') > TIMESTAMP '2025-01-01 00:00:00'),
b AS (SELECT max(stamp) AS boundary FROM (SELECT stamp FROM cand ORDER BY stamp LIMIT 1000)),
behind AS (SELECT count(*) AS rows_behind FROM cand, b WHERE cand.stamp > b.boundary)
SELECT rk AS record_id, stamp, boundary AS new_cursor, rows_behind FROM cand, b, behind WHERE stamp <= boundary
"""


# DuckDB statement for rule_batch_window (cursor 2025-01-01T00:00:00Z, 1000 rows).
RULE_BATCH_WINDOW_SQL = _batch_window_sql()
