import tempfile

from pyspark.sql import functions as F

from tests.helpers import raw_frame, rows_of
from tidemark.operators import incremental as INC
from tidemark.operators import ledger as L
from tidemark.operators import rules as R
from tidemark.operators import staging as S
from tidemark.spec import ObjectSpec

SPEC = ObjectSpec("c", "raw_c")


def keys(n):
    return [f"a0000000000000{i:04d}" for i in range(n)]


def test_tied_rows_are_never_split(spark):
    k = keys(4)
    stamps = ["2025-01-01T00:00:00Z"] * 3 + ["2025-02-01T00:00:00Z"]
    cur = INC.with_batch_stamp(S.latest(raw_frame(spark, [{"Id": i, "SystemModstamp": s} for i, s in zip(k, stamps)]),
                                        SPEC))
    b = INC.next_batch(cur, None, 2)
    assert b.rows.count() == 3 and b.behind == 1
    b2 = INC.next_batch(cur, b.boundary, 2)
    assert b2.rows.count() == 1 and b2.behind == 0
    assert INC.next_batch(cur, b2.boundary, 2).empty


def test_incremental_run_equals_full_scan(spark):
    k = keys(7)
    names = ["", "x", "", "y", "", "z", ""]
    stamps = ["junk", "2025-01-01", "2025-01-02", "2025-01-02", "2025-01-03", "2025-01-04", "2025-01-05"]
    raw = raw_frame(spark, [{"Id": i, "Name": n, "SystemModstamp": s} for i, n, s in zip(k, names, stamps)])
    cur = S.latest(raw, SPEC)
    rule = R.required(1, "c", "raw_c", "NAME", "Name")
    run = INC.IncrementalRunner(spark, [rule], {"raw_c": raw}, {"raw_c": cur}, tempfile.mkdtemp(prefix="inc-"),
                                max_rows=2)
    run.run_until_caught_up()
    st = run.states[1]
    # Four batches of at most two rows (ties kept together), plus the call that finds nothing new.
    assert st.calls == 5 and st.status == "CAUGHT_UP"
    opened = sorted(r.record_id for r in run.ledger_store.read().where(F.col("status") == L.OPEN).collect())
    assert opened == [k[0], k[2], k[4], k[6]]


def test_staging_refresh_equals_full_rebuild_and_rerun_is_a_no_op(spark):
    k = keys(3)
    batch1 = [{"Id": k[0], "Name": "v1", "SystemModstamp": "2025-01-01", "_etl_run_id": 1},
              {"Id": k[1], "Name": "v1", "SystemModstamp": "2025-01-01", "_etl_run_id": 1}]
    batch2 = [{"Id": k[0], "Name": "v2", "SystemModstamp": "2025-03-01", "_etl_run_id": 2},
              {"Id": k[1], "IsDeleted": "true", "Name": "gone", "SystemModstamp": "2025-03-01", "_etl_run_id": 2},
              {"Id": k[2], "Name": "new", "SystemModstamp": "2025-03-02", "_etl_run_id": 2}]
    store = INC.SnapshotStore(spark, tempfile.mkdtemp(prefix="stage-"))
    INC.refresh_latest(store, raw_frame(spark, batch1), SPEC)
    all_rows = raw_frame(spark, batch1 + batch2)
    info = INC.refresh_latest(store, all_rows, SPEC)
    assert info["deleted"] == 2 and info["inserted"] == 2
    full = S.latest(all_rows, SPEC)
    assert rows_of(store.read(), S.KEY, "Name") == rows_of(full, S.KEY, "Name") == [(k[0], "v2"), (k[2], "new")]
    again = INC.refresh_latest(store, all_rows, SPEC)
    assert again["deleted"] == 0 and again["inserted"] == 0
    assert rows_of(store.read(), S.KEY, "Name") == rows_of(full, S.KEY, "Name")


def test_incremental_runner_matches_full_run_on_the_lake(spark, lake):
    from tidemark.plans import incremental_jobs, rule_jobs

    inc = {r.rule_id: r.open_exceptions for r in incremental_jobs.incremental_rule_run(spark, lake).collect()}
    full = {r.rule_id: r.failed_count for r in rule_jobs.full_rule_run(spark, lake).collect()}
    assert inc == full


def test_one_job_checks_many_batches_and_logs_each(spark):
    days = [1, 1, 1, 2, 3, 4, 5, 5, 6, 7, 8]
    raw = raw_frame(spark, [{"Id": i, "Name": "" if d in (1, 4, 8) else "x", "SystemModstamp": f"2025-01-{d:02d}"} for i, d in zip(keys(11), days)])
    stamped = INC.with_batch_stamp(S.latest(raw, SPEC))
    assert [n for _, n in INC.batch_ends(stamped, 2)] == [3, 2, 3, 2, 1]
    run = INC.IncrementalRunner(spark, [R.required(1, "c", "raw_c", "NAME", "Name")], {"raw_c": raw}, {"raw_c": stamped},
                                tempfile.mkdtemp(prefix="inc-"), max_rows=2)
    run.call(3)
    assert (run.states[1].calls, run.states[1].behind) == (2, 6)
    assert run.run_until_caught_up() == 1
    log = run.ledger_store.log().orderBy("calls").collect()
    assert [(r.calls, r.rows_checked, r.failed_count, r.status) for r in log] == [
        (1, 3, 3, "BATCHED"), (2, 2, 0, "BATCHED"), (3, 3, 1, "BATCHED"), (4, 2, 0, "BATCHED"), (5, 1, 1, "FAIL"), (6, 0, 0, "CAUGHT_UP")]
    assert run.ledger_store.open().count() == 5


def test_two_objects_over_one_table_both_finish_in_many_small_batches(spark):
    k = keys(9)
    raw = raw_frame(spark, [{"Id": i, "Name": "" if n % 2 else "x", "SystemModstamp": f"2025-01-{n + 1:02d}"} for n, i in enumerate(k)])
    rules = [R.required(1, "first", "raw_c", "NAME", "Name"), R.required(2, "second", "raw_c", "NAME", "Name")]
    run = INC.IncrementalRunner(spark, rules, {"raw_c": raw}, {"raw_c": S.latest(raw, SPEC)}, tempfile.mkdtemp(prefix="inc-"), max_rows=2)
    run.call()
    assert [run.states[i].behind for i in (1, 2)] == [7, 7]
    run.call()
    assert [run.states[i].behind for i in (1, 2)] == [5, 5]
    run.run_until_caught_up()
    opened = run.ledger_store.read().where(F.col("status") == L.OPEN).groupBy("object_name").count()
    assert rows_of(opened, "object_name", "count") == [("first", 4), ("second", 4)]
