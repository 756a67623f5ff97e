import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import raw_frame
from tidemark.operators import evaluate as E
from tidemark.operators import ledger as L
from tidemark.operators import rules as R

KEY_A, KEY_B = "a00000000000000AAA", "a00000000000000BBB"
RULE = R.required(7, "c", "raw_c", "NAME", "Name")
NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def checked(spark, names, ledger, seq, scope=None):
    raw = raw_frame(spark, [{"Id": k, "Name": n, "SystemModstamp": "2025-01-01"} for k, n in names.items()])
    run, = E.prepare([RULE], {"raw_c": raw}, spark)
    folder = ledger.write(E.found_rows(run, scope), seq, NOW)
    ledger.commit([L.Check(7, "c", "NAME", "HIGH", L.EVERY_RECORD if scope is None else scope)], seq, NOW, folder)
    return ledger.read()


def test_fail_fail_pass_fail_gives_one_resolved_and_one_open(spark, tmp_path):
    store = L.ExceptionLedger(spark, str(tmp_path))
    for seq, name in enumerate(["", "", "ok", ""], start=1):
        ledger = checked(spark, {KEY_A: name, KEY_B: "fine"}, store, seq)
    rows = sorted((r.status, r.first_detected_run, r.last_detected_run, r.resolved_run)
                  for r in ledger.where(F.col("record_id") == KEY_A).collect())
    assert rows == [("Open", 4, 4, None), ("Resolved", 1, 2, 3)]
    open_pairs = ledger.where("status = 'Open'").groupBy("rule_id", "record_id").count()
    assert open_pairs.where("count > 1").count() == 0


def test_deleted_record_is_resolved_by_a_full_scan(spark, tmp_path):
    store = L.ExceptionLedger(spark, str(tmp_path))
    checked(spark, {KEY_A: ""}, store, 1)
    ledger = checked(spark, {KEY_B: "fine"}, store, 2)
    assert [r.status for r in ledger.collect()] == ["Resolved"]


def test_scoped_check_leaves_unchecked_records_open(spark, tmp_path):
    store = L.ExceptionLedger(spark, str(tmp_path))
    checked(spark, {KEY_A: "", KEY_B: ""}, store, 1)
    after = checked(spark, {KEY_A: "mended"}, store, 2, scope=0)
    got = sorted((r.record_id, r.status) for r in after.collect())
    assert got == [(KEY_A, "Resolved"), (KEY_B, "Open")]


def test_checks_append_and_broken_ones_do_not_count(spark, tmp_path):
    store = L.ExceptionLedger(spark, str(tmp_path))
    checked(spark, {KEY_A: ""}, store, 1)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    run, = E.prepare([RULE], {"raw_c": raw_frame(spark, [{"Id": KEY_B, "Name": ""}])}, spark)
    store.write(E.found_rows(run), 2, NOW)  # the job stops here, before it commits
    assert store.last_check() == 1 and [r.record_id for r in store.open().collect()] == [KEY_A]
    store.commit([L.Check(7, "c", "NAME", "HIGH", status="ERROR")], 2, NOW)
    assert [r.status for r in store.read().collect()] == ["Open"]  # a rule that failed to run resolves nothing
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
