import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import raw_frame, rows_of
from tidemark.operators import staging as S
from tidemark.spec import ObjectSpec

SPEC = ObjectSpec("thing", "raw_thing")
ID_A, ID_B, ID_C, ID_D = "a00000000000000AAA", "a00000000000000BBB", "a00000000000000CCC", "a00000000000000DDD"


def test_deleted_and_restored_records(spark):
    rows = [
        # A: live, then deleted -> gone.
        {"Id": ID_A, "IsDeleted": "false", "SystemModstamp": "2025-01-01T00:00:00Z"},
        {"Id": ID_A, "IsDeleted": "true", "SystemModstamp": "2025-02-01T00:00:00Z"},
        # B: deleted, then restored -> staged.
        {"Id": ID_B, "IsDeleted": "TRUE", "SystemModstamp": "2025-01-01T00:00:00Z"},
        {"Id": ID_B, "IsDeleted": "0", "SystemModstamp": "2025-02-01T00:00:00Z"},
        # C: NULL flag counts as live.
        {"Id": ID_C, "IsDeleted": None, "SystemModstamp": "2025-01-01T00:00:00Z"},
        # No id at all: dropped.
        {"Id": None, "IsDeleted": "false", "SystemModstamp": "2025-01-01T00:00:00Z"},
        {"Id": "   ", "IsDeleted": "false", "SystemModstamp": "2025-01-01T00:00:00Z"},
    ]
    cur = S.latest(raw_frame(spark, rows), SPEC)
    assert rows_of(cur, S.KEY, S.VERSIONS) == [(ID_B, 2), (ID_C, 1)]


def test_ordering_stamp_then_run_then_extraction(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [
        {"Id": ID_A, "Name": "run1", "SystemModstamp": "2025-05-05T00:00:00Z", "_etl_run_id": 1},
        {"Id": ID_A, "Name": "run2", "SystemModstamp": "2025-05-05T00:00:00Z", "_etl_run_id": 2},
        {"Id": ID_A, "Name": "junk", "SystemModstamp": "junk", "_etl_run_id": 3},
        {"Id": ID_B, "Name": "early", "SystemModstamp": "2025-05-05T00:00:00Z", "_etl_run_id": 5,
         "_etl_extracted_at_utc": at},
        {"Id": ID_B, "Name": "late", "SystemModstamp": "2025-05-05T00:00:00Z", "_etl_run_id": 5,
         "_etl_extracted_at_utc": at + dt.timedelta(days=3)},
        # Exact repeats change nothing.
        {"Id": ID_D, "Name": "same", "SystemModstamp": "2025-05-05T00:00:00Z"},
        {"Id": ID_D, "Name": "same", "SystemModstamp": "2025-05-05T00:00:00Z"},
    ]
    cur = S.latest(raw_frame(spark, rows), SPEC)
    assert rows_of(cur, S.KEY, "Name", S.VERSIONS) == [(ID_A, "run2", 3), (ID_B, "late", 2), (ID_D, "same", 2)]


def test_key_is_first_18_characters_of_trimmed_id(spark):
    rows = [{"Id": "  " + ID_A + "XY", "SystemModstamp": "2025-01-01"},
            {"Id": ID_A, "SystemModstamp": "2025-01-02"}]
    cur = S.latest(raw_frame(spark, rows), SPEC)
    assert rows_of(cur, S.KEY, S.VERSIONS) == [(ID_A, 2)]


def test_staged_duplicate_counters(spark):
    rows = [{"Id": ID_A, "Name": "x", "SystemModstamp": "2025-01-01"},
            {"Id": ID_A, "Name": "y", "SystemModstamp": "2025-01-02"},
            {"Id": ID_B, "Name": "z", "SystemModstamp": "2025-01-01"}]
    st = S.staged(raw_frame(spark, rows), SPEC, ["Id", "Name"])
    assert rows_of(st, "Id", "Name", "staging_is_duplicate", "staging_duplicate_count") == [
        (ID_A, "y", True, 2), (ID_B, "z", False, 0)]


def test_dedup_report(spark):
    rows = [{"Id": ID_A, "IsDeleted": "false", "SystemModstamp": "2025-01-01"},
            {"Id": ID_A, "IsDeleted": "false", "SystemModstamp": "2025-01-02"},
            {"Id": ID_B, "IsDeleted": "true", "SystemModstamp": "2025-01-01"},
            {"Id": None, "SystemModstamp": "2025-01-01"}]
    r = S.dedup_report(raw_frame(spark, rows), SPEC).first()
    assert (r.raw_rows, r.live_rows, r.distinct_ids, r.duplicated_ids, r.surplus_rows, r.staged_rows,
            r.blank_id_rows) == (4, 2, 1, 1, 1, 1, 1)


def test_changed_keys(spark):
    rows = [{"Id": ID_A, "SystemModstamp": "2025-01-01"}, {"Id": ID_A, "SystemModstamp": "2025-07-01"},
            {"Id": ID_B, "SystemModstamp": "2025-01-01"}, {"Id": ID_C, "SystemModstamp": "junk"}]
    ch = S.changed_keys(raw_frame(spark, rows), SPEC, F.lit("2025-06-30T00:00:00Z").cast("timestamp"))
    assert rows_of(ch, S.KEY, "changed_versions") == [(ID_A, 1)]
    every = S.changed_keys(raw_frame(spark, rows), SPEC, None)
    assert len(every.collect()) == 3


def test_reduction_limits_rows_before_the_shuffle(spark):
    plan = S.latest(raw_frame(spark, [{"Id": ID_A}]), SPEC)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_tied_live_and_deleted_versions_give_the_same_records_to_everyone(spark):
    from tidemark.streaming.latest import latest_updates, live

    rows = [{"Id": f"a0000000000000{i:04d}", "Name": name, "IsDeleted": flag, "SystemModstamp": "2025-01-01"}
            for i in range(40) for name, flag in (("live", "false"), ("gone", "true"))]
    spec = ObjectSpec("thing", "raw_thing")
    raw = raw_frame(spark, rows)
    current = rows_of(S.latest(raw, spec), S.KEY)
    assert 0 < len(current) < 40
    assert current == rows_of(S.latest(raw, spec, ["Id"]), S.KEY) == rows_of(S.latest(raw, spec, ["Name"], versions=False), S.KEY)
    assert S.dedup_report(raw, spec).first().staged_rows == len(current)
    assert rows_of(live(latest_updates(raw, spec, raw.columns), spec), S.KEY) == current
