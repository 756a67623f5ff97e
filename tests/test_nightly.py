"""Nightly incremental runs on made-up rows: what carries over from one night to the next."""

import pytest

from tests.lakes import rule, sf_id, write_lake
from tidemark.plans import incremental_jobs, profile_jobs, report_jobs, rule_jobs
from tidemark.sources.lake import RAW_TABLES, read_table, read_tables

C = [sf_id("701", i) for i in range(9)]


def night(spark, lake, work, max_rows=2):
    found = incremental_jobs.nightly_refresh(spark, read_table(spark, lake, "rule_catalog"), read_tables(spark, lake, RAW_TABLES), work, max_rows)
    return {r.rule_id: (r.is_new, r.review_pending, r.rows_checked, r.open_exceptions) for r in found.collect()}


def campaigns(*rows):
    return [{"Id": C[n], "Name": name, "SystemModstamp": f"2025-01-{day:02d}"} | more for n, name, day, *rest in rows for more in [rest[0] if rest else {}]]


FIRST = campaigns((0, "", 1), (1, "", 2), (2, "x", 3), (3, "", 4), (4, "y", 5))
NAME, STATUS = (rule(i, "campaign", "raw_campaign", f"CAM-{i}", "NOT_NULL", c) for i, c in ((1, "Name"), (2, "Status")))
SQL = rule(3, "campaign", "raw_campaign", "CAM-3", "CUSTOM_SQL", "Name", sql="Name = 'x'")


def test_the_second_night_continues(spark, data_root, tmp_path):
    old = write_lake(spark, data_root, tmp_path / "old", raw_campaign=FIRST, rule_catalog=[NAME, SQL])
    work = f"{tmp_path}/work"
    assert night(spark, old, work) == {1: (True, False, 5, 3), 3: (True, False, 5, 1)}
    later = campaigns((0, "mended", 8), (1, "", 9, {"IsDeleted": "true"}), (5, "x", 10), (6, "", 11))
    changed = SQL | {"rule_definition": "Name = 'x' OR Name = 'y'"}
    new = write_lake(spark, data_root, tmp_path / "new", raw_campaign=FIRST + later, rule_catalog=[NAME, STATUS, changed])
    # Record 0 was mended, 1 deleted, 3 is still open and 6 is new; the changed rule sees new rows only.
    assert night(spark, new, work) == {1: (False, False, 3, 2), 2: (True, False, 6, 6), 3: (False, True, 3, 2)}
    assert night(spark, new, work)[3] == (False, True, 0, 2)  # the flag stays until someone accepts the change


def test_a_night_needs_one_job_however_many_batches_wait(spark, data_root, tmp_path):
    work = f"{tmp_path}/work"
    for number, rows in enumerate((FIRST, FIRST + campaigns((5, "", 8), (6, "x", 9), (7, "", 10)))):
        lake = write_lake(spark, data_root, tmp_path / f"lake-{number}", raw_campaign=rows, rule_catalog=[NAME])
        tonight = incremental_jobs.runner(spark, read_table(spark, lake, "rule_catalog"), read_tables(spark, lake, RAW_TABLES), work, 1)
        assert tonight.run_until_caught_up() == 1
        assert tonight.states[1].total_checked == (5, 3)[number]
    assert tonight.states[1].calls == 6 + 4 and tonight.ledger_store.open().count() == 5


def test_only_later_nights_mark_the_records_they_look_at(spark, data_root, tmp_path):
    work, marked = f"{tmp_path}/work", []
    for number, (rows, rules) in enumerate(((FIRST, [NAME]), (FIRST + campaigns((0, "mended", 8), (5, "", 9)), [NAME, STATUS]))):
        lake = write_lake(spark, data_root, tmp_path / f"lake-{number}", raw_campaign=rows, rule_catalog=rules)
        tonight = incremental_jobs.runner(spark, read_table(spark, lake, "rule_catalog"), read_tables(spark, lake, RAW_TABLES), work)
        tonight.run_until_caught_up()
        store = tonight.ledger_store
        folders = [r.folder for r in store.log().where(f"seq = {tonight.call_no} and folder is not null").select("folder").distinct().collect()]
        marked.append(sorted(r.record_id for r in store.found(*folders).where("rule_id is null").collect()))
    assert marked == [[], [C[0], C[5]]]  # the new rule looks at all records for the first time
    assert sorted(r.record_id for r in store.open().where("rule_id = 1").collect()) == [C[1], C[3], C[5]]


def test_a_run_that_stops_between_batches_resumes_without_loss(spark, data_root, tmp_path):
    lake = write_lake(spark, data_root, tmp_path / "lake", raw_campaign=FIRST, rule_catalog=[NAME])
    args = read_table(spark, lake, "rule_catalog"), read_tables(spark, lake, RAW_TABLES), f"{tmp_path}/work", 2
    stopped = incremental_jobs.runner(spark, *args)
    stopped.call()
    commit, stopped.ledger_store.commit = stopped.ledger_store.commit, None
    with pytest.raises(TypeError):
        stopped.call()  # breaks off after the batch was written and before it counts
    resumed = incremental_jobs.runner(spark, *args)
    assert commit and resumed.states[1].calls == 1
    resumed.run_until_caught_up()
    assert resumed.states[1].total_checked == 3
    assert sorted(r.record_id for r in resumed.ledger_store.open().collect()) == [C[0], C[1], C[3]]


def test_a_rule_that_fails_while_running_stops_no_other(spark, data_root, tmp_path):
    bad = rule(4, "campaign", "raw_campaign", "CAM-4", "CUSTOM_SQL", "Name", "CRITICAL", "cast(Name AS int) > 5")
    lake = write_lake(spark, data_root, tmp_path / "lake", raw_campaign=FIRST, rule_catalog=[NAME, bad, SQL])
    assert rule_jobs.rule_violations(spark, lake).count() == 4
    assert rule_jobs.rule_violations_capped(spark, lake, 1).count() == 2
    summary = rule_jobs.run_summary(spark, lake).first()
    assert (summary.rules_errored, summary.rules_failed, summary.rows_failed) == (1, 2, 4)
    gate = rule_jobs.critical_gate(spark, lake).first()
    assert (gate.open_critical, gate.critical_errors, gate.blocked) == (0, 1, True)
    assert {r.rule_id: r.failed_count for r in rule_jobs.sampled_rule_run(spark, lake).collect()} == {1: 3, 3: 1, 4: 0}
    assert rule_jobs.open_exceptions(spark, lake).count() == 2 and rule_jobs.worst_records(spark, lake).count() == 4
    assert rule_jobs.failures_per_year(spark, lake).count() == 0
    runs = {r.rule_id: (r.cursor is None, r.calls, r.open_exceptions) for r in incremental_jobs.incremental_rule_run(spark, lake, 2).collect()}
    assert runs == {1: (False, 4, 3), 3: (False, 4, 1), 4: (True, 1, 0)}
    assert incremental_jobs.rule_progress(spark, lake, 2).first().errored == 1
    assert report_jobs.chain_position(spark, lake).where("object_name = 'campaign'").first().open_critical == 0
    card = report_jobs.lake_quality_scorecard(spark, lake).where("object_name = 'campaign'").first()
    assert (card.failing_records, card.blocked) == (4, True)


def test_candidate_rules(spark, data_root, tmp_path):
    rows = [{"Id": C[n % 9] if n < 9 else sf_id("701", n), "Name": "" if n == 0 else "x", "StartDate": "n/a" if n < 2 else "2025-01-01",
             "IsActive": "true" if n == 3 else None} for n in range(10)]
    lake = write_lake(spark, data_root, tmp_path / "lake", raw_campaign=rows, rule_catalog=[rule(1, "campaign", "raw_campaign", "A", "NOT_NULL", "Id", active=False)])

    def proposed(folder):
        return {(r.target_column, r.check_type): (r.rows_checked, r.failed_count, str(r.pass_pct))
                for r in profile_jobs.candidate_rules(spark, folder).collect()}

    found = proposed(lake)
    assert found == {
        ("Id", "VALID_SALESFORCE_ID"): (10, 0, "100.00"), ("Name", "NOT_NULL"): (10, 1, "90.00"), ("StartDate", "NOT_NULL"): (10, 0, "100.00"),
        ("SystemModstamp", "NOT_NULL"): (10, 0, "100.00"), ("IsActive", "VALID_BOOLEAN"): (1, 0, "100.00")}
    added = write_lake(spark, data_root, tmp_path / "added", raw_campaign=rows, rule_catalog=[
        rule(1, "campaign", "raw_campaign", "A", "NOT_NULL", "Id", active=False), rule(2, "campaign", "raw_campaign", "B", "NOT_NULL", "Name")])
    assert proposed(added) == {k: v for k, v in found.items() if k != ("Name", "NOT_NULL")}
