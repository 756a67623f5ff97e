"""The log of changed values, and rules in business names, on made-up rows."""

import datetime as dt

from tests.lakes import sf_id, write_lake
from tidemark.plans import business_jobs, history_jobs
from tidemark.sources.lake import RAW_TABLES, read_table, read_tables

C = [sf_id("701", i) for i in range(3)]


def test_changes_follow_the_stamp(spark, data_root, tmp_path):
    def version(day, run, **values):
        return {"Id": C[0], "SystemModstamp": f"2025-01-{day:02d}", "_etl_run_id": run} | values

    rows = [version(3, 1, Name="b", Status="Open"), version(1, 2, Name="a"), version(2, 3, Name="A", Status=None), version(2, 2, Name="not preferred"),
            version(4, 4, Name="b", Status="Open", IsDeleted="true"), {"Id": C[1], "Name": "only one"}, {"Id": C[2], "Name": "x", "SystemModstamp": "junk"}]
    lake = write_lake(spark, data_root, tmp_path / "lake", raw_campaign=rows + rows[:2])
    found = sorted(history_jobs.field_change_log(spark, lake).collect(), key=lambda r: (r.changed_at, r.column_name))
    assert {(r.object_name, r.record_id) for r in found} == {("campaign", C[0])}
    assert [(r.column_name, r.changed_at.day, r.old_value, r.new_value, r.etl_run_id) for r in found] == [
        ("Name", 2, "a", "A", 3), ("Name", 3, "A", "b", 1), ("Status", 3, None, "Open", 1), ("IsDeleted", 4, None, "true", 4)]


def test_business_names_reach_their_columns(spark, data_root, tmp_path):
    def field(number, name, column=None, status="Confirmed", table="raw_campaign"):
        return {"field_mapping_id": number, "business_object": "Appeal", "business_field": name, "source_object": table,
                "salesforce_api_field": column, "mapping_status": status, "created_at": dt.datetime(2025, 1, 1)}

    lake = write_lake(
        spark, data_root, tmp_path / "lake", raw_campaign=[{"Id": C[0], "Name": "x", "StartDate": "n/a"}, {"Id": C[1], "StartDate": "2025-01-01"}],
        field_mapping=[field(1, "Title", "Name"), field(2, " startdate"), field(3, "Name", "NoSuchColumn"), field(4, "Mood"),
                       field(5, "Name", "StartDate", "Rejected"), field(6, "Title", "Name", table="raw_nothing")])
    found = business_jobs.run_business_rules(spark, read_table(spark, lake, "field_mapping"), read_tables(spark, lake, RAW_TABLES)).collect()
    assert sorted((r.field_mapping_id, r.check_type, r.bound_column, r.rows_checked, r.failed_count, r.check_status) for r in found) == [
        (1, "NOT_NULL", "Name", 2, 1, "FAIL"), (2, "NOT_NULL", "StartDate", 2, 0, "PASS"), (2, "VALID_DATETIME", "StartDate", 2, 1, "FAIL"),
        (3, "NOT_NULL", "NoSuchColumn", 0, 0, "ERROR"), (4, "NOT_NULL", None, 0, 0, "ERROR"), (5, "NOT_NULL", "Name", 2, 1, "FAIL"),
        (6, "NOT_NULL", "Name", 0, 0, "ERROR")]
