"""Rule, clean, load and report jobs on a tiny made-up lake, with answers worked out by hand."""

from decimal import Decimal

import pytest

from tests.lakes import rule, sf_id, write_lake
from tidemark.plans import  profile_jobs, rule_jobs, staging_jobs

C = [sf_id("701", i) for i in range(6)]
P = [sf_id("003", i) for i in range(6)]
D = [sf_id("a0R", i) for i in range(6)]


@pytest.fixture(scope="module")
def tiny(spark, data_root, tmp_path_factory):
    """Three live campaigns (one nameless, one with an excess), one deleted; two contacts; three donations."""
    return write_lake(
        spark, data_root, tmp_path_factory.mktemp("tiny") / "lake",
        raw_campaign=[
            {"Id": C[0], "Name": "Old name", "Status": "planned"},
            {"Id": C[0], "Name": "Water", "Status": " In  Progress", "SystemModstamp": "2025-02-01", "StartDate": "2025-03-04"},
            {"Id": C[1], "Name": "", "ParentId": C[0], "Status": "Completed"},
            {"Id": C[2], "Name": "Food", "ParentId": C[3], "AmountWonOpportunities": "12.50", "AmountAllOpportunities": "10"},
            {"Id": C[3], "Name": "Gone", "IsDeleted": "true"},
        ],
        raw_contact=[{"Id": P[0], "LastName": "Ames"}, {"Id": P[1]}],
        raw_recurring_donation=[
            {"Id": D[0], "npsp__StartDate__c": "2024-05-01", "npe03__Amount__c": "x"},
            {"Id": D[1], "npsp__StartDate__c": "2024-06-01", "npe03__Amount__c": "y"},
            {"Id": D[2], "npsp__StartDate__c": "2025-06-01", "npe03__Amount__c": "z"},
            {"Id": D[3], "npsp__StartDate__c": "2025-06-01", "npe03__Amount__c": "5"},
        ],
        rule_catalog=[
            rule(1, "campaign", "raw_campaign", "CAM-A", "NOT_NULL", "Name", "CRITICAL"),
            rule(2, "campaign", "raw_campaign", "CAM-B", "CUSTOM_SQL", "Name", "LOW", "nullif(trim(Name), '') IS NULL OR Name = 'Food'"),
            rule(3, "contact", "raw_contact", "CON-A", "NOT_NULL", "LastName", "MEDIUM"),
            rule(4, "contact", "raw_contact", "CON-B", "NOT_NULL", "NoSuchColumn", "CRITICAL"),
            rule(5, "contact", "raw_contact", "CON-C", "NOT_NULL", "LastName", active=False),
            rule(6, "recurring_donation", "raw_recurring_donation", "RD-A", "CUSTOM_SQL", "npe03__Amount__c", "HIGH",
                 "npe03__Amount__c RLIKE '[a-z]'"),
        ],
    )


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_run_summary(spark, tiny):
    got = rule_jobs.run_summary(spark, tiny).first().asDict()
    assert got == {"rules_run": 5, "rules_passed": 0, "rules_failed": 4, "rules_errored": 1,
                   "rows_checked": 3 + 3 + 2 + 4, "rows_failed": 1 + 2 + 1 + 3, "objects": 3}


def test_critical_gate(spark, tiny):
    got = rows(rule_jobs.critical_gate(spark, tiny), "object_name", "open_critical", "critical_errors", "blocked")
    assert got == [("campaign", 1, 0, True), ("contact", 0, 1, True), ("recurring_donation", 0, 0, False)]


def test_worst_records_and_open_exceptions(spark, tiny):
    first = rule_jobs.worst_records(spark, tiny, k=2).orderBy("rank").collect()
    assert [tuple(r) for r in first] == [(1, "campaign", C[1], 2, "CAM-A, CAM-B"), (2, "campaign", C[2], 1, "CAM-B")]
    assert rows(rule_jobs.open_exceptions(spark, tiny)) == [
        ("campaign", "CRITICAL", "CAM-A", 1, 1), ("campaign", "LOW", "CAM-B", 2, 2), ("contact", "MEDIUM", "CON-A", 1, 1),
        ("recurring_donation", "HIGH", "RD-A", 3, 3)]


def test_failures_per_year(spark, tiny):
    assert rows(rule_jobs.failures_per_year(spark, tiny)) == [("RD-A", 2024, 2, Decimal("66.67")), ("RD-A", 2025, 1, Decimal("33.33"))]


def test_rule_status(spark, tiny):
    got = rows(rule_jobs.rule_status(spark, tiny), "rule_id", "last_status", "failed_count", "open_exceptions")
    assert got == [(1, "FAIL", 1, 1), (2, "FAIL", 2, 2), (3, "FAIL", 1, 1), (4, "ERROR", 0, 0), (5, "NOT RUN", None, 0),
                   (6, "NOT RUN", None, 0)]


def test_latest_with_raw_evidence_has_every_staged_row(spark, tiny):
    assert staging_jobs.latest_with_raw_evidence(spark, tiny).count() == 4


def test_profiles(spark, tiny):
    per = {r.column_name: r for r in profile_jobs.field_profile(spark, tiny, "raw_recurring_donation").collect()}
    assert (per["Id"].approx_distinct, per["Id"].profile_flag) == (4, "PROFILED")
    assert per["SystemModstamp"].profile_flag == "CONSTANT_VALUE" and per["npsp__Status__c"].profile_flag == "EMPTY"
    flags = {r.object_name: r for r in profile_jobs.profile_flags(spark, tiny).collect()}
    assert flags["gau"].empty_fields == flags["gau"].columns_profiled
    donations = flags["recurring_donation"]
    assert (donations.constant_fields, donations.profiled_fields) == (1, 3)


def test_analysis_and_its_findings(spark, tiny):
    amount = profile_jobs.analyze_object(spark, tiny).where("column_name = 'npe03__Amount__c'").first()
    assert (amount.semantic_type, amount.valid_count, amount.invalid_count, amount.min_value) == ("NUMERIC", 1, 3, "5")
    assert profile_jobs.profile_findings(spark, tiny).where("column_name = 'npe03__Amount__c'").count() >= 1


def test_column_equivalence_without_comparable_rows(spark, tiny):
    assert {(r.comparable, r.equal_pct) for r in profile_jobs.column_equivalence(spark, tiny).collect()} == {(0, Decimal("0.00"))}


def test_approx_top_values(spark, data_root, tmp_path):
    fund = "npsp__General_Accounting_Unit__c"
    items = [{"Id": sf_id("a0B", i), fund: "hot" if i % 4 else "cold"} for i in range(12)]
    lake = write_lake(spark, data_root, tmp_path / "lake", raw_item_allocation=items)
    assert [tuple(r)[-2:] for r in profile_jobs.approx_top_values(spark, lake).collect()][:1] == [("hot", 9)]
