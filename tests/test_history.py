"""Jobs over version histories, on made-up versions with known answers."""

import datetime as dt
from decimal import Decimal

from tests.lakes import rule, sf_id, write_lake
from tidemark.plans import donor_jobs, history_jobs

UTC = dt.timezone.utc
A, B = sf_id("a0R", 1), sf_id("a0R", 2)


def day(month, d=1, year=2025):
    return dt.datetime(year, month, d, tzinfo=UTC)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_status_periods_follow_stamps_not_arrival(spark, data_root, tmp_path):
    def version(status, month, **more):
        return {"Id": A, "npsp__Status__c": status, "SystemModstamp": f"2025-{month:02d}-01", **more}

    late = version(" ACTIVE ", 2, _etl_run_id=9)
    lake = write_lake(spark, data_root, tmp_path / "lake", raw_recurring_donation=[
        version("Active", 1), late, late, version("Lapsed", 3), version("Held", 3, _etl_run_id=2), version("", 4),
        version(None, 5), version("Active", 6, IsDeleted="true"), {"Id": A, "SystemModstamp": "unknown"}])
    got = history_jobs.donation_status_history(spark, lake).selectExpr(
        "month(valid_from)", "month(valid_to)", "status", "is_current", "versions")
    assert rows(got) == [(1, 3, "active", False, 2), (3, 4, "held", False, 1), (4, 6, None, False, 2), (6, None, "deleted", True, 1)]


def test_late_versions_leave_records_stale(spark, data_root, tmp_path):
    def version(key, stamp, loaded):
        return {"Id": key, "SystemModstamp": stamp, "_etl_extracted_at_utc": loaded}

    lake = write_lake(spark, data_root, tmp_path / "lake", raw_gau=[
        version(A, "2025-01-01", day(2)), version(B, "2025-01-20", day(2)),
        version(A, "2025-01-10", day(3)),  # newer than A's first version, but behind the cursor
        version(B, "2025-02-20", day(3))])
    got = {r.object_name: tuple(r)[1:] for r in history_jobs.late_version_audit(spark, lake).collect()}
    assert got["gau"] == (2, 4, 1, 2, 1) and got["contact"] == (0, 0, 0, 0, 0)


def test_alerts_end_by_correction_or_source(spark, data_root, tmp_path):
    def version(n, month, won, **more):
        return {"Id": sf_id("701", n), "AmountWonOpportunities": won, "AmountAllOpportunities": "10",
                "SystemModstamp": f"2025-{month:02d}-01", **more}

    def correction(n, decided, status="Approved"):
        return {"correction_id": n, "record_id": f" {sf_id('701', n)} ", "field_name": "AmountWonOpportunities",
                "new_value": "10", "status": status, "decided_at": decided}

    lake = write_lake(
        spark, data_root, tmp_path / "lake",
        raw_campaign=[version(1, 1, "11"), version(1, 2, "12"), version(1, 3, "9"), version(2, 1, "11"), version(3, 1, "11"),
                      version(3, 4, "5"), version(4, 1, "11", IsDeleted="true")],
        corrections=[correction(2, day(2)), correction(3, day(4)), correction(1, day(2), "Rejected"), correction(1, day(12, year=2024))])
    assert rows(history_jobs.alert_resolution_rate(spark, lake)) == [("CAM-008", "2025-01", 3, 2, 1, 0, Decimal("100.00"))]


def test_failure_trend_counts_every_version(spark, data_root, tmp_path):
    def version(name, month, **more):
        return {"Id": A, "Name": name, "_etl_extracted_at_utc": day(month), **more}

    lake = write_lake(
        spark, data_root, tmp_path / "lake",
        raw_gau=[version("", 1), version("", 1), version("x", 1), version("x", 1, IsDeleted="true"), version("", 3)],
        rule_catalog=[rule(1, "gau", "raw_gau", "NAME", "NOT_NULL", "Name"), rule(2, "gau", "raw_gau", "LOST", "NOT_NULL", "NoColumn"),
                      rule(3, "gau", "raw_gau", "FUND", "CUSTOM_SQL", "Name", sql="Name IN (SELECT Name FROM raw_gau WHERE Name = 'x')"),
                      rule(4, "gau", "raw_gau", "CAST", "CUSTOM_SQL", "Name", sql="cast(Name AS INT) > 1")])
    got = rows(history_jobs.rule_failure_trend(spark, lake), "rule_id", "month", "rows_checked", "failed_count", "change")
    assert got == [(1, "2025-01", 4, 2, None), (1, "2025-03", 1, 1, Decimal("50.0000")), (3, "2025-01", 4, 2, None),
                   (3, "2025-03", 1, 0, Decimal("-50.0000"))]


def test_donor_summary(spark, data_root, tmp_path):
    donor, other = sf_id("003", 1), sf_id("003", 2)
    s1, s2 = sf_id("a0S", 1), sf_id("a0S", 2)
    lake = write_lake(
        spark, data_root, tmp_path / "lake", raw_contact=[{"Id": donor}, {"Id": other}, {"Id": sf_id("003", 3), "IsDeleted": "true"}],
        raw_recurring_donation=[{"Id": A, "npe03__Contact__c": f" {donor} ", "npsp__Status__c": " ACTIVE"},
                                {"Id": B, "npe03__Contact__c": donor}, {"Id": sf_id("a0R", 3), "npe03__Contact__c": sf_id("003", 3)}],
        raw_sponsorship=[{"Id": s1, "Donor__c": donor, "IsActive__c": "Yes", "Orphan__c": "o1"},
                         {"Id": s2, "Donor__c": donor, "IsActive__c": "1", "Orphan__c": " o1 "}],
        raw_sponsorship_unit=[{"Id": sf_id("a0U", n), "Sponsorship__c": s, "Deferred_Amount_in_GBP__c": money}
                              for n, (s, money) in enumerate([(s1, "1.005"), (s1, "1e3"), (s2, "-0.50"), ("nowhere", "9")])])
    assert rows(donor_jobs.donor_giving_summary(spark, lake)) == [(donor, 2, 1, 2, 2, 1, 3, Decimal("0.51"))]
