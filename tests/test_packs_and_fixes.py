"""Rule packs, typed rule families, automatic fixes and corrections on made-up rows with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import raw_frame
from tests.lakes import rule, sf_id, write_lake
from tidemark.functions import exprs as X
from tidemark.operators import evaluate as E
from tidemark.operators import rules as R
from tidemark.plans import fix_jobs, rule_packs
from tidemark.store import SnapshotStore


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_typed_families(spark):
    values = ["5", " 12 ", "1e3", "", None, "last", "-1", "a,b"]
    raw = raw_frame(spark, [{"Id": sf_id("a00", i), "Name": v, "Other": "7"} for i, v in enumerate(values)], ["Other"])
    t = ("thing", "raw_thing")
    rules = [
        R.valid_number(1, *t, "number", "Name"), R.in_range(2, *t, "range", "Name", 0, 10, also=("last",)),
        R.compare(3, *t, "compare", "Name", "Other", lambda a, b: a > b), R.allowed_values(4, *t, "allowed", "Name", ("5", "12", "last")),
        R.allowed_values(5, *t, "needed", "Name", ("5", "12", "last"), allow_blank=False), R.matches(6, *t, "matches", "Name", "^[0-9]"),
        R.forbids(7, *t, "forbids", "Name", ","), R.required_when(8, *t, "when", lambda: X.present("Other"), "Name", reads=("Other",)),
        R.forbid(9, *t, "forbid", lambda: (F.col("Name") == "5") & (F.col("Other") == "7"), "Name", "Other"),
        R.listing(10, *t, "listing", "Name"), R.self_references(11, *t, "self", "Name"),
    ]
    found = E.violations(E.prepare(rules, {"raw_thing": raw}, spark)).groupBy("check_name").agg(
        F.sort_array(F.collect_list(F.substring("record_id", 15, 1).cast("int"))).alias("at"))
    assert {r.check_name: r["at"] for r in found.collect()} == {
        "number": [2, 5, 7], "range": [1, 2, 6, 7], "compare": [1], "allowed": [2, 6, 7], "needed": [2, 3, 4, 6, 7],
        "matches": [5, 6, 7], "forbids": [7], "when": [3, 4], "forbid": [0], "listing": [0, 1, 2, 5, 6, 7],
        "self": [0, 1, 2, 5, 6, 7]}


def test_donation_pack(spark, data_root, tmp_path):
    days = ["31", "32", "LAST_DAY ", "1.5", None]
    states = [("Active", "true", "o", "r", None), ("active", None, None, None, "moved"), ("Closed", "TRUE", "", "r", "x"),
              (None, "false", None, None, " ")]
    lake = write_lake(
        spark, data_root, tmp_path / "lake",
        raw_recurring_donation=[{"Id": sf_id("a0R", i), "npsp__Day_of_Month__c": d, "Number_of_Failed_Payments__c": "-1" if i == 0 else "0",
                                 "npe03__Amount__c": "+1.5" if i else ".5"} for i, d in enumerate(days)],
        raw_sponsorship=[{"Id": sf_id("a0S", i), "Status__c": s, "IsActive__c": a, "Orphan__c": o, "Recurring_Donation__c": r,
                          "Sponsorship_Deactivation_Reason__c": why} for i, (s, a, o, r, why) in enumerate(states)])
    rd, sp = (lambda i: sf_id("a0R", i)), (lambda i: sf_id("a0S", i))
    assert rows(rule_packs.donation_rule_pack(spark, lake), "check_name", "record_id") == [
        ("RD-006", rd(1)), ("RD-006", rd(3)), ("RD-018", rd(0)), ("RD-020", rd(0)), ("SP-004", sp(2)), ("SP-005", sp(1)),
        ("SP-005", sp(2)), ("SP-008", sp(3))]


def test_fund_pack(spark, data_root, tmp_path):
    fine = {"CurrencyIsoCode": "GBP", "Country__c": "UK", "Status__c": "Open", "Total_Zakat_Credit__c": "0",
            "Total_funds_available_sadaqa__c": "0", "Total_funds_available_zakat__c": "0", "npsp__Active__c": "True"}
    funds = [{}, {"CurrencyIsoCode": " ", "Status__c": None}, {"Product_Type__c": "Pledge", "Country__c": None},
             {"Product_Type__c": "ticket", "Status__c": "CLOSED"}, {"npsp__Active__c": None, "Total_Zakat_Credit__c": "0.005"}]
    lake = write_lake(
        spark, data_root, tmp_path / "lake", raw_gau=[{"Id": sf_id("a0G", i)} | fine | f for i, f in enumerate(funds)],
        raw_campaign=[{"Id": sf_id("701", 0), "Year__c": "2027"}, {"Id": sf_id("701", 1), "ParentId": sf_id("701", 0), "Year__c": "2028"},
                      {"Id": sf_id("701", 2), "ParentId": sf_id("701", 9)}],
        raw_contact=[{"Id": sf_id("003", 0), "MailingStreet": "a", "MailingCity": "b", "MailingPostalCode": "c", "MailingCountry": "d",
                      "Guardian_ID__c": "1,2"}])
    assert rows(rule_packs.fund_rule_pack(spark, lake), "check_name", "record_id") == [
        ("CAM-010", sf_id("701", 2)), ("CAM-015", sf_id("701", 1)), ("CON-VR-003", sf_id("003", 0)), ("GAU-005", sf_id("a0G", 1)),
        ("GAU-011", sf_id("a0G", 1)), ("GAU-011", sf_id("a0G", 3)), ("GAU-018", sf_id("a0G", 3)), ("GAU-019", sf_id("a0G", 1)),
        ("GAU-VR-001", sf_id("a0G", 4))]


def test_fixes_are_counted_first_and_all_or_nothing(spark, data_root, tmp_path):
    a, b, c = (sf_id("701", i) for i in range(3))

    def action(rule_id, column, expression, mode="AUTO_FIX"):
        return {"rule_id": rule_id, "action_mode": mode, "fix_column": column, "fix_expression": expression, "is_active": True}

    bad_cost = "BudgetedCost LIKE '-%' OR BudgetedCost = 'abc'"
    lake = write_lake(
        spark, data_root, tmp_path / "lake",
        raw_campaign=[{"Id": a, "Name": "", "BudgetedCost": "-5"}, {"Id": b, "Name": None, "Type": "Radio", "BudgetedCost": "abc"},
                      {"Id": c, "Name": "fine", "Type": "TV", "BudgetedCost": "1"}],
        rule_catalog=[rule(1, "campaign", "raw_campaign", "NAME", "NOT_NULL", "Name"),
                      rule(2, "campaign", "raw_campaign", "COST", "CUSTOM_SQL", "BudgetedCost", sql=bad_cost),
                      rule(3, "campaign", "raw_campaign", "RADIO", "CUSTOM_SQL", "Name", sql="Name = 'Radio'"),
                      rule(4, "campaign", "raw_campaign", "LOST", "NOT_NULL", "NoColumn")],
        rule_actions=[action(1, "Name", "Type"), action(2, "BudgetedCost", "cast(abs(cast(BudgetedCost AS DECIMAL(9,2))) AS STRING)"),
                      action(3, "Name", "'Wireless'"), action(4, "Name", "'x'")])
    assert rows(fix_jobs.rule_fix_dry_run(spark, lake), "rule_id", "failing_rows", "rows_affected", "status") == [
        (1, 2, 2, "OK"), (2, 2, 0, "ERROR"), (3, 0, 0, "OK")]
    assert rows(fix_jobs.apply_rule_fixes(spark, lake), "rule_id", "record_id", "old_value", "new_value", "still_failing") == [
        (1, a, "", None, True), (1, b, None, "Radio", False), (3, b, "Radio", "Wireless", False)]
