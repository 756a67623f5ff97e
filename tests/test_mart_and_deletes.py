"""Lasting keys, the giving mart, hard deletes and monthly profiles on made-up rows."""

import datetime as dt
from decimal import Decimal

from tests.lakes import rule, sf_id, write_lake
from tidemark.operators import evaluate as E
from tidemark.operators import ledger as L
from tidemark.operators.keys import KeyMap
from tidemark.operators.staging import KEY
from tidemark.plans import delete_jobs, profile_jobs, rule_jobs, staging_jobs
from tidemark.sources.lake import RAW_TABLES, object_name, read_table, read_tables
from tidemark.store import AppendTable, SnapshotStore

CAM, FUND, CON, RD, SP, ITEM = ([sf_id(p, i) for i in range(4)] for p in ("701", "a0G", "003", "a0R", "a0S", "0A0"))


def test_keys_are_given_once(spark, tmp_path):
    keys = KeyMap(spark, str(tmp_path))
    first = {r.record_id: r.key for r in keys.assign(spark.range(3000).selectExpr("concat('r', id)")).collect()}
    assert sorted(first.values()) == list(range(1, 3001))
    later = {r.record_id: r.key for r in keys.assign(spark.range(2990, 3010).selectExpr("concat('r', id)")).collect()}
    assert later | first == later and sorted(later.values()) == list(range(1, 3011))
    assert keys.assign(spark.range(5).selectExpr("concat('r', id)")).count() == 3010


def lake_of_gifts(spark, data_root, folder, names=("Water", "Food")):
    return write_lake(
        spark, data_root, folder, raw_campaign=[{"Id": c, "Name": n} for c, n in zip(CAM, names)], raw_gau=[{"Id": FUND[0]}],
        raw_contact=[{"Id": CON[0]}, {"Id": CON[1]}], raw_recurring_donation=[{"Id": RD[0], "npe03__Contact__c": CON[0]}, {"Id": RD[1], "npe03__Contact__c": CON[3]}],
        raw_sponsorship=[{"Id": SP[0], "Donor__c": f"{CON[1]} "}],
        raw_item_allocation=[
            {"Id": ITEM[0], "npsp__Campaign__c": f" {CAM[1]}", "npsp__General_Accounting_Unit__c": FUND[0], "npsp__Recurring_Donation__c": RD[0],
             "Sponsorship__c": SP[0], "npsp__Amount__c": "1.005", "CurrencyIsoCode": " gbp", "Close_Date__c": "2025-01-02T10:00:00Z"},
            {"Id": ITEM[1], "npsp__Campaign__c": CAM[3], "npsp__Recurring_Donation__c": RD[1], "Sponsorship__c": SP[0], "npsp__Amount__c": "1E3"},
            {"Id": ITEM[2], "CurrencyIsoCode": " "}])


def test_vanished_records_leave_staging_and_the_ledger(spark, data_root, tmp_path):
    lake = write_lake(
        spark, data_root, tmp_path / "lake", rule_catalog=[rule(1, "item_gau", "raw_gau", "G", "NOT_NULL", "Name"), rule(2, "campaign", "raw_campaign", "C", "NOT_NULL", "Name")],
        raw_campaign=[{"Id": CAM[0]}, {"Id": CAM[1], "Name": "x", "ParentId": CAM[0]}, {"Id": CAM[2], "ParentId": f" {CAM[0]}"}],
        raw_gau=[{"Id": FUND[0], "Campaign__c": CAM[0]}, {"Id": FUND[1], "Campaign__c": CAM[0]}])
    tables = read_tables(spark, lake, RAW_TABLES)
    staged = staging_jobs.write_current(spark, tables, f"{tmp_path}/staging")
    stores = {t: SnapshotStore(spark, f"{tmp_path}/staging/{object_name(t)}") for t in RAW_TABLES}
    ledger = L.ExceptionLedger(spark, f"{tmp_path}/ledger")
    rule_jobs.full_run(spark, E.prepare(rule_jobs.load_catalog(spark, lake)[1], tables, spark, current=staged), str(tmp_path), ledger=ledger)
    listing = spark.createDataFrame([("raw_campaign", CAM[1]), ("raw_campaign", CAM[2]), ("raw_gau", FUND[1])], "source_view string, record_id string")
    found = sorted(tuple(r) for r in delete_jobs.sync_hard_deletes(spark, stores, listing, ledger).collect())
    assert found == [("campaign", CAM[0], 1, 3), ("gau", FUND[0], 1, 0)]
    assert sorted(r.record_id for r in ledger.open().collect()) == [CAM[2], FUND[1]]
    assert sorted(r[KEY] for r in stores["raw_campaign"].read().collect()) == [CAM[1], CAM[2]]
    assert delete_jobs.sync_hard_deletes(spark, stores, listing, ledger).count() == 0


def test_a_new_month_is_profiled_alone(spark, data_root, tmp_path):
    def at(month, *names):
        return [{"Id": CAM[0], "Name": n, "_etl_extracted_at_utc": dt.datetime(2025, month, 3, tzinfo=dt.timezone.utc)} for n in names]

    store, found = AppendTable(spark, f"{tmp_path}/months", ("object_name", "month")), []
    for folder, rows in (("a", at(1, "x", "y", " ")), ("b", at(1, "x", "y", " ") + at(3, "y", "z"))):
        lake = write_lake(spark, data_root, tmp_path / folder, raw_campaign=rows)
        profile_jobs.profile_new_months(read_table(spark, lake, "raw_campaign"), "raw_campaign", store)
        found.append(sorted(tuple(r)[2:] for r in profile_jobs.months_so_far(store.read()).where("column_name = 'Name'").collect()))
    january, march = ("2025-01", 3, 2, Decimal("66.6667"), None, 2), ("2025-03", 2, 2, Decimal("100.0000"), Decimal("33.3333"), 3)
    assert found == [[january], [january, march]]
