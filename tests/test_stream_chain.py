from pyspark.sql import functions as F

from tests.helpers import raw_frame
from tidemark.operators import rules as R
from tidemark.spec import ObjectSpec
from tidemark.streaming import checks as SC
from tidemark.streaming.latest import LatestState, latest_updates

COLUMNS = ["ParentId", "Type", "RecordTypeId", "Status", "StartDate", "EndDate", "Year__c", "Region__c", "BudgetedCost", "ActualCost",
           "IsActive", "NumberOfOpportunities", "HierarchyNumberOfOpportunities", "AmountAllOpportunities", "AmountWonOpportunities",
           "Casesafe_Campaign_ID__c", "Fundraising_page_url__c", "CurrencyIsoCode", "CreatedDate", "LastModifiedDate"]


def _campaigns(spark, names, day):
    return raw_frame(spark, [{"Id": f"701{i:012d}AAA", "Name": n, "SystemModstamp": f"2025-01-{day:02d}"} for i, n in names.items()], COLUMNS)


def feeder(state):
    """Hands raw rows to the state as a stream would: the newest version of every changed key."""
    return lambda rows, batch_id: state(latest_updates(rows, state.spec, state.raw_columns), batch_id)


def _chain(spark, work, rules):
    first = _campaigns(spark, {0: "x"}, 1)
    spec = ObjectSpec.for_table("raw_campaign", first)
    chain = SC.CurateOnChange(spark, rules, {"raw_campaign": first}, spec, f"{work}/chain")
    return chain, feeder(LatestState(spark, f"{work}/state", spec, first.columns, on_change=chain))


def test_rows_that_arrive_while_the_gate_is_shut_are_cleaned_later(spark, tmp_path):
    chain, state = _chain(spark, tmp_path, [R.required(1, "campaign", "raw_campaign", "NAME", "Name", severity="CRITICAL")])
    state(_campaigns(spark, {1: "one", 2: ""}, 1), 0)
    assert chain.clean.read() is None
    state(_campaigns(spark, {2: "two"}, 2), 1)
    assert sorted(r.Name for r in chain.clean.read().collect()) == ["one", "two"]
    state(_campaigns(spark, {3: "three"}, 3), 2)
    assert chain.clean.read().count() == 3 and chain.waiting.read().count() == 0


def test_an_errored_critical_rule_shuts_the_gate(spark, tmp_path):
    chain, state = _chain(spark, tmp_path, [R.required(1, "campaign", "raw_campaign", "GONE", "NoSuchColumn", severity="CRITICAL")])
    state(_campaigns(spark, {1: "one"}, 1), 0)
    assert chain.clean.read() is None
    assert [r.gate for r in spark.read.parquet(chain.log).collect()] == ["BLOCKED"]


def test_funds_are_resolved_under_their_rules_name(spark, tmp_path):
    raw = raw_frame(spark, [{"Id": "a0A000000000001AAA", "Name": "", "SystemModstamp": "2025-01-01"}])
    spec = ObjectSpec.for_table("raw_gau", raw)
    ledger = SC.LedgerOnChange(spark, [R.required(1, "item_gau", "raw_gau", "NAME", "Name")], {"raw_gau": raw}, spec, f"{tmp_path}/ledger")
    state = feeder(LatestState(spark, f"{tmp_path}/state", spec, raw.columns, on_change=ledger))
    state(raw, 0)
    state(raw.withColumn("SystemModstamp", F.lit("2025-01-02")), 1)
    assert ledger.ledger.read().where("status = 'Open'").count() == 1
    state(raw.withColumn("SystemModstamp", F.lit("2025-01-03")).withColumn("Name", F.lit("named")), 2)
    assert ledger.ledger.read().where("status = 'Open'").count() == 0
