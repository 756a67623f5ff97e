import tempfile

from pyspark.sql import functions as F

from tests.helpers import raw_frame
from tidemark.operators import clean as C
from tidemark.operators import staging as S
from tidemark.spec import ObjectSpec
from tidemark.store import SnapshotStore

SPEC = ObjectSpec("campaign", "raw_campaign")
COLS = ["ParentId", "Type", "Region__c", "BudgetedCost", "ActualCost", "Status", "StartDate", "EndDate", "Year__c",
        "CurrencyIsoCode", "IsActive", "AmountAllOpportunities", "AmountWonOpportunities"]


def campaigns(spark, rows):
    return S.latest(raw_frame(spark, rows, COLS), SPEC)


def test_status_canonical_values(spark):
    df = spark.createDataFrame([("IN  progress",), (None,), (" ",), ("Paused",), ("in\tprogress",)], "s string")
    key = C.status_key("s")
    got = [(r[0], r[1], r[2]) for r in df.select(key, C.status_clean(key), C.status_known(key)).collect()]
    assert got == [("in progress", "In Progress", True), (None, "Aborted", None), ("", "Aborted", False),
                   ("paused", "paused", False), ("in progress", "In Progress", True)]


def test_review_reasons_in_order(spark):
    rows = [
        {"Id": "a00000000000000001", "Name": "Gala", "Status": None, "StartDate": "2025-01-01", "EndDate": "2025-02-01",
         "CurrencyIsoCode": "gbp", "IsActive": "true", "SystemModstamp": "2025-01-01"},
        {"Id": "a00000000000000002", "Name": " ", "Status": " ", "StartDate": "2025-03-01", "EndDate": "2025-02-01",
         "CurrencyIsoCode": "£", "IsActive": "maybe", "SystemModstamp": "2025-01-01"},
        {"Id": "a00000000000000003", "Name": "Walk", "Status": "Paused", "StartDate": "TBC", "EndDate": "n/a",
         "CurrencyIsoCode": "GBP", "IsActive": "1", "SystemModstamp": "2025-01-01"},
    ]
    tagged = C.tag_review(C.standardize(campaigns(spark, rows))).orderBy(S.KEY).collect()
    assert (tagged[0].clean_flag, tagged[0].review_reason, tagged[0].CurrencyIsoCode_clean) == ("CLEAN", None, "GBP")
    assert tagged[1].review_reason == ("CAM-003 Name missing; CAM-005 StartDate after EndDate; "
                                       "CAM-006 currency not a 3-letter code; CAM-004 status not in standard picklist; "
                                       "CAM-017 IsActive not boolean")
    assert tagged[2].review_reason == "invalid StartDate; invalid EndDate; CAM-004 status not in standard picklist"
    assert tagged[0].Year_clean == 2025


def test_worked_example_and_alert(spark):
    # Two versions of one made-up campaign: the newer one wins and raises the won > all alert.
    rows = [{"Id": "a00000000000000009", "Name": "Appeal", "Status": None, "AmountWonOpportunities": "900",
             "AmountAllOpportunities": "1000", "SystemModstamp": "2025-01-01T00:00:00Z", "_etl_run_id": 1},
            {"Id": "a00000000000000009", "Name": "Appeal", "Status": "completed", "CurrencyIsoCode": "gbp",
             "AmountWonOpportunities": "1200", "AmountAllOpportunities": "1000",
             "SystemModstamp": "2025-02-01T00:00:00Z", "_etl_run_id": 2}]
    cur = campaigns(spark, rows)
    row = C.clean_rows(cur).first()
    assert (row.Status_clean, row.CurrencyIsoCode_clean, row.clean_flag) == ("Completed", "GBP", "CLEAN")
    alert = C.excess_alerts(cur, F.current_timestamp()).first()
    assert alert.current_value == "Won=1200; All=1000; Excess=200.00"


def test_gate_blocks_and_upsert_keeps_creation_time(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="clean-"))
    cur = campaigns(spark, [{"Id": "a00000000000000009", "Name": "A", "SystemModstamp": "2025-01-01"}])
    assert C.refresh_clean(store, cur, gate_open=False, now=F.current_timestamp())["written"] is False
    assert store.head() is None
    C.refresh_clean(store, cur, gate_open=True, now=F.current_timestamp())
    first = store.read().first()
    C.refresh_clean(store, cur, gate_open=True, now=F.current_timestamp())
    again = store.read().collect()
    assert len(again) == 1 and again[0].clean_updated_at == first.clean_updated_at
    newer = campaigns(spark, [{"Id": "a00000000000000009", "Name": "B", "SystemModstamp": "2025-03-01"}])
    C.refresh_clean(store, newer, gate_open=True, now=F.current_timestamp())
    upd = store.read().first()
    assert upd.Name == "B" and upd.clean_created_at == first.clean_created_at
