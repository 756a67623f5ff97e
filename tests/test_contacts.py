"""Matching and merging made-up contacts."""

from tests.lakes import sf_id, write_lake
from tidemark.operators.groups import linked_groups
from tidemark.plans import contact_jobs

C = [sf_id("003", i) for i in range(12)]
D = [sf_id("a0R", i) for i in range(4)]


def contact(n, **values):
    return {"Id": C[n], "Regional_Office_Code__c": "UK"} | values


CONTACTS = [
    contact(0, External_Id__c=" X1 ", Email="ann@example.org", LastName="Ames", SystemModstamp="2025-01-01", MobilePhone=" "),
    contact(1, External_Id__c="x1", Email="bob@example.org", LastName="Bell", SystemModstamp="2025-03-01"),
    contact(2, Email="BOB@example.org ", LastName="", SystemModstamp="2025-02-01", MobilePhone="0123", FirstName="Bob"),
    contact(3, Email="bob@example.org", Regional_Office_Code__c="FR"),
    contact(4, LastName="Cole"), contact(5, LastName="COLE", Email="not an@address.org"), contact(6, LastName="Cole", Email="c@example.org"),
    contact(7, LastName="Cole", Regional_Office_Code__c=" "), contact(8, Email="a@b.c"), contact(9, Email="a@b.c"),
]


def test_matches_carry_over(spark, data_root, tmp_path):
    lake = write_lake(spark, data_root, tmp_path / "lake", raw_contact=CONTACTS + CONTACTS[:1])
    got = sorted(tuple(r) for r in contact_jobs.contact_match_groups(spark, lake).collect())
    assert got == [(C[0], C[0], 3, "EXTERNAL_ID"), (C[1], C[0], 3, "EXTERNAL_ID,EMAIL"), (C[2], C[0], 3, "EMAIL"),
                   (C[4], C[4], 2, "LAST_NAME"), (C[5], C[4], 2, "LAST_NAME")]


def test_merging_keeps_the_latest_record_and_moves_donations(spark, data_root, tmp_path):
    lake = write_lake(
        spark, data_root, tmp_path / "lake", raw_contact=CONTACTS,
        raw_recurring_donation=[{"Id": D[0], "npe03__Contact__c": f" {C[0]}"}, {"Id": D[1], "npe03__Contact__c": C[1]},
                                {"Id": D[2], "npe03__Contact__c": C[2]}, {"Id": D[3]}],
        raw_sponsorship=[{"Id": D[0], "Donor__c": C[2]}, {"Id": D[1], "Donor__c": C[6]}])
    assert [tuple(r) for r in contact_jobs.merged_contacts(spark, lake).collect()] == [
        (C[1], 3, "Bob", "Bell", "bob@example.org", "0123", None, 2, 1)]


def test_long_chains_and_common_keys_give_whole_groups(spark):
    chain = spark.range(3000).selectExpr("lpad((id * 7919) % 3001, 5, '0') a", "lpad(((id + 1) * 7919) % 3001, 5, '0') b")
    star = spark.range(20_000).selectExpr("concat('x', lpad(id, 5, '0')) a", "'x00000' b")
    found = linked_groups(chain.unionByName(star), "a", "b").groupBy("group_id").count().collect()
    assert sorted(tuple(r) for r in found) == [("00000", 3001), ("x00000", 20_000)]
    assert linked_groups(star.limit(0), "a", "b").count() == 0
