"""Reporting mart for giving: allocations as facts, with campaigns, funds and donors as dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import staging as S
from tidemark.operators.keys import KeyMap
from tidemark.operators.staging import KEY
from tidemark.spec import ObjectSpec
from tidemark.store import SnapshotStore, stored

DIMENSIONS = {"campaign": "raw_campaign", "fund": "raw_gau", "donor": "raw_contact"}
#: Key of the dimension member that stands for no record.
UNKNOWN = -1


def _current(tables: Mapping[str, DataFrame], table: str, columns: list[str]) -> DataFrame:
    return S.latest(tables[table], ObjectSpec.for_table(table, tables[table]), columns, versions=False)


def build_dimension(spark: SparkSession, tables: Mapping[str, DataFrame], name: str, work: str) -> DataFrame:
    """Writes a dimension with every current record and the unknown member; records keep their keys from build to build."""
    records = stored(_current(tables, DIMENSIONS[name], ["Name"]).select(F.col(KEY).alias("record_id"), F.col("Name").alias("name")), f"mart-{name}")
    keys = KeyMap(spark, f"{work}/keys/{name}").assign(records.select("record_id"))
    unknown = spark.createDataFrame([(None, UNKNOWN, None)], "record_id string, key bigint, name string")
    store = SnapshotStore(spark, f"{work}/dim_{name}")
    store.commit(records.join(keys, "record_id").select("record_id", "key", "name").unionByName(unknown))
    return store.read()


def build_giving_mart(spark: SparkSession, tables: Mapping[str, DataFrame], work: str) -> DataFrame:
    """Writes the three dimensions and one fact row per current allocation below ``work``; returns the facts.

    A donor is the contact of the allocation's recurring donation, else that of its
    sponsorship. References to records that are not current count as none.
    """
    dims = {n: build_dimension(spark, tables, n, work).where("record_id is not null").select("record_id", "key") for n in DIMENSIONS}

    def giver(table: str, contact: str, alias: str) -> DataFrame:
        rows = _current(tables, table, [contact]).select(F.col(KEY).alias(f"_{alias}"), X.trimmed(contact).alias("record_id"))
        return rows.join(dims["donor"].select("record_id"), "record_id").withColumnRenamed("record_id", f"_{alias}_donor")

    rows = _current(tables, "raw_item_allocation", [
        "npsp__Campaign__c", "npsp__General_Accounting_Unit__c", "npsp__Recurring_Donation__c", "Sponsorship__c", "npsp__Amount__c",
        "CurrencyIsoCode", "Close_Date__c"]).select(
        F.col(KEY).alias("allocation_id"), X.trimmed("npsp__Campaign__c").alias("campaign"), X.trimmed("npsp__General_Accounting_Unit__c").alias("fund"),
        X.trimmed("npsp__Recurring_Donation__c").alias("_donation"), X.trimmed("Sponsorship__c").alias("_sponsorship"),
        X.plain_decimal("npsp__Amount__c").alias("amount"), F.upper(X.nz("CurrencyIsoCode")).alias("currency"), X.iso_date("Close_Date__c").alias("close_date"))
    rows = rows.join(giver("raw_recurring_donation", "npe03__Contact__c", "donation"), "_donation", "left").join(
        giver("raw_sponsorship", "Donor__c", "sponsorship"), "_sponsorship", "left").withColumn(
        "donor", F.coalesce("_donation_donor", "_sponsorship_donor"))
    for name, members in dims.items():
        rows = rows.join(members.select(F.col("record_id").alias(f"{name}_id"), F.col("key").alias(f"{name}_key")), F.col(name) == F.col(f"{name}_id"), "left")
    store = SnapshotStore(spark, f"{work}/fact_allocation")
    store.commit(rows.fillna(UNKNOWN, [f"{n}_key" for n in DIMENSIONS]).select(
        "allocation_id", "campaign_id", "fund_id", "donor_id", "campaign_key", "fund_key", "donor_key", "amount", "currency", "close_date"))
    return store.read()
