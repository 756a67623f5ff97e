"""Donors across their recurring donations, sponsorships and funded units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import staging as S
from tidemark.operators.staging import KEY
from tidemark.sources.lake import read_table
from tidemark.spec import ObjectSpec


def donor_giving_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per current contact that gives: its donations, sponsorships, orphans, units and deferred funds.

    Every table is counted per reference before it is joined, so a donor or sponsorship
    with very many rows meets the others as one row.
    """
    def current(table: str, *columns: str) -> DataFrame:
        raw = read_table(spark, base, table)
        return S.latest(raw, ObjectSpec.for_table(table, raw), list(columns), versions=False)

    donations = current("raw_recurring_donation", "npe03__Contact__c", "npsp__Status__c").groupBy(
        X.nz("npe03__Contact__c").alias("donor_id")).agg(
        F.count("*").alias("donations"), F.count_if(X.folded("npsp__Status__c") == "active").alias("active_donations"))
    units = current("raw_sponsorship_unit", "Sponsorship__c", "Deferred_Amount_in_GBP__c").groupBy(
        X.nz("Sponsorship__c").alias("_sponsorship")).agg(
        F.count("*").alias("units"), F.sum(X.plain_decimal("Deferred_Amount_in_GBP__c", 28, 2)).alias("deferred_gbp"))
    sponsorships = current("raw_sponsorship", "Donor__c", "IsActive__c", "Orphan__c").select(
        KEY, X.nz("Donor__c").alias("donor_id"), X.truthy("IsActive__c").alias("active"), X.nz("Orphan__c").alias("orphan"))
    sponsored = sponsorships.join(units, F.col(KEY) == F.col("_sponsorship"), "left").groupBy("donor_id").agg(
        F.count("*").alias("sponsorships"), F.count_if("active").alias("active_sponsorships"),
        F.sum("units").alias("units"), F.sum("deferred_gbp").alias("deferred_gbp"))
    orphans = sponsorships.where("active and orphan is not null").select("donor_id", "orphan").distinct().groupBy(
        "donor_id").agg(F.count("*").alias("orphans"))
    givers = donations.join(sponsored, "donor_id", "full").join(orphans, "donor_id", "left")
    contacts = current("raw_contact").select(F.col(KEY).alias("donor_id"))
    counts = ["donations", "active_donations", "sponsorships", "active_sponsorships", "orphans", "units"]
    return givers.join(contacts, "donor_id").select(
        "donor_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("deferred_gbp", F.lit(0)).cast("decimal(28,2)").alias("deferred_gbp"))
