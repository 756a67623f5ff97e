"""Contact jobs: who is probably the same person, and merging them into one record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import groups as G
from tidemark.operators import staging as S
from tidemark.operators.staging import KEY, STAMP
from tidemark.session import new_work_dir
from tidemark.sources.lake import read_table
from tidemark.spec import ObjectSpec
from tidemark.store import stored

#: Ways in which contacts match, the surest first.
MATCHES = ("EXTERNAL_ID", "EMAIL", "LAST_NAME")
MERGED_FIELDS = {"first_name": "FirstName", "last_name": "LastName", "email": "Email", "mobile_phone": "MobilePhone",
                 "postal_code": "MailingPostalCode"}


def _current(spark: SparkSession, base: str, table: str, columns: list[str]) -> DataFrame:
    raw = read_table(spark, base, table)
    return S.latest(raw, ObjectSpec.for_table(table, raw), columns, versions=False)


def match_keys(contacts: DataFrame, kinds: tuple[str, ...] = MATCHES) -> DataFrame:
    """(record_id, kind, value, office) for every key by which a contact may match another.

    Texts compare trimmed and lower-cased. Names count only for contacts without a usable e-mail address.
    """
    text = {c: F.nullif(X.folded(c), F.lit("")) for c in ("External_Id__c", "Email", "LastName", "Regional_Office_Code__c")}
    email = F.when(text["Email"].like("%_@_%.__%") & ~text["Email"].contains(" "), text["Email"])
    office = text["Regional_Office_Code__c"]

    def key(kind: str, value: Column, place: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), place.alias("office"))

    keys = {"EXTERNAL_ID": key("EXTERNAL_ID", text["External_Id__c"], F.lit("")), "EMAIL": key("EMAIL", email, office),
            "LAST_NAME": key("LAST_NAME", F.when(email.isNull(), text["LastName"]), office)}
    return contacts.select(F.col(KEY).alias("record_id"), F.inline(F.array(*[keys[k] for k in kinds]))).where(
        "value is not null and office is not null")


def match_groups(contacts: DataFrame, kinds: tuple[str, ...] = MATCHES) -> DataFrame:
    """(record_id, group_id, group_size, matched_by) of every contact that matches another, directly or through others."""
    matched = stored(G.shared_keys(match_keys(contacts, kinds), "record_id", ["kind", "value", "office"]).select("record_id", "kind", "_first"),
                     "contact-matches")
    groups = stored(G.linked_groups(matched, "record_id", "_first").withColumnRenamed("node", "record_id"), "contact-groups")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    own = F.collect_set("kind")
    by = matched.groupBy("record_id").agg(F.array_join(F.filter(F.array(*map(F.lit, kinds)), lambda k: F.array_contains(own, k)), ",").alias("matched_by"))
    return groups.join(sizes, "group_id").join(by, "record_id").select("record_id", "group_id", "group_size", "matched_by")


def contact_match_groups(spark: SparkSession, base: str) -> DataFrame:
    """Current contacts that are probably the same person, in groups that follow every chain of matches."""
    return match_groups(_current(spark, base, "raw_contact", ["External_Id__c", "Email", "LastName", "Regional_Office_Code__c"]))


def moved(rows: DataFrame, column: str, survivors: DataFrame) -> DataFrame:
    """Rows whose reference to a merged contact names its survivor instead; ``moved_to`` is null where nothing changed."""
    names = survivors.where("record_id <> survivor_id").select(F.col("record_id").alias("_old"), F.col("survivor_id").alias("moved_to"))
    return rows.join(names, X.trimmed(column) == F.col("_old"), "left").withColumn(
        column, F.coalesce("moved_to", F.col(column))).drop("_old")


def merge_contacts(contacts: DataFrame, donations: DataFrame, sponsorships: DataFrame, work: str) -> DataFrame:
    """Merges contacts that share an external id or an e-mail address into the one changed last.

    Writes below ``work``: ``survivors`` (every merged contact and the record it is part of now),
    ``donations`` and ``sponsorships`` with their references moved. Returns one row per
    survivor; gaps in its fields are filled from the others, the latest first.
    """
    spark = contacts.sparkSession
    groups = match_groups(contacts, MATCHES[:2])
    members = contacts.withColumnRenamed(KEY, "record_id").join(groups.select("record_id", "group_id"), "record_id")
    rank = F.struct(F.col(STAMP).isNull().alias("undated"), (-F.unix_micros(STAMP)).alias("age"), "record_id")
    merged = stored(members.groupBy("group_id").agg(
        F.min(rank)["record_id"].alias("survivor_id"), F.count("*").alias("contacts"),
        *[F.min_by(c, F.when(X.present(c), rank)).alias(name) for name, c in MERGED_FIELDS.items()]), "merged-contacts")
    groups.join(merged.select("group_id", "survivor_id"), "group_id").select("record_id", "survivor_id").write.parquet(f"{work}/survivors")
    survivors = spark.read.parquet(f"{work}/survivors")
    counts = []
    for name, rows, column in (("donations", donations, "npe03__Contact__c"), ("sponsorships", sponsorships, "Donor__c")):
        moved(rows, column, survivors).write.parquet(f"{work}/{name}")
        counts.append(spark.read.parquet(f"{work}/{name}").where("moved_to is not null").groupBy(F.col("moved_to").alias("survivor_id")).agg(
            F.count("*").alias(f"moved_{name}")))
    return merged.join(counts[0], "survivor_id", "left").join(counts[1], "survivor_id", "left").fillna(
        0, ["moved_donations", "moved_sponsorships"]).select("survivor_id", "contacts", *MERGED_FIELDS, "moved_donations", "moved_sponsorships")


def merged_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate contacts merged into one surviving record each, with their donations and sponsorships."""
    columns = ["External_Id__c", "Regional_Office_Code__c", *MERGED_FIELDS.values()]
    return merge_contacts(
        _current(spark, base, "raw_contact", columns), _current(spark, base, "raw_recurring_donation", ["npe03__Contact__c"]),
        _current(spark, base, "raw_sponsorship", ["Donor__c"]), new_work_dir(spark, "merged_contacts"))
