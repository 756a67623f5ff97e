"""Staging jobs: current rows per object, curated snapshots, change sets and dedup reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import staging as S
from tidemark.plans import sql_text as Q
from tidemark.sources.lake import RAW_TABLES, object_name, read_table
from tidemark.session import new_work_dir
from tidemark.spec import ObjectSpec
from tidemark.store import SnapshotStore, max_cursor

# Curated column sets of the staging snapshots, in output order.
CAMPAIGN_COLUMNS = ["Id", "Name", "ParentId", "Status", "StartDate", "EndDate", "CurrencyIsoCode", "IsActive",
                    "BudgetedCost", "AmountAllOpportunities", "AmountWonOpportunities", "SystemModstamp"]
CONTACT_COLUMNS = ["Id", "Name", "FirstName", "LastName", "Email", "MobilePhone", "MailingStreet", "MailingCity",
                   "MailingPostalCode", "MailingCountry", "External_Id__c", "Gift_Aid_Status__c", "SystemModstamp"]
ITEM_GAU_COLUMNS = ["Id", "Name", "npsp__Active__c", "Product_Type__c", "Country__c", "Status__c", "Campaign__c",
                    "Donation_Item_Code__c", "Total_Non_Zakat_Credit__c", "Total_Zakat_Credit__c", "SystemModstamp"]
RECURRING_DONATION_COLUMNS = ["Id", "npe03__Contact__c", "npe03__Amount__c", "npsp__Status__c", "npsp__StartDate__c",
                              "npsp__EndDate__c", "npe03__Next_Payment_Date__c", "npsp__PaymentMethod__c",
                              "Number_of_Failed_Payments__c", "SystemModstamp"]


def latest_summary(raw: DataFrame, table: str, current: DataFrame | None = None) -> DataFrame:
    """Current-row summary of one raw table: key, winner stamp, run id and version count."""
    spec = ObjectSpec.for_table(table, raw)
    cur = current if current is not None else S.latest(raw, spec, [c for c in (spec.id_col, spec.run_col) if c])
    run = F.col(spec.run_col) if spec.run_col else F.lit(None).cast("bigint")
    return cur.select(
        F.lit(object_name(table)).alias("object_name"),
        F.col(S.KEY).alias("record_id"),
        F.col(S.STAMP).alias("version_stamp"),
        run.cast("bigint").alias("etl_run_id"),
        F.col(S.VERSIONS).cast("bigint").alias("versions"),
    )


def write_current(spark: SparkSession, tables: dict[str, DataFrame], work: str) -> dict[str, DataFrame]:
    """Write one current snapshot per raw table (all columns of the winning row), side by side.

    Each snapshot is committed with its staging cursor, the newest parsable
    stamp of the raw table.
    """
    def one(table: str) -> tuple[str, DataFrame]:
        raw = tables[table]
        spec = ObjectSpec.for_table(table, raw)
        store = SnapshotStore(spark, f"{work}/{object_name(table)}")
        store.commit(S.latest(raw, spec), cursor=max_cursor(raw.select(S.version_stamp(spec).alias("t")), "t"))
        return table, store.read()

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        return dict(pool.map(one, sorted(tables)))


def latest_views(spark: SparkSession, base: str) -> DataFrame:
    """Current live version of every record of every raw table, each kept as a snapshot."""
    tables = {t: read_table(spark, base, t) for t in RAW_TABLES}
    snaps = write_current(spark, tables, new_work_dir(spark, "latest_views"))
    frames = [latest_summary(tables[t], t, snaps[t]) for t in RAW_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stage(spark: SparkSession, base: str, table: str, columns: list[str]) -> DataFrame:
    """Curated staging snapshot, written with its cursor (newest parsable stamp) and read back."""
    raw = read_table(spark, base, table)
    spec = ObjectSpec.for_table(table, raw)
    store = SnapshotStore(spark, f"{new_work_dir(spark, 'staging')}/{object_name(table)}")
    store.commit(S.staged(raw, spec, columns),
                 cursor=max_cursor(raw.select(S.version_stamp(spec).alias("t")), "t"))
    return store.read()


def stage_campaign(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, "raw_campaign", CAMPAIGN_COLUMNS)


def stage_contact(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, "raw_contact", CONTACT_COLUMNS)


def stage_item_gau(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, "raw_gau", ITEM_GAU_COLUMNS)


def stage_recurring_donation(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, "raw_recurring_donation", RECURRING_DONATION_COLUMNS)


def changed_keys(spark: SparkSession, base: str, table: str = "raw_contact",
                 cursor: str = "2026-06-30T00:00:00Z") -> DataFrame:
    """Keys with a version newer than the staging cursor."""
    raw = read_table(spark, base, table)
    spec = ObjectSpec.for_table(table, raw)
    cur = F.lit(cursor).cast("timestamp") if cursor else None
    return S.changed_keys(raw, spec, cur).select(
        F.col(S.KEY).alias("record_id"), "newest_stamp", F.col("changed_versions").cast("bigint"))


def dedup_report(spark: SparkSession, base: str) -> DataFrame:
    frames = []
    for t in RAW_TABLES:
        raw = read_table(spark, base, t)
        frames.append(S.dedup_report(raw, ObjectSpec.for_table(t, raw)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_with_raw_evidence(spark: SparkSession, base: str, table: str = "raw_recurring_donation") -> DataFrame:
    """Current rows beside the newest raw version of their key, found by an independent ranking.

    The right side ranks every version again, deleted ones included, in a
    plan of its own, so the ``same_version`` column cross-checks the
    reduction that produced the current rows.
    """
    raw = read_table(spark, base, table)
    spec = ObjectSpec.for_table(table, raw)
    shown = ["npsp__Status__c", "SystemModstamp", "_etl_run_id"]
    left = S.latest(raw, spec, shown)
    row_hash = S.tie_break(spec, S.needed_columns(spec, shown))
    ranked = S.keyed(raw, spec).withColumn(
        "_rn",
        F.row_number().over(Window.partitionBy(S.KEY).orderBy(
            F.col(S.STAMP).desc_nulls_last(), F.col("_etl_run_id").desc_nulls_last(),
            F.col("_etl_extracted_at_utc").desc_nulls_last(), row_hash.desc())),
    ).where(F.col("_rn") == 1)
    right = ranked.select(
        F.col(S.KEY).alias("_rk"), F.col("npsp__Status__c").alias("raw_status"),
        F.col("IsDeleted").alias("raw_is_deleted"), F.col("SystemModstamp").alias("_r_sms"),
        F.col("_etl_run_id").alias("_r_run"))
    j = left.join(right, left[S.KEY] == right["_rk"], "left")
    return j.select(
        F.col(S.KEY).alias("record_id"),
        F.col("npsp__Status__c").alias("staged_status"),
        "raw_status", "raw_is_deleted",
        F.col(S.VERSIONS).cast("bigint").alias("raw_versions"),
        (F.col("SystemModstamp").eqNullSafe(F.col("_r_sms")) & F.col("_etl_run_id").eqNullSafe(F.col("_r_run")))
        .alias("same_version"),
    )


def _latest_views_sql() -> str:
    parts = [f"SELECT '{object_name(t)}' AS object_name, rk AS record_id, vts AS version_stamp, "
             f"_etl_run_id AS etl_run_id, versions FROM {Q.current_rows(t)}" for t in RAW_TABLES]
    return "\nUNION ALL\n".join(parts)


# DuckDB statement for latest_views: current row per key of every raw table.
LATEST_VIEWS_SQL = _latest_views_sql()

# DuckDB statement for changed_keys: keys of raw_contact with a version past 2026-06-30T00:00:00Z.
CHANGED_KEYS_SQL = f"""
SELECT substr({Q.t('Id')}, 1, 18) AS record_id, max({Q.ts('SystemModstamp')}) AS newest_stamp,
       count(*) FILTER (WHERE {Q.ts('SystemModstamp')} > TIMESTAMP '2026-06-30 00:00:00') AS changed_versions
FROM raw_contact WHERE nullif({Q.t('Id')}, '') IS NOT NULL
GROUP BY 1 HAVING changed_versions > 0
"""


def _dedup_report_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        key = f"substr(nullif({Q.t('Id')}, ''), 1, 18)"
        parts.append(f"""SELECT '{object_name(t)}' AS object_name, (SELECT count(*) FROM {t}) AS raw_rows,
  sum(n_live) AS live_rows, count(*) FILTER (WHERE n_live > 0) AS distinct_ids,
  count(*) FILTER (WHERE n_live > 1) AS duplicated_ids, sum(n_live) - count(*) FILTER (WHERE n_live > 0) AS surplus_rows,
  (SELECT count(*) FROM {Q.current_rows(t)}) AS staged_rows,
  (SELECT count(*) FROM {t} WHERE {key} IS NULL) AS blank_id_rows
FROM (SELECT {key} AS k, count(*) FILTER (WHERE NOT {Q.truthy('IsDeleted')}) AS n_live FROM {t}
      WHERE {key} IS NOT NULL GROUP BY 1)""")
    return "\nUNION ALL\n".join(parts)


# DuckDB statement for dedup_report.
DEDUP_REPORT_SQL = _dedup_report_sql()
