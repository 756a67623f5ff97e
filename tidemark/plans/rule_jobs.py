"""Rule-run jobs: full runs, violations, caps, summaries, gates and rule-based reports."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import evaluate as E
from tidemark.operators import ledger as L
from tidemark.operators import rules as R
from tidemark.operators import staging as S
from tidemark.operators.staging import KEY
from tidemark.plans import sql_text as Q
from tidemark.session import new_work_dir
from tidemark.sources.lake import RAW_TABLES, object_name, read_table, read_tables
from tidemark.spec import ObjectSpec
from tidemark.store import AppendTable


def campaign_core_rules() -> list[R.Rule]:
    """The five core campaign rules of the minimum end-to-end slice."""
    t, o = "raw_campaign", "campaign"
    return [
        R.required(1, o, t, "CAM-001", "Id", severity="CRITICAL"),
        R.valid_id(2, o, t, "CAM-002", "Id", severity="CRITICAL"),
        R.required(3, o, t, "CAM-003", "Name", severity="HIGH"),
        R.row_rule(5, o, t, "CAM-005", "StartDate",
                   lambda: X.iso_timestamp("StartDate") > X.iso_timestamp("EndDate"), severity="HIGH",
                   columns=("StartDate", "EndDate")),
        R.row_rule(8, o, t, "CAM-008", "AmountWonOpportunities",
                   lambda: X.plain_decimal("AmountWonOpportunities") > X.plain_decimal("AmountAllOpportunities"),
                   severity="MEDIUM", columns=("AmountWonOpportunities", "AmountAllOpportunities")),
    ]


def campaign_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """Which core rules fail on the current version of each campaign, and how often."""
    tables = {"raw_campaign": read_table(spark, base, "raw_campaign")}
    runs = E.prepare(campaign_core_rules(), tables, spark)
    return E.evaluate(runs, spark).select("check_name", "severity", "rows_checked", "failed_count")


def load_catalog(spark: SparkSession, base: str) -> tuple[DataFrame, list[R.Rule]]:
    catalog = read_table(spark, base, "rule_catalog")
    return catalog, R.rules_from_catalog(catalog)


def catalog_runs(spark: SparkSession, base: str, objects: set[str] | None = None,
                 tables: dict[str, DataFrame] | None = None,
                 keep: list[str] | None = None) -> tuple[DataFrame, list[R.Rule], list[E.ObjectRun]]:
    catalog, rules = load_catalog(spark, base)
    if objects is not None:
        rules = [r for r in rules if r.object_name in objects]
    tables = tables or read_tables(spark, base, RAW_TABLES)
    return catalog, rules, E.prepare(rules, tables, spark, keep=keep)


def rule_results(spark: SparkSession, base: str) -> DataFrame:
    """Full scan of every active catalog rule over current rows (no ledger side effects)."""
    _, _, runs = catalog_runs(spark, base)
    return E.stored_results(runs, spark)


def rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """Every failing (rule, record) pair of the active catalog over current rows."""
    _, _, runs = catalog_runs(spark, base)
    return E.stored_violations(runs, spark)


def rule_violations_capped(spark: SparkSession, base: str, cap: int = 5) -> DataFrame:
    """The first ``cap`` failing records of each rule by record id, with the uncapped count."""
    _, _, runs = catalog_runs(spark, base)
    return E.capped(E.stored_violations(runs, spark), cap).select(
        "rule_id", "check_name", "record_id", "exception_value", F.col("failed_count").cast("bigint"))


# ---------------------------------------------------------------------------
# Full runs with results and ledger


def full_run(spark: SparkSession, runs: list[E.ObjectRun], work: str, run_id: int = 1, run_seq: int = 1,
             ledger: L.ExceptionLedger | None = None, results: AppendTable | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Full scan of compiled rules: append results and what was found to the exception ledger.

    Returns the results of this run, read back from the written table. Every failing
    record is stored, so exceptions of executed rules that no longer fail are resolved;
    ERROR rules leave their exceptions untouched. `at` dates the run, now by default.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    results = results or AppendTable(spark, f"{work}/results")
    ledger = ledger or L.ExceptionLedger(spark, f"{work}/ledger")

    def check() -> str | None:
        found = E.all_found_rows([(r, None, False) for r in runs if r.good])
        return ledger.write(found, run_seq, at) if found else None

    def sizes() -> dict[int, int]:
        # Spark reads only the columns that decide which version is current.
        counts = [r.current.agg(F.lit(i).alias("run"), F.count("*").alias("n")) for i, r in enumerate(runs) if r.current is not None]
        return {r.run: r.n for r in reduce(DataFrame.unionByName, counts).collect()} if counts else {}

    with ThreadPoolExecutor(max_workers=2) as pool:
        rows = pool.submit(sizes)
        folder = E.without_failing_rules(runs, spark, check)
        checked = rows.result()
    failed = {r.rule_id: r["count"] for r in ledger.found(folder).groupBy("rule_id").count().collect()} if folder else {}
    checks = []
    for i, run in enumerate(runs):
        for c in run.compiled:
            n, bad = (checked[i], failed.get(c.rule.rule_id, 0)) if c.ok else (0, 0)
            checks.append(L.Check(c.rule.rule_id, c.rule.object_name, c.rule.check_name, c.rule.severity, rows_checked=n, failed_count=bad,
                                  status="FAIL" if bad else "PASS" if c.ok else "ERROR", error=c.error))
    ledger.commit(checks, run_seq, at, folder)
    counts = spark.createDataFrame([(c.rule_id, c.object_name, c.check_name, c.severity, c.rows_checked, c.failed_count, c.error)
                                    for c in checks], E.COUNT_SCHEMA)
    results.append(E.finish_results(counts).withColumns({"checked_at": F.lit(at), "run_id": F.lit(run_id).cast("bigint")}))
    return results.read().where(F.col("run_id") == run_id).drop("run_id", "checked_at")


def full_rule_run(spark: SparkSession, base: str) -> DataFrame:
    """Full scan of every active catalog rule: one result row per rule, ledger updated."""
    work = new_work_dir(spark, "full_rule_run")
    _, _, runs = catalog_runs(spark, base)
    res = full_run(spark, runs, work)
    return res.select("rule_id", "object_name", "check_name", "severity", "rows_checked", "failed_count",
                      "check_status", "pass_pct")


def exception_ages(opened: DataFrame, today: dt.datetime) -> DataFrame:
    """Open exceptions per rule and age band, by the days since each was first detected."""
    detected = F.to_date("first_detected_at")
    age = F.datediff(F.to_date(F.lit(today)), detected)
    band = F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 180, "91-180").otherwise("over 180")
    return opened.groupBy("rule_id", band.alias("age_band"), "object_name", "check_name", "severity").agg(
        F.count("*").alias("open_count"), F.min(detected).alias("oldest_detected"))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-line summary of a full rule run."""
    return E.summary(rule_results(spark, base))


def critical_runs(spark: SparkSession, base: str, tables: dict[str, DataFrame] | None = None):
    """Catalog and compiled runs of the active CRITICAL rules only (all a gate needs)."""
    catalog, rules = load_catalog(spark, base)
    crit = [r for r in rules if r.severity.upper() == "CRITICAL"]
    tables = tables or read_tables(spark, base, RAW_TABLES)
    return catalog, E.prepare(crit, tables, spark)


def gate_from_runs(spark: SparkSession, catalog: DataFrame, runs: list[E.ObjectRun], viol: DataFrame | None = None) -> DataFrame:
    """Gate per catalog object from compiled rules, the critical ones at least: failures counted, rules that cannot run as ERROR.

    `viol` holds their violations where they are known already.
    """
    viol = E.stored_violations(runs, spark) if viol is None else viol
    errors = [(c.rule.rule_id, c.rule.object_name, c.rule.check_name, c.rule.severity, 0, 0, "ERROR", None, c.error)
              for r in runs for c in r.errors]
    results = spark.createDataFrame(errors, E.RESULT_SCHEMA)
    return E.critical_gate(catalog, results, viol)


def critical_gate(spark: SparkSession, base: str) -> DataFrame:
    """Per object: whether the clean build may proceed."""
    catalog, runs = critical_runs(spark, base)
    return gate_from_runs(spark, catalog, runs)


def open_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """Open exception counts and distinct failing records by object, severity and rule."""
    viol = rule_violations(spark, base)
    return (viol.groupBy("object_name", F.upper(F.col("severity")).alias("severity"), "check_name")
            .agg(F.count(F.lit(1)).alias("open_count"), F.count_distinct("record_id").alias("distinct_records")))


def worst_records(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Records failing the most rules, with the sorted list of the rules they fail.

    The per-record rule list is bounded by the number of rules.
    """
    viol = rule_violations(spark, base)
    per = viol.groupBy("object_name", "record_id").agg(
        F.count_distinct("check_name").alias("rules_failed"),
        F.array_join(F.sort_array(F.collect_set("check_name")), ", ").alias("rules"))
    from pyspark.sql import Window
    top = per.orderBy(F.col("rules_failed").desc(), "object_name", "record_id").limit(k)
    w = Window.orderBy(F.col("rules_failed").desc(), "object_name", "record_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "object_name", "record_id",
                      F.col("rules_failed").cast("bigint"), "rules")


def failures_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Recurring-donation rule failures by the year the donation started."""
    _, _, runs = catalog_runs(spark, base, objects={"recurring_donation"}, keep=["npsp__StartDate__c"])
    viol = E.stored_violations(runs, spark, extra=["npsp__StartDate__c"])
    v = viol.withColumn("start_year", F.year(X.iso_date("npsp__StartDate__c")).cast("int"))
    per = v.groupBy("check_name", "start_year").agg(F.count(F.lit(1)).alias("failures"))
    totals = v.groupBy("check_name").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "check_name").select(
        "check_name", "start_year", F.col("failures").cast("bigint"),
        X.pct(F.col("failures"), F.col("_total"), 7, 2).alias("share_pct"))


def sampled_rule_run(spark: SparkSession, base: str, max_rows: int = 10000) -> DataFrame:
    """Rule run over a uniform sample of each object's current rows; the ledger is not touched.

    The sample is the ``max_rows`` current rows with the smallest hash of their
    key: a pre-filter keeps a little over the needed fraction, so the final
    ordered cut sorts only about ``max_rows`` rows. Objects with at most
    ``max_rows`` current rows are checked whole, which makes them exact.
    """
    _, _, runs = catalog_runs(spark, base)
    samples = {}
    for run in runs:
        if run.current is None:
            continue
        n = run.current.count()
        if n > max_rows:
            frac = min(1.0, (1.5 * max_rows + 100) / n)
            h = F.abs(F.xxhash64(F.col(KEY)).cast("double")) / F.lit(9.223372036854775807e18)
            samples[run.source_view] = (run.current.withColumn("_h", h).where(F.col("_h") < frac)
                                        .orderBy("_h", KEY).limit(max_rows).drop("_h"))
    return E.stored_results(runs, spark, samples).select(
        "rule_id", "check_name", "rows_checked", "failed_count",
        F.when(F.col("rows_checked") > 0, F.lit(100.0) * F.col("failed_count") / F.col("rows_checked")).alias("failed_pct"))


def rule_status(spark: SparkSession, base: str, objects: tuple[str, ...] = ("campaign", "contact")) -> DataFrame:
    """Latest outcome of every catalog rule after full runs of some objects; NOT RUN otherwise."""
    work = new_work_dir(spark, "rule_status")
    catalog, rules = load_catalog(spark, base)
    tables = read_tables(spark, base, RAW_TABLES)
    runs = E.prepare([r for r in rules if r.object_name in objects], tables, spark)
    res = full_run(spark, runs, work)
    opened = L.ExceptionLedger(spark, f"{work}/ledger").open().groupBy("rule_id").agg(F.count(F.lit(1)).alias("_open"))
    return (catalog.select("rule_id", "object_name", "check_name", "is_active")
            .join(res.select("rule_id", "check_status", F.col("failed_count").alias("_failed")), "rule_id", "left")
            .join(opened, "rule_id", "left")
            .select("rule_id", "object_name", "check_name", "is_active",
                    F.coalesce("check_status", F.lit("NOT RUN")).alias("last_status"),
                    F.col("_failed").cast("bigint").alias("failed_count"),
                    F.coalesce("_open", F.lit(0)).cast("bigint").alias("open_exceptions")))


# ---------------------------------------------------------------------------
# Checks expressed directly over current rows


def technical_results(spark: SparkSession, base: str) -> DataFrame:
    """Technical checks per raw table, each table read once."""
    frames = []
    for t in RAW_TABLES:
        raw = read_table(spark, base, t)
        frames.append(E.technical_checks(raw, ObjectSpec.for_table(t, raw)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def technical_checks(spark: SparkSession, base: str, run_id: int = 1) -> DataFrame:
    """Technical checks per raw table, appended to the technical results under a run id."""
    store = AppendTable(spark, f"{new_work_dir(spark, 'technical_checks')}/technical_results")
    store.append(technical_results(spark, base).withColumn("checked_at", F.current_timestamp())
                 .withColumn("run_id", F.lit(run_id).cast("bigint")))
    return store.read().where(F.col("run_id") == run_id).drop("run_id", "checked_at")


# Cross-object references: (child table, child column, parent table).
REFERENCES = [
    ("raw_recurring_donation", "npe03__Contact__c", "raw_contact"),
    ("raw_recurring_donation", "npe03__Recurring_Donation_Campaign__c", "raw_campaign"),
    ("raw_sponsorship", "Donor__c", "raw_contact"),
    ("raw_sponsorship", "Recurring_Donation__c", "raw_recurring_donation"),
    ("raw_sponsorship_unit", "Sponsorship__c", "raw_sponsorship"),
    ("raw_sponsorship_unit", "GAU_Allocation__c", "raw_item_allocation"),
    ("raw_gau", "Campaign__c", "raw_campaign"),
    ("raw_item_allocation", "npsp__General_Accounting_Unit__c", "raw_gau"),
]


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Present child references whose parent id exists in no raw version of the parent.

    Child references are first counted per distinct value (map-side partial
    aggregation), so a hot value such as the general fund becomes one row
    before any shuffle; only distinct values meet the parent keys.
    """
    tables = read_tables(spark, base, RAW_TABLES)
    frames = []
    for child, col_name, parent in REFERENCES:
        cur = S.latest(tables[child], ObjectSpec.for_table(child, tables[child]), [col_name], versions=False)
        refs = (cur.where(X.present(col_name)).groupBy(X.trimmed(col_name).alias("ref"))
                .agg(F.count(F.lit(1)).alias("n")))
        keys = tables[parent].where(F.col("Id").isNotNull()).select(X.trimmed("Id").alias("ref")).distinct() \
            .withColumn("found", F.lit(True))
        j = refs.join(keys, "ref", "left")
        frames.append(j.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphans"),
        ).select(F.lit(object_name(child)).alias("child_object"), F.lit(col_name).alias("child_column"),
                 F.lit(object_name(parent)).alias("parent_object"), "checked", "orphans"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def shared_values(cur: DataFrame, value: Column) -> DataFrame:
    """Current rows whose present value is shared, with the size of its group.

    Group sizes come from an aggregate (partially combined per partition), then
    join back to the members; a window over the value would send a hot value's
    rows to one task.
    """
    rows = cur.where(value.isNotNull()).withColumn("_v", value)
    sizes = rows.groupBy("_v").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return rows.join(sizes, "_v")


def duplicate_item_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every current fund whose trimmed donation item code is shared, with its group size."""
    raw = read_table(spark, base, "raw_gau")
    cur = S.latest(raw, ObjectSpec.for_table("raw_gau", raw), ["Donation_Item_Code__c"], versions=False)
    out = shared_values(cur, X.nz("Donation_Item_Code__c"))
    return out.select(F.col(KEY).alias("record_id"), F.col("_v").alias("code"), F.col("group_size").cast("bigint"))


def contact_external_id_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """External ids held by two or more current contacts, with their sorted record ids."""
    raw = read_table(spark, base, "raw_contact")
    cur = S.latest(raw, ObjectSpec.for_table("raw_contact", raw), ["External_Id__c"], versions=False)
    g = (cur.where(X.present("External_Id__c")).groupBy(X.trimmed("External_Id__c").alias("external_id"))
         .agg(F.count(F.lit(1)).alias("contacts"), F.sort_array(F.collect_list(KEY)).alias("record_ids")))
    return g.where(F.col("contacts") > 1).select("external_id", F.col("contacts").cast("bigint"), "record_ids")


def parent_deleted_units(spark: SparkSession, base: str) -> DataFrame:
    """Current sponsorship units whose parent sponsorship was soft-deleted in any raw version."""
    units = read_table(spark, base, "raw_sponsorship_unit")
    parents = read_table(spark, base, "raw_sponsorship")
    cur = S.latest(units, ObjectSpec.for_table("raw_sponsorship_unit", units), ["Sponsorship__c"], versions=False)
    deleted = (parents.where(X.truthy("IsDeleted") & F.col("Id").isNotNull())
               .groupBy(X.trimmed("Id").alias("sponsorship_id")).agg(F.count(F.lit(1)).alias("deleted_versions")))
    refs = cur.where(X.present("Sponsorship__c")).select(F.col(KEY).alias("record_id"),
                                                         X.trimmed("Sponsorship__c").alias("sponsorship_id"))
    return refs.join(deleted, "sponsorship_id").select("record_id", "sponsorship_id",
                                                       F.col("deleted_versions").cast("bigint"))


def expired_active_campaigns(spark: SparkSession, base: str, as_of: str = "2026-12-31") -> DataFrame:
    """Campaigns still flagged active although their end date has passed."""
    raw = read_table(spark, base, "raw_campaign")
    cur = S.latest(raw, ObjectSpec.for_table("raw_campaign", raw), ["EndDate", "IsActive"], versions=False)
    end = X.iso_date("EndDate")
    day = F.lit(as_of).cast("date")
    return (cur.where((end < day) & X.is_on("IsActive"))
            .select(F.col(KEY).alias("record_id"), end.alias("end_date"),
                    F.datediff(day, end).cast("int").alias("days_overdue")))


def lapsed_card_donations(spark: SparkSession, base: str, as_of: str = "2026-12-31") -> DataFrame:
    """Active card-paid recurring donations whose end date has already passed."""
    raw = read_table(spark, base, "raw_recurring_donation")
    cur = S.latest(raw, ObjectSpec.for_table("raw_recurring_donation", raw),
                   ["npsp__Status__c", "npsp__PaymentMethod__c", "npsp__EndDate__c", "npe03__Amount__c",
                    "npe03__Contact__c"], versions=False)
    end = X.iso_date("npsp__EndDate__c")
    hit = ((X.folded("npsp__Status__c") == "active") & X.folded("npsp__PaymentMethod__c").isin("card", "credit card")
           & (end < F.lit(as_of).cast("date")))
    return cur.where(hit).select(F.col(KEY).alias("record_id"), end.alias("end_date"),
                                 X.plain_decimal("npe03__Amount__c").alias("amount"),
                                 X.trimmed("npe03__Contact__c").alias("contact_id"))


def repeated_payment_failures(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """Recurring donations with three or more failed payments."""
    raw = read_table(spark, base, "raw_recurring_donation")
    cur = S.latest(raw, ObjectSpec.for_table("raw_recurring_donation", raw),
                   ["Number_of_Failed_Payments__c", "npsp__Status__c", "npsp__PaymentMethod__c"], versions=False)
    failed = X.plain_decimal("Number_of_Failed_Payments__c", 18, 4)
    return cur.where(failed >= threshold).select(
        F.col(KEY).alias("record_id"), failed.alias("failed_payments"),
        F.col("npsp__Status__c").alias("status"), F.col("npsp__PaymentMethod__c").alias("method"))


def top_excess_campaigns(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The campaigns whose won amount exceeds the total by the most."""
    from pyspark.sql import Window

    from tidemark.operators.clean import status_clean, status_key

    raw = read_table(spark, base, "raw_campaign")
    cur = S.latest(raw, ObjectSpec.for_table("raw_campaign", raw),
                   ["Name", "Status", "AmountWonOpportunities", "AmountAllOpportunities"], versions=False)
    won = X.plain_decimal("AmountWonOpportunities")
    all_ = X.plain_decimal("AmountAllOpportunities")
    hits = cur.where(won > all_).select(
        F.col(KEY).alias("record_id"), F.col("Name").alias("name"), won.alias("won"), all_.alias("all_amount"),
        (won - all_).cast("decimal(18,2)").alias("excess"), status_clean(status_key("Status")).alias("status_clean"))
    top = hits.orderBy(F.col("excess").desc(), "record_id").limit(k)
    w = Window.orderBy(F.col("excess").desc(), "record_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "record_id", "name", "won", "all_amount",
                      "excess", "status_clean")


# ---------------------------------------------------------------------------
# DuckDB statements restating some of these jobs

_CUR_CAMPAIGN = Q.current_rows("raw_campaign")

# Core campaign rule counts over current campaigns.
CAMPAIGN_RULE_COUNTS_SQL = f"""
WITH cur AS (SELECT * FROM {_CUR_CAMPAIGN})
SELECT 'CAM-001' AS check_name, 'CRITICAL' AS severity, count(*) AS rows_checked,
       count(*) FILTER (WHERE {Q.blank('Id')}) AS failed_count FROM cur
UNION ALL SELECT 'CAM-002', 'CRITICAL', count(*), count(*) FILTER (WHERE NOT {Q.blank('Id')} AND NOT {Q.valid_id('Id')})
FROM cur
UNION ALL SELECT 'CAM-003', 'HIGH', count(*), count(*) FILTER (WHERE {Q.blank('Name')}) FROM cur
UNION ALL SELECT 'CAM-005', 'HIGH', count(*), count(*) FILTER (WHERE {Q.ts('StartDate')} > {Q.ts('EndDate')}) FROM cur
UNION ALL SELECT 'CAM-008', 'MEDIUM', count(*),
       count(*) FILTER (WHERE {Q.dec('AmountWonOpportunities')} > {Q.dec('AmountAllOpportunities')}) FROM cur
"""


def _technical_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        o = object_name(t)
        checks = [
            ("ID_NOT_NULL", Q.blank("Id")),
            ("ID_VALID_FORMAT", f"NOT {Q.blank('Id')} AND NOT {Q.valid_id('Id')}"),
            ("WATERMARK_NOT_NULL", Q.blank("SystemModstamp")),
            ("WATERMARK_VALID", f"NOT {Q.blank('SystemModstamp')} AND {Q.ts('SystemModstamp')} IS NULL"),
            ("ETL_RUN_VALID", "_etl_run_id IS NULL"),
            ("DELETED_FLAG_VALID", f"NOT {Q.blank('IsDeleted')} AND lower({Q.t('IsDeleted')}) NOT IN "
                                   "('true', 'false', '1', '0', 'yes', 'no', 'y', 'n')"),
        ]
        for name, cond in checks:
            parts.append(f"SELECT '{o}' AS object_name, '{name}' AS check_name, count(*) AS rows_checked, "
                         f"count(*) FILTER (WHERE {cond}) AS failed_count FROM {t}")
    body = "\nUNION ALL\n".join(parts)
    return f"""SELECT object_name, check_name, rows_checked, failed_count,
  CASE WHEN rows_checked > 0 THEN round(100.0 * failed_count / rows_checked, 4) END AS failed_pct,
  CASE WHEN rows_checked = 0 THEN 'WARNING' WHEN failed_count > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM ({body})"""


# Technical checks over all raw rows (counts only).
TECHNICAL_CHECKS_SQL = _technical_sql()


def _orphans_sql() -> str:
    parts = []
    for child, col, parent in REFERENCES:
        parts.append(f"""SELECT '{object_name(child)}' AS child_object, '{col}' AS child_column,
  '{object_name(parent)}' AS parent_object, count(*) AS checked,
  count(*) FILTER (WHERE {Q.t(col)} NOT IN (SELECT {Q.t('Id')} FROM {parent} WHERE Id IS NOT NULL)) AS orphans
FROM {Q.current_rows(child)} WHERE NOT {Q.blank(col)}""")
    return "\nUNION ALL\n".join(parts)


# Referential checks of current child rows against every raw parent version.
ORPHAN_REFERENCES_SQL = _orphans_sql()

# Current funds whose trimmed item code is shared.
DUPLICATE_ITEM_CODES_SQL = f"""
WITH cur AS (SELECT rk, {Q.t('Donation_Item_Code__c')} AS code FROM {Q.current_rows('raw_gau')}
             WHERE NOT {Q.blank('Donation_Item_Code__c')})
SELECT rk AS record_id, code, count(*) OVER (PARTITION BY code) AS group_size FROM cur QUALIFY group_size > 1
"""

# Active campaigns whose end date is before 2026-12-31.
EXPIRED_ACTIVE_CAMPAIGNS_SQL = f"""
SELECT rk AS record_id, CAST({Q.ts('EndDate')} AS DATE) AS end_date,
       date_diff('day', CAST({Q.ts('EndDate')} AS DATE), DATE '2026-12-31') AS days_overdue
FROM {_CUR_CAMPAIGN}
WHERE CAST({Q.ts('EndDate')} AS DATE) < DATE '2026-12-31' AND lower({Q.t('IsActive')}) = 'true'
"""

# Recurring donations with three or more failed payments.
REPEATED_PAYMENT_FAILURES_SQL = f"""
SELECT rk AS record_id, {Q.dec('Number_of_Failed_Payments__c', 18, 4)} AS failed_payments,
       npsp__Status__c AS status, npsp__PaymentMethod__c AS method
FROM {Q.current_rows('raw_recurring_donation')} WHERE {Q.dec('Number_of_Failed_Payments__c', 18, 4)} >= 3
"""

# Current units whose parent sponsorship has a deleted raw version.
PARENT_DELETED_UNITS_SQL = f"""
WITH del AS (SELECT {Q.t('Id')} AS sponsorship_id, count(*) AS deleted_versions FROM raw_sponsorship
             WHERE Id IS NOT NULL AND {Q.truthy('IsDeleted')} GROUP BY 1)
SELECT u.rk AS record_id, d.sponsorship_id, d.deleted_versions
FROM {Q.current_rows('raw_sponsorship_unit')} u JOIN del d ON {Q.t('u.Sponsorship__c')} = d.sponsorship_id
WHERE NOT {Q.blank('u.Sponsorship__c')}
"""

# Active card-paid recurring donations whose end date is before 2026-12-31.
LAPSED_CARD_DONATIONS_SQL = f"""
SELECT rk AS record_id, CAST({Q.ts('npsp__EndDate__c')} AS DATE) AS end_date,
       {Q.dec('npe03__Amount__c')} AS amount, {Q.t('npe03__Contact__c')} AS contact_id
FROM {Q.current_rows('raw_recurring_donation')}
WHERE lower({Q.t('npsp__Status__c')}) = 'active' AND lower({Q.t('npsp__PaymentMethod__c')}) IN ('card', 'credit card')
  AND CAST({Q.ts('npsp__EndDate__c')} AS DATE) < DATE '2026-12-31'
"""

_STATUS_KEY = "trim(replace(replace(replace(lower(Status), chr(9), ' '), '  ', ' '), '  ', ' '), ' ')"
_STATUS_CLEAN = (f"CASE WHEN {_STATUS_KEY} IS NULL OR {_STATUS_KEY} = '' THEN 'Aborted' "
                 f"WHEN {_STATUS_KEY} = 'in progress' THEN 'In Progress' WHEN {_STATUS_KEY} = 'completed' "
                 f"THEN 'Completed' WHEN {_STATUS_KEY} = 'planned' THEN 'Planned' WHEN {_STATUS_KEY} = 'aborted' "
                 f"THEN 'Aborted' ELSE {_STATUS_KEY} END")

# The ten campaigns whose won amount exceeds the total by the most.
TOP_EXCESS_CAMPAIGNS_SQL = f"""
WITH hits AS (SELECT rk AS record_id, Name AS name, {Q.dec('AmountWonOpportunities')} AS won,
                     {Q.dec('AmountAllOpportunities')} AS all_amount,
                     {Q.dec('AmountWonOpportunities')} - {Q.dec('AmountAllOpportunities')} AS excess,
                     {_STATUS_CLEAN} AS status_clean
              FROM {_CUR_CAMPAIGN}
              WHERE {Q.dec('AmountWonOpportunities')} > {Q.dec('AmountAllOpportunities')})
SELECT CAST(row_number() OVER (ORDER BY excess DESC, record_id) AS INTEGER) AS rank, record_id, name, won,
       all_amount, excess, status_clean
FROM hits ORDER BY excess DESC, record_id LIMIT 10
"""

# External ids shared by two or more current contacts, with their sorted record ids.
CONTACT_EXTERNAL_ID_DUPLICATES_SQL = f"""
SELECT {Q.t('External_Id__c')} AS external_id, count(*) AS contacts, list(rk ORDER BY rk) AS record_ids
FROM {Q.current_rows('raw_contact')} WHERE NOT {Q.blank('External_Id__c')}
GROUP BY 1 HAVING count(*) > 1
"""
