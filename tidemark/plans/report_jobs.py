"""Cross-layer reports: chain position, scorecards, run comparison, hierarchies and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import evaluate as E
from tidemark.operators import staging as S
from tidemark.operators.staging import KEY
from tidemark.plans import ingest_jobs, rule_jobs
from tidemark.session import checkpoint_root
from tidemark.sources.lake import RAW_TABLES, read_table, read_tables
from tidemark.spec import ObjectSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _gate_by_table(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    catalog, runs = rule_jobs.critical_runs(spark, base, tables)
    gate = rule_jobs.gate_from_runs(spark, catalog, runs)
    sources = catalog.select("object_name", "source_view").distinct()
    return catalog, gate.join(sources, "object_name")


def chain_position(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table: ingest cursor, raw rows, current rows and open critical exceptions."""
    tables = read_tables(spark, base, RAW_TABLES)
    sizes = _union([
        S.dedup_report(tables[t], ObjectSpec.for_table(t, tables[t]))
        .select("object_name", "raw_rows", F.col("staged_rows")) for t in RAW_TABLES])
    marks = ingest_jobs.watermarks(spark, base).select("object_name", F.col("watermark").alias("cursor"))
    _, gate = _gate_by_table(spark, base, tables)
    crit = gate.select(F.regexp_replace("source_view", "^raw_", "").alias("object_name"), "open_critical")
    return (sizes.join(marks, "object_name", "left").join(crit, "object_name", "left")
            .select("object_name", "cursor", "raw_rows", "staged_rows",
                    F.coalesce("open_critical", F.lit(0)).cast("bigint").alias("open_critical")))


def lake_quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One row per raw table combining volume, duplicates, technical and rule failures and the gate."""
    tables = read_tables(spark, base, RAW_TABLES)
    dedup = _union([S.dedup_report(tables[t], ObjectSpec.for_table(t, tables[t])) for t in RAW_TABLES])
    tech = rule_jobs.technical_results(spark, base).groupBy("object_name").agg(
        F.sum("failed_count").alias("technical_failures"))
    catalog, _, runs = rule_jobs.catalog_runs(spark, base, tables=tables)
    viol = E.stored_violations(runs, spark)
    gate = rule_jobs.gate_from_runs(spark, catalog, runs, viol).join(catalog.select("object_name", "source_view").distinct(), "object_name")
    active = (catalog.where("is_active").groupBy(F.regexp_replace("source_view", "^raw_", "").alias("object_name"))
              .agg(F.count(F.lit(1)).alias("active_rules")))
    failing = (viol.join(catalog.select("rule_id", "source_view"), "rule_id")
               .groupBy(F.regexp_replace("source_view", "^raw_", "").alias("object_name"))
               .agg(F.count_distinct("record_id").alias("failing_records")))
    blocked = gate.groupBy(F.regexp_replace("source_view", "^raw_", "").alias("object_name")).agg(
        F.max("blocked").alias("blocked"))
    j = (dedup.join(tech, "object_name", "left").join(active, "object_name", "left")
         .join(failing, "object_name", "left").join(blocked, "object_name", "left"))
    cur = F.col("staged_rows")
    fr = F.coalesce("failing_records", F.lit(0))
    return j.select(
        "object_name", "raw_rows", cur.alias("current_rows"), "surplus_rows",
        F.coalesce("technical_failures", F.lit(0)).cast("bigint").alias("technical_failures"),
        F.coalesce("active_rules", F.lit(0)).cast("bigint").alias("active_rules"),
        fr.cast("bigint").alias("failing_records"),
        X.pct(cur - fr, cur, 7, 2).alias("clean_pct"),
        F.coalesce("blocked", F.lit(False)).alias("blocked"))


def compare_violations(viol_a: DataFrame, viol_b: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: failures in each run, their delta, and pairs failing on one side only.

    ``rules`` lists (rule_id, check_name) of the rules to report; one full
    outer join on (rule_id, record_id) gives every count.
    """
    a = viol_a.select("rule_id", "record_id").distinct().withColumn("_a", F.lit(True))
    b = viol_b.select("rule_id", "record_id").distinct().withColumn("_b", F.lit(True))
    j = a.join(b, ["rule_id", "record_id"], "full_outer")
    per = j.groupBy("rule_id").agg(
        F.count_if(F.col("_a")).alias("failed_a"), F.count_if(F.col("_b")).alias("failed_b"),
        F.count_if(F.col("_a") & F.col("_b").isNull()).alias("only_a"),
        F.count_if(F.col("_b") & F.col("_a").isNull()).alias("only_b"))
    out = rules.join(per, "rule_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("rule_id", "check_name", z("failed_a").alias("failed_a"), z("failed_b").alias("failed_b"),
                      (z("failed_b") - z("failed_a")).alias("delta"), z("only_a").alias("only_a"),
                      z("only_b").alias("only_b"))


def allocation_gau_totals(spark: SparkSession, base: str) -> DataFrame:
    """Allocations per fund against the fund's stored total.

    Allocations are summed per fund with map-side partial aggregation, so the
    general fund, holding a large share of all rows, is combined inside each
    task before the shuffle; only one row per fund meets the fund catalog.
    """
    alloc_raw = read_table(spark, base, "raw_item_allocation")
    gau_raw = read_table(spark, base, "raw_gau")
    alloc = S.latest(alloc_raw, ObjectSpec.for_table("raw_item_allocation", alloc_raw),
                     ["npsp__General_Accounting_Unit__c", "npsp__Amount__c"], versions=False)
    gau = S.latest(gau_raw, ObjectSpec.for_table("raw_gau", gau_raw), ["npsp__Total_Allocations__c"], versions=False)
    amount = X.plain_decimal("npsp__Amount__c")
    per = (alloc.where(X.present("npsp__General_Accounting_Unit__c"))
           .groupBy(X.trimmed("npsp__General_Accounting_Unit__c").alias("gau_id"))
           .agg(F.count(F.lit(1)).alias("allocations"), F.sum(amount).alias("_sum"),
                F.count_if(X.present("npsp__Amount__c") & amount.isNull()).alias("unparsable")))
    funds = gau.select(F.col(KEY).alias("gau_id"), F.lit(True).alias("_found"),
                       X.plain_decimal("npsp__Total_Allocations__c").alias("reported_total"))
    j = per.join(funds, "gau_id", "left")
    total = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(28,2)")
    return j.select("gau_id", F.col("allocations").cast("bigint"), total.alias("amount_total"),
                    F.col("unparsable").cast("bigint"), F.coalesce("_found", F.lit(False)).alias("gau_found"),
                    "reported_total", (total - F.col("reported_total")).cast("decimal(28,2)").alias("difference"))


def sponsorship_funding_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per current sponsorship: its units and deferred amounts; one extra row for unmatched units."""
    sp_raw = read_table(spark, base, "raw_sponsorship")
    su_raw = read_table(spark, base, "raw_sponsorship_unit")
    sp = S.latest(sp_raw, ObjectSpec.for_table("raw_sponsorship", sp_raw), ["IsActive__c"], versions=False)
    su = S.latest(su_raw, ObjectSpec.for_table("raw_sponsorship_unit", su_raw),
                  ["Sponsorship__c", "Deferred_Amount_in_GBP__c"], versions=False)
    amount = X.plain_decimal("Deferred_Amount_in_GBP__c")
    per = (su.groupBy(X.nz("Sponsorship__c").alias("_ref"))
           .agg(F.count(F.lit(1)).alias("units"), F.sum(amount).alias("_sum"),
                F.count_if(amount < 0).alias("negative_units")))
    spons = sp.select(F.col(KEY).alias("_ref"), X.truthy("IsActive__c").alias("is_active"), F.lit(True).alias("_sp"))
    j = spons.join(per, "_ref", "full_outer")
    matched = j.where(F.col("_sp").isNotNull())
    unmatched = j.where(F.col("_sp").isNull()).agg(
        F.sum("units").alias("units"), F.sum("_sum").alias("_sum"), F.sum("negative_units").alias("negative_units"))
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    gbp = F.coalesce("_sum", F.lit(0)).cast("decimal(28,2)")
    neg = F.coalesce("negative_units", F.lit(0)).cast("bigint")
    rows = matched.select(
        F.col("_ref").alias("sponsorship_id"), units.alias("units"), gbp.alias("deferred_gbp"),
        neg.alias("negative_units"), "is_active",
        F.when(F.col("is_active") & (units == 0), F.lit("ACTIVE_NO_UNITS")).otherwise(F.lit("OK")).alias("flag"))
    extra = unmatched.select(
        F.lit(None).cast("string").alias("sponsorship_id"), units.alias("units"), gbp.alias("deferred_gbp"),
        neg.alias("negative_units"), F.lit(None).cast("boolean").alias("is_active"),
        F.lit("UNMATCHED_UNITS").alias("flag"))
    return rows.unionByName(extra)


def _reliable(df: DataFrame) -> DataFrame:
    """Materialise an iteration's state in the shared checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _cycle_members(parents: DataFrame) -> DataFrame:
    """(id, cycle) of every node that is its own ancestor; cycle is the smallest id on it.

    ``parents`` has (id, parent). Each round doubles how far every node looks up.
    Nodes above which the chain ends drop out; the ancestors that the others reach
    narrow down to the cycles. A round that changes neither, nor any smallest id,
    is the last, so their number follows the logarithm of the longest chain.
    """
    far = _reliable(parents.where(F.col("parent").isNotNull()).select(
        "id", F.col("parent").alias("up"), F.least("id", "parent").alias("least")))
    before = None
    while True:
        reached = far.select(F.col("up").alias("id")).distinct().join(far, "id")
        now = (far.count(), *reached.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "least"))).first())
        if now == before:
            return reached.select("id", F.col("least").alias("cycle"))
        before = now
        above = far.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("least").alias("_least"))
        far = _reliable(far.join(above, "up").select("id", F.col("_up").alias("up"), F.least("least", "_least").alias("least")))


def _forest_totals(nodes: DataFrame) -> DataFrame:
    """(id, top, depth, size, total) of a forest given as (id, parent, value).

    ``size`` and ``total`` cover a node and everything below it. In round k each
    node knows its ancestor 2^k steps up, or its root, and the totals of what lies
    less than 2^k steps below; both double at once.
    """
    state = _reliable(nodes.select(
        "id", F.coalesce("parent", "id").alias("top"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
        F.lit(1).cast("bigint").alias("size"), F.col("value").cast("bigint").alias("total")))
    reach = 1
    while True:
        moving = state.where(F.col("depth") == reach)
        if moving.isEmpty():
            return state
        below = moving.groupBy(F.col("top").alias("id")).agg(F.sum("size").alias("_size"), F.sum("total").alias("_total"))
        above = state.select(F.col("id").alias("_id"), F.col("top").alias("_top"), F.col("depth").alias("_depth"))
        steps = (F.col("top") == F.col("_id")) & (F.col("depth") == reach)
        state = _reliable(state.join(above, steps, "left").join(below, "id", "left").select(
            "id", F.coalesce("_top", "top").alias("top"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
            (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total")))
        reach *= 2


def campaign_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Walk campaign parent chains: root, depth, cycles, descendants and hierarchy totals.

    Parents are current campaigns only. Members of a cycle become roots of what
    hangs below them, and share the totals of their whole cycle. All walks double
    their distance each round, and each round's state is checkpointed, so neither
    the plan nor the number of jobs grows with the depth of the hierarchy.
    """
    raw = read_table(spark, base, "raw_campaign")
    cur = S.latest(raw, ObjectSpec.for_table("raw_campaign", raw),
                   ["ParentId", "NumberOfOpportunities", "HierarchyNumberOfOpportunities"], versions=False)
    ids = cur.select(F.col(KEY).alias("_pid"))
    nodes = _reliable(cur.select(
        F.col(KEY).alias("id"), X.nz("ParentId").alias("_pref"),
        F.coalesce(X.plain_integer("NumberOfOpportunities"), F.lit(0)).alias("value"),
        X.plain_integer("HierarchyNumberOfOpportunities").alias("reported"))
        .join(ids, F.col("_pref") == F.col("_pid"), "left")
        .select("id", F.col("_pid").alias("parent"), "value", "reported"))
    cycles = _reliable(_cycle_members(nodes.select("id", "parent")))
    placed = nodes.join(cycles, "id", "left")
    forest = _forest_totals(placed.select("id", F.when(F.col("cycle").isNull(), F.col("parent")).alias("parent"), "value"))
    shared = forest.join(cycles, "id").groupBy("cycle").agg(F.sum("size").alias("_size"), F.sum("total").alias("_total"))
    hangs = cycles.select(F.col("id").alias("top"), F.lit(True).alias("_hangs"))
    out = (placed.select("id", "cycle", "reported").join(forest, "id").join(shared, "cycle", "left").join(hangs, "top", "left"))
    rooted = F.col("_hangs").isNull()
    hsum = F.coalesce("_total", "total")
    return out.select(
        F.col("id").alias("record_id"), F.when(rooted, F.col("top")).alias("root_id"),
        F.when(rooted, F.col("depth")).cast("int").alias("depth"), F.col("cycle").isNotNull().alias("in_cycle"),
        (F.coalesce("_size", "size") - 1).cast("bigint").alias("descendants"), hsum.cast("bigint").alias("hierarchy_sum"),
        F.col("reported").cast("bigint"), (hsum == F.col("reported")).alias("matches"))


def _allocation_sql() -> str:
    from tidemark.plans import sql_text as Q

    gau = "npsp__General_Accounting_Unit__c"
    return f"""
WITH per AS (SELECT {Q.t(gau)} AS gau_id, count(*) AS allocations,
                    coalesce(sum({Q.dec('npsp__Amount__c')}), 0) AS amount_total,
                    count(*) FILTER (WHERE NOT {Q.blank('npsp__Amount__c')} AND {Q.dec('npsp__Amount__c')} IS NULL)
                      AS unparsable
             FROM {Q.current_rows('raw_item_allocation')} WHERE NOT {Q.blank(gau)} GROUP BY 1),
funds AS (SELECT rk AS gau_id, {Q.dec('npsp__Total_Allocations__c')} AS reported_total FROM {Q.current_rows('raw_gau')})
SELECT per.gau_id, allocations, amount_total, unparsable, funds.gau_id IS NOT NULL AS gau_found, reported_total,
       amount_total - reported_total AS difference
FROM per LEFT JOIN funds ON per.gau_id = funds.gau_id
"""


# DuckDB statement for allocation_gau_totals.
ALLOCATION_GAU_TOTALS_SQL = _allocation_sql()


def _funding_sql() -> str:
    from tidemark.plans import sql_text as Q

    amt = Q.dec("Deferred_Amount_in_GBP__c")
    return f"""
WITH sp AS (SELECT rk AS sponsorship_id, {Q.truthy('IsActive__c')} AS is_active FROM {Q.current_rows('raw_sponsorship')}),
su AS (SELECT nullif({Q.t('Sponsorship__c')}, '') AS ref, {amt} AS amount FROM {Q.current_rows('raw_sponsorship_unit')}),
matched AS (SELECT sp.sponsorship_id, count(su.ref) AS units, coalesce(sum(su.amount), 0) AS deferred_gbp,
                   count(*) FILTER (WHERE su.amount < 0) AS negative_units, sp.is_active
            FROM sp LEFT JOIN su ON su.ref = sp.sponsorship_id GROUP BY sp.sponsorship_id, sp.is_active)
SELECT sponsorship_id, units, deferred_gbp, negative_units, is_active,
       CASE WHEN is_active AND units = 0 THEN 'ACTIVE_NO_UNITS' ELSE 'OK' END AS flag FROM matched
UNION ALL
SELECT NULL, count(*), coalesce(sum(amount), 0), count(*) FILTER (WHERE amount < 0), NULL, 'UNMATCHED_UNITS'
FROM su WHERE ref IS NULL OR ref NOT IN (SELECT sponsorship_id FROM sp)
"""


# DuckDB statement for sponsorship_funding_reconciliation.
SPONSORSHIP_FUNDING_RECONCILIATION_SQL = _funding_sql()
