"""Automatic fixes: expressions that give the rows failing a rule a new text, counted first, then applied.

An action is all or nothing. Its changes are written before anything reads them, so an
expression that fails on any failing row (a strict cast, say) leaves every row as it was.
Raw tables never change; fixed rows, and one audit row per action, go to tables of their own.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import rules as R
from tidemark.operators import staging as S
from tidemark.operators.staging import KEY
from tidemark.plans.rule_jobs import load_catalog
from tidemark.session import new_work_dir
from tidemark.sources.lake import RAW_TABLES, read_table, read_tables
from tidemark.spec import ObjectSpec

AUDIT_SCHEMA = ("rule_id bigint, check_name string, fix_column string, failing_rows bigint, rows_affected bigint, "
                "status string, dry_run boolean, error_message string")
CHANGE_SCHEMA = ("rule_id bigint, record_id string, object_name string, fix_column string, old_value string, "
                 "new_value string, still_failing boolean")


@dataclass(frozen=True)
class Fix:
    """One automatic fix: the rule whose failing rows it mends, the column and its new text as SQL."""

    rule: R.Rule
    column: str
    expression: str


def active_fixes(rules: list[R.Rule], actions: DataFrame) -> list[Fix]:
    """Active AUTO_FIX actions of active rules, by rule id. Actions are metadata, one row per rule."""
    by_id = {r.rule_id: r for r in rules if r.is_active}
    rows = actions.where(F.col("is_active") & (F.col("action_mode") == "AUTO_FIX") & X.present("fix_expression"))
    return [Fix(by_id[r.rule_id], r.fix_column, r.fix_expression)
            for r in rows.orderBy("rule_id").collect() if r.rule_id in by_id]


def _failing(fix: Fix, current: DataFrame, tables: Mapping[str, DataFrame], spark: SparkSession
             ) -> tuple[DataFrame, Column] | None:
    """Rows with what the rule needs, and the rule's predicate; None if the rule has an error."""
    compiled = R.compile_rule(fix.rule, current, tables, fix.rule.rule_id, spark)
    if not compiled.ok:
        return None
    return R.apply_lookups(current, [compiled]), F.coalesce(compiled.fails, F.lit(False))


def _changes(fix: Fix, rows: DataFrame, fails: Column) -> DataFrame:
    """Key, old and new text of the failing rows. The expression is evaluated on no other row."""
    new = F.when(fails, F.expr(fix.expression).cast("string"))
    return rows.select(F.col(KEY), F.col(fix.column).cast("string").alias("old_value"), new.alias("new_value"),
                       fails.alias("fails")).where("fails").drop("fails")


def _differs() -> Column:
    return ~F.col("old_value").eqNullSafe(F.col("new_value"))


def _reason(exc: Exception) -> str:
    return str(exc).splitlines()[0][:300]


def current_snapshots(spark: SparkSession, tables: Mapping[str, DataFrame], names: set[str], work: str
                      ) -> dict[str, DataFrame]:
    """Current rows of some tables, written once so that every action reads only the columns it needs."""
    out = {}
    for name in sorted(names & set(tables)):
        path = f"{work}/current/{name}"
        S.latest(tables[name], ObjectSpec.for_table(name, tables[name]), versions=False).write.parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def dry_run(spark: SparkSession, fixes: list[Fix], current: Mapping[str, DataFrame],
            tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit rows of what each fix would change, each judged on the source values. Rules with an error have no row."""
    audit = []
    for fix in fixes:
        found = _failing(fix, current[fix.rule.source_view], tables, spark) if fix.rule.source_view in current else None
        if found is None:
            continue
        rows, fails = found
        row = (fix.rule.rule_id, fix.rule.check_name, fix.column)
        try:
            n = _changes(fix, rows, fails).agg(F.count("*").alias("failing"), F.count_if(_differs()).alias("affected")).first()
            audit.append((*row, n.failing, n.affected, "OK", True, None))
        except PySparkException as exc:
            try:
                audit.append((*row, rows.where(fails).count(), 0, "ERROR", True, _reason(exc)))
            except PySparkException:
                continue  # the rule itself fails while running, so it is not completed
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def apply_fixes(spark: SparkSession, fixes: list[Fix], current: Mapping[str, DataFrame],
                tables: Mapping[str, DataFrame], work: str) -> DataFrame:
    """Apply fixes in order, each to the rows as earlier ones left them; returns every changed value.

    ``work`` receives the fixed rows per table (fixed/), the changes of each action
    (changes/) and the audit (audit).
    """
    fixed = dict(current)
    done: list[tuple[Fix, DataFrame]] = []
    audit = []
    for fix in fixes:
        table = fix.rule.source_view
        found = _failing(fix, fixed[table], tables, spark) if table in fixed else None
        if found is None:
            continue
        path = f"{work}/changes/{fix.rule.rule_id}"
        row = (fix.rule.rule_id, fix.rule.check_name, fix.column)
        try:
            _changes(fix, *found).write.parquet(path)
        except PySparkException as exc:
            audit.append((*row, None, 0, "ERROR", False, _reason(exc)))
            continue
        written = spark.read.parquet(path)
        changed = written.where(_differs())
        n = written.agg(F.count("*").alias("failing"), F.count_if(_differs()).alias("affected")).first()
        audit.append((*row, n.failing, n.affected, "OK", False, None))
        if n.affected:
            done.append((fix, changed))
            fixed[table] = _with_changes(fixed[table], changed, fix.column)
    spark.createDataFrame(audit, AUDIT_SCHEMA).write.parquet(f"{work}/audit")
    for name, rows in fixed.items():
        rows.write.parquet(f"{work}/fixed/{name}")
        fixed[name] = spark.read.parquet(f"{work}/fixed/{name}")
    out = spark.createDataFrame([], CHANGE_SCHEMA)
    for fix, changed in done:
        rows, fails = _failing(fix, fixed[fix.rule.source_view], tables, spark)
        still = rows.where(fails).select(KEY, F.lit(True).alias("still"))
        out = out.unionByName(changed.join(still, KEY, "left").select(
            F.lit(fix.rule.rule_id).cast("bigint").alias("rule_id"), F.col(KEY).alias("record_id"),
            F.lit(fix.rule.object_name).alias("object_name"), F.lit(fix.column).alias("fix_column"),
            "old_value", "new_value", F.coalesce("still", F.lit(False)).alias("still_failing")))
    return out


def _with_changes(rows: DataFrame, changed: DataFrame, column: str) -> DataFrame:
    new = changed.select(F.col(KEY).alias("_fixed"), F.col("new_value").alias("_new"))
    joined = rows.join(new, F.col(KEY) == F.col("_fixed"), "left")
    return joined.select(*[F.when(F.col("_fixed").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c)
                           if c.lower() == column.lower() else F.col(c) for c in rows.columns])


def _inputs(spark: SparkSession, base: str, work: str):
    _, rules = load_catalog(spark, base)
    fixes = active_fixes(rules, read_table(spark, base, "rule_actions"))
    tables = read_tables(spark, base, RAW_TABLES)
    return fixes, current_snapshots(spark, tables, {f.rule.source_view for f in fixes}, work), tables


def rule_fix_dry_run(spark: SparkSession, base: str) -> DataFrame:
    """How many rows each active automatic fix would change."""
    work = new_work_dir(spark, "rule_fix_dry_run")
    dry_run(spark, *_inputs(spark, base, work)).write.parquet(f"{work}/audit")
    return spark.read.parquet(f"{work}/audit").select("rule_id", "check_name", "fix_column", "failing_rows",
                                                      "rows_affected", "status")


def apply_rule_fixes(spark: SparkSession, base: str) -> DataFrame:
    """Every value that the active automatic fixes change, and whether its record still fails the rule."""
    work = new_work_dir(spark, "apply_rule_fixes")
    return apply_fixes(spark, *_inputs(spark, base, work), work)
