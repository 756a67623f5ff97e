"""Rule evaluation: results per rule, violations per record, summaries and gates.

For one object, every row rule becomes one ``count_if`` in a single aggregate
over the current rows, and one element of an array that ``inline`` explodes
into violations. Lookups (referential, uniqueness) are joined in first, so an
object is read once no matter how many rules it has.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import rules as R
from tidemark.operators.staging import KEY, STAMP, latest
from tidemark.session import new_work_dir
from tidemark.spec import ObjectSpec

T = TypeVar("T")
RESULT_SCHEMA = (
    "rule_id bigint, object_name string, check_name string, severity string, rows_checked bigint, "
    "failed_count bigint, check_status string, pass_pct decimal(12,4), error_message string"
)
COUNT_SCHEMA = ("rule_id bigint, object_name string, check_name string, severity string, rows_checked bigint, "
                "failed_count bigint, error_message string")
VIOLATION_SCHEMA = ("rule_id bigint, check_name string, severity string, object_name string, record_id string, "
                    "exception_value string, etl_run_id bigint")
VIOLATION_COLUMNS = [c.split()[0] for c in VIOLATION_SCHEMA.split(", ")]


@dataclass
class ObjectRun:
    """Compiled rules of one object over its current rows.

    ``known`` keeps the expressions of sets of rules that run again on other rows.
    """

    object_name: str
    source_view: str
    current: DataFrame
    compiled: list[R.Compiled]
    known: dict[tuple[int, ...], Column] = field(default_factory=dict)

    @property
    def good(self) -> list[R.Compiled]:
        return [c for c in self.compiled if c.ok]

    @property
    def errors(self) -> list[R.Compiled]:
        return [c for c in self.compiled if not c.ok]

    def failures(self) -> Column:
        """Array of the rules that a row fails, with the offending values."""
        rules = tuple(c.rule.rule_id for c in self.good)
        if rules not in self.known:
            items = F.array(*[F.struct(F.lit(c.rule.rule_id).cast("bigint").alias("rule_id"), F.coalesce(c.fails, F.lit(False)).alias("fails"),
                                       c.value.alias("exception_value")) for c in self.good])
            self.known[rules] = F.filter(items, lambda x: x["fails"])
        return self.known[rules]

    def enriched(self) -> DataFrame:
        return R.apply_lookups(self.current, self.good)


def current_rows(tables: Mapping[str, DataFrame], source_view: str,
                 columns: list[str] | None = None) -> DataFrame | None:
    raw = tables.get(source_view)
    if raw is None:
        return None
    return latest(raw, ObjectSpec.for_table(source_view, raw), columns, versions=False)


_WORD = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def columns_for(rules: list[R.Rule], schema_columns: list[str]) -> list[str] | None:
    """Columns the rules can touch, so the current-row reduction reads only those.

    Catalog SQL is matched word by word against the table's column names (an
    over-approximation: any word that names a column is kept). A typed
    predicate rule without declared columns needs every column (None).
    """
    by_lower = {c.lower(): c for c in schema_columns}
    keep: set[str] = set()
    for r in rules:
        if r.check_type == R.ROW_PREDICATE and not r.columns:
            return None
        words = [r.target_column or "", *r.columns, *_WORD.findall(r.definition or "")]
        keep |= {by_lower[w.lower()] for w in words if w and w.lower() in by_lower}
    return [c for c in schema_columns if c in keep]


def prepare(rules: list[R.Rule], tables: Mapping[str, DataFrame], spark: SparkSession | None = None,
            current: Mapping[str, DataFrame] | None = None, keep: list[str] | None = None) -> list[ObjectRun]:
    """Group active rules by source table and compile them against its current rows.

    Unless ``current`` supplies them, current rows are reduced from the raw
    table keeping only the columns the rules touch, plus ``keep``.
    """
    by_source: dict[tuple[str, str], list[R.Rule]] = {}
    for r in rules:
        if r.is_active:
            by_source.setdefault((r.object_name, r.source_view), []).append(r)
    runs = []
    for (obj, src), rs in sorted(by_source.items()):
        cur = (current or {}).get(src)
        if cur is None and src in tables:
            cols = columns_for(rs, tables[src].columns)
            if cols is not None and keep:
                cols = cols + [c for c in keep if c in tables[src].columns and c not in cols]
            cur = current_rows(tables, src, cols)
        if cur is None:
            compiled = [R.Compiled(r, error=f"table not found: {src}") for r in rs]
            cur = None
        else:
            probe = R.schema_only(cur)
            compiled = [R.compile_rule(r, cur, tables, i, spark, probe) for i, r in enumerate(rs)]
        runs.append(ObjectRun(obj, src, cur, compiled))
    return runs


def _rule_lit(c: R.Compiled) -> list[Column]:
    r = c.rule
    return [F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.object_name).alias("object_name"),
            F.lit(r.check_name).alias("check_name"), F.lit(r.severity).alias("severity")]


def counts(run: ObjectRun, spark: SparkSession, sample: DataFrame | None = None) -> DataFrame:
    """Rows checked and failed per rule of one object, in one aggregate.

    ERROR rules give rows_checked 0 and failed_count 0.
    """
    frame = None
    good = run.good
    if good:
        base = R.apply_lookups(sample if sample is not None else run.current, good)
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(c.fails).alias(f"_f{i}") for i, c in enumerate(good)]
        items = F.array(*[
            F.struct(*_rule_lit(c), F.col("_rows").alias("rows_checked"), F.col(f"_f{i}").alias("failed_count"),
                     F.lit(None).cast("string").alias("error_message"))
            for i, c in enumerate(good)
        ])
        frame = base.agg(*aggs).select(F.inline(items))
    if run.errors:
        errs = spark.createDataFrame(
            [(c.rule.rule_id, c.rule.object_name, c.rule.check_name, c.rule.severity, 0, 0, c.error)
             for c in run.errors], COUNT_SCHEMA)
        frame = errs if frame is None else frame.unionByName(errs)
    return frame


def isolate_failing_rules(runs: list[ObjectRun], spark: SparkSession) -> int:
    """Find the rules that fail at run time and mark them as errors; returns how many.

    Used after a fused job failed, for example by a cast inside a user's SQL. The rules
    of an object run together again, then by halves where they still fail, so a single
    bad rule among many takes a few small jobs.
    """

    def mark(run: ObjectRun, rules: list[R.Compiled]) -> int:
        try:
            counts(ObjectRun(run.object_name, run.source_view, run.current, rules), spark).collect()
            return 0
        except PySparkException as exc:
            if len(rules) > 1:
                half = len(rules) // 2
                return mark(run, rules[:half]) + mark(run, rules[half:])
            rules[0].error = f"rule failed at run time: {str(exc).splitlines()[0][:300]}"
            rules[0].fails, rules[0].lookups = None, []
            return 1

    return sum(mark(run, run.good) for run in runs if run.good)


def without_failing_rules(runs: list[ObjectRun], spark: SparkSession, job: Callable[[], T]) -> T:
    """Result of a job over compiled rules; if rules fail while it runs, they become errors and it runs again without them."""
    try:
        return job()
    except PySparkException:
        if not isolate_failing_rules(runs, spark):
            raise
        return job()


def finish_results(raw: DataFrame) -> DataFrame:
    """Status and pass percentage from rows_checked / failed_count / error_message."""
    status = (F.when(F.col("error_message").isNotNull(), F.lit("ERROR"))
              .when(F.col("failed_count") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")))
    ppct = F.when(F.col("error_message").isNull(),
                  X.pct(F.col("rows_checked") - F.col("failed_count"), F.col("rows_checked"), 12, 4))
    return raw.select(
        F.col("rule_id").cast("bigint"), "object_name", "check_name", "severity",
        F.col("rows_checked").cast("bigint"), F.col("failed_count").cast("bigint"),
        status.alias("check_status"), ppct.alias("pass_pct"), "error_message",
    )


def evaluate(runs: list[ObjectRun], spark: SparkSession, samples: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One result row per active rule: rows checked, failures, PASS/FAIL/ERROR, pass %.

    `samples` holds rows to check instead of a source's current ones.
    """
    frames = [counts(r, spark, (samples or {}).get(r.source_view)) for r in runs]
    frames = [f for f in frames if f is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return finish_results(out)


def violations(runs: list[ObjectRun], extra: list[str] | None = None,
               current: Mapping[str, DataFrame] | None = None) -> DataFrame | None:
    """Every failing (rule, current record) pair, with the offending value (uncapped).

    ``extra`` names columns of the current row to carry along (they must exist
    in every object's rows); ``current`` replaces an object's rows, e.g. by a
    batch of them.
    """
    frames = []
    for run in runs:
        good = run.good
        if not good:
            continue
        rows = (current or {}).get(run.source_view, run.current)
        base = R.apply_lookups(rows, good)
        run_col = "_etl_run_id" if "_etl_run_id" in base.columns else None
        items = F.array(*[
            F.struct(*_rule_lit(c), c.fails.alias("_fails"), c.value.alias("exception_value"))
            for c in good
        ])
        exploded = base.select(
            F.col(KEY).alias("record_id"),
            (F.col(run_col) if run_col else F.lit(None).cast("bigint")).alias("etl_run_id"),
            *[F.col(c) for c in (extra or [])],
            F.inline(F.filter(items, lambda x: F.coalesce(x["_fails"], F.lit(False)))),
        )
        frames.append(exploded.select(*VIOLATION_COLUMNS, *(extra or [])))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stored_violations(runs: list[ObjectRun], spark: SparkSession, extra: list[str] | None = None) -> DataFrame:
    """Every failing (rule, current record) pair, written to the work folder and read back.

    A rule that fails while it runs becomes an error of its own, and the others go on.
    """

    def job() -> DataFrame:
        found = violations(runs, extra)
        if found is None:
            return spark.createDataFrame([], ", ".join([VIOLATION_SCHEMA, *(f"`{c}` string" for c in extra or [])]))
        path = new_work_dir(spark, "violations")
        found.write.parquet(path)
        return spark.read.schema(found.schema).parquet(path)

    return without_failing_rules(runs, spark, job)


def stored_results(runs: list[ObjectRun], spark: SparkSession, samples: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """`evaluate` with the results fetched, a row per rule, so that rules that fail while they run become errors."""

    def job() -> DataFrame:
        results = evaluate(runs, spark, samples)
        return spark.createDataFrame(results.collect(), results.schema)

    return without_failing_rules(runs, spark, job)


def found_rows(run: ObjectRun, scope: int | None = None, rows: DataFrame | None = None, marks: bool = True) -> DataFrame:
    """What a check of these rules found, as the exception ledger stores it.

    With a scope, rows have their batch stamp and every record looked at is marked, unless `marks` is
    off: a mark resolves earlier exceptions, so a first look at records needs none.
    """
    base = R.apply_lookups(run.current if rows is None else rows, run.good)
    items = run.failures()
    if scope is not None and marks:
        mark = F.struct(F.lit(None).cast("bigint").alias("rule_id"), F.lit(True).alias("fails"), F.lit(None).cast("string").alias("exception_value"))
        items = F.concat(F.array(mark), items)
    run_id = F.col("_etl_run_id") if "_etl_run_id" in base.columns else F.lit(None)
    stamp = [] if scope is None else [F.unix_micros(batch_stamp()).alias("stamp")]
    return base.select(F.lit(run.object_name).alias("object_name"), F.col(KEY).alias("record_id"), run_id.cast("bigint").alias("etl_run_id"), *stamp,
                       F.lit(-1 if scope is None else scope).alias("scope"), F.inline(items)).drop("fails")


def all_found_rows(checks: list[tuple[ObjectRun, int | None, bool]]) -> DataFrame | None:
    """`found_rows` of several objects, given as (run, scope, marks); their plans are built side by side."""
    if not checks:
        return None
    with ThreadPoolExecutor(max_workers=min(8, len(checks))) as pool:
        return reduce(DataFrame.unionByName, pool.map(lambda check: found_rows(check[0], check[1], marks=check[2]), checks))


def capped(viol: DataFrame, cap: int) -> DataFrame:
    """First ``cap`` violations per rule by record id (binary order), with the uncapped count.

    Ranking runs per rule; ``row_number`` with a small limit is planned as a
    window group limit, so each partition forwards at most ``cap`` rows per rule
    before the shuffle and a rule with millions of failures never lands whole on
    one task.
    """
    from pyspark.sql import Window

    totals = viol.groupBy("rule_id").agg(F.count(F.lit(1)).alias("failed_count"))
    if cap <= 0:
        return viol.limit(0).join(totals, "rule_id")
    w = Window.partitionBy("rule_id").orderBy(F.col("record_id").asc())
    top = viol.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn")
    return top.join(totals, "rule_id")


def summary(results: DataFrame) -> DataFrame:
    """One-line run summary."""
    return results.agg(
        F.count(F.lit(1)).alias("rules_run"),
        F.count_if(F.col("check_status") == "PASS").alias("rules_passed"),
        F.count_if(F.col("check_status") == "FAIL").alias("rules_failed"),
        F.count_if(F.col("check_status") == "ERROR").alias("rules_errored"),
        F.coalesce(F.sum("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum("failed_count"), F.lit(0)).cast("bigint").alias("rows_failed"),
        F.count_distinct("object_name").alias("objects"),
    )


def critical_gate(catalog: DataFrame, results: DataFrame, open_ledger: DataFrame) -> DataFrame:
    """Per object: open CRITICAL exceptions and errored CRITICAL rules; blocked if either.

    Blocks also when a critical rule errored, which a count of exceptions alone
    would miss.
    """
    crit = catalog.where(F.col("is_active") & (F.upper(F.trim("severity")) == "CRITICAL")).select("rule_id", "object_name")
    open_crit = (open_ledger.join(crit.select("rule_id"), "rule_id", "left_semi")
                 .groupBy("object_name").agg(F.count(F.lit(1)).alias("open_critical")))
    err_crit = (results.where(F.col("check_status") == "ERROR").join(crit.select("rule_id"), "rule_id", "left_semi")
                .groupBy("object_name").agg(F.count(F.lit(1)).alias("critical_errors")))
    objects = catalog.select("object_name").distinct()
    return (objects.join(open_crit, "object_name", "left").join(err_crit, "object_name", "left")
            .select("object_name",
                    F.coalesce("open_critical", F.lit(0)).cast("bigint").alias("open_critical"),
                    F.coalesce("critical_errors", F.lit(0)).cast("bigint").alias("critical_errors"))
            .withColumn("blocked", (F.col("open_critical") > 0) | (F.col("critical_errors") > 0)))


TECHNICAL_CHECKS = ("ID_NOT_NULL", "ID_VALID_FORMAT", "WATERMARK_NOT_NULL", "WATERMARK_VALID", "ETL_RUN_VALID",
                    "DELETED_FLAG_VALID")


def technical_predicates(df: DataFrame, spec: ObjectSpec) -> list[tuple[str, Column]]:
    """Technical checks that apply to the table's role columns (true = row fails)."""
    cols = {c.lower(): c for c in df.columns}
    idc = cols.get((spec.id_col or "").lower())
    wm = cols.get("systemmodstamp")
    run = cols.get((spec.run_col or "").lower())
    dl = cols.get((spec.deleted_col or "").lower())
    out = []
    if idc:
        out.append(("ID_NOT_NULL", X.blank(idc)))
        out.append(("ID_VALID_FORMAT", X.present(idc) & ~X.valid_sf_id(idc)))
    if wm:
        out.append(("WATERMARK_NOT_NULL", X.blank(wm)))
        out.append(("WATERMARK_VALID", X.present(wm) & X.iso_timestamp(wm).isNull()))
    if run:
        out.append(("ETL_RUN_VALID", F.col(run).isNull()))
    if dl:
        out.append(("DELETED_FLAG_VALID", X.present(dl) & ~X.is_boolean_token(dl)))
    return out


def technical_checks(df: DataFrame, spec: ObjectSpec) -> DataFrame:
    """Technical checks over all raw rows in one aggregate."""
    preds = technical_predicates(df, spec)
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(p).alias(f"_t{i}") for i, (_, p) in enumerate(preds)])
    items = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_t{i}").alias("failed_count"))
                      for i, (n, _) in enumerate(preds)])
    return finish_technical(one.select(F.lit(spec.name).alias("object_name"), F.col("_rows").alias("rows_checked"),
                                       F.inline(items)))


def finish_technical(df: DataFrame) -> DataFrame:
    rows = F.col("rows_checked")
    return df.select(
        "object_name", "check_name", rows.cast("bigint").alias("rows_checked"),
        F.col("failed_count").cast("bigint").alias("failed_count"),
        X.pct(F.col("failed_count"), rows, 12, 4).alias("failed_pct"),
        F.when(rows == 0, F.lit("WARNING")).when(F.col("failed_count") > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))
        .alias("status"),
    )


def batch_stamp() -> Column:
    """Batch ordering stamp of current rows: parsed stamp, unparseable counted as year 1."""
    return F.coalesce(F.col(STAMP), F.lit("0001-01-01T00:00:00Z").cast("timestamp"))
