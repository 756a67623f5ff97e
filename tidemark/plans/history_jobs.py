"""Jobs over the whole version history: how values, alerts, failures and loads developed over time."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.operators import evaluate as E
from tidemark.operators import rules as R
from tidemark.operators import staging as S
from tidemark.operators.clean import won_exceeds_total
from tidemark.operators.staging import KEY, STAMP
from tidemark.plans.rule_jobs import load_catalog
from tidemark.session import new_work_dir
from tidemark.sources.lake import RAW_TABLES, object_name, read_table, read_tables
from tidemark.spec import ObjectSpec

_DAY = 86_400_000_000


def utc_date(moment: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(X.col(moment)) / _DAY).cast("int"))


def state_periods(raw: DataFrame, spec: ObjectSpec, state: Column) -> DataFrame:
    """Unbroken runs of a record's versions with the same state (NULL equals NULL).

    Versions follow their stamp, not their arrival; of versions sharing a stamp only
    the one that current-row reductions prefer counts, chosen before the shuffle.
    Returns _key, valid_from, valid_to (NULL for the last), state and versions.
    """
    versions = S.keyed(raw, spec).where(F.col(STAMP).isNotNull()).withColumn("state", state)
    order = F.struct(S._order(spec).alias("version"), F.col("state"))
    kept = versions.groupBy(KEY, STAMP).agg(F.max_by(F.struct("state"), order)["state"].alias("state"))
    in_time = Window.partitionBy(KEY).orderBy(STAMP)
    same = F.lag(F.struct("state")).over(in_time).eqNullSafe(F.struct("state"))
    runs = kept.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(in_time))
    periods = runs.groupBy(KEY, "_run").agg(F.min(STAMP).alias("valid_from"), F.first("state").alias("state"),
                                            F.count("*").alias("versions"))
    return periods.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("_run"))).drop("_run")


def donation_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which a recurring donation kept its status, deleted ones included."""
    raw = read_table(spark, base, "raw_recurring_donation")
    status = F.when(X.truthy("IsDeleted"), F.lit("deleted")).otherwise(F.lower(X.nz("npsp__Status__c")))
    periods = state_periods(raw, ObjectSpec.for_table("raw_recurring_donation", raw), status)
    return periods.select(F.col(KEY).alias("record_id"), "valid_from", "valid_to", F.col("state").alias("status"),
                          F.col("valid_to").isNull().alias("is_current"), "versions")


def value_changes(raw: DataFrame, table: str) -> DataFrame:
    """Every text that differs between a record's version and the one before it, by stamp and not by arrival.

    Of versions sharing a stamp only the one that current rows prefer counts. NULL equals
    only NULL; case and spaces count. One sort per record serves both steps.
    """
    spec = ObjectSpec.for_table(table, raw)
    columns = [c for c in raw.columns if c not in ("Id", "SystemModstamp", "LastModifiedDate") and not c.startswith("_etl_")]
    versions = S.keyed(raw, spec).where(F.col(STAMP).isNotNull()).withColumn("_tie", S.tie_break(spec, S.needed_columns(spec, raw.columns)))
    newest_first = Window.partitionBy(KEY).orderBy(*[F.col(c).desc_nulls_last() for c in (STAMP, spec.run_col, spec.extracted_col, "_tie")])
    counted = versions.withColumn("_later", F.lag(STAMP).over(newest_first)).where(F.col("_later").isNull() | (F.col("_later") != F.col(STAMP)))
    paired = counted.withColumn("_before", F.lead(F.struct(*columns)).over(newest_first)).where(F.col("_before").isNotNull())
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_before.{c}").alias("old_value"), F.col(c).alias("new_value")) for c in columns])
    return paired.select(
        F.lit(object_name(table)).alias("object_name"), F.col(KEY).alias("record_id"), F.col(STAMP).alias("changed_at"),
        F.col(spec.run_col).cast("bigint").alias("etl_run_id"), F.inline(F.filter(cells, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))))


def field_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Audit log of every changed value in all raw tables."""
    changes = reduce(DataFrame.unionByName, [value_changes(read_table(spark, base, t), t) for t in RAW_TABLES])
    return changes.select("object_name", "record_id", "column_name", "changed_at", "old_value", "new_value", "etl_run_id")


def alert_resolution_rate(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on won amounts above the total by month raised, and whether a correction or the source ended them."""
    raw = read_table(spark, base, "raw_campaign")
    raising = won_exceeds_total() & ~X.truthy("IsDeleted")
    alerts = state_periods(raw, ObjectSpec.for_table("raw_campaign", raw), raising).where("state")
    corrections = read_table(spark, base, "corrections").where(
        F.col("status").isin("Approved", "Pushed")
        & F.col("field_name").isin("AmountWonOpportunities", "AmountAllOpportunities")
    ).select(X.trimmed("record_id").alias("_record"), "decided_at")
    after = (F.col(KEY) == F.col("_record")) & (F.col("decided_at") >= F.col("valid_from"))
    ended = alerts.join(corrections, after, "left").groupBy(KEY, "valid_from", "valid_to").agg(
        F.min("decided_at").alias("corrected"))
    by_correction = F.coalesce(F.col("corrected") <= F.coalesce("valid_to", "corrected"), F.lit(False))
    by_source = ~by_correction & F.col("valid_to").isNotNull()
    counts = ended.groupBy(F.date_format(utc_date("valid_from"), "yyyy-MM").alias("month")).agg(
        F.count("*").alias("alerts"), F.count_if(by_correction).alias("by_correction"),
        F.count_if(by_source).alias("by_source_change"))
    resolved = F.col("by_correction") + F.col("by_source_change")
    return counts.select(F.lit("CAM-008").alias("check_name"), "month", "alerts", "by_correction", "by_source_change",
                         (F.col("alerts") - resolved).alias("still_open"),
                         X.pct(resolved, F.col("alerts"), 5, 2).alias("resolved_pct"))


def late_records(raw: DataFrame, spec: ObjectSpec) -> DataFrame:
    """Per record: versions, those that arrived late, and whether incremental staging holds it out of date.

    Each day of extraction is one load. A version is late if its stamp is not above the
    newest stamp of earlier loads; records without a punctual version in a load are not
    looked at again then.
    """
    rows = S.keyed(raw, spec).withColumn("_load", utc_date(spec.extracted_col))
    # One row per day of loading, so the running maximum is cheap in a single task.
    earlier = Window.orderBy("_load").rowsBetween(Window.unboundedPreceding, -1)
    cursors = rows.groupBy("_load").agg(F.max(STAMP).alias("_newest")).select(
        F.col("_load").alias("_day"), F.max("_newest").over(earlier).alias("_cursor"))
    punctual = F.col("_cursor").isNull() | F.coalesce(F.col(STAMP) > F.col("_cursor"), F.lit(False))
    known = rows.join(cursors, F.col("_load").eqNullSafe(F.col("_day")))
    per = known.groupBy(KEY).agg(
        F.count("*").alias("versions"), F.count_if(~punctual).alias("late"),
        F.max(F.when(punctual, F.col("_load"))).alias("refreshed"),
        F.max_by("_load", S._order(spec)).alias("winner_loaded"))
    return per.select(F.col(KEY).alias("record_id"), "versions", "late",
                      F.coalesce(F.col("winner_loaded") > F.col("refreshed"), F.col("refreshed").isNull()).alias("stale"))


def late_version_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table, how many records late versions leave out of date; their keys are kept for a targeted refresh."""
    work = new_work_dir(spark, "late_version_audit")
    out = None
    for table in RAW_TABLES:
        raw = read_table(spark, base, table)
        spec = ObjectSpec.for_table(table, raw)
        late_records(raw, spec).write.parquet(f"{work}/{table}")
        loads = raw.where(X.present(spec.id_col)).agg(F.count_distinct(utc_date(spec.extracted_col)).alias("loads"))
        one = spark.read.parquet(f"{work}/{table}").agg(
            F.coalesce(F.sum("versions"), F.lit(0)).alias("row_count"), F.coalesce(F.sum("late"), F.lit(0)).alias("late_rows"),
            F.count("*").alias("records"), F.count_if("stale").alias("stale_records"))
        row = one.withColumn("object_name", F.lit(object_name(table))).join(
            loads.withColumn("object_name", F.lit(object_name(table))), "object_name").select(
            "object_name", "loads", "row_count", "late_rows", "records", "stale_records")
        out = row if out is None else out.unionByName(row)
    return out


def monthly_failures(runs: list[E.ObjectRun]) -> DataFrame | None:
    """Rows checked and failed per rule and month of extraction; rows carry the month in ``_month``."""
    out = None
    for run in runs:
        if not run.good:
            continue
        per = run.enriched().groupBy(F.col("_month").alias("month")).agg(
            F.count("*").alias("rows_checked"), *[F.count_if(c.fails).alias(f"_f{i}") for i, c in enumerate(run.good)])
        items = F.array(*[F.struct(F.lit(c.rule.rule_id).cast("bigint").alias("rule_id"),
                                   F.lit(c.rule.check_name).alias("check_name"), F.col(f"_f{i}").alias("failed_count"))
                          for i, c in enumerate(run.good)])
        rows = per.select("month", "rows_checked", F.inline(items))
        out = rows if out is None else out.unionByName(rows)
    return out


def rule_failure_trend(spark: SparkSession, base: str) -> DataFrame:
    """Failure rate of every active rule per month of loading, over all versions, with its change."""
    work = new_work_dir(spark, "rule_failure_trend")
    _, rules = load_catalog(spark, base)
    active = [r for r in rules if r.is_active]
    tables = read_tables(spark, base, RAW_TABLES)
    rows = {}
    for table in sorted({r.source_view for r in active} & set(tables)):
        raw = tables[table]
        columns = E.columns_for([r for r in active if r.source_view == table], raw.columns) or raw.columns
        month = F.date_format(utc_date("_etl_extracted_at_utc"), "yyyy-MM")
        # Written once: each row needs a lasting key of its own, as versions share their record's.
        raw.select(F.monotonically_increasing_id().alias(KEY), month.alias("_month"), *columns).write.parquet(f"{work}/{table}")
        rows[table] = spark.read.parquet(f"{work}/{table}")
    runs = E.prepare(active, tables, spark, current=rows)
    try:
        monthly_failures(runs).write.parquet(f"{work}/counts")
        counts = f"{work}/counts"
    except PySparkException:
        if not E.isolate_failing_rules(runs, spark):
            raise
        counts = f"{work}/counts-without-failing-rules"
        monthly_failures(runs).write.parquet(counts)
    pct = X.pct(F.col("failed_count"), F.col("rows_checked"), 7, 4)
    before = F.lag("failed_pct").over(Window.partitionBy("rule_id").orderBy("month"))
    return spark.read.parquet(counts).withColumn("failed_pct", pct).select(
        "rule_id", "month", "check_name", "rows_checked", "failed_count", "failed_pct",
        (F.col("failed_pct") - before).cast("decimal(8,4)").alias("change"))
