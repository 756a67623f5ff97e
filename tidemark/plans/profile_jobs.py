"""Profiling jobs: null analysis, field profiles, type-aware analysis, distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tidemark.functions import exprs as X
from tidemark.operators import profile as P
from tidemark.operators import staging as S
from tidemark.session import new_work_dir
from tidemark.sources.lake import RAW_TABLES, object_name, read_table
from tidemark.spec import ObjectSpec
from tidemark.store import AppendTable


def null_analysis(spark: SparkSession, base: str, table: str = "raw_contact") -> DataFrame:
    """Null and blank profile of every column of a raw table, with exact distinct counts."""
    prof = P.null_profile(read_table(spark, base, table))
    return prof.select(F.lit(table).alias("source_table"), "ordinal", "column_name", "data_type", "total_rows",
                       "distinct_ids", "null_empty_count", "null_pct", "distinct_values", "flag")


def business_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in X.LINEAGE_COLUMNS]


def field_profile_job(spark: SparkSession, raw: DataFrame, table: str, work: str, run_id: int = 1,
                      exact: bool = False) -> DataFrame:
    """Profile the business columns of a table and append the rows under a run id."""
    prof = P.field_profile(raw, business_columns(raw), exact=exact)
    out = prof.withColumn("object_name", F.lit(object_name(table))).withColumn("run_id", F.lit(run_id).cast("bigint"))
    store = AppendTable(spark, f"{work}/field_profile", ("run_id", "object_name"))
    store.append(out)
    return store.read().where((F.col("run_id") == run_id) & (F.col("object_name") == object_name(table)))


PROFILE_COLUMNS = ["column_name", "null_count", "blank_count", "populated_count", "completeness_pct",
                   "approx_distinct", "min_length", "max_length", "profile_flag", "partial_sample"]


def field_profile(spark: SparkSession, base: str, table: str = "raw_item_allocation") -> DataFrame:
    """Field profile of the largest raw table."""
    work = new_work_dir(spark, "field_profile")
    return field_profile_job(spark, read_table(spark, base, table), table, work).select(*PROFILE_COLUMNS)


def profile_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table: columns profiled and how many carry each profile flag."""
    frames = []
    for t in RAW_TABLES:
        raw = read_table(spark, base, t)
        prof = P.field_profile(raw, business_columns(raw))
        flag = F.col("profile_flag")
        frames.append(prof.agg(
            F.count(F.lit(1)).alias("columns_profiled"),
            F.count_if(flag == "EMPTY").alias("empty_fields"),
            F.count_if(flag.isin("VERY_LOW_COMPLETENESS", "LOW_COMPLETENESS")).alias("low_fields"),
            F.count_if(flag == "REVIEW_COMPLETENESS").alias("review_fields"),
            F.count_if(flag == "CONSTANT_VALUE").alias("constant_fields"),
            F.count_if(flag == "PROFILED").alias("profiled_fields"),
        ).select(F.lit(object_name(t)).alias("object_name"), *[F.col(c).cast("bigint") for c in (
            "columns_profiled", "empty_fields", "low_fields", "review_fields", "constant_fields", "profiled_fields")]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


ANALYSIS_COLUMNS = ["column_name", "semantic_type", "null_count", "blank_count", "populated_count", "valid_count",
                    "invalid_count", "zero_count", "negative_count", "min_value", "max_value"]


def analyze_object(spark: SparkSession, base: str, table: str = "raw_recurring_donation") -> DataFrame:
    """Type-aware analysis of every column of a raw table."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return P.analyze(read_table(spark, base, table), tz).select(*ANALYSIS_COLUMNS)


def profile_findings(spark: SparkSession, base: str, table: str = "raw_recurring_donation") -> DataFrame:
    """Findings from the column analysis plus an object summary."""
    return P.findings(analyze_object(spark, base, table))


PICKLIST_COLUMNS = ["npsp__Status__c", "npe03__Installment_Period__c", "npsp__PaymentMethod__c", "Donation_Type__c",
                    "npsp__Day_of_Month__c"]


def value_distribution(spark: SparkSession, base: str, table: str = "raw_recurring_donation") -> DataFrame:
    """Count of each trimmed value of picklist-like columns on current records."""
    raw = read_table(spark, base, table)
    cur = S.latest(raw, ObjectSpec.for_table(table, raw), PICKLIST_COLUMNS, versions=False)
    return P.value_distribution(cur, PICKLIST_COLUMNS)


def _equality(object_name_: str, check: str, operands: list, equal) -> tuple:
    comparable = F.lit(True)
    for o in operands:
        comparable = comparable & o.isNotNull()
    return object_name_, check, comparable, comparable & equal


def profile_new_months(raw: DataFrame, table: str, store: AppendTable) -> None:
    """Profiles the rows of the last stored month and later, by month of extraction, and stores one partition per month.

    Each profile keeps a sketch of a column's distinct values, so months add up without their rows.
    """
    columns, at = [c for c in raw.columns if not c.startswith("_etl_")], "_etl_extracted_at_utc"
    known = store.read()
    last = None if known is None else known.where(F.col("object_name") == object_name(table)).agg(F.max("month")).first()[0]
    month = F.date_format(F.to_utc_timestamp(at, raw.sparkSession.conf.get("spark.sql.session.timeZone")), "yyyy-MM")
    rows = raw if last is None else raw.where(month >= last)
    values = {c: X.nz(F.col(c).cast("string")) for c in columns}
    # One aggregate per column and month: cells are never sorted or shuffled.
    wide = rows.groupBy(month.alias("month")).agg(
        F.count("*").alias("row_count"), *[F.count(v).alias(f"_n{i}") for i, v in enumerate(values.values())],
        *[F.hll_sketch_agg(v, SKETCH_BITS).alias(f"_s{i}") for i, v in enumerate(values.values())])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("populated_count"), F.col(f"_s{i}").alias("sketch"))
                      for i, c in enumerate(columns)])
    store.append(wide.select(F.lit(object_name(table)).alias("object_name"), "month", "row_count", F.inline(cells)))


#: Precision of distinct counts: 16,384 registers err by 0.8 percent on average.
SKETCH_BITS = 14


def months_so_far(profiles: DataFrame) -> DataFrame:
    """Completeness per month with its change, and the distinct values of all months up to it."""
    by_month = Window.partitionBy("object_name", "column_name").orderBy("month")
    pct = X.pct(F.col("populated_count"), F.col("row_count"), 7, 4)
    return profiles.withColumn("completeness_pct", pct).select(
        "object_name", "column_name", "month", "row_count", "populated_count", "completeness_pct",
        (F.col("completeness_pct") - F.lag("completeness_pct").over(by_month)).cast("decimal(8,4)").alias("change"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(by_month)).alias("distinct_to_date"))


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Every column of every raw table month by month."""
    store = AppendTable(spark, f"{new_work_dir(spark, 'profile_history')}/months", ("object_name", "month"))
    for table in RAW_TABLES:
        profile_new_months(read_table(spark, base, table), table, store)
    return months_so_far(store.read().withColumn("month", F.col("month").cast("string")))


#: Checks to try on a column besides NOT_NULL, by what its name says it holds.
TYPED_CHECKS = {"ID": "VALID_SALESFORCE_ID", "DATE": "VALID_DATETIME", "BOOLEAN": "VALID_BOOLEAN"}


def _tried_checks(column: str, data_type: DataType) -> list[Column]:
    """(column, check, whether it applies to the row, whether the row fails) of every check to try on a column."""
    readable = {"VALID_SALESFORCE_ID": X.valid_sf_id(column), "VALID_DATETIME": X.iso_timestamp(column).isNotNull(),
                "VALID_BOOLEAN": X.is_boolean_token(column)}
    present = X.present(column)
    tried = [("NOT_NULL", F.lit(True), ~present)]
    if check := TYPED_CHECKS.get(P.semantic_type(column, data_type)):
        tried.append((check, present, present & ~readable[check]))
    return [F.struct(F.lit(column).alias("target_column"), F.lit(kind).alias("check_type"), applies.alias("applies"), fails.alias("fails"))
            for kind, applies, fails in tried]


def candidate_rules(spark: SparkSession, base: str, least_pct: int = 90) -> DataFrame:
    """Rules that the current rows mostly meet already and that no catalog row checks yet.

    Every check is tried on every text column in one pass over a table's current rows.
    """
    tried = None
    for table in RAW_TABLES:
        raw = read_table(spark, base, table)
        columns = [f for f in raw.schema.fields if isinstance(f.dataType, StringType) and not f.name.startswith("_etl_")]
        current = S.latest(raw, ObjectSpec.for_table(table, raw), [f.name for f in columns], versions=False)
        checks = F.array(*[check for f in columns for check in _tried_checks(f.name, f.dataType)])
        rows = current.select(F.lit(table).alias("source_view"), F.inline(checks)).groupBy("source_view", "target_column", "check_type").agg(
            F.count_if("applies").alias("rows_checked"), F.count_if("fails").alias("failed_count"))
        tried = rows if tried is None else tried.unionByName(rows)
    known = read_table(spark, base, "rule_catalog").select("source_view", "target_column", F.upper(F.trim("check_type")).alias("check_type"))
    passed = F.col("rows_checked") - F.col("failed_count")
    return tried.where((F.col("rows_checked") > 0) & (100 * passed >= least_pct * F.col("rows_checked"))).join(
        known, ["source_view", "target_column", "check_type"], "left_anti").withColumn("pass_pct", X.pct(passed, F.col("rows_checked"), 5, 2))


def column_equivalence(spark: SparkSession, base: str) -> DataFrame:
    """How often column pairs agree, and whether a total equals the sum of its parts."""
    camp_raw = read_table(spark, base, "raw_campaign")
    gau_raw = read_table(spark, base, "raw_gau")
    camp = S.latest(camp_raw, ObjectSpec.for_table("raw_campaign", camp_raw), versions=False)
    gau = S.latest(gau_raw, ObjectSpec.for_table("raw_gau", gau_raw), versions=False)
    def dec(c: str):
        return X.plain_decimal(c, 38, 10)

    a, b = X.nz("Id"), X.nz("Casesafe_Campaign_ID__c")
    n1, n2 = X.plain_integer("NumberOfOpportunities"), X.plain_integer("HierarchyNumberOfOpportunities")
    c1, c2 = dec("ActualCost"), dec("BudgetedCost")
    g0, g1, g2 = dec("npsp__Total_Allocations__c"), dec("Total_Non_Zakat_Credit__c"), dec("Total_Zakat_Credit__c")
    camp_checks = [
        _equality("campaign", "Id = Casesafe_Campaign_ID__c", [a, b], a == b),
        _equality("campaign", "NumberOfOpportunities = HierarchyNumberOfOpportunities", [n1, n2], n1 == n2),
        _equality("campaign", "ActualCost = BudgetedCost", [c1, c2], c1 == c2),
    ]
    gau_checks = [
        _equality("gau", "npsp__Total_Allocations__c = Total_Non_Zakat_Credit__c + Total_Zakat_Credit__c",
                  [g0, g1, g2], F.abs(g0 - (g1 + g2)) <= F.lit(0.0001)),
    ]

    def tally(df: DataFrame, checks: list) -> DataFrame:
        aggs = []
        for i, (_, _, comp, eq) in enumerate(checks):
            aggs += [F.count_if(comp).alias(f"c{i}"), F.count_if(eq).alias(f"e{i}")]
        items = F.array(*[F.struct(F.lit(o).alias("object_name"), F.lit(ch).alias("check"),
                                   F.col(f"c{i}").alias("comparable"), F.col(f"e{i}").alias("equal"))
                          for i, (o, ch, _, _) in enumerate(checks)])
        return df.agg(*aggs).select(F.inline(items))

    out = tally(camp, camp_checks).unionByName(tally(gau, gau_checks))
    pct = F.coalesce(X.pct(F.col("equal"), F.col("comparable"), 6, 2), F.lit(0).cast("decimal(6,2)"))
    return out.select("object_name", "check", F.col("comparable").cast("bigint"), F.col("equal").cast("bigint"),
                      pct.alias("equal_pct"))


def approx_top_values(spark: SparkSession, base: str, table: str = "raw_item_allocation",
                      column: str = "npsp__General_Accounting_Unit__c", k: int = 10) -> DataFrame:
    """Heaviest values of a column in one pass, with a mergeable frequent-items sketch.

    Each task keeps a bounded sketch; sketches merge on the way to one row, so
    a value holding a large share of the rows costs no more than any other.
    """
    raw = read_table(spark, base, table)
    top = raw.where(X.present(column)).select(X.trimmed(column).alias("value")).agg(
        F.expr(f"approx_top_k(value, {int(k)}, 10000)").alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "item"))
    return items.select((F.col("pos") + 1).cast("int").alias("rank"), F.col("item.item").alias("value"),
                        F.col("item.count").cast("bigint").alias("est_rows"))


def _value_distribution_sql() -> str:
    from tidemark.plans import sql_text as Q

    parts = [f"SELECT '{c}' AS column_name, coalesce(nullif({Q.t(c)}, ''), '<NULL/BLANK>') AS value FROM cur"
             for c in PICKLIST_COLUMNS]
    return f"""
WITH cur AS (SELECT * FROM {Q.current_rows('raw_recurring_donation')}),
v AS ({' UNION ALL '.join(parts)})
SELECT column_name, value, count(*) AS records,
       round(100.0 * count(*) / (SELECT count(*) FROM cur), 2) AS pct
FROM v GROUP BY 1, 2
"""


# DuckDB statement for value_distribution.
VALUE_DISTRIBUTION_SQL = _value_distribution_sql()

# DuckDB statement for null_analysis over raw_contact (cells unpivoted as text, NULLs kept).
NULL_ANALYSIS_SQL = """
WITH cols AS (SELECT column_name, ordinal_position AS ordinal,
                     CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
                          WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS data_type
              FROM information_schema.columns WHERE table_name = 'raw_contact'),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_contact)
          UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
per AS (SELECT column_name, count(*) AS total_rows, count(DISTINCT v) AS distinct_values,
               count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE trim(v, ' ') = '') AS empties
        FROM cells GROUP BY 1),
ids AS (SELECT count(DISTINCT Id) AS distinct_ids FROM raw_contact)
SELECT 'raw_contact' AS source_table, CAST(cols.ordinal AS INTEGER) AS ordinal, cols.column_name, cols.data_type,
       per.total_rows, ids.distinct_ids,
       per.nulls + CASE WHEN cols.data_type = 'string' THEN per.empties ELSE 0 END AS null_empty_count,
       round(100.0 * (per.nulls + CASE WHEN cols.data_type = 'string' THEN per.empties ELSE 0 END) / per.total_rows, 2)
         AS null_pct,
       per.distinct_values,
       CASE WHEN per.nulls + CASE WHEN cols.data_type = 'string' THEN per.empties ELSE 0 END = 0 THEN 'clean'
            WHEN round(100.0 * (per.nulls + CASE WHEN cols.data_type = 'string' THEN per.empties ELSE 0 END)
                       / per.total_rows, 2) < 5 THEN 'low'
            WHEN round(100.0 * (per.nulls + CASE WHEN cols.data_type = 'string' THEN per.empties ELSE 0 END)
                       / per.total_rows, 2) < 30 THEN 'medium' ELSE 'high' END AS flag
FROM cols JOIN per USING (column_name), ids
"""
