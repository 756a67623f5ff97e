"""Column profiling in long format.

Every profile turns the table into (column, value) pairs with one ``inline``
and aggregates per column. The number of columns only changes the number of
groups, never the plan's width, so a 500-column table is profiled by the same
two-stage aggregate as a 5-column one, and no column gets a scan of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StringType, TimestampType

from tidemark.functions import exprs as X


def long_format(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(ordinal, column_name, data_type, v) for every cell; v is the value as text."""
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[
        F.struct(F.lit(df.columns.index(c) + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.lit(types[c].simpleString()).alias("data_type"),
                 F.lit(isinstance(types[c], StringType)).alias("is_string"),
                 F.col(c).cast("string").alias("v"))
        for c in cols
    ])
    return df.select(F.inline(cells))


def _every_column(df: DataFrame, columns: list[str], per: DataFrame, counts: list[str]) -> DataFrame:
    """One row per column even if the table has no rows; missing counts are 0."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    listed = df.sparkSession.createDataFrame([(df.columns.index(c) + 1, c, types[c]) for c in columns],
                                             "ordinal int, column_name string, data_type string")
    return listed.join(per.drop("ordinal"), "column_name", "left").fillna(0, counts)


def null_profile(df: DataFrame, id_col: str = "Id") -> DataFrame:
    """Per column: rows, distinct ids, null-or-blank count and %, exact distinct values, flag.

    Exact distinct counts come from a two-level aggregate: (column, value)
    pairs are first combined per partition, then counted per column.
    """
    cells = long_format(df)
    null_empty = F.col("v").isNull() | (F.col("is_string") & (F.trim("v") == ""))
    # Texts longer than a hash are counted by it, so they never travel.
    short = F.when(F.length("v") < 64, F.col("v")).otherwise(F.sha2("v", 256))
    pairs = cells.groupBy("ordinal", "column_name", "data_type", short.alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.max(null_empty).alias("ne"))
    per = pairs.groupBy("ordinal", "column_name", "data_type").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(F.col("ne"), F.col("n")).otherwise(0)).alias("null_empty_count"),
        F.count("v").alias("distinct_values"))
    # One row per column, so a window over the whole (schema-sized) result is cheap.
    ids = F.max(F.when(F.col("column_name") == id_col, F.col("distinct_values"))).over(Window.partitionBy())
    per = _every_column(df, df.columns, per.withColumn("distinct_ids", ids).drop("data_type"),
                        ["total_rows", "distinct_ids", "null_empty_count", "distinct_values"])
    pct = X.pct(F.col("null_empty_count"), F.col("total_rows"), 7, 2)
    flag = (F.when(F.coalesce(pct, F.lit(0)) == 0, F.lit("clean")).when(pct < 5, F.lit("low")).when(pct < 30, F.lit("medium"))
            .otherwise(F.lit("high")))
    return per.select(
        F.col("ordinal").cast("int"), "column_name", "data_type", F.col("total_rows").cast("bigint"),
        F.col("distinct_ids").cast("bigint"), F.col("null_empty_count").cast("bigint"), pct.alias("null_pct"),
        F.col("distinct_values").cast("bigint"), flag.alias("flag"))


def _constant(value: Column) -> Column:
    """Whether all values that are not null are the same, by two hashes each.

    Numbers fit a hash aggregate; the smallest and largest text would need every cell sorted.
    """
    hashes = F.when(value.isNotNull(), F.xxhash64(value)), F.when(value.isNotNull(), F.xxhash64(F.lit(1), value))
    return (F.min(hashes[0]) == F.max(hashes[0])) & (F.min(hashes[1]) == F.max(hashes[1]))


def field_profile(df: DataFrame, columns: list[str], exact: bool = False) -> DataFrame:
    """Per column: null, blank, populated, completeness, distinct populated values, lengths, flag.

    Distinct values are approximate (HyperLogLog, 2% relative error) unless
    ``exact``; whether a column is constant is always exact.
    """
    cells = long_format(df, columns).withColumn("t", F.trim("v"))
    populated = F.col("v").isNotNull() & (F.col("t") != "")
    if exact:
        pairs = cells.groupBy("ordinal", "column_name", F.when(populated, F.col("t")).alias("pv"),
                              F.col("v").isNull().alias("isnull")).agg(F.count(F.lit(1)).alias("n"))
        per = pairs.groupBy("ordinal", "column_name").agg(
            F.sum(F.when(F.col("isnull"), F.col("n")).otherwise(0)).alias("null_count"),
            F.sum(F.when(~F.col("isnull") & F.col("pv").isNull(), F.col("n")).otherwise(0)).alias("blank_count"),
            F.sum(F.when(F.col("pv").isNotNull(), F.col("n")).otherwise(0)).alias("populated_count"),
            F.count("pv").alias("distinct_count"), (F.min("pv") == F.max("pv")).alias("constant"),
            F.min(F.length("pv")).alias("min_length"), F.max(F.length("pv")).alias("max_length"))
    else:
        per = cells.groupBy("ordinal", "column_name").agg(
            F.count_if(F.col("v").isNull()).alias("null_count"),
            F.count_if(F.col("v").isNotNull() & (F.col("t") == "")).alias("blank_count"),
            F.count_if(populated).alias("populated_count"),
            F.approx_count_distinct(F.when(populated, F.col("t")), 0.02).alias("distinct_count"),
            _constant(F.when(populated, F.col("t"))).alias("constant"),
            F.min(F.when(populated, F.length("t"))).alias("min_length"),
            F.max(F.when(populated, F.length("t"))).alias("max_length"))
    per = _every_column(df, columns, per, ["null_count", "blank_count", "populated_count", "distinct_count"])
    rows = F.col("null_count") + F.col("blank_count") + F.col("populated_count")
    comp = X.pct(F.col("populated_count"), rows, 12, 4)
    flag = (F.when(F.col("populated_count") == 0, F.lit("EMPTY"))
            .when(comp < 25, F.lit("VERY_LOW_COMPLETENESS"))
            .when(comp < 50, F.lit("LOW_COMPLETENESS"))
            .when(comp < 90, F.lit("REVIEW_COMPLETENESS"))
            .when(F.col("constant"), F.lit("CONSTANT_VALUE"))
            .otherwise(F.lit("PROFILED")))
    return per.select(
        "ordinal", "column_name", F.col("null_count").cast("bigint"), F.col("blank_count").cast("bigint"),
        F.col("populated_count").cast("bigint"), comp.alias("completeness_pct"),
        F.col("distinct_count").cast("bigint").alias("approx_distinct"), F.col("min_length").cast("int"),
        F.col("max_length").cast("int"), flag.alias("profile_flag"), F.lit(False).alias("partial_sample"))


# Name fragments that hint at a semantic type (matched case-sensitively).
DATE_HINTS = ("Date", "Time", "Stamp", "Created", "Modified")
NUMERIC_HINTS = ("Amount", "Total", "Price", "Balance", "Quantity", "Percent", "Rate", "Number", "Count")
BOOLEAN_HINTS = ("Flag", "Active", "Deleted", "Enabled")


def semantic_type(name: str, dtype: DataType) -> str:
    """First match: id by name, declared type, then name hints; else TEXT."""
    if name.endswith("Id"):
        return "ID"
    if isinstance(dtype, NumericType):
        return "NUMERIC"
    if isinstance(dtype, (TimestampType, DateType)):
        return "DATE"
    if isinstance(dtype, BooleanType):
        return "BOOLEAN"
    if any(h in name for h in DATE_HINTS):
        return "DATE"
    if any(h in name for h in NUMERIC_HINTS):
        return "NUMERIC"
    if name.startswith("Is") or any(h in name for h in BOOLEAN_HINTS):
        return "BOOLEAN"
    return "TEXT"


def _plain_number_text(c: Column) -> Column:
    """Decimal rendered without exponent and without trailing fraction zeros."""
    s = c.cast("string")
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)


def analyze(df: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Type-aware column analysis in one aggregate over long-format cells.

    Each column's semantic type is decided on the driver from its name and
    declared type; the per-cell validity test is then chosen by that type.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    sem = {c: semantic_type(c, types[c]) for c in df.columns}
    typed = {c: not isinstance(types[c], StringType) for c in df.columns}
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"), F.lit(sem[c]).alias("sem"),
                 F.lit(typed[c]).alias("typed"),
                 (F.date_format(F.to_utc_timestamp(F.col(c), session_tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
                  if isinstance(types[c], TimestampType) else F.col(c).cast("string")).alias("v"))
        for i, c in enumerate(df.columns)
    ])
    long = df.select(F.inline(cells)).withColumn("t", F.trim("v"))
    pop = F.col("v").isNotNull() & (F.col("t") != "")
    num = F.when(F.col("t").rlike(X.PLAIN_DECIMAL_RE), F.col("t")).try_cast("decimal(38,10)")
    ts = X.iso_timestamp(F.col("t"))
    valid = (F.when(F.col("sem") == "ID", X.valid_sf_id(F.col("t")))
             .when(F.col("sem") == "DATE", F.col("typed") | ts.isNotNull())
             .when(F.col("sem") == "NUMERIC", num.isNotNull())
             .when(F.col("sem") == "BOOLEAN", X.is_boolean_token(F.col("t")))
             .otherwise(F.lit(True)))
    cells2 = long.select("ordinal", "column_name", "sem", "v", "t", pop.alias("pop"), (pop & valid).alias("ok"),
                         num.alias("num"), ts.alias("ts"))
    is_num = F.col("sem") == "NUMERIC"
    is_date = F.col("sem") == "DATE"
    per = cells2.groupBy("ordinal", "column_name", "sem").agg(
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.count_if(F.col("v").isNotNull() & ~F.col("pop")).alias("blank_count"),
        F.count_if(F.col("pop")).alias("populated_count"),
        F.count_if(F.col("ok")).alias("valid_count"),
        F.count_if(F.col("ok") & is_num & (F.col("num") == 0)).alias("zero_count"),
        F.count_if(F.col("ok") & is_num & (F.col("num") < 0)).alias("negative_count"),
        F.min(F.when(F.col("ok") & is_num, F.col("num"))).alias("nmin"),
        F.max(F.when(F.col("ok") & is_num, F.col("num"))).alias("nmax"),
        F.min_by(F.when(F.col("ok") & is_date, F.col("t")), F.when(F.col("ok") & is_date, F.col("ts"))).alias("dmin"),
        F.max_by(F.when(F.col("ok") & is_date, F.col("t")), F.when(F.col("ok") & is_date, F.col("ts"))).alias("dmax"),
    )
    return per.select(
        "ordinal", "column_name", F.col("sem").alias("semantic_type"),
        *[F.col(c).cast("bigint") for c in ("null_count", "blank_count", "populated_count", "valid_count")],
        (F.col("populated_count") - F.col("valid_count")).cast("bigint").alias("invalid_count"),
        F.col("zero_count").cast("bigint"), F.col("negative_count").cast("bigint"),
        F.when(F.col("sem") == "NUMERIC", _plain_number_text(F.col("nmin")))
        .when(F.col("sem") == "DATE", F.col("dmin")).alias("min_value"),
        F.when(F.col("sem") == "NUMERIC", _plain_number_text(F.col("nmax")))
        .when(F.col("sem") == "DATE", F.col("dmax")).alias("max_value"),
    )


def findings(analysis: DataFrame) -> DataFrame:
    """One finding per column (first match), plus an object summary row."""
    total = F.col("null_count") + F.col("blank_count") + F.col("populated_count")
    comp = F.when(total > 0, F.lit(100.0) * F.col("populated_count") / total)
    nb = F.col("null_count") + F.col("blank_count")
    sev = (F.when(F.col("invalid_count") > 0, F.lit("High")).when(comp < 50, F.lit("High"))
           .when(comp < 90, F.lit("Medium")).when(F.col("negative_count") > 0, F.lit("Review")))
    text = (F.when(F.col("invalid_count") > 0, F.lit("invalid values")).when(comp < 50, F.lit("low completeness"))
            .when(comp < 90, F.lit("review completeness")).when(F.col("negative_count") > 0, F.lit("negative values")))
    cnt = (F.when(F.col("invalid_count") > 0, F.col("invalid_count")).when(comp < 90, nb)
           .when(F.col("negative_count") > 0, F.col("negative_count")))
    rows = analysis.select("column_name", sev.alias("severity"), text.alias("finding"),
                           cnt.cast("bigint").alias("count")).where(F.col("severity").isNotNull())
    summary = analysis.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
        F.lit(None).cast("string").alias("column_name"), F.lit("Summary").alias("severity"),
        F.lit("columns analysed").alias("finding"), "count")
    return rows.unionByName(summary)


def value_distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count of each trimmed value per column, NULL and blank grouped, with its share of rows."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(X.nz(c), F.lit("<NULL/BLANK>")).alias("value")) for c in columns])
    long = df.select(F.inline(cells))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records"))
    # Every column's counts add up to the row count; one total row per column.
    total = counts.groupBy("column_name").agg(F.sum("records").alias("_n"))
    return counts.join(total, "column_name").select(
        "column_name", "value", F.col("records").cast("bigint"), X.pct(F.col("records"), F.col("_n"), 7, 2)
        .alias("pct"))


