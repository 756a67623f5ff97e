"""Deduplication: reduce append-only raw versions to the current row per record.

A raw table keeps every extracted version of a record. The current row of a
key is its newest version by parsed modification stamp (unparseable stamps
last), then load run, then extraction time; a record whose current version is
soft-deleted has no current row.

The reduction ranks versions per key with a window whose rank-1 filter Spark
turns into a per-partition group limit before the shuffle, so a key with
millions of versions never reaches one task as millions of rows: each input
partition ships at most one candidate per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import exprs as X
from tidemark.spec import ObjectSpec

KEY = "_key"
STAMP = "_stamp"
VERSIONS = "_versions"


def version_stamp(spec: ObjectSpec) -> Column:
    return X.iso_timestamp(spec.ts_col) if spec.ts_col else F.lit(None).cast("timestamp")


def _order(spec: ObjectSpec) -> Column:
    """Ordering struct: larger is newer. NULL sorts below any value.

    Expects the parsed stamp in ``_stamp``. Versions that tie here in full also
    agree on the delete flag.
    """
    run = F.col(spec.run_col) if spec.run_col else F.lit(None).cast("bigint")
    ext = F.col(spec.extracted_col) if spec.extracted_col else F.lit(None).cast("timestamp")
    return F.struct(F.col(STAMP).alias("s"), run.alias("r"), ext.alias("e"), _role_hash(spec).alias("h"))


def _role_hash(spec: ObjectSpec) -> Column:
    """Hash of the columns every reduction reads: id, stamp, run, extraction time and delete flag."""
    roles = [c for c in (spec.id_col, spec.ts_col, spec.run_col, spec.extracted_col, spec.deleted_col) if c]
    return F.expr("xxhash64(" + ", ".join(X._q(c) for c in roles) + ")")


def needed_columns(spec: ObjectSpec, columns: list[str]) -> list[str]:
    """Columns a reduction returns: the chosen ones plus the delete flag and run id."""
    return list(dict.fromkeys(list(columns) + [c for c in (spec.deleted_col, spec.run_col) if c]))


def tie_break(spec: ObjectSpec, needed: list[str]) -> Column:
    """Last in the version order: a hash of the role columns, then one of the returned columns.

    The first settles whether a tied record is live, so every query sees the same
    set of current records whatever columns it asks for; the second only chooses
    among versions that agree on all roles.
    """
    content = F.expr("xxhash64(" + ", ".join(X._q(c) for c in needed) + ")") if needed else F.lit(0).cast("bigint")
    return F.struct(_role_hash(spec).alias("roles"), content.alias("content"))


def keyed(df: DataFrame, spec: ObjectSpec) -> DataFrame:
    """Rows with a usable id, with their key and parsed stamp."""
    return (
        df.where(X.present(spec.id_col))
        .withColumn(KEY, X.record_key(spec.id_col))
        .withColumn(STAMP, version_stamp(spec))
    )


def newest_versions(df: DataFrame, spec: ObjectSpec, columns: list[str] | None = None,
                    versions: bool = True) -> DataFrame:
    """Newest version of every key, deleted or not, with its version count.

    Returns the chosen columns (default: all) of the winning row, plus
    ``_key``, ``_stamp`` (parsed stamp of the winner) and, unless ``versions``
    is off, ``_versions``. Without it the table is scanned once only.

    The winner is ``row_number() = 1`` over the key, which Spark plans with a
    per-partition group limit ahead of the shuffle, so each input partition
    sends at most one row per key however many versions the key has. Version
    counts come from a separate narrow aggregate, also combined map-side.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    needed = needed_columns(spec, cols)
    run = F.col(spec.run_col) if spec.run_col else F.lit(None).cast("bigint")
    ext = F.col(spec.extracted_col) if spec.extracted_col else F.lit(None).cast("timestamp")
    # A hash of the columns read breaks exact ties deterministically; identical rows give
    # identical winners. Hashing only what is read keeps Parquet column pruning intact, so
    # a narrow reduction of a wide table reads a handful of columns, not all of them.
    row_hash = tie_break(spec, needed)
    keyed_rows = df.where(X.present(spec.id_col)).select(
        X.record_key(spec.id_col).alias(KEY), version_stamp(spec).alias(STAMP), run.alias("_r"), ext.alias("_e"),
        row_hash.alias("_h"), *[F.col(c) for c in needed])
    order = Window.partitionBy(KEY).orderBy(F.col(STAMP).desc_nulls_last(), F.col("_r").desc_nulls_last(),
                                            F.col("_e").desc_nulls_last(), F.col("_h").desc())
    winners = keyed_rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
    if not versions:
        return winners.select(KEY, *[F.col(c) for c in needed], STAMP)
    counts = (df.where(X.present(spec.id_col)).groupBy(X.record_key(spec.id_col).alias(KEY))
              .agg(F.count(F.lit(1)).alias(VERSIONS)))
    return winners.join(counts, KEY).select(KEY, VERSIONS, *[F.col(c) for c in needed], STAMP)


def latest(df: DataFrame, spec: ObjectSpec, columns: list[str] | None = None, versions: bool = True) -> DataFrame:
    """Current rows: the newest version per key, dropped when that version is soft-deleted."""
    newest = newest_versions(df, spec, columns, versions)
    if spec.deleted_col:
        newest = newest.where(~X.truthy(spec.deleted_col))
    return newest


def staged(df: DataFrame, spec: ObjectSpec, columns: list[str]) -> DataFrame:
    """Curated staging snapshot: current rows with duplicate counters.

    ``staging_duplicate_count`` is the number of raw versions of the key when
    above one, else 0.
    """
    cur = latest(df, spec, columns)
    dup = F.when(F.col(VERSIONS) > 1, F.col(VERSIONS)).otherwise(F.lit(0)).cast("int")
    return cur.select(
        F.col(KEY).alias("Id"),
        *[F.col(c) for c in columns if c != "Id"],
        (dup > 0).alias("staging_is_duplicate"),
        dup.alias("staging_duplicate_count"),
    )


def changed_keys(df: DataFrame, spec: ObjectSpec, cursor: Column | None) -> DataFrame:
    """Keys having a version newer than the cursor (all keys when the cursor is NULL).

    Output: ``_key``, ``newest_stamp`` (max parsed stamp of the key),
    ``changed_versions`` (versions above the cursor, repeats included).
    """
    k = keyed(df, spec)
    if cursor is not None:
        k = k.where(F.col(STAMP) > cursor)  # the newest stamp of a changed key is above the cursor too
    return k.groupBy(KEY).agg(F.max(STAMP).alias("newest_stamp"), F.count(F.lit(1)).alias("changed_versions"))


def dedup_report(df: DataFrame, spec: ObjectSpec) -> DataFrame:
    """One-row summary: raw, live, distinct, duplicated, surplus, staged and blank-id rows.

    One reduction per key gives both the live-row counts and whether the
    newest version is live (the key is staged), so the table is read once.
    """
    live_flag = ~X.truthy(spec.deleted_col) if spec.deleted_col else F.lit(True)
    stamped = df.withColumn(STAMP, version_stamp(spec)).withColumn("_live", live_flag)
    per_key = (
        stamped.groupBy(X.record_key(spec.id_col).alias(KEY))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_live")).alias("live"),
             F.max_by(F.col("_live"), _order(spec)).alias("newest_live"))
    )
    has_key = F.col(KEY).isNotNull()
    summary = per_key.agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(F.when(has_key, F.col("live"))).alias("live_rows"),
        F.count_if(has_key & (F.col("live") > 0)).alias("distinct_ids"),
        F.count_if(has_key & (F.col("live") > 1)).alias("duplicated_ids"),
        F.count_if(has_key & F.col("newest_live")).alias("staged_rows"),
        F.sum(F.when(~has_key, F.col("rows"))).alias("blank_id_rows"),
    )
    live_rows = F.coalesce(F.col("live_rows"), F.lit(0))
    return summary.select(
        F.lit(spec.name).alias("object_name"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        live_rows.cast("bigint").alias("live_rows"),
        F.col("distinct_ids").cast("bigint"),
        F.col("duplicated_ids").cast("bigint"),
        (live_rows - F.col("distinct_ids")).cast("bigint").alias("surplus_rows"),
        F.col("staged_rows").cast("bigint"),
        F.coalesce(F.col("blank_id_rows"), F.lit(0)).cast("bigint").alias("blank_id_rows"),
    )
