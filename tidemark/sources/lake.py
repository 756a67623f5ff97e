"""Reading the tables of a lake folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw extracts, one per CRM object.
RAW_TABLES = (
    "raw_campaign",
    "raw_contact",
    "raw_gau",
    "raw_recurring_donation",
    "raw_sponsorship",
    "raw_sponsorship_unit",
    "raw_item_allocation",
)
CONTROL_TABLES = ("etl_runs", "rule_catalog", "field_mapping")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def object_name(table: str) -> str:
    """Object name of a raw table: the table name without its raw_ prefix."""
    return table[4:] if table.startswith("raw_") else table
