"""Tiny lakes of made-up rows with the table schemas of the given lakes."""

from __future__ import annotations

import datetime as dt
import os

from tidemark.sources.lake import CONTROL_TABLES, RAW_TABLES

LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
EXTRA_TABLES = ("rule_actions", "corrections")


def write_lake(spark, data_root, folder, **tables) -> str:
    """Write a lake whose named tables hold the given dicts; other tables are empty, other columns null."""
    for name in RAW_TABLES + CONTROL_TABLES + EXTRA_TABLES:
        schema = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).schema
        usual = {"_etl_run_id": 1, "_etl_extracted_at_utc": LOADED, "SystemModstamp": "2025-01-01"} if name in RAW_TABLES else {}
        rows = [tuple((usual | row).get(c) for c in schema.names) for row in tables.get(name, [])]
        assert all(set(row) <= set(schema.names) for row in tables.get(name, [])), name
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def sf_id(prefix: str, n: int) -> str:
    """A made-up 18-character record id."""
    return f"{prefix}{n:012d}AAA"


def rule(rule_id, obj, table, name, kind, column, severity="HIGH", sql=None, active=True) -> dict:
    return {"rule_id": rule_id, "object_name": obj, "source_view": table, "check_name": name, "check_type": kind,
            "target_column": column, "severity": severity, "rule_definition": sql, "is_active": active}
