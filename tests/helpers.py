"""Small builders for raw-table rows used across tests."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA_BASE = ["Id", "IsDeleted", "Name", "SystemModstamp"]
LINEAGE = "_etl_run_id bigint, _etl_extracted_at_utc timestamp, _etl_source_object string"


def raw_frame(spark, rows, extra: list[str] | None = None):
    """Raw-table DataFrame: string business columns then lineage columns.

    Each row is a dict; missing business values are NULL, the run id defaults
    to 1 and the extraction time to a fixed instant.
    """
    cols = RAW_SCHEMA_BASE + list(extra or [])
    schema = ", ".join(f"`{c}` string" for c in cols) + ", " + LINEAGE
    at = dt.datetime(2026, 1, 1)
    data = [tuple(r.get(c) for c in cols) + (r.get("_etl_run_id", 1), r.get("_etl_extracted_at_utc", at),
                                             r.get("_etl_source_object", "Test")) for r in rows]
    return spark.createDataFrame(data, schema)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
