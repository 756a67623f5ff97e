"""Object specs: which physical column plays which role in a raw table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Watermark candidates, most preferred first.
WATERMARK_CANDIDATES = ("SystemModstamp", "LastModifiedDate", "CreatedDate")


@dataclass(frozen=True)
class ObjectSpec:
    """Role columns of one raw table. A role set to None is skipped."""

    name: str
    table: str
    id_col: str | None = "Id"
    ts_col: str | None = "SystemModstamp"
    deleted_col: str | None = "IsDeleted"
    run_col: str | None = "_etl_run_id"
    extracted_col: str | None = "_etl_extracted_at_utc"

    @staticmethod
    def for_table(table: str, df: DataFrame | None = None) -> "ObjectSpec":
        """Spec of a raw table; with a DataFrame, roles absent from its schema are dropped."""
        name = table[4:] if table.startswith("raw_") else table
        spec = ObjectSpec(name=name, table=table)
        if df is None:
            return spec
        cols = {c.lower(): c for c in df.columns}

        def find(c: str | None) -> str | None:
            return cols.get(c.lower()) if c else None

        ts = next((cols[c.lower()] for c in WATERMARK_CANDIDATES if c.lower() in cols), None)
        return ObjectSpec(
            name=name,
            table=table,
            id_col=find(spec.id_col),
            ts_col=ts,
            deleted_col=find(spec.deleted_col),
            run_col=find(spec.run_col),
            extracted_col=find(spec.extracted_col),
        )
