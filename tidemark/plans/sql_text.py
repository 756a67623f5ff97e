"""Building blocks for DuckDB statements that restate what some jobs return.

Each job module keeps its statement beside its code as a top-level constant;
tests run the statement with DuckDB over the same Parquet tables and compare.
The fragments below restate the shared text rules: blank, ISO-8601 stamps,
plain decimals and the current row of each key.
"""

from __future__ import annotations

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATETIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?Z?"


def t(c: str) -> str:
    """Trimmed of spaces only."""
    return f"trim({c}, ' ')"


def blank(c: str) -> str:
    return f"(nullif({t(c)}, '') IS NULL)"


def ts(c: str) -> str:
    """Trimmed ISO-8601 text as a UTC timestamp, else NULL."""
    return (f"(CASE WHEN regexp_full_match({t(c)}, '{ISO_DATE}') THEN try_cast({t(c)} AS TIMESTAMP) "
            f"WHEN regexp_full_match({t(c)}, '{ISO_DATETIME}') THEN try_cast(rtrim({t(c)}, 'Z') AS TIMESTAMP) END)")


def dec(c: str, p: int = 18, s: int = 2) -> str:
    """Plain decimal text (no exponent) as DECIMAL(p, s), else NULL."""
    return (f"(CASE WHEN regexp_full_match({t(c)}, '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN try_cast({t(c)} AS DECIMAL({p},{s})) END)")


def truthy(c: str) -> str:
    return f"coalesce(lower({t(c)}) IN ('true', '1', 'yes', 'y'), false)"


def valid_id(c: str) -> str:
    return f"(length({t(c)}) IN (15, 18) AND NOT regexp_matches({t(c)}, '[^0-9A-Za-z]'))"


def current_rows(table: str, columns: str = "*") -> str:
    """SELECT of the current rows of a raw table, with rk (key), ts and versions."""
    return f"""(SELECT * EXCLUDE (rn) FROM (
  SELECT {columns}, substr({t('Id')}, 1, 18) AS rk, {ts('SystemModstamp')} AS vts,
         row_number() OVER (PARTITION BY substr({t('Id')}, 1, 18)
                            ORDER BY {ts('SystemModstamp')} DESC NULLS LAST, _etl_run_id DESC NULLS LAST,
                                     _etl_extracted_at_utc DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY substr({t('Id')}, 1, 18)) AS versions
  FROM {table} WHERE nullif({t('Id')}, '') IS NOT NULL)
 WHERE rn = 1 AND NOT {truthy('IsDeleted')})"""
