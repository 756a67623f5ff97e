"""Column expressions shared by every job.

All raw business values are text. These helpers turn that text into typed
values without ever failing a query: anything that does not have the expected
shape becomes NULL. Every helper returns a built-in Spark ``Column`` so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens accepted as boolean text (lower-cased, trimmed).
TRUTHY = ("true", "1", "yes", "y")
FALSY = ("false", "0", "no", "n")
BOOLEAN_TOKENS = TRUTHY + FALSY

# ISO-8601 date, or date and time with optional fraction and a trailing Z.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?Z?$"
# Plain decimal: optional sign, digits, optional fraction, no exponent.
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+([.][0-9]+)?$"
PLAIN_INTEGER_RE = r"^[+-]?[0-9]+$"
# Anything that is not an ASCII letter or digit.
NON_ALNUM_RE = r"[^0-9A-Za-z]"

LINEAGE_COLUMNS = ("_etl_run_id", "_etl_extracted_at_utc", "_etl_source_object")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    """Column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _sql(template: str, c: str) -> Column:
    """One SQL expression over a named column.

    A whole expression travels to the JVM as one string instead of one call
    per operator, which keeps plan construction cheap for wide rule sets.
    """
    return F.expr(template.replace("{c}", f"trim({_q(c)})"))


def _tokens(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def trimmed(c: str | Column) -> Column:
    """Value with leading and trailing spaces removed (only spaces)."""
    return _sql("{c}", c) if isinstance(c, str) else F.trim(c)


def nz(c: str | Column) -> Column:
    """Trimmed value, NULL when empty."""
    return _sql("nullif({c}, '')", c) if isinstance(c, str) else F.nullif(F.trim(c), F.lit(""))


def blank(c: str | Column) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    return _sql("nullif({c}, '') IS NULL", c) if isinstance(c, str) else nz(c).isNull()


def present(c: str | Column) -> Column:
    return _sql("nullif({c}, '') IS NOT NULL", c) if isinstance(c, str) else nz(c).isNotNull()


def folded(c: str | Column) -> Column:
    """Lower-cased, trimmed text."""
    return _sql("lower({c})", c) if isinstance(c, str) else F.lower(F.trim(c))


def truthy(c: str | Column) -> Column:
    """True for true/1/yes/y (case-folded, trimmed); False otherwise, NULL stays False."""
    if isinstance(c, str):
        return _sql(f"coalesce(lower({{c}}) IN ({_tokens(TRUTHY)}), false)", c)
    return F.coalesce(folded(c).isin(*TRUTHY), F.lit(False))


def falsy(c: str | Column) -> Column:
    return F.coalesce(folded(c).isin(*FALSY), F.lit(False))


def to_boolean(c: str | Column) -> Column:
    """Boolean from text: true for truthy tokens, false for falsy ones, else NULL."""
    v = folded(c)
    return F.when(v.isin(*TRUTHY), F.lit(True)).when(v.isin(*FALSY), F.lit(False))


def is_boolean_token(c: str | Column) -> Column:
    if isinstance(c, str):
        return _sql(f"lower({{c}}) IN ({_tokens(BOOLEAN_TOKENS)})", c)
    return folded(c).isin(*BOOLEAN_TOKENS)


def is_on(c: str | Column) -> Column:
    """Flag switched on: lower-trimmed value is exactly 'true'."""
    return F.coalesce(folded(c) == F.lit("true"), F.lit(False))


def is_off(c: str | Column) -> Column:
    """Flag switched off: lower-trimmed value is exactly 'false', or NULL."""
    return F.coalesce(folded(c) == F.lit("false"), col(c).isNull())


def record_key(c: str | Column = "Id") -> Column:
    """Record key: first 18 characters of the trimmed id, NULL when blank."""
    return _sql("substring(nullif({c}, ''), 1, 18)", c) if isinstance(c, str) else F.substring(nz(c), 1, 18)


def valid_sf_id(c: str | Column) -> Column:
    """Trimmed value is 15 or 18 ASCII letters or digits."""
    if isinstance(c, str):
        return _sql(f"length({{c}}) IN (15, 18) AND NOT {{c}} RLIKE '{NON_ALNUM_RE}'", c)
    t = F.trim(c)
    return F.length(t).isin(15, 18) & ~t.rlike(NON_ALNUM_RE)


def iso_timestamp(c: str | Column) -> Column:
    """UTC timestamp from trimmed ISO-8601 text; NULL for any other text.

    Dates get midnight and values without a zone are read as UTC, so the
    result does not depend on the session time zone. Impossible calendar
    values (month 13, February 30) give NULL.
    """
    if isinstance(c, str):
        return _sql(
            f"try_cast(CASE WHEN {{c}} RLIKE '{ISO_DATE_RE}' THEN concat({{c}}, 'T00:00:00Z') "
            f"WHEN {{c}} RLIKE '{ISO_DATETIME_RE}' AND NOT endswith({{c}}, 'Z') THEN concat({{c}}, 'Z') "
            f"WHEN {{c}} RLIKE '{ISO_DATETIME_RE}' THEN {{c}} END AS TIMESTAMP)", c)
    t = F.trim(c)
    as_utc = (
        F.when(t.rlike(ISO_DATE_RE), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(ISO_DATETIME_RE) & ~t.endswith("Z"), F.concat(t, F.lit("Z")))
        .when(t.rlike(ISO_DATETIME_RE), t)
    )
    return as_utc.try_cast("timestamp")


def iso_date(c: str | Column) -> Column:
    """Date part of an ISO-8601 date or date-time text, else NULL."""
    if isinstance(c, str):
        return F.when(iso_timestamp(c).isNotNull(), _sql("substring({c}, 1, 10)", c)).try_cast("date")
    return F.when(iso_timestamp(c).isNotNull(), F.substring(F.trim(c), 1, 10)).try_cast("date")


def is_iso_datetime(c: str | Column) -> Column:
    return iso_timestamp(c).isNotNull()


def plain_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal from plain text (sign, digits, optional fraction); NULL otherwise.

    Extra fraction digits are rounded half-up by the cast; values too wide for
    the type give NULL.
    """
    if isinstance(c, str):
        return _sql(f"try_cast(CASE WHEN {{c}} RLIKE '{PLAIN_DECIMAL_RE}' THEN {{c}} END "
                    f"AS DECIMAL({precision},{scale}))", c)
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL_RE), t).try_cast(f"decimal({precision},{scale})")


def plain_integer(c: str | Column) -> Column:
    if isinstance(c, str):
        return _sql(f"try_cast(CASE WHEN {{c}} RLIKE '{PLAIN_INTEGER_RE}' THEN {{c}} END AS BIGINT)", c)
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_INTEGER_RE), t).try_cast("bigint")


def pct(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """100 * n / d rounded half-up to DECIMAL(precision, scale); NULL when d is 0."""
    n = numerator.cast("decimal(20,0)")
    d = denominator.cast("decimal(20,0)")
    ratio = F.when(d != 0, F.lit(100).cast("decimal(3,0)") * n / d)
    return F.round(ratio, scale).cast(f"decimal({precision},{scale})")


def cut(c: str | Column, n: int = 4000) -> Column:
    """First n characters of the text; NULL stays NULL."""
    return F.substring(col(c), 1, n)
