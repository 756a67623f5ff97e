"""Rule definitions and their compilation to Spark expressions.

A rule is data: catalog rows become ``Rule`` values, and typed families
(required, valid_id, references, ...) are constructors over the same type.
Compiling a rule against the current rows of its object yields either

* a row predicate (a boolean ``Column``, true when the row fails), or
* a row predicate over a *lookup flag*, where the flag comes from a left join
  of the current rows with a distinct key set (referential checks, uniqueness,
  deleted parents, and catalog SQL that needs a subquery).

All row predicates of one object are evaluated in a single scan; each lookup
adds one join whose build side is a distinct key set, which adaptive query
execution broadcasts only when its measured size allows it.

A rule that cannot be compiled (missing column, empty or invalid definition,
non-boolean result) is reported as an error instead of stopping the run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidemark.functions import exprs as X
from tidemark.operators.staging import KEY

NOT_NULL = "NOT_NULL"
VALID_SALESFORCE_ID = "VALID_SALESFORCE_ID"
VALID_BOOLEAN = "VALID_BOOLEAN"
VALID_DATETIME = "VALID_DATETIME"
CUSTOM_SQL = "CUSTOM_SQL"
# Typed families beyond the catalog's check types.
REFERENCES = "REFERENCES"
UNIQUE = "UNIQUE"
PARENT_NOT_DELETED = "PARENT_NOT_DELETED"
SELF_REFERENCES = "SELF_REFERENCES"
ROW_PREDICATE = "ROW_PREDICATE"

# Catalog SQL of the form
#   nullif(trim(C),'') IS NOT NULL AND trim(C) NOT IN (SELECT trim(K) FROM T WHERE K IS NOT NULL)
# is a referential check. Spark would plan the NOT IN as a null-aware anti join,
# which becomes a nested-loop join when the parent is too large to broadcast, so
# this one shape is evaluated as a left join on distinct parent keys instead.
_REFERENCE_SQL = re.compile(
    r"^\s*nullif\s*\(\s*trim\s*\(\s*(?P<c1>\w+)\s*\)\s*,\s*''\s*\)\s+IS\s+NOT\s+NULL\s+AND\s+"
    r"trim\s*\(\s*(?P<c2>\w+)\s*\)\s+NOT\s+IN\s*\(\s*SELECT\s+trim\s*\(\s*(?P<k1>\w+)\s*\)\s+"
    r"FROM\s+(?P<table>\w+)\s+WHERE\s+(?P<k2>\w+)\s+IS\s+NOT\s+NULL\s*\)\s*$",
    re.IGNORECASE,
)
# Other wordings, anywhere in a definition: [trim(]C[)] NOT IN (SELECT [trim(]K[)] FROM T [WHERE ...]).
# The operand must start a condition, so that longer expressions are left to Spark.
_NOT_IN = re.compile(
    r"(?P<before>^|\(|\bAND\b|\bOR\b|\bWHEN\b)(?P<gap>\s*)(?P<child>trim\s*\(\s*\w+\s*\)|\w+)\s+NOT\s+IN\s*\(\s*SELECT\s+"
    r"(?:DISTINCT\s+)?(?P<key>trim\s*\(\s*\w+\s*\)|\w+)\s+FROM\s+(?P<table>\w+)"
    r"(?:\s+WHERE\s+(?P<where>[^()]*(?:\([^()]*\)[^()]*)*))?\s*\)",
    re.IGNORECASE,
)
_SUBQUERY = re.compile(r"\bSELECT\b", re.IGNORECASE)


@dataclass(frozen=True)
class Rule:
    """One data-quality rule. ``check_type`` selects the family."""

    rule_id: int
    object_name: str
    source_view: str
    check_name: str
    check_type: str
    target_column: str | None
    severity: str
    is_active: bool = True
    definition: str | None = None
    # Family parameters (typed rules only).
    columns: tuple[str, ...] = ()
    mode: str = "blank"
    parent_table: str | None = None
    parent_key: str = "Id"
    predicate: Callable[[], Column] | None = field(default=None, compare=False, hash=False)
    full_scan: bool = False


@dataclass
class Lookup:
    """Left join of current rows with a distinct key set; adds boolean ``flag``.

    With ``kind``, one row saying whether the set is EMPTY, has NULLS or is PLAIN, the
    flag follows SQL's IN: NULL where a missing value leaves the answer open.
    """

    flag: str
    child: Column
    keys: DataFrame  # one column named "_lk"
    kind: DataFrame | None = None


@dataclass
class Compiled:
    rule: Rule
    fails: Column | None = None
    value: Column | None = None
    lookups: list[Lookup] = field(default_factory=list)
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.error is None


# ---------------------------------------------------------------------------
# Typed constructors


def required(rule_id: int, obj: str, table: str, name: str, *cols: str, severity: str = "HIGH",
             mode: str = "any", strict_null: bool = False) -> Rule:
    """Fails when a column is blank: any of several (mode any), all of them (mode all),
    or strictly NULL (strict_null)."""
    return Rule(rule_id, obj, table, name, NOT_NULL, cols[0], severity, columns=tuple(cols),
                mode=("null-" if strict_null else "") + mode)


def valid_id(rule_id: int, obj: str, table: str, name: str, c: str, severity: str = "CRITICAL") -> Rule:
    return Rule(rule_id, obj, table, name, VALID_SALESFORCE_ID, c, severity)


def valid_boolean(rule_id: int, obj: str, table: str, name: str, c: str, severity: str = "HIGH") -> Rule:
    return Rule(rule_id, obj, table, name, VALID_BOOLEAN, c, severity)


def valid_datetime(rule_id: int, obj: str, table: str, name: str, *cols: str, severity: str = "MEDIUM") -> Rule:
    return Rule(rule_id, obj, table, name, VALID_DATETIME, cols[0], severity, columns=tuple(cols))


def references(rule_id: int, obj: str, table: str, name: str, c: str, parent_table: str,
               parent_key: str = "Id", severity: str = "HIGH") -> Rule:
    """Fails when the present trimmed value matches no trimmed key of any raw parent version."""
    return Rule(rule_id, obj, table, name, REFERENCES, c, severity, parent_table=parent_table,
                parent_key=parent_key)


def unique(rule_id: int, obj: str, table: str, name: str, c: str, severity: str = "HIGH") -> Rule:
    """Fails for every current record whose present trimmed value is shared."""
    return Rule(rule_id, obj, table, name, UNIQUE, c, severity)


def parent_not_deleted(rule_id: int, obj: str, table: str, name: str, c: str, parent_table: str,
                       severity: str = "MEDIUM") -> Rule:
    """Fails when some raw version of the referenced parent is soft-deleted."""
    return Rule(rule_id, obj, table, name, PARENT_NOT_DELETED, c, severity, parent_table=parent_table)


def row_rule(rule_id: int, obj: str, table: str, name: str, target: str | None,
             predicate: Callable[[], Column], severity: str = "MEDIUM", full_scan: bool = False,
             columns: tuple[str, ...] = ()) -> Rule:
    """Any boolean row predicate (comparisons, ranges, allowed values, patterns,
    conditional requirements, contradictions, clock-based checks). ``columns``
    names what the predicate reads; without it every column is kept."""
    return Rule(rule_id, obj, table, name, ROW_PREDICATE, target, severity, predicate=predicate,
                full_scan=full_scan, columns=tuple(columns))


def self_references(rule_id: int, obj: str, table: str, name: str, c: str, key: str = "Id",
                    severity: str = "HIGH") -> Rule:
    """Fails when the present trimmed value is the trimmed key of no current record of the same object."""
    return Rule(rule_id, obj, table, name, SELF_REFERENCES, c, severity, columns=(c, key))


def valid_number(rule_id: int, obj: str, table: str, name: str, c: str, severity: str = "MEDIUM") -> Rule:
    """Fails when the value is present but no plain decimal."""
    return row_rule(rule_id, obj, table, name, c, lambda: X.present(c) & ~X.trimmed(c).rlike(X.PLAIN_DECIMAL_RE),
                    severity, columns=(c,))


def in_range(rule_id: int, obj: str, table: str, name: str, c: str, low: float | None = None,
             high: float | None = None, form: str = X.PLAIN_DECIMAL_RE, also: tuple[str, ...] = (),
             severity: str = "MEDIUM") -> Rule:
    """Fails when a present value does not match ``form`` or lies outside low..high.

    Values in ``also`` (lower case) pass whatever their form.
    """
    def outside() -> Column:
        number = X.trimmed(c).try_cast("double")
        good = X.trimmed(c).rlike(form)
        if low is not None:
            good = good & (number >= low)
        if high is not None:
            good = good & (number <= high)
        if also:
            good = good | X.folded(c).isin(*also)
        return X.present(c) & ~F.coalesce(good, F.lit(False))

    return row_rule(rule_id, obj, table, name, c, outside, severity, columns=(c,))


def compare(rule_id: int, obj: str, table: str, name: str, left: str, right: str,
            fails: Callable[[Column, Column], Column], parse: Callable[[str], Column] = X.plain_decimal,
            severity: str = "MEDIUM") -> Rule:
    """Fails when ``fails`` holds for the two parsed values; a value that does not parse passes."""
    return row_rule(rule_id, obj, table, name, left, lambda: fails(parse(left), parse(right)), severity,
                    columns=(left, right))


def allowed_values(rule_id: int, obj: str, table: str, name: str, c: str, values: tuple[str, ...],
                   allow_blank: bool = True, severity: str = "MEDIUM") -> Rule:
    """Fails when the trimmed value, ignoring case, is none of ``values`` (lower case)."""
    return row_rule(rule_id, obj, table, name, c,
                    lambda: F.when(X.blank(c), F.lit(not allow_blank)).otherwise(~X.folded(c).isin(*values)),
                    severity, columns=(c,))


def matches(rule_id: int, obj: str, table: str, name: str, c: str, pattern: str, severity: str = "MEDIUM") -> Rule:
    """Fails when the present trimmed value does not match the regular expression."""
    return row_rule(rule_id, obj, table, name, c, lambda: X.present(c) & ~X.trimmed(c).rlike(pattern), severity,
                    columns=(c,))


def forbids(rule_id: int, obj: str, table: str, name: str, c: str, text: str, severity: str = "MEDIUM") -> Rule:
    """Fails when the value contains ``text``."""
    return row_rule(rule_id, obj, table, name, c, lambda: F.col(c).contains(text), severity, columns=(c,))


def required_when(rule_id: int, obj: str, table: str, name: str, condition: Callable[[], Column], *cols: str,
                  reads: tuple[str, ...], severity: str = "MEDIUM") -> Rule:
    """Fails when the condition, which reads the columns ``reads``, holds and any of ``cols`` is blank."""
    return row_rule(rule_id, obj, table, name, cols[0], lambda: condition() & _any([X.blank(c) for c in cols]),
                    severity, columns=(*cols, *reads))


def forbid(rule_id: int, obj: str, table: str, name: str, condition: Callable[[], Column], *reads: str,
           severity: str = "MEDIUM") -> Rule:
    """Fails when a contradictory combination of the columns ``reads`` holds."""
    return row_rule(rule_id, obj, table, name, reads[0], condition, severity, columns=reads)


def listing(rule_id: int, obj: str, table: str, name: str, c: str, severity: str = "INFO") -> Rule:
    """Report only: lists every record with a present value for review."""
    return row_rule(rule_id, obj, table, name, c, lambda: X.present(c), severity, columns=(c,))


def custom_sql(rule_id: int, obj: str, table: str, name: str, target: str | None, definition: str,
               severity: str = "MEDIUM") -> Rule:
    return Rule(rule_id, obj, table, name, CUSTOM_SQL, target, severity, definition=definition)


# ---------------------------------------------------------------------------
# Catalog


def rules_from_catalog(catalog: DataFrame) -> list[Rule]:
    """Catalog rows as rules. The catalog is metadata, small by nature."""
    rows = catalog.select(
        "rule_id", "object_name", "source_view", "check_name", "check_type", "target_column",
        "severity", "is_active", "rule_definition",
    ).orderBy("rule_id").collect()
    return [
        Rule(
            rule_id=int(r.rule_id),
            object_name=r.object_name,
            source_view=r.source_view,
            check_name=r.check_name,
            check_type=(r.check_type or "").strip().upper(),
            target_column=r.target_column,
            severity=(r.severity or "").strip().upper(),
            is_active=bool(r.is_active),
            definition=r.rule_definition,
        )
        for r in rows
    ]


# ---------------------------------------------------------------------------
# Compilation


def _resolve(cur: DataFrame, name: str | None) -> str | None:
    if not name:
        return None
    lookup = {c.lower(): c for c in cur.columns}
    return lookup.get(name.strip().lower())


def schema_only(cur: DataFrame) -> DataFrame:
    """Empty frame with the schema of ``cur``; expressions analyse against it without the plan."""
    return cur.sparkSession.createDataFrame([], cur.schema)


def _check_boolean(cur: DataFrame, c: Column) -> str | None:
    try:
        dtype = cur.select(c.alias("_p")).schema[0].dataType
    except Exception as exc:  # analysis errors carry the reason
        return f"invalid rule expression: {str(exc).splitlines()[0][:300]}"
    if not isinstance(dtype, BooleanType):
        return f"rule expression is {dtype.simpleString()}, not boolean"
    return None


def compile_rule(rule: Rule, cur: DataFrame, tables: Mapping[str, DataFrame], index: int,
                 spark: SparkSession | None = None, probe: DataFrame | None = None) -> Compiled:
    """Compile one rule against the current rows ``cur`` of its object.

    ``tables`` maps raw table names to DataFrames, for lookups. Row
    expressions are type-checked against ``probe``, an empty frame with the
    same schema, so checking a rule costs no analysis of the full plan.
    """
    probe = probe if probe is not None else schema_only(cur)
    out = Compiled(rule)
    target = _resolve(cur, rule.target_column)
    out.value = X.cut(F.col(target)) if target else F.lit(None).cast("string")
    t = rule.check_type
    flag = f"_lf{index}"

    if t in (NOT_NULL, VALID_SALESFORCE_ID, VALID_BOOLEAN, VALID_DATETIME, REFERENCES, UNIQUE,
             PARENT_NOT_DELETED, SELF_REFERENCES):
        cols = rule.columns or ((rule.target_column,) if rule.target_column else ())
        resolved = [_resolve(cur, c) for c in cols]
        missing = [c for c, r in zip(cols, resolved) if r is None]
        if not cols or missing:
            out.error = f"column not found: {', '.join(missing) or '(none)'}"
            return out
        if t == NOT_NULL:
            strict = rule.mode.startswith("null-")
            test = (lambda c: F.col(c).isNull()) if strict else X.blank
            parts = [test(c) for c in resolved]
            out.fails = _all(parts) if rule.mode.endswith("all") else _any(parts)
        elif t == VALID_SALESFORCE_ID:
            c = resolved[0]
            out.fails = X.present(c) & ~X.valid_sf_id(c)
        elif t == VALID_BOOLEAN:
            c = resolved[0]
            out.fails = X.present(c) & ~X.is_boolean_token(c)
        elif t == VALID_DATETIME:
            out.fails = _any([X.present(c) & X.iso_timestamp(c).isNull() for c in resolved])
        elif t in (REFERENCES, PARENT_NOT_DELETED):
            parent = tables.get(rule.parent_table or "")
            if parent is None:
                out.error = f"table not found: {rule.parent_table}"
                return out
            pkey = _resolve(parent, rule.parent_key)
            if pkey is None:
                out.error = f"column not found: {rule.parent_table}.{rule.parent_key}"
                return out
            c = resolved[0]
            if t == REFERENCES:
                keys = parent.where(F.col(pkey).isNotNull()).select(X.trimmed(pkey).alias("_lk")).distinct()
                out.lookups.append(Lookup(flag, X.trimmed(c), keys))
                out.fails = X.present(c) & ~F.col(flag)
            else:
                pdel = _resolve(parent, "IsDeleted")
                if pdel is None:
                    out.error = f"column not found: {rule.parent_table}.IsDeleted"
                    return out
                keys = parent.where(X.truthy(pdel)).select(X.trimmed(pkey).alias("_lk")).distinct()
                out.lookups.append(Lookup(flag, X.trimmed(c), keys))
                out.fails = X.present(c) & F.col(flag)
        elif t == SELF_REFERENCES:
            c, key = resolved
            keys = cur.where(X.present(key)).select(X.trimmed(key).alias("_lk")).distinct()
            out.lookups.append(Lookup(flag, X.trimmed(c), keys))
            out.fails = X.present(c) & ~F.col(flag)
        elif t == UNIQUE:
            c = resolved[0]
            keys = (cur.where(X.present(c)).groupBy(X.trimmed(c).alias("_lk")).count()
                    .where(F.col("count") > 1).select("_lk"))
            out.lookups.append(Lookup(flag, X.trimmed(c), keys))
            out.fails = X.present(c) & F.col(flag)
    elif t == ROW_PREDICATE:
        try:
            out.fails = rule.predicate()
        except Exception as exc:
            out.error = f"invalid rule expression: {exc}"
            return out
    elif t == CUSTOM_SQL:
        return _compile_sql(out, rule, cur, tables, flag, spark, probe)
    else:
        out.error = f"unknown check type: {rule.check_type}"
        return out

    if out.fails is not None and not out.lookups:
        err = _check_boolean(probe, out.fails)
        if err:
            out.error, out.fails = err, None
    return out


def _compile_sql(out: Compiled, rule: Rule, cur: DataFrame, tables: Mapping[str, DataFrame], flag: str,
                 spark: SparkSession | None, probe: DataFrame) -> Compiled:
    text = (rule.definition or "").strip()
    if not text:
        out.error = "empty rule definition"
        return out
    m = _REFERENCE_SQL.match(text)
    if m and m["c1"].lower() == m["c2"].lower() and m["k1"].lower() == m["k2"].lower():
        ref = Rule(rule.rule_id, rule.object_name, rule.source_view, rule.check_name, REFERENCES, m["c1"],
                   rule.severity, parent_table=m["table"], parent_key=m["k1"])
        compiled = compile_rule(ref, cur, tables, int(flag[3:]), spark, probe)
        compiled.rule = rule
        compiled.value = out.value
        return compiled
    text, out.lookups = _membership_lookups(text, tables, flag)
    if _SUBQUERY.search(text):
        # General SQL with subqueries: Spark evaluates it as a filter over the
        # current rows; the failing keys then become a lookup flag. Raw tables are
        # named inside the statement only, so the session's own views stay as they are.
        out.lookups = []
        if spark is None:
            out.error = "subquery rules need a session"
            return out
        text = (rule.definition or "").strip()
        words = {w.lower() for w in re.findall(r"\w+", text)}
        named = {name: df for name, df in tables.items() if name.lower() in words}
        with_tables = ", ".join(f"{name} AS (SELECT * FROM {{table_{name}}})" for name in named)
        condition = text.replace("{", "{{").replace("}", "}}")
        try:
            keys = spark.sql(f"{'WITH ' if named else ''}{with_tables} SELECT DISTINCT {KEY} AS _lk FROM {{current_rows}} "
                             f"WHERE ({condition})", current_rows=cur, **{f"table_{n}": df for n, df in named.items()})
        except Exception as exc:
            out.error = f"invalid rule definition: {str(exc).splitlines()[0][:300]}"
            return out
        out.lookups.append(Lookup(flag, F.col(KEY), keys))
        out.fails = F.col(flag)
        return out
    if out.lookups:
        probe = probe.withColumns({lk.flag: F.lit(False) for lk in out.lookups})
    try:
        pred = F.expr(text)
    except Exception as exc:
        out.error = f"invalid rule definition: {str(exc).splitlines()[0][:300]}"
        return out
    err = _check_boolean(probe, pred)
    if err:
        out.error = err
        return out
    out.fails = pred
    return out


def _membership_lookups(text: str, tables: Mapping[str, DataFrame], flag: str) -> tuple[str, list[Lookup]]:
    """Replace each uncorrelated NOT IN (SELECT ...) by a lookup flag.

    Spark would run it as a null-aware join that must broadcast the whole parent, or as
    a nested loop below an OR. A subquery that does not stand on its own is left as it is.
    """
    lookups: list[Lookup] = []

    def replace(m: re.Match) -> str:
        parent = tables.get(m["table"])
        if parent is None or _SUBQUERY.search(m["where"] or ""):
            return m[0]
        try:
            keys = (parent.where(m["where"]) if m["where"] else parent).select(F.expr(m["key"]).alias("_lk"))
        except AnalysisException:
            return m[0]
        kind = keys.agg(F.when(F.count("*") == 0, F.lit("EMPTY")).when(F.count("_lk") < F.count("*"), F.lit("NULLS"))
                        .otherwise(F.lit("PLAIN")).alias("kind"))
        name = f"{flag}_{len(lookups)}"
        lookups.append(Lookup(name, F.expr(m["child"]), keys.where("_lk is not null").distinct(), kind))
        return f"{m['before']}{m['gap']} (NOT {name})"

    return _NOT_IN.sub(replace, text), lookups


def _any(parts: list[Column]) -> Column:
    acc = parts[0]
    for p in parts[1:]:
        acc = acc | p
    return acc


def _all(parts: list[Column]) -> Column:
    acc = parts[0]
    for p in parts[1:]:
        acc = acc & p
    return acc


def apply_lookups(cur: DataFrame, compiled: list[Compiled]) -> DataFrame:
    """Add every lookup flag to the current rows with one left join per lookup.

    Build sides are distinct key sets, so no row is ever duplicated.
    """
    out = cur
    flags = []
    for c in compiled:
        for lk in c.lookups:
            right = lk.keys.select(F.col("_lk").alias(f"{lk.flag}_k"), F.lit(True).alias(f"{lk.flag}_m"))
            out = out.join(right, lk.child == F.col(f"{lk.flag}_k"), "left")
            flags.append(_found(lk))
    if not flags:
        return cur
    return out.select(*[F.col(c) for c in cur.columns],
                      *flags)


def _found(lookup: Lookup) -> Column:
    found = F.coalesce(F.col(f"{lookup.flag}_m"), F.lit(False))
    if lookup.kind is not None:
        kind = lookup.kind.scalar()
        unknown = (kind == "NULLS") | ((kind == "PLAIN") & lookup.child.isNull())
        found = F.when(found, F.lit(True)).when(~unknown, F.lit(False))
    return found.alias(lookup.flag)
