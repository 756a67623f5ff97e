"""Rules written in business field names, run on the physical columns that the field mapping gives them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import evaluate as E
from tidemark.operators import profile as P
from tidemark.operators import rules as R
from tidemark.plans.profile_jobs import TYPED_CHECKS


def bound_column(field: str, mapped: str | None, status: str, columns: list[str]) -> str | None:
    """The confirmed mapping of a business field, else the column of the same name in any case."""
    if status == "Confirmed" and (mapped or "").strip(" "):
        return mapped
    return next((c for c in columns if c.lower() == field.strip(" ").lower()), None)


def run_business_rules(spark: SparkSession, mapping: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Checks every mapped field for values, and ids, dates and flags for their form as well; one row per rule.

    A field without a column gives ERROR and the others go on. The mapping is metadata, small by nature.
    """
    rules, fields = [], []
    for m in mapping.orderBy("field_mapping_id").collect():
        types = {f.name.lower(): (f.name, f.dataType) for f in tables[m.source_object].schema.fields} if m.source_object in tables else {}
        column = bound_column(m.business_field, m.salesforce_api_field, m.mapping_status, [name for name, _ in types.values()])
        known = types.get((column or "").strip(" ").lower())
        typed = TYPED_CHECKS.get(P.semantic_type(*known)) if known else None
        for check in filter(None, (R.NOT_NULL, typed)):
            rules.append(R.Rule(len(rules), m.business_object, m.source_object, m.business_field, check, column, "MEDIUM"))
            fields.append((len(fields), m.field_mapping_id, check, m.business_object, m.business_field, column))
    listed = spark.createDataFrame(fields, "rule_id bigint, field_mapping_id bigint, check_type string, business_object string, "
                                           "business_field string, bound_column string")
    if not rules:
        return listed.drop("rule_id").withColumns({"rows_checked": F.lit(0).cast("bigint"), "failed_count": F.lit(0).cast("bigint"), "check_status": F.lit("")})
    results = E.stored_results(E.prepare(rules, tables, spark), spark)
    return listed.join(results.select("rule_id", "rows_checked", "failed_count", "check_status"), "rule_id").drop("rule_id")
