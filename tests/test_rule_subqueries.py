"""Rules with subqueries: every wording of NOT IN gives Spark's own answer without a forced broadcast."""

import pytest

from tests.helpers import raw_frame
from tests.lakes import sf_id
from tidemark.operators import evaluate as E
from tidemark.operators import rules as R

WORDINGS = [
    "Parent NOT IN (SELECT Name FROM raw_parent)",
    "Parent NOT IN (SELECT Name FROM raw_parent WHERE Name IS NOT NULL)",
    "trim(Parent) NOT IN (SELECT DISTINCT trim(Name) FROM raw_parent WHERE Name <> 'b')",
    "Name = 'free' OR Parent NOT IN (SELECT Name FROM raw_parent WHERE Name IS NOT NULL)",
    "NOT (Parent NOT IN (SELECT Name FROM raw_parent WHERE length(trim(Name)) > 0))",
    "Parent NOT IN (SELECT Name FROM raw_parent WHERE Name = 'nobody')",
]


@pytest.fixture(scope="module")
def tables(spark):
    parents = [{"Id": sf_id("a0P", i), "Name": n} for i, n in enumerate(["a", "b", None, "a"])]
    children = [{"Id": sf_id("a0C", i), "Name": n, "Parent": p}
                for i, (n, p) in enumerate([("x", "a"), ("x", " a"), ("x", "c"), ("free", "b"), ("x", None), ("free", None)])]
    return {"raw_parent": raw_frame(spark, parents), "raw_child": raw_frame(spark, children, ["Parent"])}


@pytest.mark.parametrize("text", WORDINGS)
def test_wordings_agree_with_spark(spark, tables, text):
    tables["raw_parent"].createOrReplaceTempView("raw_parent")
    want = sorted(r.Id for r in tables["raw_child"].where(text).collect())
    spark.catalog.dropTempView("raw_parent")
    found = E.violations(E.prepare([R.custom_sql(1, "child", "raw_child", "R", "Parent", text)], tables, spark))
    assert sorted(r.record_id for r in found.collect()) == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and "ExistenceJoin" not in plan and " = " in plan


def test_other_subqueries_leave_the_sessions_views_alone(spark, tables):
    spark.range(3).createOrReplaceTempView("raw_parent")
    text = "EXISTS (SELECT 1 FROM raw_parent p WHERE p.Name = Parent) AND Name RLIKE '^x{1}$'"
    found = E.violations(E.prepare([R.custom_sql(1, "child", "raw_child", "R", "Parent", text)], tables, spark))
    assert [r.record_id for r in found.collect()] == [sf_id("a0C", 0)]
    assert spark.table("raw_parent").columns == ["id"]
    spark.catalog.dropTempView("raw_parent")
