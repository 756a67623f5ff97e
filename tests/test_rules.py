from tests.helpers import raw_frame
from tidemark.functions import exprs as X
from tidemark.operators import evaluate as E
from tidemark.operators import rules as R


def run(spark, rules, tables):
    runs = E.prepare(rules, tables, spark)
    res = {r.check_name: (r.rows_checked, r.failed_count, r.check_status) for r in E.evaluate(runs, spark).collect()}
    viol = E.violations(runs)
    fails = {}
    if viol is not None:
        for v in viol.collect():
            fails.setdefault(v.check_name, []).append(v.record_id)
    return res, {k: sorted(v) for k, v in fails.items()}


def ids(n):
    return [f"a0000000000000{i:04d}" for i in range(n)]


def test_builtin_families(spark):
    k = ids(6)
    rows = [
        {"Id": k[0], "Name": "ok", "IsDeleted": "TRUE", "SystemModstamp": "2025-01-01", "Flag": " y ", "When": "2025-01-01"},
        {"Id": k[1], "Name": " ", "IsDeleted": "false", "SystemModstamp": "2025-01-01", "Flag": "t", "When": "n/a"},
        {"Id": k[2], "Name": None, "SystemModstamp": "2025-01-01", "Flag": "maybe", "When": "2025-02-30"},
        {"Id": k[3], "Name": "x", "SystemModstamp": "2025-01-01", "Flag": None, "When": None},
    ]
    raw = raw_frame(spark, rows, ["Flag", "When"])
    t, o = "raw_t", "t"
    rules = [R.required(1, o, t, "NAME", "Name"), R.valid_boolean(2, o, t, "FLAG", "Flag"),
             R.valid_datetime(3, o, t, "WHEN", "When"), R.valid_id(4, o, t, "ID", "Id"),
             R.required(5, o, t, "STRICT", "Name", strict_null=True)]
    res, fails = run(spark, rules, {t: raw})
    # k[0] is soft-deleted, so three current rows remain.
    assert res["NAME"] == (3, 2, "FAIL")
    assert fails["FLAG"] == [k[1], k[2]]
    assert fails["WHEN"] == [k[1], k[2]]
    assert res["ID"] == (3, 0, "PASS")
    assert fails["STRICT"] == [k[2]]


def test_email_and_custom_sql(spark):
    k = ids(5)
    # Made-up addresses for the test.
    emails = ["a@example.org", "a@example.o", "a b@example.org", None, "x@y.co"]
    raw = raw_frame(spark, [{"Id": i, "SystemModstamp": "2025-01-01", "Email": e} for i, e in zip(k, emails)],
                    ["Email"])
    shape = ("nullif(trim(Email),'') IS NOT NULL AND (NOT trim(Email) LIKE '%_@_%.__%' OR trim(Email) LIKE '% %')")
    rules = [R.custom_sql(1, "c", "raw_c", "SHAPE", "Email", shape), R.required(2, "c", "raw_c", "EMAIL", "Email")]
    res, fails = run(spark, rules, {"raw_c": raw})
    assert fails["SHAPE"] == [k[1], k[2]]
    assert fails["EMAIL"] == [k[3]]


def test_broken_rules_are_errors_and_others_run(spark):
    raw = raw_frame(spark, [{"Id": ids(1)[0], "SystemModstamp": "2025-01-01", "Name": ""}])
    rules = [R.custom_sql(1, "c", "raw_c", "NOCOL", "Budget", "try_cast(Budget AS DOUBLE) < 0"),
             R.custom_sql(2, "c", "raw_c", "EMPTY", "Name", "  "),
             R.custom_sql(3, "c", "raw_c", "NOTBOOL", "Name", "trim(Name)"),
             R.required(4, "c", "raw_c", "MISSING", "Nope"),
             R.required(5, "c", "raw_c", "NAME", "Name")]
    res, _ = run(spark, rules, {"raw_c": raw})
    for name in ("NOCOL", "EMPTY", "NOTBOOL", "MISSING"):
        assert res[name] == (0, 0, "ERROR")
    assert res["NAME"] == (1, 1, "FAIL")


def test_reference_template_matches_spark_not_in(spark):
    k = ids(6)
    parent = raw_frame(spark, [{"Id": " " + k[0] + " "}, {"Id": k[1], "IsDeleted": "true"}, {"Id": None}, {"Id": ""}])
    child_rows = [{"Id": k[2], "Ref": k[0]}, {"Id": k[3], "Ref": k[1]}, {"Id": k[4], "Ref": "nowhere"},
                  {"Id": k[5], "Ref": "  "}]
    child = raw_frame(spark, [dict(r, SystemModstamp="2025-01-01") for r in child_rows], ["Ref"])
    text = "nullif(trim(Ref),'') IS NOT NULL AND trim(Ref) NOT IN (SELECT trim(Id) FROM raw_p WHERE Id IS NOT NULL)"
    rules = [R.custom_sql(1, "c", "raw_c", "REF", "Ref", text)]
    runs = E.prepare(rules, {"raw_c": child, "raw_p": parent}, spark)
    assert runs[0].good[0].lookups, "the referential shape is evaluated as a lookup join"
    got = sorted(r.record_id for r in E.violations(runs).collect())
    # The same condition evaluated by Spark SQL directly.
    runs[0].current.createOrReplaceTempView("cur_c")
    parent.createOrReplaceTempView("raw_p")
    want = sorted(r[0] for r in spark.sql(f"SELECT _key FROM cur_c WHERE {text}").collect())
    assert got == want == [k[4]]


def test_uniqueness_and_deleted_parent(spark):
    k = ids(6)
    raw = raw_frame(spark, [{"Id": k[0], "Code": "DIC-1"}, {"Id": k[1], "Code": " DIC-1 "},
                            {"Id": k[2], "Code": "dic-1"}, {"Id": k[3], "Code": None}], ["Code"])
    parent = raw_frame(spark, [{"Id": k[4], "IsDeleted": "true"}, {"Id": k[4], "IsDeleted": "false"}])
    child = raw_frame(spark, [{"Id": k[5], "Parent": k[4]}], ["Parent"])
    runs = E.prepare([R.unique(1, "g", "raw_g", "UNIQ", "Code"),
                      R.parent_not_deleted(2, "u", "raw_u", "PDEL", "Parent", "raw_p")],
                     {"raw_g": raw, "raw_u": child, "raw_p": parent}, spark)
    got = sorted((v.check_name, v.record_id) for v in E.violations(runs).collect())
    assert got == [("PDEL", k[5]), ("UNIQ", k[0]), ("UNIQ", k[1])]


def test_row_rules_of_an_object_share_one_scan(spark):
    raw = raw_frame(spark, [{"Id": ids(1)[0], "Name": "x"}])
    rules = [R.required(i, "c", "raw_c", f"R{i}", "Name") for i in range(5)]
    runs = E.prepare(rules, {"raw_c": raw}, spark)
    plan = E.counts(runs[0], spark)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LocalRelation") + plan.count("Relation") <= 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_capped_violations_keep_uncapped_count(spark):
    k = ids(3)
    raw = raw_frame(spark, [{"Id": i, "Name": ""} for i in k])
    runs = E.prepare([R.required(1, "c", "raw_c", "NAME", "Name")], {"raw_c": raw}, spark)
    capped = E.capped(E.violations(runs), 1).collect()
    assert [(r.record_id, r.failed_count) for r in capped] == [(k[0], 3)]
    assert E.capped(E.violations(runs), 0).count() == 0


def test_row_rule_constructor(spark):
    k = ids(2)
    raw = raw_frame(spark, [{"Id": k[0], "Won": "1200", "All": "1000"}, {"Id": k[1], "Won": "5", "All": "x"}],
                    ["Won", "All"])
    rule = R.row_rule(1, "c", "raw_c", "WON", "Won", lambda: X.plain_decimal("Won") > X.plain_decimal("All"))
    runs = E.prepare([rule], {"raw_c": raw}, spark)
    assert [r.record_id for r in E.violations(runs).collect()] == [k[0]]


def test_rule_failing_at_run_time_is_isolated(spark, tmp_path):
    from tidemark.plans import rule_jobs

    k = ids(2)
    raw = raw_frame(spark, [{"Id": k[0], "Name": "12"}, {"Id": k[1], "Name": "abc"}])
    rules = [R.custom_sql(1, "c", "raw_c", "STRICT_CAST", "Name", "CAST(Name AS INT) > 5"),
             R.required(2, "c", "raw_c", "NAME", "Name")]
    runs = E.prepare(rules, {"raw_c": raw}, spark)
    res = {r.check_name: r.check_status for r in rule_jobs.full_run(spark, runs, str(tmp_path)).collect()}
    assert res == {"STRICT_CAST": "ERROR", "NAME": "PASS"}
