from tidemark.operators import profile as P


def test_known_counts_and_flags(spark):
    rows = [("a", "same", " ", "x" * 5000), ("b", "same ", None, "y"), ("c", "same", "", "y"), ("c", " same", None, None)]
    df = spark.createDataFrame(rows, "Id string, fixed string, empty string, note string")
    nulls = {r.column_name: (r.total_rows, r.distinct_ids, r.null_empty_count, r.distinct_values) for r in P.null_profile(df).collect()}
    assert nulls == {"Id": (4, 3, 0, 3), "fixed": (4, 3, 0, 3), "empty": (4, 3, 4, 2), "note": (4, 3, 1, 2)}
    fields = {r.column_name: (r.profile_flag, r.populated_count, r.max_length) for r in P.field_profile(df, df.columns).collect()}
    assert fields == {"Id": ("PROFILED", 4, 1), "fixed": ("CONSTANT_VALUE", 4, 4), "empty": ("EMPTY", 0, None),
                      "note": ("REVIEW_COMPLETENESS", 3, 5000)}


def test_an_empty_table_has_one_row_per_column(spark):
    df = spark.createDataFrame([], "Id string, n int")
    assert [(r.column_name, r.total_rows, r.null_pct) for r in P.null_profile(df).orderBy("ordinal").collect()] == [("Id", 0, None), ("n", 0, None)]
    assert {r.profile_flag for r in P.field_profile(df, df.columns).collect()} == {"EMPTY"}
