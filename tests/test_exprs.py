import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import exprs as X


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_blank_and_present(spark):
    assert evaluate(spark, ["a", " ", "", None, " b "], X.blank) == [False, True, True, True, False]
    assert evaluate(spark, ["a", " ", None], X.present) == [True, False, False]


def test_record_key_trims_and_cuts(spark):
    assert evaluate(spark, [" 0030000000000AbcDE ", "0030000000000AbcDEFG", "  "], X.record_key) == [
        "0030000000000AbcDE", "0030000000000AbcDE", None]


def test_valid_id(spark):
    # 15 and 18 alphanumerics pass; 17 characters and a dash fail.
    vals = ["003000000000001", "003000000000001AAA", "00300000000000AAA", "0030000000-0001AA", " 003000000000001 "]
    assert evaluate(spark, vals, X.valid_sf_id) == [True, True, False, False, True]


def test_boolean_tokens(spark):
    vals = ["TRUE", " y ", "0", "t", "maybe", None]
    assert evaluate(spark, vals, X.is_boolean_token) == [True, True, True, False, False, None]
    assert evaluate(spark, vals, X.truthy) == [True, True, False, False, False, False]
    assert evaluate(spark, vals, X.to_boolean) == [True, True, False, None, None, None]


def test_plain_decimal(spark):
    vals = ["12.50", "1.5E7", "abc", "-0.004", "-0.005", "1.0", " 7 ", ""]
    got = evaluate(spark, vals, lambda c: X.plain_decimal(c, 18, 2))
    assert [str(v) if v is not None else None for v in got] == ["12.50", None, None, "0.00", "-0.01", "1.00",
                                                              "7.00", None]
    assert evaluate(spark, ["1.0", "12", "-3", "x"], X.plain_integer) == [None, 12, -3, None]


def test_iso_timestamp(spark):
    vals = ["2025-03-01T10:00:00.000Z", "2025-03-01", "2025-02-30", "31/12/2025 10:00", "junk", "2025-13-01",
            " 2025-03-01T10:00:00Z ", None]
    got = evaluate(spark, vals, X.iso_timestamp)
    assert got[0] == dt.datetime(2025, 3, 1, 10, 0)
    assert got[1] == dt.datetime(2025, 3, 1, 0, 0)
    assert got[2:6] == [None, None, None, None]
    assert got[6] == dt.datetime(2025, 3, 1, 10, 0)
    assert got[7] is None
    assert evaluate(spark, ["2025-03-01T23:30:00Z", "n/a"], X.iso_date) == [dt.date(2025, 3, 1), None]


def test_iso_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-01T10:00:00Z",), ("2025-03-01",)], "v string")
        micros = [r[0] for r in df.select(F.unix_micros(X.iso_timestamp("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == [1740823200000000, 1740787200000000]


def test_pct_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(X.pct(F.col("n"), F.col("d"), 7, 2)).collect()]
    assert [str(v) if v is not None else None for v in got] == ["12.50", None, "66.67"]
