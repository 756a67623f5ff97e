import pytest

#: Made-up rows with every kind of gap, and extra columns whose names operators use themselves.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog", "a", 1.0, "x"),
    (1, "The quick brown fox jumps over the lazy dog", "a", 1.0, "x"),
    (2, "", "a", None, None),
    (3, None, None, None, "y"),
    (None, "a text without an id", "b", 2.0, "z"),
    (4, " \t\n", "", 3.0, "w"),
    (5, "word " * 30_000, "b", 4.0, "v"),
]
SCHEMA = "doc_id bigint, text string, source string, score double, bucket string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
