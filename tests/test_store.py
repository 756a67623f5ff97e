import pytest
from pyspark.sql import functions as F

from tidemark.store import SnapshotStore


def test_a_failed_commit_leaves_the_store_usable(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.commit(spark.range(3), cursor="1")
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        store.commit(failing, cursor="2")
    again = SnapshotStore(spark, str(tmp_path))
    assert (again.read().count(), again.cursor()) == (3, "1")
    again.commit(spark.range(7), cursor="3")
    last = SnapshotStore(spark, str(tmp_path))
    assert (last.read().count(), last.cursor(), last.head()["version"]) == (7, "3", 2)
