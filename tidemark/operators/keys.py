"""Lasting numbers for records, so that tables built from them keep their keys from one build to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.store import AppendTable

#: Parts in which new records are numbered side by side.
PARTS = 1024


class KeyMap:
    """Which number each record has, in a folder of its own. A number is given once and never again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.table = spark, AppendTable(spark, root, ("build",))

    def read(self) -> DataFrame:
        """(record_id, key, build) of every record that ever had a number."""
        known = self.table.read()
        return self.spark.createDataFrame([], "record_id string, key bigint, build int") if known is None else known

    def assign(self, ids: DataFrame) -> DataFrame:
        """Gives records of a one-column table that have no number yet the next ones; returns the whole map."""
        known = self.read()
        last = known.agg(F.coalesce(F.max("key"), F.lit(0)), F.coalesce(F.max("build"), F.lit(0))).first()
        new = ids.toDF("record_id").where("record_id is not null").distinct().join(known, "record_id", "left_anti").withColumn(
            "part", F.pmod(F.xxhash64("record_id"), F.lit(PARTS)))
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
        offsets = new.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
        place = F.row_number().over(Window.partitionBy("part").orderBy("record_id"))
        self.table.append(new.withColumn("place", place).join(F.broadcast(offsets), "part").select(
            "record_id", (F.lit(last[0]) + F.col("offset") + F.col("place")).cast("bigint").alias("key"), F.lit(last[1] + 1).alias("build")))
        return self.read()
