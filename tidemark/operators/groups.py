"""Groups of records that share keys, followed through any chain of matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.store import stored


def shared_keys(members: DataFrame, record: str, key: list[str]) -> DataFrame:
    """Members whose key another record has too, with the key's smallest record in ``_first``.

    A key's records are counted map-side first, so a very common key costs one row per task there.
    """
    shared = members.groupBy(*key).agg(F.min(record).alias("_first"), F.max(record).alias("_last"))
    return members.join(shared.where("_first <> _last").drop("_last"), key)


def _contracted(links: DataFrame) -> DataFrame:
    """One round: every record's larger neighbours, then its smaller ones, are tied to the smallest around it."""
    near = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = near.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    up = near.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
    least = up.groupBy("node").agg(F.min("low").alias("least"))
    down = up.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return down.unionByName(least.withColumnRenamed("least", "low")).distinct()


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, group_id) of every linked record; a group is named after its smallest record.

    Rounds grow with the logarithm of the longest chain. Each is written, so a lost
    executor repeats one round at most.
    """
    rows = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "groups")
    seen = None
    while True:
        mark = rows.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if mark == seen or not mark[0]:
            firsts = rows.select(F.col("low").alias("node"), F.col("low").alias("group_id")).distinct()
            return rows.withColumnRenamed("low", "group_id").unionByName(firsts)
        seen, rows = mark, stored(_contracted(rows), "groups")
