"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A target above the source's own size
is met with whole copies of all its documents first; the rest is a sample without
replacement with unequal chances. Pareto order sampling draws it in one sort:
document i has rank value odds(u_i) / odds(p_i), where u_i is its uniform random
number and p_i its inclusion probability, and the lowest rank values are taken
until the words suffice.

The sort never gathers a source in one task. Rank values fall into fixed buckets
whose word totals are summed before any shuffle; only the bucket in which the
target is reached is ordered row by row. What remains per source is one cut value,
so documents are chosen by comparing their own rank value with it, and their texts
are never shuffled.

Random numbers are hashes of the document and the seed, and all sums are exact
integers: the same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import free_name, written

#: Rank values are put into so many buckets on (0, 1).
BUCKETS = 1 << 16


def word_count(text: str | Column) -> Column:
    """Number of runs without white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """Adds `target` to (source, source_size).

    Sources in code point order, null last, weigh `weights` in turn and divide
    `share` times all words. No target exceeds `most_copies` times its source;
    what is cut off goes to the others by weight, until all fit. That is one water
    level: a source stops at its own brim or takes level times weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    caps = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).withColumn(
        "cap", F.col("source_size") * most_copies)
    fuller = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    from_here = fuller.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    levels = caps.withColumn("place", F.row_number().over(fuller)).withColumn(
        "level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(from_here))
    fits = F.col("level") <= F.col("cap") / F.col("weight")
    level = F.min_by("level", F.when(fits, F.col("place"))).over(Window.partitionBy())
    target = F.coalesce(F.least("cap", level * F.col("weight")), F.col("cap")).cast("double")
    return levels.withColumn("target", target).select("source", "source_size", "target")


def _sampling_scale(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds `whole` copies, the `rest` in words and the `scale` that makes inclusion probabilities add up to it.

    A document's chance grows with the square root of its size, halfway between
    equal chances per document and per word. Where that would pass 1 the document
    is certain and the others share what is left.
    """
    targets = targets.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    ).withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    groups = sized.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    words = (F.col("size") * F.col("n")).cast("decimal(38,0)")
    larger_first = Window.partitionBy("source").orderBy(F.desc("size"))
    before = larger_first.rowsBetween(Window.unboundedPreceding, -1)
    from_here = larger_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sums = groups.select(
        "source", "size",
        F.coalesce(F.sum(words).over(before), F.lit(0)).cast("double").alias("certain"),
        F.sum(words * _pull()).over(from_here).cast("double").alias("pull_below"))
    scales = sums.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).withColumn(
        "scale", (F.col("rest") - F.col("certain")) / F.col("pull_below")
    ).filter(F.col("scale") * _pull() <= 1).groupBy("own").agg(F.max_by("scale", "size").alias("scale"))
    return targets.join(scales, F.col("source").eqNullSafe(F.col("own")), "left").drop("own")


def _pull() -> Column:
    """Relative chance of a document, as an integer so that sums are exact."""
    return F.floor(F.sqrt("size") * 1000).cast("decimal(20,0)")


def _with_rank(sized: DataFrame, plan: DataFrame) -> DataFrame:
    chance = F.least(F.col("scale") * _pull().cast("double"), F.lit(1.0))
    odds = F.col("draw") / (1 - F.col("draw"))
    plan = plan.withColumnRenamed("source", "own")
    ranked = sized.join(plan, F.col("source").eqNullSafe(F.col("own")), "left").drop("own").withColumn(
        "rank_value", F.when(chance > 0, odds * (1 - chance) / chance))
    return ranked.withColumn("bucket", F.floor(F.col("rank_value") / (1 + F.col("rank_value")) * BUCKETS))


def _with_cut(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the rank value at which each source's sample ends: whole buckets below `cut_bucket`, then up to `cut_value`."""
    ranked = _with_rank(sized, plan).filter("bucket is not null")
    buckets = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = buckets.withColumn("upto", F.sum("words").over(running)).filter("upto >= rest").groupBy("source").agg(
        F.min("bucket").alias("cut_bucket"), F.min_by(F.col("rest") - F.col("upto") + F.col("words"), "bucket").alias("missing"))
    cuts = cuts.withColumnRenamed("source", "own")
    here = F.col("source").eqNullSafe(F.col("own")) & (F.col("bucket") == F.col("cut_bucket"))
    running = Window.partitionBy("own").orderBy("rank_value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nearest = F.sum("size").over(running) - F.col("size") / 2 <= F.col("missing")
    values = ranked.join(cuts, here).withColumn("taken", nearest).groupBy("own", "cut_bucket").agg(
        F.max(F.when(F.col("taken"), F.col("rank_value"))).alias("cut_value"))
    return plan.join(values, F.col("source").eqNullSafe(F.col("own")), "left").drop("own")


def _draw(id_column: str, text: str, seed: int) -> Column:
    bits = F.pmod(F.xxhash64(F.lit(seed), id_column, F.xxhash64(text)), F.lit(1 << 52))
    return (bits + 0.5) / float(1 << 52)


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, seed: int = 42,
                ) -> tuple[DataFrame, DataFrame]:
    """The mix as (documents, plan).

    documents: one row per row of `docs` with id, size in words, source_size, target
    (its source's words), taken = copies * size, source and copies.
    plan: one row per source with what `repeat_mixed` needs.

    Null sources form one source of their own. Documents without words are in the
    mix as often as their source is copied whole, and take no words. Rows that
    repeat each other entirely are drawn together.
    """
    sized = written(docs.select(F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"),
                                word_count(text).alias("size"), _draw(id_column, text, seed).alias("draw")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies)
    plan = written(_sampling_scale(sized, targets), "mix-scale")
    plan = written(_with_cut(sized, plan), "mix-plan")
    taken = _with_rank(sized, plan).withColumn("copies", _copies())
    return taken.select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies"), plan


def _copies() -> Column:
    bucket, cut = F.col("bucket"), F.col("cut_bucket")
    extra = F.coalesce((bucket < cut) | ((bucket == cut) & (F.col("rank_value") <= F.col("cut_value"))), F.lit(False))
    return F.coalesce(F.col("whole"), F.lit(0)) + extra.cast("int")


def repeat_mixed(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id", text: str = "text",
                 source: str = "source", seed: int = 42) -> DataFrame:
    """The rows of `docs`, each as often as the plan of `mix_sources` takes it."""
    whole = free_name(docs, "row")
    rows = docs.select(F.struct(*docs.columns).alias(whole), F.col(source).cast("string").alias("source"),
                       word_count(text).alias("size"), _draw(id_column, text, seed).alias("draw"))
    mixed = _with_rank(rows, plan).withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest(_copies(), F.lit(1)))))
    return mixed.filter(_copies() > 0).select(f"{whole}.*")
