"""Mixing sources to target weights: capped water-filling, then seeded whole and partial repetitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surveyloom.llm.tokens import WORD, landed
from surveyloom.sources.tables import read_table

SLICES = 4096


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Targets of (source, source_size, weight) rows that share the total size by weight.

    A source above `max_epochs` times its size is clamped there and its excess goes to the others by
    weight, until none is above.  Only two sums reach the driver in each pass.  Weights of NULL or
    0 and empty sources get a target of 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level = 0.0
    while True:
        full = weight * F.lit(level) >= cap
        left, open_weight = sources.select(
            F.sum(F.col("source_size") - F.when(full, cap).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(weight)),
        ).first()
        higher = left / open_weight if left and open_weight else level
        if higher <= level * (1 + 1e-15):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)))


def repetitions(sizes: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """How often each (doc_id, source, size) row enters the mix.

    Every document is repeated as often as its whole source fits into the target.  What is left of the target is
    filled with further copies in a seeded order; the one document that crosses the mark is repeated in part, so
    each source meets its target to the word.
    The order is cut into slices, so a source with most of the rows is summed by many tasks.
    Rerunning gives the same choice.  Equal rows are separate documents.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = sizes.withColumn("order", order).withColumn("slice", F.pmod(F.col("order"), F.lit(SLICES)))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(
        W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1))
    starts = slices.select(F.col("source").alias("s"), F.col("slice").alias("k"),
                           F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("size").over(W.partitionBy("source", "slice").orderBy("order", "doc_id", "size")
                                .rowsBetween(W.unboundedPreceding, 0))
    t = targets.withColumnRenamed("source", "t")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    size = F.col("size")
    share = F.least(size, F.greatest(F.lit(0), F.round(rest) - (F.col("before") + F.col("inside") - size)))
    return (
        rows.withColumn("inside", inside)
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
        .join(t, F.col("source").eqNullSafe(F.col("t")))
        .withColumn("taken", (whole * size + share).cast("long"))
        .withColumn("repetitions", F.when(size > 0, F.col("taken") / size).otherwise(0.0))
        .select("doc_id", "size", "source_size", "target", "taken", "repetitions", "source")
    )


def repeating_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """One row per source with its size, and weights dealt in turn to the sources in name order."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def mix(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
        max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Sizes in words, source targets and repetitions of every document; an empty table gives no rows."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = landed(spark, docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    sources = landed(spark, repeating_weights(sizes, weights), "mix-sources")
    return repetitions(sizes, water_fill(sources, max_epochs), seed)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents: how many words it takes from each one."""
    return mix(spark, read_table(spark, folder, "documents"))
