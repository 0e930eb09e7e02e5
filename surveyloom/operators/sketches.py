"""Approximate summaries that stay cheap on every survey at once.

Weighted quantiles.  Values are first grouped into narrow logarithmic buckets
per group (a bucket spans a relative width of ``eps``), so the per-group table
that needs an ordered pass has at most a few hundred thousand rows however
many persons a survey holds.  The largest value of a bucket has an exactly
known weighted share, the cumulative weight through that bucket.  When neither
the bucket crossing a target probability nor the one before it ends within the
tolerance, only the crossing bucket's rows are revisited, value by value.

Distinct counts.  A HyperLogLog++ sketch (``approx_count_distinct``) per group,
with an exact count for groups whose estimate is small, where a sketch's
relative error would show most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_OFFSET = 100_000_000


def _bucket_key(v, eps: float):
    """Order-preserving integer bucket of ``v`` on a logarithmic scale, with 0 on its own."""
    pos = F.lit(_OFFSET) + F.floor(F.log(v) / F.lit(eps))
    neg = -(F.lit(_OFFSET) + F.floor(F.log(-v) / F.lit(eps)))
    return F.when(v > 0, pos).when(v < 0, neg).otherwise(F.lit(0)).cast("long")


def _closer(lo_value, lo_share, hi_value, hi_share, p):
    """The value whose weighted share is nearer ``p``; the upper one on ties or when no lower one exists."""
    use_lo = lo_value.isNotNull() & ((p - lo_share) < (hi_share - p))
    return F.when(use_lo, lo_value).otherwise(hi_value)


def weighted_quantiles(df: DataFrame, by: str, value: str, weight: str, probs, tolerance: float = 0.01,
                       eps: float = 1e-4) -> DataFrame:
    """Per ``by`` group and probability p, a value with at most p + ``tolerance`` of the weight strictly below it
    and at least p - ``tolerance`` at or below it.  Returns ``(by, decile, value)`` with ``decile`` numbering
    ``probs`` from 1.

    Bucket ends are used where one lies within the tolerance; elsewhere the exact quantile is, which also holds when
    one value carries much of the weight.  Rows must have a non-NULL value and a positive weight.
    """
    v, w = F.col(value), F.col(weight)
    keyed = df.select(F.col(by), v.alias("_v"), w.alias("_w"), _bucket_key(v, eps).alias("_k"))
    buckets = keyed.groupBy(by, "_k").agg(F.sum("_w").alias("_bw"), F.max("_v").alias("_vmax"))
    order = Window.partitionBy(by).orderBy("_k")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("_cum", F.sum("_bw").over(upto))
        .withColumn("_tot", F.max("_cum").over(Window.partitionBy(by)))
        .withColumn("_before", F.coalesce(F.lag("_cum").over(order), F.lit(0)))
        .withColumn("_prev_vmax", F.lag("_vmax").over(order))
    )
    buckets = buckets.withColumn("_lo", F.col("_before") / F.col("_tot")).withColumn(
        "_hi", F.col("_cum") / F.col("_tot"))
    targets = F.array(*[F.struct(F.lit(i + 1).alias("decile"), F.lit(float(p)).alias("p"))
                        for i, p in enumerate(probs)])
    hits = (
        buckets.select("*", F.explode(targets).alias("_t"))
        .select("*", F.col("_t.decile").alias("decile"), F.col("_t.p").alias("p")).drop("_t")
        .filter((F.col("_lo") < F.col("p")) & (F.col("_hi") >= F.col("p")))
    )
    p = F.col("p")
    settled = (F.col("_hi") - p <= F.lit(tolerance)) | (p - F.col("_lo") <= F.lit(tolerance))
    close = hits.filter(settled).select(
        by, "decile", _closer(F.col("_prev_vmax"), F.col("_lo"), F.col("_vmax"), F.col("_hi"), p).alias("value"))
    wide = hits.filter(~settled).select(
        by, "_k", "decile", "p", "_before", "_cum", "_tot")
    values = keyed.join(wide.select(by, "_k").distinct(), [by, "_k"], "left_semi").groupBy(by, "_k", "_v").agg(
        F.sum("_w").alias("_vw"))
    within = Window.partitionBy(by, "_k").orderBy("_v")
    values = values.withColumn("_run", F.sum("_vw").over(within.rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)))
    values = values.withColumns({
        "_prev_run": F.coalesce(F.lag("_run").over(within), F.lit(0)),
        "_next_v": F.lead("_v").over(within)})
    # Each share is worked out once and serves as the end of one value and the start of the next.
    through = F.when(F.col("_next_v").isNull(), F.col("_cum")).otherwise(F.col("_before") + F.col("_run"))
    crossed = values.join(wide, [by, "_k"]).select(
        "*", (through / F.col("_tot")).alias("_share_hi"),
        ((F.col("_before") + F.col("_prev_run")) / F.col("_tot")).alias("_share_lo"),
    ).filter((F.col("_share_lo") < p) & (F.col("_share_hi") >= p))
    refined = crossed.select(by, "decile", F.col("_v").alias("value"))
    return close.unionByName(refined).select(by, F.col("decile").cast("int").alias("decile"), "value")


def distinct_count(df: DataFrame, by: str, col: str, rsd: float = 0.01, exact_below: int = 2000,
                   name: str = "households") -> DataFrame:
    """Distinct non-NULL ``col`` values per ``by`` group: sketch estimate, exact where the estimate is small."""
    approx = df.groupBy(by).agg(F.approx_count_distinct(col, rsd).alias("_est"))
    small = approx.filter(F.col("_est") < exact_below).select(by)
    exact = df.join(small, by, "left_semi").groupBy(by).agg(F.count_distinct(col).alias("_exact"))
    out = approx.join(exact, by, "left")
    return out.select(by, F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(name))
