"""Weighted least squares with fixed effects, fitted from aggregated normal equations.

The fixed effects are removed by the within transformation: every variable is
centred on its weighted mean in its fixed-effect group (one grouped
aggregation, joined back on the group key).  The centred cross-products are
then summed in one global aggregation, whose result is a k-by-k matrix for k
regressors.  Only that matrix reaches the driver, where the k equations are
solved, so the fit costs two passes over the rows however many there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_sums(df: DataFrame, y: str, xs: list[str], w: str, fe: str) -> DataFrame:
    """One row: n, weighted sums of centred x_i * x_j and x_i * y, and of each x_i squared as it came."""
    cols = [y, *xs]
    means = df.groupBy(fe).agg(*[F.try_divide(F.sum(F.col(w) * F.col(c)), F.sum(w)).alias(f"_m_{c}") for c in cols])
    centred = df.join(means, fe).select(
        F.col(w).alias("_w"), *[(F.col(c) - F.col(f"_m_{c}")).alias(c) for c in cols],
        *[(F.col(w) * F.col(c) * F.col(c)).alias(f"_raw_{c}") for c in xs])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(xs):
        for b in xs[i:]:
            aggs.append(F.sum(F.col("_w") * F.col(a) * F.col(b)).alias(f"_xx_{a}__{b}"))
        aggs.append(F.sum(F.col("_w") * F.col(a) * F.col(y)).alias(f"_xy_{a}"))
        aggs.append(F.sum(f"_raw_{a}").alias(f"_raw_{a}"))
    return centred.agg(*aggs)


def solve(sums: dict, xs: list[str], rcond: float = 1e-10) -> list[float | None]:
    """Estimates from the summed normal equations; all None when the slopes are not identified.

    A regressor that is constant within every group leaves only rounding residue when centred, which shows as
    a spread below `rcond` of its size.
    """
    k = len(xs)
    if not sums or not sums.get("_n"):
        return [None] * k
    xx = np.zeros((k, k))
    xy = np.zeros(k)
    for i, a in enumerate(xs):
        for j in range(i, k):
            v = sums.get(f"_xx_{a}__{xs[j]}") or 0.0
            xx[i, j] = xx[j, i] = v
        xy[i] = sums.get(f"_xy_{a}") or 0.0
    raw = np.array([sums.get(f"_raw_{a}") or 0.0 for a in xs])
    if np.any(np.diag(xx) <= rcond**2 * raw):
        return [None] * k
    scale = np.sqrt(np.clip(np.diag(xx), 1e-300, None))
    norm = xx / np.outer(scale, scale)
    if np.linalg.matrix_rank(norm, tol=rcond * max(1.0, np.abs(norm).max())) < k:
        return [None] * k
    return [float(v) for v in np.linalg.solve(xx, xy)]


def fit(df: DataFrame, y: str, xs: list[str], w: str, fe: str) -> tuple[list[float | None], int]:
    row = within_sums(df, y, xs, w, fe).first()
    sums = row.asDict() if row is not None else {}
    return solve(sums, xs), int(sums.get("_n") or 0)
