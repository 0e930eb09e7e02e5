"""Weighted fixed-effects least squares."""

from __future__ import annotations

import math

from surveyloom.operators import models
from surveyloom.plans import models as M

from .compare import duck, rows_of_sql


def test_recovers_known_slopes(spark):
    rows = []
    for g, intercept in (("a", 1.0), ("b", -3.0), ("c", 10.0)):
        for i in range(40):
            x1, x2 = float(i % 7), float((i * 3) % 11)
            rows.append((g, intercept + 0.5 * x1 - 2.0 * x2, x1, x2, 1.0 + (i % 3)))
    df = spark.createDataFrame(rows, "g string, y double, x1 double, x2 double, w double")
    est, n = models.fit(df, "y", ["x1", "x2"], "w", "g")
    assert n == 120
    assert math.isclose(est[0], 0.5, abs_tol=1e-9) and math.isclose(est[1], -2.0, abs_tol=1e-9)


def test_unidentified_slopes_are_null(spark):
    rows = [("a", float(i), 1.0, 2.0, 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, y double, x1 double, x2 double, w double")
    est, _ = models.fit(df, "y", ["x1", "x2"], "w", "g")
    assert est == [None, None]


def test_slopes_of_traits_constant_within_groups_are_null(spark):
    rows = [(g, 0.1 * i, 0.1 + k / 3, 0.7 - k / 7, 0.3 + i % 3) for k, g in enumerate("abc") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, y double, x1 double, x2 double, w double")
    assert models.fit(df, "y", ["x1", "x2"], "w", "g")[0] == [None, None]


def test_regression_matches_sql(spark, root):
    got = {r["term"]: (r["estimate"], r["n_obs"]) for r in M.welfare_weather_regression(spark, root).collect()}
    want = {t: (e, n) for t, e, n in rows_of_sql(duck(root), M.WELFARE_WEATHER_REGRESSION_SQL)}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][1] == want[k][1]
        assert math.isclose(got[k][0], want[k][0], rel_tol=1e-6, abs_tol=1e-12)
