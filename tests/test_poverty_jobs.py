"""Poverty depth, profiles, sampling errors and weather simulations against SQL and hand-worked cases."""

from __future__ import annotations

import math

import pytest

from surveyloom.plans import poverty as V

from .compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (V.poverty_depth_and_inequality, V.POVERTY_DEPTH_AND_INEQUALITY_SQL),
    (V.poverty_profile_by_head, V.POVERTY_PROFILE_BY_HEAD_SQL),
    (V.poverty_sampling_error, V.POVERTY_SAMPLING_ERROR_SQL),
    (V.poverty_under_past_weather, V.POVERTY_UNDER_PAST_WEATHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    df = job(spark, root)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(root), sql), df.columns)


def test_inequality_of_known_distributions(spark):
    rows = [("equal", 5.0, 1.0), ("equal", 5.0, 9.0), ("one has all", 0.0, 3.0), ("one has all", 8.0, 1.0), ("in debt", -4.0, 1.0),
            ("in debt", 1.0, 1.0), ("scaled", 1.0, 1.0), ("scaled", 3.0, 1.0), ("split", 100.0, 0.5), ("split", 100.0, 0.5), ("split", 300.0, 1.0)]
    got = {r.source_file: r for r in V.depth_and_inequality(spark.createDataFrame(rows, "source_file string, x double, w double")).collect()}
    assert got["equal"].gini == pytest.approx(0) and got["equal"].poverty_gap == got["equal"].poverty_severity == 0
    assert got["one has all"].gini == pytest.approx(0.75) and got["one has all"].poverty_gap == 0.75
    assert got["in debt"].gini is None and got["in debt"].poverty_gap == pytest.approx((7 / 3 + 2 / 3) / 2)
    assert got["scaled"].gini == pytest.approx(0.25) == pytest.approx(got["split"].gini)


def test_sampling_error_of_a_worked_case(spark):
    # Two units in stratum a, one each in b and NULL, which form a stratum together.
    rows = [("f", "a", "1", 1, 1.0), ("f", "a", "1", 1, 1.0), ("f", "a", "2", 0, 2.0), ("f", "b", "1", 1, 1.0), ("f", None, None, 0, 3.0),
            ("g", "a", "1", None, 1.0), ("h", "a", "1", 1, 1.0)]
    df = spark.createDataFrame(rows, "source_file string, strata string, psu string, flag int, weight double").selectExpr("*", "'AAA' code", "2020 year")
    got = {r.source_file: r for r in V.sampling_errors(df, "flag").collect()}
    h = 3 / 8
    t = [(2 - 2 * h) / 8, -2 * h / 8, (1 - h) / 8, -3 * h / 8]
    want = math.sqrt(2 * sum((x - (t[0] + t[1]) / 2) ** 2 for x in t[:2]) + 2 * sum((x - (t[2] + t[3]) / 2) ** 2 for x in t[2:]))
    assert (got["f"].headcount, got["f"].psus) == (h, 4) and got["f"].std_error == pytest.approx(want)
    assert got["g"].std_error is None and got["h"].std_error == 0
