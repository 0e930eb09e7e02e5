"""Checks against brute-force results, conservation properties and plan shape."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from surveyloom.operators import conform
from surveyloom.plans import gates as G
from surveyloom.plans import households as H
from surveyloom.plans import indicators as I
from surveyloom.plans import persons as P

from .compare import duck


def test_column_availability_matches_pandas(spark, root):
    got = {(r["source_file"], r["column_name"]): r["has_data"]
           for r in P.survey_column_availability(spark, root).collect()}
    pdf = pd.read_parquet(f"{root}/persons.parquet")
    want = {}
    for f, g in pdf.groupby("source_file"):
        for c in pdf.columns:
            if c in ("source_file", "line_no"):
                continue
            v = g[c].dropna()
            if v.dtype == object:
                v = v[v != ""]
            want[(f, c)] = int(len(v) > 0)
    assert got == want


def test_availability_of_a_wide_table_takes_a_few_numbers_per_group(spark):
    """One number per column makes the groups of a wide table slow to update."""
    text, number = [f"t{i}" for i in range(70)], [f"n{i}" for i in range(70)]
    rows = spark.range(6).select((F.col("id") % 2).alias("file"), *[
        F.when(F.col("id") == i % 6, F.lit("x" if i % 3 else "")).alias(c) for i, c in enumerate(text)], *[
        F.when(F.col("id") == i % 7, F.lit(0)).alias(c) for i, c in enumerate(number)])
    found = conform.column_availability(rows, by="file", skip=())
    want = {(f, c): int(i % 6 % 2 == f and i % 3 > 0) for f in (0, 1) for i, c in enumerate(text)}
    want |= {(f, c): int(i % 7 < 6 and i % 7 % 2 == f) for f in (0, 1) for i, c in enumerate(number)}
    assert {(r["file"], r["column_name"]): r["has_data"] for r in found.collect()} == want
    grouped = next(x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in x)
    assert grouped.count(" AS ") <= 4


def test_weighted_deciles_within_tolerance(spark, root):
    got = I.welfare_deciles_approx(spark, root).toPandas()
    rows = P.with_welfare(P.Tables(spark, root))
    pdf = rows.filter((F.col("welf_ppp_2021").isNotNull()) & (F.col("weight") > 0)).select(
        "source_file", "welf_ppp_2021", "weight").toPandas()
    assert set(got["source_file"]) == set(pdf["source_file"])
    for f, g in got.groupby("source_file"):
        data = pdf[pdf["source_file"] == f]
        total = data["weight"].sum()
        values = g.sort_values("decile")["value"].to_numpy()
        assert np.all(np.diff(values) >= 0)
        for k, v in zip(g.sort_values("decile")["decile"], values):
            assert v in set(data["welf_ppp_2021"])
            below, upto = (data.loc[m, "weight"].sum() / total for m in (data["welf_ppp_2021"] < v, data["welf_ppp_2021"] <= v))
            assert below <= k / 10 + 0.01 + 1e-12 and upto >= k / 10 - 0.01 - 1e-12


def test_distinct_households(spark, root):
    got = {r["source_file"]: r["households"] for r in I.distinct_households_approx(spark, root).collect()}
    want = dict(duck(root).execute(
        "SELECT source_file, count(DISTINCT hhid) FROM persons GROUP BY source_file").fetchall())
    assert got.keys() == want.keys()
    for f, n in want.items():
        if n < 1000:
            assert got[f] == n
        else:
            assert abs(got[f] - n) <= 0.05 * n


def test_rollup_conserves_weight(spark, root):
    persons = P.complete(P.Tables(spark, root)).groupBy("source_file").agg(F.sum("weight").alias("w"))
    hh = H.rolled_up(P.Tables(spark, root)).groupBy("source_file").agg(F.sum("weight").alias("w"))
    a = {r["source_file"]: r["w"] for r in persons.collect()}
    b = {r["source_file"]: r["w"] for r in hh.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert np.isclose(a[k], b[k], rtol=1e-9)


def test_results_do_not_depend_on_partitioning(spark, root):
    before = sorted(tuple(r) for r in G.duplicate_person_gate(spark, root).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in G.duplicate_person_gate(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_failure_log_names_a_failing_check(spark, root):
    log = {r["sid"]: r["check"] for r in G.survey_failure_log(spark, root).collect()}
    assert set(log.values()) <= set(G.CHECK_ORDER)
    con = duck(root)
    month_fail = {f for f, fails in con.execute(
        "SELECT source_file, fails FROM (" + G.INTERVIEW_MONTH_GATE_SQL + ")").fetchall() if fails}
    pid_fail = {f for f, fails in con.execute(
        "SELECT source_file, fails FROM (" + G.DUPLICATE_PERSON_GATE_SQL + ")").fetchall() if fails}
    for sid, check in log.items():
        if check == "interview_month":
            assert sid + "SPAT.dta" in month_fail
        if check == "duplicate_pid":
            assert any(f.startswith(sid) for f in pid_fail)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_factors_are_broadcast_and_scans_pruned(spark, root):
    plan = _plan(P.welfare_ppp(spark, root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    head = _plan(I.person_poverty_headcount(spark, root))
    assert "IsNotNull(welfare)" in head or "isnotnull(welfare" in head.lower()
    scan = [line for line in head.splitlines() if "FileScan parquet" in line and "persons" in line]
    assert scan and "educat7" not in scan[0]
