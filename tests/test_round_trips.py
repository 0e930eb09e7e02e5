"""Registry text, cell-file names, deciles and scan counts on small rows made up for the tests."""

from __future__ import annotations

import os
from surveyloom.operators.catalog import match_cell_files
from surveyloom.operators.sketches import weighted_quantiles
from surveyloom.plans import gates

from .conftest import data_dir


def test_a_cell_file_needs_text_between_year_and_ending(spark):
    surveys = spark.createDataFrame([("AAA", 2020), ("BBB", 2021)], "code string, year int")
    files = spark.createDataFrame([("x/AAA_2020_H3.dta",), ("x/BBB_2021_S_H3.dta",)], "source_path string")
    assert {r.code: r.status for r in match_cell_files(surveys, files).collect()} == {"AAA": "missing", "BBB": "ok"}


def test_each_decile_is_returned_once(spark):
    rows = [("f", float(i), 0.3) for i in range(1, 11)]
    got = weighted_quantiles(spark.createDataFrame(rows, "f string, v double, w double"), "f", "v", "w",
                             [k / 10 for k in range(1, 10)]).collect()
    assert sorted(r.decile for r in got) == list(range(1, 10))


def test_reconciliation_scans_persons_twice_at_most(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    gates.official_rate_reconciliation(spark, os.path.join(data_dir(), "sf0.001")).explain()
    assert 1 <= capsys.readouterr().out.count("persons.parquet]") <= 2
