"""What survey runs publish: values, rejected surveys, exports, raw intake, and releases in two stores."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from surveyloom.operators import conform, registry
from surveyloom.plans import households as HP
from surveyloom.plans import publish, release
from surveyloom.session import new_run_dir
from surveyloom.sources.tables import Tables

from .compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from .conftest import data_dir

HEAD_FLAGS = {f"{name}{period}": f"CAST({code}{period} = {value} AS INTEGER)" for name, code, value in (
    ("employed", "lstatus", 1), ("unemployed", "lstatus", 2), ("notinlf", "lstatus", 3), ("selfemployed", "empstat", 4),
    ("agriculture", "industrycat4", 1), ("industry", "industrycat4", 2), ("services", "industrycat4", 3)) for period in ("", "_year")}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="module")
def run(spark, folder):
    made = publish.SurveyRun(spark, Tables(spark, folder), new_run_dir(spark, "published"))
    made.run()
    return made


def published_files(run):
    return run.log.where("check IS NULL").select("person_file", "spat_file", "code", "year")


def test_household_table_has_the_heads_labour_and_sector_flags(spark, folder, run):
    con = duck(folder)
    con.register("chosen", published_files(run).toPandas())
    want = "WITH" + HP.HOUSEHOLDS_CTE + f"""
        SELECT c.code, CAST(c.year AS INTEGER) AS year, h.hhid, h.male, h.welf_ppp_2021, h.poor_300ln, {", ".join(HEAD_FLAGS.values())}, a.loc_id
        FROM hh_flagged h JOIN chosen c ON c.person_file = h.source_file
        LEFT JOIN area_module a ON a.source_file = c.spat_file AND a.hhid = h.hhid"""
    got = run.published("households").select("code", "year", "hhid", "male", "welf_ppp_2021", "poor_300ln", *HEAD_FLAGS, "loc_id")
    assert got.count() > 0
    assert_same_rows(rows_of_spark(got), rows_of_sql(con, want))


def test_person_table_values(spark, folder, run):
    from surveyloom.plans import persons as P
    con = duck(folder)
    con.register("chosen", published_files(run).toPandas())
    want = "WITH" + P.PRICED_PERSONS_CTE + """
        SELECT c.code, CAST(c.year AS INTEGER) AS year, p.hhid, p.pid, p.welf_ppp_2017, p.poor_830ln, CAST(p.lstatus = 1 AS INTEGER), a.loc_id
        FROM flagged p JOIN chosen c ON c.person_file = p.source_file
        LEFT JOIN area_module a ON a.source_file = c.spat_file AND a.hhid = p.hhid"""
    got = run.published("persons").select("code", "year", "hhid", "pid", "welf_ppp_2017", "poor_830ln", "employed", "loc_id")
    assert_same_rows(rows_of_spark(got), rows_of_sql(con, want))


def test_one_bad_value_rejects_one_survey(spark, folder, run):
    """Ages arrive as text, and one of them is no number (made up for the test)."""
    file = published_files(run).orderBy("person_file").first().person_file
    persons = run.t.persons
    line = persons.where(F.col("source_file") == file).agg(F.min("line_no")).first()[0]
    spoilt = persons.withColumn("age", F.when((F.col("source_file") == file) & (F.col("line_no") == line), "about forty")
                                .otherwise(F.col("age").cast("string")))
    again = publish.SurveyRun(spark, Tables(spark, folder, {"persons": spoilt}), new_run_dir(spark, "spoilt"))
    added = again.run()
    log = {r.person_file: (r.check, r.detail) for r in again.log.collect()}
    assert log.pop(file) == ("bad_value", "a value of the wrong type in age")
    assert {f for f, (check, _) in log.items() if check is None} == {r.person_file for r in published_files(run).collect()} - {file}
    columns = run.published("persons").columns
    lost = published_files(run).where(F.col("person_file") == file).first()
    others = run.published("persons").where(~((F.col("code") == lost.code) & (F.col("year") == lost.year)))
    assert again.published("persons").select(columns).exceptAll(others).count() == 0 == others.exceptAll(again.published("persons")).count()
    assert added.count() == run.added.count() - 2


def test_types_are_left_alone_when_they_fit(spark):
    df = spark.createDataFrame([(" 7 ", "1.5", 3e9), ("", None, 2.0), ("x", "1", 1.0), ("2.0", "-", None)], "a string, b string, c double")
    rows, converted = conform.fit_types(df, {"a": "int", "b": "double", "c": "int", "missing": "int"})
    assert converted and [tuple(r) for r in rows.collect()] == [(7, 1.5, None, "c"), (None, None, 2.0, None), (None, 1.0, 1.0, "a"), (2, None, None, "b")]
    assert conform.fit_types(df, {"a": "string"}) == (df, False)


def test_reading_one_survey_leaves_out_its_empty_columns(spark, run):
    first = run.published("persons").select("code", "year").first()
    got = publish.read_survey(spark, run.out, first.code, first.year)
    whole = run.published("persons").where((F.col("code") == first.code) & (F.col("year") == first.year))
    full = [c for c in whole.columns if whole.where(F.col(c).isNotNull() & (F.col(c).cast("string") != "")).limit(1).count()]
    assert set(got.columns) == set(full) and got.count() == whole.count()
    assert "PartitionFilters: [isnotnull(code" in got._jdf.queryExecution().toString()


def test_exported_files_hold_only_columns_with_data(spark, tmp_path):
    rows = [("AAA", 2020, "x", "", 0, None), ("AAA", 2020, None, None, None, None), ("AAA", 2020, "x", "", 0, None),
            ("BBB", 2019, " ", "t", None, 1.5), ("BBB", 2019, "", "", None, None)]
    persons = spark.createDataFrame(rows, "code string, year int, a string, b string, c int, d double")
    listed = {tuple(r) for r in publish.export_files(persons, str(tmp_path / "files")).collect()}
    assert listed == {("AAA", 2020, "code", 3), ("AAA", 2020, "year", 3), ("AAA", 2020, "a", 2), ("AAA", 2020, "c", 2),
                      ("BBB", 2019, "code", 2), ("BBB", 2019, "year", 2), ("BBB", 2019, "a", 1), ("BBB", 2019, "b", 1), ("BBB", 2019, "d", 1)}
    for (code, year), names in {("AAA", 2020): {"code", "year", "a", "c"}, ("BBB", 2019): {"code", "year", "a", "b", "d"}}.items():
        files = list((tmp_path / "files" / f"code={code}" / f"year={year}").glob("part-*"))
        lines = [json.loads(x) for x in files[0].read_text().splitlines()]
        assert len(files) == 1 and set().union(*lines) == names
        want = [{k: v for k, v in zip(persons.columns, r) if k in names and v is not None} for r in rows if r[0] == code]
        assert sorted(map(str, lines)) == sorted(map(str, want))


def test_compressed_exports_hold_the_same_lines(spark, tmp_path):
    persons = spark.createDataFrame([("AAA", 2020, "x"), ("AAA", 2020, ""), ("BBB", 2019, "")], "code string, year int, a string").repartition(3)
    publish.export_files(persons, str(tmp_path / "files"), compression="gzip")
    lines = {d.name: [gzip.open(f, "rt").read().splitlines() for f in d.glob("*/part-*.gz")] for d in (tmp_path / "files").glob("code=*")}
    assert {k: [sorted(x) for x in v] for k, v in lines.items()} == {
        "code=AAA": [['{"code":"AAA","year":2020,"a":""}', '{"code":"AAA","year":2020,"a":"x"}']], "code=BBB": [['{"code":"BBB","year":2019}']]}


def test_person_rows_are_gathered_before_columns_are_derived(spark, run):
    """Derived columns would double what a large run sends between machines."""
    staged = spark.read.parquet(f"{run.out}/_staging/run={run.run_id}/persons")
    households = spark.read.parquet(f"{run.out}/_staging/run={run.run_id}/households")
    published = run.log.where("check IS NULL")
    for table in (run.person_table(staged, published), run.household_table(households, published)):
        above, found, below = table.select("welf_ppp_2021")._jdf.queryExecution().optimizedPlan().toString().partition("RebalancePartitions")
        assert found and "welf_ppp_2021" in above and "welf_ppp_2021" not in below


def test_gathered_rows_are_written_where_they_are(spark, tmp_path):
    rows = spark.range(40, numPartitions=2).selectExpr("id", "'AAA' AS code", "CAST(2000 + id DIV 20 AS INT) AS year")
    publish.write_partitioned(rows, str(tmp_path / "copy"), gathered=True)
    assert len(list((tmp_path / "copy").glob("code=AAA/year=*/part-*.zstd.parquet"))) == 2
    assert spark.read.parquet(str(tmp_path / "copy")).select(*rows.columns).exceptAll(rows).count() == 0


def test_overlapping_releases_keep_both_runs(spark, run, folder):
    """Two runs on different surveys prepare at the same time; the second to finish commits first."""
    base = run.t
    codes = sorted(r.code for r in published_files(run).select("code").distinct().collect())
    stores = {name: new_run_dir(spark, name) for name in ("one", "two")}
    halves = [base.survey_catalog.where(F.col("country_code").isin(codes[k::2])) for k in (0, 1)]
    made = [release.Release(spark, Tables(spark, folder, {"survey_catalog": half}), stores) for half in halves]
    for r in made:
        r.prepare()
        assert all(release.tables_of(spark, path) is None for path in stores.values())
    made[1].commit()
    seen = {name: {x.name for x in release.tables_of(spark, path).collect()} for name, path in stores.items()}
    assert seen["one"] == seen["two"] and not any(n.startswith(codes[0]) for n in seen["one"])
    made[0].commit()

    want = run.added.select(*registry.REGISTRY_COLUMNS)
    for path in stores.values():
        listed = {x.name: x.n_rows for x in release.tables_of(spark, path).collect()}
        got = release.read(spark, path, release.REGISTRY)
        assert got.count() == listed["surveys"] == base.survey_registry.count() + want.count()
        assert want.exceptAll(got).count() == 0
        for r in want.where("level = 'ind'").collect():
            name = f"{r.code}_{r.year}_ind"
            assert listed[name] == r.obs == release.read(spark, path, name).count()
            assert listed[name.replace("_ind", "_h3")] == release.read(spark, path, name.replace("_ind", "_h3")).count()
        assert listed["variable_list"] == 208 == release.read(spark, path, "variable_list").count()
    with pytest.raises(LookupError):
        release.read(spark, stores["one"], "nothing")


def test_a_store_left_behind_catches_up(spark, folder):
    stores = {name: new_run_dir(spark, name) for name in ("one", "two")}
    first = release.Release(spark, Tables(spark, folder), stores)
    listing = spark.createDataFrame([("x", "data/x", None, None, 1, "{}")], release.LISTING)
    # Made up: a run has stopped after it listed its release in the first store only.
    release.listings(spark, stores["one"]).write(listing, 1)
    first._catch_up()
    assert release.tables_of(spark, stores["two"]).collect() == listing.collect()
