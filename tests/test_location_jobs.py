"""Location and weather jobs compared with the same results stated in SQL, run in DuckDB."""

from __future__ import annotations

import os

import pytest

from surveyloom.plans import locations as L
from surveyloom.plans import weather as W
from surveyloom.session import new_run_dir
from surveyloom.sources.tables import Tables

from .compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from .conftest import data_dir

CASES = [
    (L.cell_boundary_vertices, L.CELL_BOUNDARY_VERTICES_SQL),
    (L.antimeridian_cells, L.ANTIMERIDIAN_CELLS_SQL),
    (L.location_cell_outlines, L.LOCATION_CELL_OUTLINES_SQL),
    (L.location_interview_dates, L.LOCATION_INTERVIEW_DATES_SQL),
    (W.location_weather_monthly, W.LOCATION_WEATHER_MONTHLY_SQL),
    (W.household_weather_at_interview, W.HOUSEHOLD_WEATHER_AT_INTERVIEW_SQL),
    (W.household_weather_exposure, W.HOUSEHOLD_WEATHER_EXPOSURE_SQL),
    (L.publish_missing_outputs, L.MISSING_OUTPUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    df = job(spark, root)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(root), sql), df.columns)


def test_stage_weather(spark, root):
    df = W.stage_weather(spark, root)
    want = rows_of_sql(duck(root), "SELECT code, source_file, h3, timestamp, " + ", ".join(
        __import__("surveyloom.functions.constants", fromlist=["x"]).WEATHER_INDICES) + " FROM (" + W.STAGED_WEATHER_SQL + ")")
    assert_same_rows(rows_of_spark(df), want, df.columns)


def test_published_outputs_are_not_written_again(spark):
    """All outputs but Fiji's cells, which never get locations, are left alone on a second run."""
    folder, out = os.path.join(data_dir(), "sf0.001"), new_run_dir(spark, "outputs-test")
    t = Tables(spark, folder)
    registry = t.survey_registry.unionByName(spark.createDataFrame(
        [("Fiji", "FJI", 2019, "PHES", "ind", 1, "GMD")], "countryname string, code string, year int, survname string, level string, obs long, source string"))
    first = L.missing_outputs(spark, Tables(spark, folder, {"survey_registry": registry}), out).collect()
    names = {r["name"] for r in first}
    assert "FJI_2019_H3" in names and "FJI_2019_LOC" not in names
    listed = t.published_outputs.select("name").union(spark.createDataFrame([(n,) for n in names], "name string"))
    again = L.missing_outputs(spark, Tables(spark, folder, {"survey_registry": registry, "published_outputs": listed}), out)
    assert [r["name"] for r in again.collect()] == ["FJI_2019_H3"]


def test_prepare_locations_covers_registered_surveys(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    got = L.prepare_locations(spark, folder)
    want = rows_of_sql(duck(folder), "SELECT * FROM (" + L.LOCATION_INTERVIEW_DATES_SQL + """)
        WHERE (code, year) IN (SELECT (code, year) FROM survey_registry)""")
    assert want
    assert_same_rows(rows_of_spark(got.select("code", "year", "loc_id", "urban", "int_dates")), want)
    assert got.where("geom NOT LIKE '%POLYGON (%'").count() == 0
