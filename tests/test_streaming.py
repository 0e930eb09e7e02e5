"""The survey intake publishes the same whatever order its files arrive in, also across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from surveyloom.plans.publish import SurveyRun
from surveyloom.session import new_run_dir
from surveyloom.sources.tables import Tables
from surveyloom.streaming import jobs

from .compare import assert_same_rows, rows_of_spark
from .conftest import data_dir


def test_arrival_order_and_restarts_do_not_matter(spark):
    t = Tables(spark, os.path.join(data_dir(), "sf0.001"))
    whole = SurveyRun(spark, t, new_run_dir(spark, "whole"))
    added = rows_of_spark(whole.run())
    assert added
    # First the modules without a catalog, then older versions only, and the reverse.
    newest = t.survey_catalog.groupBy("country", "year").agg(F.max(F.upper("vermast")).alias("newest"))
    versions = t.survey_catalog.join(newest, ["country", "year"], "left").withColumn("late", F.coalesce(F.upper("vermast") == F.col("newest"), F.lit(False)))
    halves = {
        "survey_catalog": [versions.where(~F.col("late")), versions.where("late")],
        "persons": [t.persons.where("line_no % 2 = 0"), t.persons.where("line_no % 2 = 1")],
        "area_module": [t.area_module.where("crc32(hhid) % 2 = 0"), t.area_module.where("crc32(hhid) % 2 = 1")],
    }
    orders = ([("persons", 0), ("area_module", 1)], [("persons", 1), ("area_module", 0), ("survey_catalog", 0)], [("survey_catalog", 1)]), \
        ([("survey_catalog", 1), ("persons", 1)], [("area_module", 0), ("area_module", 1), ("persons", 0)], [("survey_catalog", 0)])
    for order in orders:
        run = new_run_dir(spark, "intake")
        sources = {name: f"{run}/arrivals/{name}/*" for name in jobs.ARRIVING}
        for name in jobs.ARRIVING:
            getattr(t, name).limit(0).write.parquet(f"{run}/arrivals/{name}/none")
        for arriving in order:
            for name, half in arriving:
                halves[name][half].select(*getattr(t, name).columns).write.parquet(f"{run}/arrivals/{name}/{half}")
            # A new query on the same checkpoint each time, as after a restart.
            jobs.survey_intake(spark, t, sources, f"{run}/out", f"{run}/checkpoint").awaitTermination()
        assert_same_rows(rows_of_spark(jobs.taken_in(spark, f"{run}/out")), added)
        columns = whole.published("persons").columns
        assert_same_rows(rows_of_spark(jobs.taken_in(spark, f"{run}/out", "persons").select(columns)), rows_of_spark(whole.published("persons")))
