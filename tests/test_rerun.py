"""What a survey run publishes and registers, and a second run on data whose surveys are all registered already."""

from __future__ import annotations

import os

from surveyloom.operators import registry
from surveyloom.plans.publish import ADDED_SURVEYS_SQL, SurveyRun
from surveyloom.session import new_run_dir
from surveyloom.sources.tables import Tables
from .conftest import data_dir


def test_registered_surveys_are_not_published_again(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    first = SurveyRun(spark, Tables(spark, folder), new_run_dir(spark, "first"))
    added = first.run()
    assert added.where("obs IS NULL").count() == 0
    registry = Tables(spark, folder).survey_registry
    again = Tables(spark, folder, {"survey_registry": registry.unionByName(added.select(*registry.columns))})
    second = SurveyRun(spark, again, new_run_dir(spark, "second"))
    assert second.run().count() == 0
    for table in ("persons", "households"):
        assert second.published(table).count() == 0
        assert second.published(table).columns == first.published(table).columns
