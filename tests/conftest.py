"""Test fixtures: one local Spark session and the folder of input tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
sets; the small set with nulls and repeated rows lives beside them in ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="surveyloom-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("surveyloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.checkpoint.dir", os.path.join(scratch, "work"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path
