"""Readers for the input tables a survey-preparation run receives.

Each table is one Parquet dataset named ``{root}/{name}.parquet``.  Reading is
lazy: column pruning and filters written later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "survey_catalog", "persons", "area_module", "price_factors", "official_rates",
    "survey_registry", "h3_cells", "cell_boundaries", "weather_files", "weather_monthly",
    "variable_list", "cell_shapes", "module_records", "published_outputs",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables under one folder.

    ``overrides`` replaces named tables with given DataFrames, for example the
    catalog rows that have arrived so far on a stream.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.__dict__.get("overrides", {}):
            return self.overrides[name]
        if name in TABLE_NAMES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def schema(self, name: str):
        return read_table(self.spark, self.root, name).schema
