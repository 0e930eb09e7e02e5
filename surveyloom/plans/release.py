"""Releases: one survey run's tables in several stores, shown to readers whole or not at all.

Every store holds

* ``data/{run}``: what each run wrote, never changed afterwards;
* ``releases/v={n}``: the list of the tables that release n shows, with the folders they lie in.

A run writes its data to all stores before it lists them anywhere, so a run that stops leaves the last release as it was.
The first store decides which run gets the next number.  Tables of earlier releases stay listed.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..operators import registry as R
from ..session import landed, new_run_dir
from ..sources.tables import Tables
from ..sources.versions import Folder
from . import publish

LISTING = StructType([
    StructField("name", StringType()), StructField("folder", StringType()), StructField("code", StringType()),
    StructField("year", IntegerType()), StructField("n_rows", LongType()), StructField("columns", StringType()),
])
REGISTRY, DICTIONARY = "surveys", "variable_list"
# Partitioned tables of a survey run and the ending of the names that their partitions get.
SURVEY_TABLES = {"persons": "ind", "households": "hh", "cells": "h3"}


def listings(spark: SparkSession, store: str) -> Folder:
    return Folder(spark, f"{store.rstrip('/')}/releases", LISTING, "json")


def tables_of(spark: SparkSession, store: str) -> DataFrame | None:
    """The list of the newest release in a store, or None before the first."""
    folder = listings(spark, store)
    number = folder.newest()
    return None if number is None else folder.read(number)


def read(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the newest release.  Of a survey's tables, only that survey's partition is scanned."""
    found = tables_of(spark, store)
    entry = None if found is None else found.where(F.col("name") == name).first()
    if entry is None:
        raise LookupError(f"no released table {name} in {store}")
    path = f"{store.rstrip('/')}/{entry.folder}"
    schema = StructType.fromJson(json.loads(entry.columns))
    if name == REGISTRY:
        return spark.read.schema(schema).options(**R.CSV_FORMAT).csv(path)
    rows = spark.read.schema(schema).parquet(path)
    return rows if entry.code is None else rows.where((F.col("code") == entry.code) & (F.col("year") == entry.year))


class Release:
    """A survey run whose tables go to every store of `stores` (name -> folder)."""

    def __init__(self, spark: SparkSession, tables: Tables, stores: dict[str, str]):
        self.spark, self.t = spark, tables
        self.stores = {name: path.rstrip("/") for name, path in stores.items()}
        self.first, *self.others = self.stores.values()
        self.data = f"data/{uuid.uuid4().hex[:12]}"
        self.new: DataFrame | None = None
        self.added: DataFrame | None = None

    def _registry(self) -> DataFrame:
        released = tables_of(self.spark, self.first)
        return self.t.survey_registry.select(*R.REGISTRY_COLUMNS) if released is None else read(self.spark, self.first, REGISTRY)

    def prepare(self) -> None:
        """Run the surveys that are not released yet, once, and write their tables to all stores."""
        tables = Tables(self.spark, self.t.root, self.t.overrides | {"survey_registry": self._registry()})
        run = publish.SurveyRun(self.spark, tables, f"{self.first}/{self.data}")
        self.added = landed(self.spark, run.run(register=False), "registry-rows")
        surveys = run.log.where("check IS NULL").select("code", "year").distinct()
        cells, matches = publish.cells_for_surveys(surveys, tables.h3_cells)
        run.schemas["cells"] = cells.schema
        for store in self.others:
            for table in SURVEY_TABLES:
                publish.write_partitioned(run.published(table), f"{store}/{self.data}/{table}", gathered=True)
            tables.variable_list.coalesce(1).write.parquet(f"{store}/{self.data}/dictionary")

        counts = self.added.select("code", "year", F.col("level").alias("kind"), F.col("obs").alias("n_rows")).union(
            matches.where("status = 'ok'").join(cells.groupBy("source_path").count(), "source_path", "left")
            .select("code", "year", F.lit("h3"), F.coalesce("count", F.lit(0))))
        table = {kind: (f"{self.data}/{name}", run.schemas[name].json()) for name, kind in SURVEY_TABLES.items()}
        pick = lambda i: F.create_map(*[F.lit(x) for kind, values in table.items() for x in (kind, values[i])])[F.col("kind")]
        listed = counts.select(
            F.concat_ws("_", "code", F.col("year").cast("string"), "kind").alias("name"), pick(0).alias("folder"), "code", "year", "n_rows",
            pick(1).alias("columns"))
        self.new = landed(self.spark, listed.unionByName(self._entry(
            DICTIONARY, f"{self.data}/dictionary", tables.variable_list)), "release-tables")

    def _entry(self, name: str, folder: str, rows: DataFrame) -> DataFrame:
        return self.spark.createDataFrame([(name, folder, None, None, rows.count(), rows.schema.json())], LISTING)

    def _catch_up(self) -> None:
        """List the newest release in the stores that lack it: a run may have stopped between two stores."""
        number = listings(self.spark, self.first).newest()
        for store in self.others if number else ():
            behind = listings(self.spark, store)
            if (behind.newest() or 0) < number:
                behind.write(tables_of(self.spark, self.first), number)

    def commit(self) -> int:
        """Show the tables to readers, with the registry rows of all runs so far; returns the release's number."""
        while True:
            self._catch_up()
            folder = listings(self.spark, self.first)
            last = folder.newest()
            number = (last or 0) + 1
            registry = landed(self.spark, R.extended(self._registry(), self.added), "registry").coalesce(1)
            place = f"{self.data}/{REGISTRY}-{number}"
            for store in self.stores.values():
                registry.write.mode("overwrite").options(**R.CSV_FORMAT).csv(f"{store}/{place}")
            new = self.new.unionByName(self._entry(REGISTRY, place, registry))
            listed = new if last is None else folder.read(last).join(new.select("name"), "name", "left_anti").unionByName(new)
            listed = landed(self.spark, listed, "release")
            if folder.write(listed, number):
                self._catch_up()
                return number


def publish_survey_release(spark: SparkSession, root: str, stores: dict[str, str] | None = None) -> DataFrame:
    """Release the survey run's tables in two stores; one row per store and table."""
    stores = stores or {name: new_run_dir(spark, f"{name}-store") for name in ("local", "shared")}
    release = Release(spark, Tables(spark, root), stores)
    release.prepare()
    release.commit()
    shown = [tables_of(spark, path).select(F.lit(name).alias("store"), "name", "n_rows") for name, path in stores.items()]
    return reduce(DataFrame.union, shown)
