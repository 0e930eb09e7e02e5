"""The survey run: choose, harmonise, derive, check and publish, for all surveys at once.

Layout of an output folder ``out``:

* ``persons/code=../year=..`` and ``households/code=../year=..``: published
  tables, one partition per survey, written with dynamic partition overwrite
  so writing a survey again replaces its partition instead of adding to it;
* ``cells/code=../year=..``: the cell rows of each published survey;
* ``failures/run={id}``: the failure log of each run, one CSV file;
* ``dictionary``: the variable dictionary the tables follow;
* ``availability/{persons,households}``: per survey and column, whether the
  column holds any usable value, so readers can drop a survey's empty columns;
* ``registry/v={n}``: registry versions (see ``operators.registry``);
* ``_staging/run={id}``: complete persons of the chosen files and their
  household roll-up, landed once so that gates and outputs read materialised
  tables rather than recomputing from the raw modules (this also cuts the
  lineage, so a lost executor costs a re-read, not a recomputation of the
  whole chain).

A survey is published only when the failure log has no row for it, and the
registry is appended only after every data table is written.  Running again
on the same folder skips registered surveys, so a stopped run is resumed by
running again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import file_stem
from ..functions.joins import broadcast_if_small
from ..operators import catalog as C
from ..operators import conform, derive, household
from ..operators import registry as R
from ..session import landed, new_run_dir
from ..sources.tables import Tables
from . import catalog as CP
from . import persons as P
from .gates import DUPLICATE_HOUSEHOLD_GATE_SQL, FAILED_CHECKS_SQL, SurveyChecks

PARTITION_COLUMNS = ("code", "year")
# Survey tables are wide and mostly codes, which this packs much closer than Spark's default.
COMPRESSION = "zstd"


def dictionary_columns(variables: DataFrame) -> list[tuple[str, str]]:
    """(name, Spark type) of every dictionary variable in output order.

    The dictionary is configuration of a few hundred rows; only these names
    and types come to the driver, to build the output projection.
    """
    schema = conform.dictionary_schema(variables).orderBy("position").collect()
    return [(r["name"], r["spark_type"]) for r in schema]


def conform_to_dictionary(df: DataFrame, columns: list[tuple[str, str]], keep=("pid",)) -> DataFrame:
    """Keep the dictionary columns present, in dictionary order, cast to the dictionary types.

    Doubles headed for integer columns are rounded half to even first, so 2.7
    becomes 3 rather than being truncated.  ``keep`` columns follow ``hhid``.
    """
    present = set(df.columns)
    out = []
    for name, spark_type in columns:
        if name not in present:
            continue
        col = F.col(name)
        if spark_type == "int" and dict(df.dtypes)[name] in ("double", "float"):
            col = F.bround(col, 0)
        out.append(col.try_cast(spark_type).alias(name))
        if name == "hhid":
            out.extend(F.col(k) for k in keep if k in present)
    return df.select(*out)


def cells_for_surveys(surveys: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cell rows of each survey's single matching cell file, and the match status of every survey."""
    matches = C.match_cell_files(surveys, cells)
    ok = matches.filter(F.col("status") == "ok").select("source_path")
    rows = cells.join(ok, "source_path", "left_semi")
    return rows, matches


def write_partitioned(df: DataFrame, path: str, gathered: bool = False) -> None:
    """Write ``df`` partitioned by survey, replacing only the partitions it holds.

    The rebalance hint lets adaptive execution split a large survey over
    several tasks and merge small ones, so no task writes a whole large
    country and no survey leaves a swarm of tiny files.  Rows whose surveys lie
    together already (``gathered``) are written where they are.
    """
    rows = df if gathered else df.hint("rebalance", *PARTITION_COLUMNS)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(*PARTITION_COLUMNS).parquet(path))


class SurveyRun:
    """One survey-preparation run over the input tables into an output folder."""

    def __init__(self, spark: SparkSession, tables: Tables, out: str, finished_materials: bool = False,
                 education_thresholds=K.EDUCATION_THRESHOLDS):
        self.spark = spark
        self.t = tables
        self.out = out.rstrip("/")
        self.schemas: dict = {}
        self.run_id = uuid.uuid4().hex[:12]
        self.finished_materials = finished_materials
        self.thresholds = education_thresholds
        self.log: DataFrame | None = None
        self.added: DataFrame | None = None

    # -- stages -------------------------------------------------------------

    def _stage_persons(self, registry: DataFrame) -> DataFrame:
        """Land the complete persons of the chosen, not yet registered person files once, as Parquet."""
        registered = C.registered_flags(CP.latest(self.t), registry).filter("registered = 1").select("stem")
        chosen = CP.resolved(self.t).filter(F.col("person_file").isNotNull()).join(registered, "stem", "left_anti").select(
            F.col("person_file").alias("source_file")).distinct()
        # Landed, so that its few rows are broadcast and the person rows stay where they are read.
        chosen = broadcast_if_small(landed(self.spark, chosen, "chosen-files"))
        return self._staged(P.complete(self.t).join(chosen, "source_file", "left_semi"), "persons")

    def _staged(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self.out}/_staging/run={self.run_id}/{name}"
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.parquet(path)

    def _write_log(self, checks: SurveyChecks) -> DataFrame:
        path = f"{self.out}/failures/run={self.run_id}"
        table = checks.table()
        table.write.mode("overwrite").parquet(f"{self.out}/_staging/run={self.run_id}/checks")
        table = self.spark.read.parquet(f"{self.out}/_staging/run={self.run_id}/checks")
        table.filter(F.col("check").isNotNull()).select("sid", "code", "year", "survname", "check", "detail") \
            .coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        return table

    def _names(self) -> DataFrame:
        names = C.country_names(C.spat_rows(self.t.survey_catalog), self.t.price_factors)
        return R.fix_country_names(names)

    def person_table(self, staged: DataFrame, published: DataFrame) -> DataFrame:
        files = published.select(F.col("person_file").alias("source_file"), F.col("code").alias("_code"),
                                 F.col("year").alias("_year"), "spat_file")
        persons = staged.join(files.drop("spat_file"), "source_file")
        area = conform.trim_area(self.t.area_module).join(
            files.select(F.col("spat_file").alias("source_file")), "source_file", "left_semi")
        # Gathered by survey for writing before the derived columns make the rows twice as wide.
        df = conform.attach_area(persons, area).hint("rebalance", "_code", "_year")
        df = derive.person_flags(df, self.thresholds, self.finished_materials)
        df = derive.attach_price_factors(df, self.t.price_factors)
        df = derive.labor_income_per_capita(derive.wages_per_capita(derive.poverty_flags(derive.welfare_ppp(df))))
        df = conform.interview_dates(df)
        df = df.withColumn("code", F.col("_code")).withColumn("year", F.col("_year"))
        return df.join(self._names(), "code", "left")

    def household_table(self, households: DataFrame, published: DataFrame) -> DataFrame:
        files = published.select(F.col("person_file").alias("source_file"), F.col("code").alias("_code"),
                                 F.col("year").alias("_year"), "spat_file")
        area = conform.trim_area(self.t.area_module).join(
            files.select(F.col("spat_file").alias("source_file")), "source_file", "left_semi")
        # Prices are matched by the household's own code and year, so those of the area rows stay out.
        hh = conform.attach_area(households.join(files.drop("spat_file"), "source_file"), area.drop("code", "year"))
        hh = hh.hint("rebalance", "_code", "_year")
        hh = household.with_adult_education(hh, self.thresholds)
        # Labour and sector codes of a household are those of its head.
        hh = derive.dwelling_flags(derive.sector_flags(derive.labor_status_flags(hh)))
        if self.finished_materials:
            hh = derive.finished_material_flags(hh)
        hh = household.full_outcomes(hh, self.t.price_factors)
        hh = conform.interview_dates(hh)
        hh = hh.withColumn("code", F.col("_code")).withColumn("year", F.col("_year"))
        return hh.join(self._names(), "code", "left")

    def published(self, table: str) -> DataFrame:
        """A table this run wrote; it is empty, with all its columns, if no survey was ever published."""
        schema = self.schemas[table]
        names = [c for c in schema.names if c not in ("code", "year")]
        return self.spark.read.schema(schema).parquet(f"{self.out}/{table}").select(*names, "code", "year")

    def write_availability(self, table: str) -> None:
        """Per survey and column of a published table, whether the column holds any usable value.

        A partitioned table has one schema for all surveys, so a survey's empty
        columns stay in its partition as NULL; readers drop them using this
        table.  Only this run's surveys are recomputed.
        """
        df = self.published(table).join(
            self.log.filter(F.col("check").isNull()).select("code", "year"), ["code", "year"], "left_semi")
        keyed = df.withColumn("survey", F.concat_ws("_", "code", F.col("year").cast("string")))
        avail = conform.column_availability(keyed, by="survey", skip=("survey",))
        avail = avail.withColumn("code", F.substring_index("survey", "_", 1)).withColumn(
            "year", F.substring_index("survey", "_", -1).cast("int")).drop("survey")
        write_partitioned(avail, f"{self.out}/availability/{table}")

    def _conform_types(self, columns: list[tuple[str, str]]) -> DataFrame | None:
        """Bring both modules to the dictionary's types; returns the surveys with a value that does not fit, and its column.

        Only columns stored in another type are converted.  If there are none, nothing is scanned.
        """
        types = K.INPUT_TYPES | dict(columns)
        types |= {alias: types[primary] for primary, alias in K.ALIASES if primary in types}
        found = []
        for table in ("persons", "area_module"):
            rows, converted = conform.fit_types(getattr(self.t, table), types)
            if converted:
                found.append(rows.where("_misfit IS NOT NULL").select(file_stem(F.col("source_file")).alias("stem"), "_misfit"))
                self.t.overrides[table] = rows.drop("_misfit")
        return reduce(DataFrame.union, found).groupBy("stem").agg(F.min("_misfit").alias("column_name")) if found else None

    # -- the run ------------------------------------------------------------

    def run(self, register: bool = True) -> DataFrame:
        """Publish every passing survey and return the registry rows this run adds."""
        previous = R.current(self.spark, self.out, self.t.survey_registry)
        columns = dictionary_columns(self.t.variable_list)
        misfits = self._conform_types(columns)
        staged = self._stage_persons(previous)
        households = self._staged(household.rollup(staged), "households")
        checks = SurveyChecks(self.t, persons_complete=staged, registry=previous, misfits=misfits, households=households)
        self.log = self._write_log(checks)
        published = self.log.filter(F.col("check").isNull())

        outputs = {
            "persons": conform_to_dictionary(self.person_table(staged, published), columns),
            "households": conform_to_dictionary(self.household_table(households, published), columns, keep=()),
        }
        for table, rows in outputs.items():
            self.schemas[table] = rows.schema
            write_partitioned(rows, f"{self.out}/{table}", gathered=True)
            self.write_availability(table)
        cells, _ = cells_for_surveys(published.select("code", "year").distinct(), self.t.h3_cells)
        write_partitioned(cells, f"{self.out}/cells")
        self.t.variable_list.coalesce(1).write.mode("overwrite").parquet(f"{self.out}/dictionary")

        # A person with several price-factor rows is published once for each, so written rows are what counts.
        written = self.published("persons").groupBy("code", "year").agg(F.count("*").alias("ind_obs"))
        counted = published.drop("ind_obs").join(written, ["code", "year"], "left")
        self.added = R.observation_rows(counted, self._names())
        if register:
            R.register(self.spark, self.out, self.t.survey_registry, self.added)
        return self.added


def location_cells(spark: SparkSession, tables: Tables, out: str) -> tuple[DataFrame, DataFrame]:
    """Cell rows of every GMD survey in the registry under ``out``, and the surveys without a single file."""
    reg = R.current(spark, out, tables.survey_registry)
    surveys = reg.filter(F.col("source") == K.SOURCE_TAG).select("code", "year").distinct()
    rows, matches = cells_for_surveys(surveys, tables.h3_cells)
    return rows, matches.filter(F.col("status") != "ok")


# ---------------------------------------------------------------------------
# Jobs.  Each writes a fresh output folder under ``out_root`` and returns what it wrote.
# ---------------------------------------------------------------------------


def _run(spark: SparkSession, root: str, out: str | None) -> SurveyRun:
    out = out or new_run_dir(spark, "surveys")
    run = SurveyRun(spark, Tables(spark, root), out)
    run.run()
    return run


def prepare_surveys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run survey preparation end to end and return the registry rows added."""
    return _run(spark, root, out).added


def publish_person_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The published person table of all surveys that pass every check."""
    run = _run(spark, root, out)
    return run.published("persons")


def publish_household_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The published household table of all surveys that pass every check."""
    run = _run(spark, root, out)
    return run.published("households")


def update_survey_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The registry after a run: earlier rows, then the run's rows, names fixed."""
    run = _run(spark, root, out)
    return R.latest_version(spark, run.out)


def publish_location_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """After the survey run, the cell rows of each registered survey's single cell file."""
    run = _run(spark, root, out)
    rows, unmatched = location_cells(spark, run.t, run.out)
    write_partitioned(rows, f"{run.out}/location_cells")
    unmatched.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{run.out}/location_cells_log")
    return spark.read.parquet(f"{run.out}/location_cells").select("source_path", "code", "year", "loc_id", "h3_7")


def read_survey(spark: SparkSession, out: str, code: str, year: int, table: str = "persons") -> DataFrame:
    """One published survey without its empty columns; only its partition and these columns are scanned."""
    this = (F.col("code") == code) & (F.col("year") == year)
    used = {r[0] for r in spark.read.parquet(f"{out}/availability/{table}").where(this & (F.col("has_data") == 1)).select("column_name").collect()}
    rows = spark.read.parquet(f"{out}/{table}").where(this)
    return rows.select(*[c for c in rows.columns if c in used or c in PARTITION_COLUMNS])


def export_files(persons: DataFrame, out: str, compression: str = "none") -> DataFrame:
    """Write one JSON-lines file per survey under `out`, without the columns that are empty there, and list its columns.

    `filled` counts the rows with a usable value: not NULL, and for text not empty.  A file's columns are those that its
    lines name, so NULLs are left out by themselves; text that is empty in a whole survey is taken out first.  Rows are gathered
    before they become lines, which are many times as long.
    """
    keys = list(PARTITION_COLUMNS)
    usable = {c: F.col(c).isNotNull() & (F.col(c) != "" if kind == "string" else F.lit(True)) for c, kind in persons.dtypes}
    names = [c for c in persons.columns if c not in keys]
    counts = persons.groupBy(*keys).agg(F.count("*").alias("_rows"), *[F.count_if(usable[c]).alias(c) for c in names])
    columns = counts.select(*keys, *names, *[F.col("_rows").alias(f"_{k}") for k in keys]).unpivot(
        keys, names + [f"_{k}" for k in keys], "column_name", "filled").where("filled > 0")
    columns = columns.withColumn("column_name", F.when(F.col("column_name").isin(*[f"_{k}" for k in keys]), F.substring("column_name", 2, 9)).otherwise(F.col("column_name")))
    texts = [c for c, kind in persons.dtypes if kind == "string" and c not in keys]
    held = counts.select(*keys, F.array_compact(F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in texts])).alias("_held"))
    value = lambda c: F.when(F.array_contains("_held", c), F.col(c)).alias(c) if c in texts else F.col(c)
    held = broadcast_if_small(landed(persons.sparkSession, held, "columns-held"))
    gathered = persons.join(held, keys).repartition(*keys).sortWithinPartitions(*keys)
    lines = gathered.select(*keys, F.to_json(F.struct(*[value(c) for c in persons.columns])).alias("value"))
    lines.write.partitionBy(*keys).option("compression", compression).text(out)
    return columns


def export_survey_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One person file per published survey with only the columns that hold data, and the list of these columns."""
    run = _run(spark, root, None)
    return export_files(run.published("persons"), out or new_run_dir(spark, "survey-files"), compression="gzip")


def resume_survey_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Finish a stopped run in ``out``: registered surveys are skipped, partial outputs replaced."""
    run = SurveyRun(spark, Tables(spark, root), out)
    return run.run()


# ---------------------------------------------------------------------------
# The registry rows a run adds stated in SQL, for the tests
# ---------------------------------------------------------------------------

ADDED_SURVEYS_SQL = "WITH" + P.HARMONISED_PERSONS_CTE + """,
published AS (
  SELECT DISTINCT stem, code, year, survname, person_file FROM (""" + CP.RESOLVE_SURVEY_MODULES_SQL + """)
  WHERE stem NOT IN (SELECT sid FROM (""" + FAILED_CHECKS_SQL + """))
),
counts AS (
  SELECT p.source_file, 'ind' AS level, count(*) AS obs FROM complete p
  LEFT JOIN area_module a ON a.source_file = p.sid || 'SPAT.dta' AND a.hhid = p.hhid
  LEFT JOIN price_factors f ON f.code = p.code AND f.year = p.year AND f.survname = p.survname
    AND f.datalevel = CASE WHEN p.code IN ('CHN', 'IND') THEN p.urban ELSE 2 END
  GROUP BY p.source_file
  UNION ALL
  SELECT source_file, 'hh', households FROM (""" + DUPLICATE_HOUSEHOLD_GATE_SQL + """)
)
SELECT CASE WHEN p.code = 'CIV' THEN 'Côte d`Ivoire' ELSE n.countryname END AS countryname, p.code, p.year, p.survname,
  l.level, CAST(coalesce(c.obs, 0) AS BIGINT) AS obs, 'GMD' AS source
FROM published p CROSS JOIN (VALUES ('ind'), ('hh')) l(level)
LEFT JOIN (""" + CP.SURVEY_COUNTRY_NAMES_SQL + """) n ON n.code = p.code
LEFT JOIN counts c ON c.source_file = p.person_file AND c.level = l.level"""
