"""Catalog jobs: which surveys and files a run works on.

The catalog, registry and file listings grow with the number of surveys and
files, not with the microdata, so these plans are small.  Where they meet the
microdata (files present in the person or area module) they reduce it to its
distinct file names first, which partial aggregation does per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import base_name
from ..functions.joins import broadcast_if_small
from ..operators import catalog as C
from ..sources.tables import Tables


def latest(t: Tables) -> DataFrame:
    return C.latest_versions(C.spat_rows(t.survey_catalog))


def resolved(t: Tables) -> DataFrame:
    return C.resolve_modules(latest(t), t.persons, t.area_module)


def spat_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of the area module in the GMD collection."""
    return C.spat_rows(Tables(spark, root).survey_catalog)


def latest_survey_versions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest master, then alternative, version per country and year, in run order."""
    return C.ordered(latest(Tables(spark, root)))


def resolve_survey_modules(spark: SparkSession, root: str) -> DataFrame:
    """Area file and person file (ALL, else GPWG) of each chosen survey."""
    return resolved(Tables(spark, root))


def survey_country_names(spark: SparkSession, root: str) -> DataFrame:
    """First country name the price-factor table gives each chosen country code."""
    t = Tables(spark, root)
    return C.country_names(C.spat_rows(t.survey_catalog), t.price_factors)


def skip_registered_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Chosen surveys marked 1 when their country and year are registered from GMD."""
    t = Tables(spark, root)
    return C.registered_flags(latest(t), t.survey_registry)


def cell_file_matches(spark: SparkSession, root: str) -> DataFrame:
    """Number of cell files matching each candidate survey's key, with a status."""
    t = Tables(spark, root)
    surveys = latest(t).select(F.col("country_code").alias("code"), F.col("survey_year").alias("year")).distinct()
    return C.match_cell_files(surveys, t.h3_cells).select("code", "year", "n_files", "status")


def weather_file_choice(files: DataFrame, registry: DataFrame, max_bytes: int = K.WEATHER_MAX_BYTES) -> DataFrame:
    """Parquet files under the size cap, with their country code and whether it was surveyed."""
    codes = broadcast_if_small(registry.select(F.col("code").alias("_rc")).distinct())
    f = files.filter(F.col("file_path").endswith(".parquet") & (F.col("file_bytes") < F.lit(max_bytes)))
    f = f.withColumn("code", F.substring(base_name(F.col("file_path")), 1, 3))
    out = f.join(codes, f["code"] == codes["_rc"], "left")
    return out.select("file_path", "code", "file_bytes", F.col("_rc").isNotNull().cast("int").alias("keep"))


def surveyed_weather_files(spark: SparkSession, root: str) -> DataFrame:
    """Weather files to stage: Parquet, under 500 MiB, of a country in the registry."""
    t = Tables(spark, root)
    return weather_file_choice(t.weather_files, t.survey_registry)


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests
# ---------------------------------------------------------------------------

SPAT_CATALOG_SQL = "SELECT * FROM survey_catalog WHERE collection = 'GMD' AND module = 'SPAT'"

LATEST_VERSIONS_CTE = """
spat AS (SELECT * FROM survey_catalog WHERE collection = 'GMD' AND module = 'SPAT'),
by_master AS (
  SELECT *, max(upper(vermast)) OVER w AS vm_max, count(vermast) OVER w AS n_vm, count(*) OVER w AS n_all
  FROM spat WINDOW w AS (PARTITION BY year, country)
),
masters AS (SELECT * FROM by_master WHERE n_vm = n_all AND upper(vermast) = vm_max),
by_alt AS (SELECT *, max(upper(veralt)) OVER (PARTITION BY year, country) AS va_max FROM masters),
latest AS (
  SELECT country, year, country_code, survey_year, survey_acronym, vermast, veralt, file_name,
         left(file_name, length(file_name) - 8) AS stem
  FROM by_alt WHERE upper(veralt) = va_max
)"""

LATEST_SURVEY_VERSIONS_SQL = "WITH" + LATEST_VERSIONS_CTE + " SELECT * FROM latest"

RESOLVED_MODULES_CTE = LATEST_VERSIONS_CTE + """,
person_files AS (SELECT DISTINCT source_file FROM persons),
area_files AS (SELECT DISTINCT source_file FROM area_module),
resolved AS (
  SELECT l.stem, l.country_code AS code, l.survey_year AS year, l.survey_acronym AS survname,
    s.source_file AS spat_file, coalesce(a.source_file, g.source_file) AS person_file,
    CASE WHEN a.source_file IS NOT NULL THEN 'ALL' WHEN g.source_file IS NOT NULL THEN 'GPWG' END AS module
  FROM latest l
  LEFT JOIN area_files s ON s.source_file = l.stem || 'SPAT.dta'
  LEFT JOIN person_files a ON a.source_file = l.stem || 'ALL.dta'
  LEFT JOIN person_files g ON g.source_file = l.stem || 'GPWG.dta'
)"""

RESOLVE_SURVEY_MODULES_SQL = "WITH" + RESOLVED_MODULES_CTE + " SELECT * FROM resolved"

SURVEY_COUNTRY_NAMES_SQL = """
WITH codes AS (SELECT DISTINCT country_code AS code FROM survey_catalog WHERE collection = 'GMD' AND module = 'SPAT'),
first_names AS (SELECT code, arg_min_null(countryname, line_no) AS countryname FROM price_factors GROUP BY code)
SELECT c.code, f.countryname FROM codes c LEFT JOIN first_names f ON c.code = f.code"""

REGISTERED_BODY = """,
registered AS (
  SELECT l.stem, l.country_code AS code, l.survey_year AS year, l.survey_acronym AS survname,
    CASE WHEN EXISTS (SELECT 1 FROM survey_registry r WHERE r.code = l.country_code AND r.year = l.survey_year
                      AND r.source = 'GMD') THEN 1 ELSE 0 END AS registered
  FROM latest l
)"""

REGISTERED_CTE = LATEST_VERSIONS_CTE + REGISTERED_BODY

SKIP_REGISTERED_SURVEYS_SQL = "WITH" + REGISTERED_CTE + " SELECT * FROM registered"

CELL_MATCHES_BODY = """,
cell_surveys AS (SELECT DISTINCT country_code AS code, survey_year AS year FROM latest),
cell_files AS (SELECT DISTINCT source_path, regexp_extract(source_path, '([^/]*)$', 1) AS base FROM h3_cells),
cell_matches AS (
  SELECT s.code, s.year, count(f.source_path) AS n_files,
    CASE count(f.source_path) WHEN 1 THEN 'ok' WHEN 0 THEN 'missing' ELSE 'ambiguous' END AS status
  FROM cell_surveys s LEFT JOIN cell_files f
    ON starts_with(f.base, s.code || '_' || CAST(s.year AS VARCHAR))
   AND length(f.base) > length(s.code || '_' || CAST(s.year AS VARCHAR) || '_H3.dta') AND ends_with(f.base, '_H3.dta')
  GROUP BY s.code, s.year
)"""

CELL_MATCHES_CTE = LATEST_VERSIONS_CTE + CELL_MATCHES_BODY

CELL_FILE_MATCHES_SQL = "WITH" + CELL_MATCHES_CTE + " SELECT * FROM cell_matches"

SURVEYED_WEATHER_FILES_SQL = """
SELECT file_path, substr(regexp_extract(file_path, '([^/]*)$', 1), 1, 3) AS code, file_bytes,
  CASE WHEN substr(regexp_extract(file_path, '([^/]*)$', 1), 1, 3) IN (SELECT code FROM survey_registry)
       THEN 1 ELSE 0 END AS keep
FROM weather_files
WHERE ends_with(file_path, '.parquet') AND file_bytes < 524288000"""
