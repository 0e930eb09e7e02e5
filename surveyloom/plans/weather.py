"""Weather jobs: staging monthly weather per surveyed country and joining it to locations.

Weather rows grow with cells times months and dwarf every other table, so
they are only ever filtered by a file table (broadcast after a size check) or
joined on the cell id and then aggregated; they are never gathered per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import base_name
from ..functions.joins import broadcast_if_small
from ..session import new_run_dir
from ..sources.tables import Tables
from . import catalog as CP

MONTHLY_INDICES = ("haz_t", "haz_tx", "haz_tx35", "haz_r", "haz_rx5day", "haz_mrsos", "haz_spi6", "haz_spei6")
EXPOSURE_INDICES = ("haz_t", "haz_tx35", "haz_r")


def staged_weather(t: Tables) -> DataFrame:
    files = CP.weather_file_choice(t.weather_files, t.survey_registry).filter(F.col("keep") == 1)
    files = broadcast_if_small(files.select(F.col("file_path").alias("source_file"), "code"))
    return t.weather_monthly.join(files, "source_file").select("code", "source_file", "h3", "timestamp",
                                                               *K.WEATHER_INDICES)


def stage_weather(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Republish weather rows of qualifying files, partitioned by country, with the variable list."""
    t = Tables(spark, root)
    out = out or new_run_dir(spark, "weather")
    # Source files hold one country each, so rows are written from the scan without a shuffle.
    (staged_weather(t).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("code").parquet(f"{out}/weather"))
    t.variable_list.filter(F.col("weather") == 1).coalesce(1).write.mode("overwrite").parquet(f"{out}/weather_varlist")
    return spark.read.parquet(f"{out}/weather").select("code", "source_file", "h3", "timestamp", *K.WEATHER_INDICES)


def location_weather(cells: DataFrame, weather: DataFrame, indices=MONTHLY_INDICES,
                     months: DataFrame | None = None) -> DataFrame:
    """Mean of each index over a location's cells, per month, from files of the location's country.

    `months`, distinct (code, year, loc_id, timestamp) rows, keeps the months wanted before anything is averaged.
    """
    lc = cells.select("code", "year", "loc_id", F.col("h3_7").alias("h3")).distinct()
    w = weather.select("source_file", "h3", "timestamp", *indices)
    if months is not None:
        lc = lc.join(months, ["code", "year", "loc_id"])
    joined = w.join(lc, "h3" if months is None else ["h3", "timestamp"]).filter(base_name(F.col("source_file")).startswith(F.col("code")))
    return joined.groupBy("code", "year", "loc_id", "timestamp").agg(
        F.count_distinct("h3").alias("n_cells"), *[F.avg(c).alias(c) for c in indices])


def location_weather_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each weather index averaged over a location's cells, month by month."""
    t = Tables(spark, root)
    return location_weather(t.h3_cells, t.weather_monthly)


def interview_months(area: DataFrame) -> DataFrame:
    """Distinct households with the first day of their interview month; rows without a valid month are left out."""
    a = area.filter(F.col("int_year").isNotNull() & F.col("int_month").between(1, 12))
    month = F.try_to_date(F.format_string("%04d-%02d-01", F.col("int_year"), F.col("int_month")), "yyyy-MM-dd")
    return a.select("source_file", "code", "year", "hhid", "loc_id", month.alias("timestamp")).distinct()


def household_weather_at_interview(spark: SparkSession, root: str) -> DataFrame:
    """Each household with its location's weather in its interview month."""
    t = Tables(spark, root)
    hh = interview_months(t.area_module)
    lw = location_weather(t.h3_cells, t.weather_monthly, ("haz_t", "haz_tx35", "haz_r", "haz_spi6"),
                          hh.select("code", "year", "loc_id", "timestamp").distinct())
    out = hh.join(lw.drop("n_cells"), ["code", "year", "loc_id", "timestamp"], "left")
    return out.select("source_file", "code", "year", "hhid", "loc_id", "timestamp", "haz_t", "haz_tx35", "haz_r",
                      "haz_spi6")


def exposure(monthly: DataFrame, wanted: DataFrame, indices=EXPOSURE_INDICES, months: int = 12) -> DataFrame:
    """Weather over the `months` months up to each wanted location-month, and its gap to the location's long-run mean.

    Wanted months join the location's series as rows without weather, so one window pass over a location's
    months, a few hundred rows, gives both means.  A month without weather rows is not counted.
    """
    keys = ["code", "year", "loc_id"]
    series = monthly.select(*keys, "timestamp", *indices, F.lit(1).alias("seen")).unionByName(
        wanted.select(*keys, "timestamp"), allowMissingColumns=True)
    series = series.withColumn("month_no", F.year("timestamp") * 12 + F.month("timestamp"))
    place = Window.partitionBy(*keys)
    recent = place.orderBy("month_no").rangeBetween(1 - months, 0)
    means = {f"{c}_{months}m": F.avg(c).over(recent) for c in indices}
    gaps = {f"{c}_dev": F.avg(c).over(recent) - F.avg(c).over(place) for c in indices}
    found = series.withColumns({"months": F.count("seen").over(recent), **means, **gaps})
    return found.filter("seen IS NULL").select(*keys, "timestamp", "months", *means, *gaps)


def household_weather_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each household's weather over the year up to its interview, and how far it lies from what is usual there."""
    t = Tables(spark, root)
    hh = interview_months(t.area_module)
    wanted = hh.select("code", "year", "loc_id", "timestamp").distinct()
    cells = t.h3_cells.join(wanted, ["code", "year", "loc_id"], "left_semi")
    found = exposure(location_weather(cells, t.weather_monthly, EXPOSURE_INDICES), wanted)
    out = hh.join(found, ["code", "year", "loc_id", "timestamp"], "left").withColumn("months", F.coalesce("months", F.lit(0)))
    return out.select("source_file", "code", "year", "hhid", "loc_id", "timestamp", "months",
                      *[f"{c}_12m" for c in EXPOSURE_INDICES], *[f"{c}_dev" for c in EXPOSURE_INDICES])


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests
# ---------------------------------------------------------------------------

STAGED_WEATHER_SQL = """
WITH files AS (
  SELECT file_path, substr(regexp_extract(file_path, '([^/]*)$', 1), 1, 3) AS code FROM weather_files
  WHERE ends_with(file_path, '.parquet') AND file_bytes < 524288000
    AND substr(regexp_extract(file_path, '([^/]*)$', 1), 1, 3) IN (SELECT code FROM survey_registry)
)
SELECT f.code, w.* FROM weather_monthly w JOIN files f ON f.file_path = w.source_file"""

LOCATION_WEATHER_CTE = """
lc AS (SELECT DISTINCT code, year, loc_id, h3_7 AS h3 FROM h3_cells),
lw AS (
  SELECT l.code, l.year, l.loc_id, w.timestamp, count(DISTINCT w.h3) AS n_cells,
    avg(haz_t) AS haz_t, avg(haz_tx) AS haz_tx, avg(haz_tx35) AS haz_tx35, avg(haz_r) AS haz_r,
    avg(haz_rx5day) AS haz_rx5day, avg(haz_mrsos) AS haz_mrsos, avg(haz_spi6) AS haz_spi6,
    avg(haz_spei6) AS haz_spei6
  FROM weather_monthly w JOIN lc l ON l.h3 = w.h3
  WHERE starts_with(regexp_extract(w.source_file, '([^/]*)$', 1), l.code)
  GROUP BY l.code, l.year, l.loc_id, w.timestamp
)"""

LOCATION_WEATHER_MONTHLY_SQL = "WITH" + LOCATION_WEATHER_CTE + " SELECT * FROM lw"

INTERVIEW_MONTHS_CTE = """
hh AS (
  SELECT DISTINCT source_file, code, year, hhid, loc_id, make_date(int_year, int_month, 1) AS timestamp
  FROM area_module WHERE int_year IS NOT NULL AND int_month BETWEEN 1 AND 12
)"""

HOUSEHOLD_WEATHER_AT_INTERVIEW_SQL = "WITH" + LOCATION_WEATHER_CTE + "," + INTERVIEW_MONTHS_CTE + """
SELECT h.source_file, h.code, h.year, h.hhid, h.loc_id, h.timestamp, lw.haz_t, lw.haz_tx35, lw.haz_r, lw.haz_spi6
FROM hh h LEFT JOIN lw USING (code, year, loc_id, timestamp)"""

HOUSEHOLD_WEATHER_EXPOSURE_SQL = "WITH" + LOCATION_WEATHER_CTE + "," + INTERVIEW_MONTHS_CTE + """,
usual AS (
  SELECT code, year, loc_id, avg(haz_t) AS haz_t, avg(haz_tx35) AS haz_tx35, avg(haz_r) AS haz_r
  FROM lw GROUP BY code, year, loc_id
),
recent AS (
  SELECT h.code, h.year, h.loc_id, h.timestamp, count(*) AS months,
    avg(lw.haz_t) AS haz_t, avg(lw.haz_tx35) AS haz_tx35, avg(lw.haz_r) AS haz_r
  FROM (SELECT DISTINCT code, year, loc_id, timestamp FROM hh) h
  JOIN lw ON lw.code = h.code AND lw.year = h.year AND lw.loc_id = h.loc_id
    AND lw.timestamp <= h.timestamp AND lw.timestamp > h.timestamp - INTERVAL 12 MONTH
  GROUP BY ALL
)
SELECT h.source_file, h.code, h.year, h.hhid, h.loc_id, h.timestamp, coalesce(r.months, 0) AS months,
  r.haz_t AS haz_t_12m, r.haz_tx35 AS haz_tx35_12m, r.haz_r AS haz_r_12m,
  r.haz_t - u.haz_t AS haz_t_dev, r.haz_tx35 - u.haz_tx35 AS haz_tx35_dev, r.haz_r - u.haz_r AS haz_r_dev
FROM hh h LEFT JOIN recent r USING (code, year, loc_id, timestamp) LEFT JOIN usual u USING (code, year, loc_id)"""
