"""Location jobs: cell boundaries, dissolved outlines and polygons, and interview dates.

Locations are ``(code, year, loc_id)`` of the cell modules.  Polygons are
built from cell edges (see ``operators.spatial``); Fiji is left out by default
because its cells straddle the 180th meridian, where planar dissolving breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.joins import broadcast_if_small
from ..operators import catalog as C
from ..operators import conform, spatial
from ..session import new_run_dir
from ..sources.tables import Tables
from . import persons as P
from . import publish
from . import weather as WP


def cell_boundary_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Each cell row with the (lon, lat) vertices of its boundary."""
    t = Tables(spark, root)
    return spatial.with_vertices(t.h3_cells, t.cell_boundaries).select(
        "source_path", "code", "year", "loc_id", "h3_7", "n_vertices", "vertices")


def antimeridian_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose boundary spans more than 180 degrees of longitude."""
    b = spatial.boundaries(Tables(spark, root).cell_boundaries)
    b = b.withColumn("span", spatial.longitude_span(F.col("vertices")))
    return b.filter(F.col("span") > 180).select("h3_7", "span")


def location_cell_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells, outline edges and area of the union of each location's cells."""
    t = Tables(spark, root)
    return spatial.outlines(t.h3_cells, t.cell_boundaries, K.EXCLUDED_POLYGON_CODES)


def location_connected_parts(spark: SparkSession, root: str) -> DataFrame:
    """Separate pieces, outline rings and holes of each location's union of cells."""
    t = Tables(spark, root)
    return spatial.part_counts(t.h3_cells, t.cell_boundaries, K.EXCLUDED_POLYGON_CODES)


def location_polygons(spark: SparkSession, root: str) -> DataFrame:
    """The union of each location's cells as POLYGON or MULTIPOLYGON text."""
    t = Tables(spark, root)
    return spatial.polygons(t.h3_cells, t.cell_boundaries, K.EXCLUDED_POLYGON_CODES)


def dateline_location_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Polygons of the locations that the other jobs leave out, cut at the 180th meridian."""
    t = Tables(spark, root)
    return spatial.meridian_polygons(t.h3_cells, t.cell_shapes, K.EXCLUDED_POLYGON_CODES)


def interview_dates_by_location(t: Tables, exclude=K.EXCLUDED_POLYGON_CODES) -> DataFrame:
    """Per location and urban value, the distinct interview dates joined as text."""
    cells = t.h3_cells.filter(~F.col("code").isin(*exclude))
    locations = cells.select(*spatial.LOCATION_KEYS).distinct()
    persons = P.complete(t).withColumn("_code", F.col("code")).withColumn("_year", F.col("year"))
    joined = conform.attach_area(persons, conform.trim_area(t.area_module))
    dated = conform.interview_dates(joined).filter(F.col("loc_id").isNotNull())
    dated = dated.withColumn("code", F.col("_code")).withColumn("year", F.col("_year"))
    per = dated.groupBy(*spatial.LOCATION_KEYS, "urban").agg(
        F.array_sort(F.collect_set(F.date_format("int_date", "yyyy-MM-dd"))).alias("_d"))
    per = per.select(*spatial.LOCATION_KEYS, "urban",
                     F.when(F.size("_d") > 0, F.array_join("_d", ", ")).alias("int_dates"))
    return locations.join(per, list(spatial.LOCATION_KEYS), "left")


def location_interview_dates(spark: SparkSession, root: str) -> DataFrame:
    """For every location, the distinct interview dates of its urban and of its rural households."""
    return interview_dates_by_location(Tables(spark, root))


def registered_cells(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Cell rows of every registered survey with a single cell file, as `name` (code_year), and all surveys' match status."""
    surveys = t.survey_registry.select("code", "year").distinct()
    matches = C.match_cell_files(surveys, t.h3_cells)
    files = matches.where("status = 'ok'").select("source_path", C.survey_key(F.col("code"), F.col("year")).alias("name"))
    return t.h3_cells.join(files, "source_path"), matches


def located(t: Tables, cells: DataFrame, cell_boundaries: DataFrame) -> DataFrame:
    """Dissolved polygon and interview dates of each location among `cells`, one row per urban value of its households."""
    keys = list(spatial.LOCATION_KEYS)
    dates = interview_dates_by_location(t).join(cells.select(*keys).distinct(), keys, "left_semi")
    return spatial.polygons(cells, cell_boundaries, K.EXCLUDED_POLYGON_CODES).join(dates, keys, "left")


def prepare_locations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish cell rows and location polygons with interview dates for the surveys in the registry."""
    t = Tables(spark, root)
    out = out or new_run_dir(spark, "locations")
    rows, matches = registered_cells(t)
    rows = rows.drop("name")
    publish.write_partitioned(rows, f"{out}/location_cells")
    matches.where("status != 'ok'").coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/location_cells_log")
    cells = spark.read.schema(rows.schema).parquet(f"{out}/location_cells")
    found = located(t, cells, t.cell_boundaries)
    publish.write_partitioned(found, f"{out}/locations")
    return spark.read.schema(found.schema).parquet(f"{out}/locations").select(*found.columns)


def write_outputs(spark: SparkSession, rows: DataFrame, skipped: DataFrame, path: str) -> DataFrame:
    """Write rows in one folder per `name`, but for skipped names, whose folders stay; returns rows per name written."""
    rows = rows.join(skipped, "name", "left_anti")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("name").parquet(path)
    written = spark.read.schema(rows.schema).parquet(path).groupBy("name").agg(F.count("*").alias("n_rows"))
    return written.join(skipped, "name", "left_anti")


def missing_outputs(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the cell, location and weather outputs that no earlier run has published; one row per output written.

    A survey is complete once both its cells (`_H3`) and its locations (`_LOC`) are published, a country once its
    weather is.  Complete ones are left out before anything is dissolved or copied.
    """
    done = broadcast_if_small(t.published_outputs.select("name").distinct())
    kind = F.regexp_extract("name", "_(H3|LOC)$", 0)
    survey = done.where(kind != "").groupBy(F.regexp_replace("name", "_(H3|LOC)$", "").alias("survey")).count().where("count = 2")
    complete = survey.select(F.explode(F.array(*[F.concat("survey", F.lit(k)) for k in ("_H3", "_LOC")])).alias("name"))
    complete = broadcast_if_small(complete)

    cells = registered_cells(t)[0].withColumn("name", F.concat("name", F.lit("_H3")))
    counts = [write_outputs(spark, cells, complete, f"{out}/cells")]
    cells = spark.read.schema(cells.schema).parquet(f"{out}/cells").join(complete, "name", "left_anti")

    keys = list(spatial.LOCATION_KEYS)
    names = cells.select(*keys, F.regexp_replace("name", "_H3$", "_LOC").alias("name")).distinct()
    places = located(t, cells.drop("name"), t.cell_shapes).join(names, keys)
    counts.append(write_outputs(spark, places, complete, f"{out}/locations"))

    weather = WP.staged_weather(t).withColumn("name", F.concat("code", F.lit("_weather")))
    counts.append(write_outputs(spark, weather, done, f"{out}/weather"))
    return counts[0].union(counts[1]).union(counts[2])


def publish_missing_outputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish locations and weather without overwriting: what is published already is skipped and stays untouched."""
    return missing_outputs(spark, Tables(spark, root), out or new_run_dir(spark, "outputs"))


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests
# ---------------------------------------------------------------------------

VERTICES_CTE = r"""
parsed AS (
  SELECT h3_7, list_transform(
      string_split_regex(regexp_extract(wkt, '\(\(\s*(.*?)\s*\)\)', 1), '\s*,\s*'),
      lambda p: {'lon': CAST(string_split_regex(trim(p), '\s+')[1] AS DOUBLE),
            'lat': CAST(string_split_regex(trim(p), '\s+')[2] AS DOUBLE)}) AS pts
  FROM cell_boundaries
),
bounds AS (
  SELECT h3_7, CASE WHEN len(pts) > 1 AND pts[1] = pts[len(pts)] THEN pts[1:len(pts) - 1] ELSE pts END AS vertices
  FROM parsed
)"""

CELL_BOUNDARY_VERTICES_SQL = "WITH" + VERTICES_CTE + """
SELECT c.source_path, c.code, c.year, c.loc_id, c.h3_7, CAST(len(b.vertices) AS INTEGER) AS n_vertices, b.vertices
FROM h3_cells c LEFT JOIN bounds b ON b.h3_7 = c.h3_7"""

ANTIMERIDIAN_CELLS_SQL = "WITH" + VERTICES_CTE + """
SELECT h3_7, list_max(list_transform(vertices, lambda v: v.lon)) - list_min(list_transform(vertices, lambda v: v.lon)) AS span
FROM bounds
WHERE list_max(list_transform(vertices, lambda v: v.lon)) - list_min(list_transform(vertices, lambda v: v.lon)) > 180"""

LOCATION_CELL_OUTLINES_SQL = "WITH" + VERTICES_CTE + """,
locs AS (SELECT DISTINCT code, year, loc_id FROM h3_cells WHERE code <> 'FJI'),
lc AS (
  SELECT DISTINCT c.code, c.year, c.loc_id, c.h3_7 FROM h3_cells c WHERE c.code <> 'FJI'
),
lcv AS (SELECT lc.*, b.vertices FROM lc JOIN bounds b ON b.h3_7 = lc.h3_7),
edges AS (
  SELECT code, year, loc_id, h3_7, vertices[i] AS a, vertices[(i % len(vertices)) + 1] AS b
  FROM (SELECT *, generate_subscripts(vertices, 1) AS i FROM lcv)
),
keyed AS (SELECT *, least(a, b) AS ka, greatest(a, b) AS kb FROM edges),
shared AS (
  SELECT k.*, count(*) OVER (PARTITION BY code, year, loc_id, ka, kb) AS n FROM keyed k
),
areas AS (
  SELECT code, year, loc_id, h3_7, abs(sum(a.lon * b.lat - b.lon * a.lat) / 2) AS area
  FROM edges GROUP BY code, year, loc_id, h3_7
),
per_loc AS (
  SELECT code, year, loc_id, count(*) AS n_cells, sum(area) AS area FROM areas GROUP BY code, year, loc_id
),
perim AS (SELECT code, year, loc_id, count(*) FILTER (WHERE n = 1) AS perimeter_edges FROM shared
          GROUP BY code, year, loc_id)
SELECT l.code, l.year, l.loc_id, coalesce(p.n_cells, 0) AS n_cells, coalesce(e.perimeter_edges, 0) AS perimeter_edges,
  p.area
FROM locs l LEFT JOIN per_loc p USING (code, year, loc_id) LEFT JOIN perim e USING (code, year, loc_id)"""

LOCATION_INTERVIEW_DATES_SQL = "WITH" + P.AREA_JOINED_CTE + """,
dated AS (
  SELECT *, CASE WHEN int_year IS NOT NULL AND int_month IS NOT NULL THEN
      try_cast(lpad(CAST(int_year AS VARCHAR), 4, '0') || '-' || lpad(CAST(int_month AS VARCHAR), 2, '0') || '-'
               || lpad(CAST(coalesce(int_day, 1) AS VARCHAR), 2, '0') AS DATE) END AS int_date
  FROM area_joined WHERE loc_id IS NOT NULL
),
locs AS (SELECT DISTINCT code, year, loc_id FROM h3_cells WHERE code <> 'FJI'),
per AS (
  SELECT code, year, loc_id, urban,
    string_agg(DISTINCT strftime(int_date, '%Y-%m-%d'), ', ' ORDER BY strftime(int_date, '%Y-%m-%d')) AS int_dates
  FROM dated GROUP BY code, year, loc_id, urban
)
SELECT l.code, l.year, l.loc_id, p.urban, p.int_dates FROM locs l LEFT JOIN per p USING (code, year, loc_id)"""

MISSING_OUTPUTS_SQL = """
WITH surveys AS (SELECT DISTINCT code, year, code || '_' || CAST(year AS VARCHAR) AS name FROM survey_registry),
files AS (
  SELECT s.name, min(c.source_path) AS source_path FROM surveys s
  JOIN (SELECT DISTINCT source_path, regexp_extract(source_path, '([^/]*)$', 1) AS base FROM h3_cells) c
    ON starts_with(c.base, s.name) AND ends_with(c.base, '_H3.dta') AND length(c.base) > length(s.name || '_H3.dta')
  GROUP BY s.name HAVING count(*) = 1
),
missing AS (
  SELECT * FROM files WHERE NOT (name || '_H3' IN (SELECT name FROM published_outputs)
                                 AND name || '_LOC' IN (SELECT name FROM published_outputs))
),
places AS (SELECT DISTINCT m.name, c.code, c.year, c.loc_id FROM missing m JOIN h3_cells c USING (source_path)),
dates AS (""" + LOCATION_INTERVIEW_DATES_SQL + """)
SELECT m.name || '_H3' AS name, count(*) AS n_rows FROM missing m JOIN h3_cells c USING (source_path) GROUP BY m.name
UNION ALL
SELECT p.name || '_LOC', count(*) FROM places p JOIN dates d USING (code, year, loc_id) GROUP BY p.name
UNION ALL
SELECT code || '_weather', count(*) FROM (""" + WP.STAGED_WEATHER_SQL + """)
WHERE code || '_weather' NOT IN (SELECT name FROM published_outputs) GROUP BY code"""
