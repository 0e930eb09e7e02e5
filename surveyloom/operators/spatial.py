"""Dissolving location cells into outlines, pieces and polygons.

Spark has no polygon union, so the union of a location's cells is built from
edges.  Every cell boundary is split into directed edges between consecutive
vertices.  An edge shared by two cells of the location (in either direction)
is interior; the others form the outline.  Neighbouring cells share vertex
text exactly, so edges are matched on the parsed coordinates.

* Pieces: cells joined by interior edges, grouped by connected components.
* Rings: outline edges joined at shared end points, grouped the same way.
* Polygons: each ring's edges are chained in order (one ring per group, so a
  group holds only one ring's edges), and rings are attached to the piece of
  the cells they bound: the piece's counter-clockwise ring is its shell, the
  clockwise ones its holes.

Connected components are computed with DataFrame joins (min-label propagation
with pointer jumping), spread over the cluster like any join, rather than by
gathering a location's graph in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from .graph import connected_components

LOCATION_KEYS = ("code", "year", "loc_id")


def parse_vertices(wkt: Column) -> Column:
    """``POLYGON ((lon lat, ...))`` text to an array of (lon, lat), without the closing point."""
    inner = F.regexp_extract(wkt, r"\(\(\s*(.*?)\s*\)\)", 1)
    points = F.transform(
        F.split(inner, r"\s*,\s*"),
        lambda p: F.struct(
            F.split(F.trim(p), r"\s+").getItem(0).cast("double").alias("lon"),
            F.split(F.trim(p), r"\s+").getItem(1).cast("double").alias("lat"),
        ),
    )
    n = F.size(points)
    closed = (n > 1) & (F.element_at(points, 1) == F.element_at(points, -1))
    return F.when(closed, F.slice(points, F.lit(1), n - 1)).otherwise(points)


def boundaries(cell_boundaries: DataFrame) -> DataFrame:
    return cell_boundaries.select("h3_7", parse_vertices(F.col("wkt")).alias("vertices"))


def with_vertices(cells: DataFrame, cell_boundaries: DataFrame) -> DataFrame:
    """Each cell row with its boundary vertices (NULL without a boundary row)."""
    b = boundaries(cell_boundaries)
    out = cells.join(b, "h3_7", "left")
    return out.withColumn("n_vertices", F.when(F.col("vertices").isNotNull(), F.size("vertices")).cast("int"))


def longitude_span(vertices: Column) -> Column:
    lons = F.transform(vertices, lambda v: v["lon"])
    return F.array_max(lons) - F.array_min(lons)


def location_cells(cells: DataFrame, cell_boundaries: DataFrame, exclude=("FJI",)) -> tuple[DataFrame, DataFrame]:
    """Locations (distinct keys) and their distinct cells that have a boundary."""
    kept = cells.filter(~F.col("code").isin(*exclude)) if exclude else cells
    locations = kept.select(*LOCATION_KEYS).distinct()
    lc = kept.select(*LOCATION_KEYS, "h3_7").distinct().join(boundaries(cell_boundaries), "h3_7")
    return locations, lc


def directed_edges(location_cells: DataFrame) -> DataFrame:
    """One row per cell edge: (keys, h3_7, a, b) with ``a -> b`` in boundary order, plus the undirected key."""
    v = F.col("vertices")
    pairs = F.transform(v, lambda x, i: F.struct(
        x.alias("a"), F.element_at(v, ((i + 1) % F.size(v)) + 1).alias("b")))
    e = location_cells.select(*LOCATION_KEYS, "h3_7", F.explode(pairs).alias("_e"))
    e = e.select(*LOCATION_KEYS, "h3_7", F.col("_e.a").alias("a"), F.col("_e.b").alias("b"))
    return e.withColumn("ka", F.least("a", "b")).withColumn("kb", F.greatest("a", "b"))


def classify_edges(edges: DataFrame) -> DataFrame:
    """Directed edges with ``shared``: how many of the location's cells hold the edge."""
    counts = edges.groupBy(*LOCATION_KEYS, "ka", "kb").agg(F.count(F.lit(1)).alias("shared"))
    return edges.join(counts, [*LOCATION_KEYS, "ka", "kb"])


def cell_areas(edges: DataFrame) -> DataFrame:
    """Planar shoelace area of each cell, in squared degrees."""
    cross = F.col("a.lon") * F.col("b.lat") - F.col("b.lon") * F.col("a.lat")
    return edges.groupBy(*LOCATION_KEYS, "h3_7").agg(F.abs(F.sum(cross) / 2).alias("area"))


def outlines(cells: DataFrame, cell_boundaries: DataFrame, exclude=("FJI",)) -> DataFrame:
    locations, lc = location_cells(cells, cell_boundaries, exclude)
    edges = classify_edges(directed_edges(lc))
    perim = edges.groupBy(*LOCATION_KEYS).agg(F.count_if(F.col("shared") == 1).alias("perimeter_edges"))
    area = cell_areas(edges).groupBy(*LOCATION_KEYS).agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("area").alias("area"))
    out = locations.join(area, list(LOCATION_KEYS), "left").join(perim, list(LOCATION_KEYS), "left")
    return out.select(
        *LOCATION_KEYS, F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce("perimeter_edges", F.lit(0)).cast("long").alias("perimeter_edges"), "area",
    )


# ---------------------------------------------------------------------------
# Connected components
# ---------------------------------------------------------------------------


# Joins the parts of a key; a control character, since location ids may hold any visible one.
SEPARATOR = "\u001f"


def _vertex_id(keys: Column, point: Column) -> Column:
    return F.concat_ws(SEPARATOR, keys, point["lon"].cast("string"), point["lat"].cast("string"))


def _location_id() -> Column:
    return F.concat_ws(SEPARATOR, F.col("code"), F.col("year").cast("string"), F.col("loc_id"))


def pieces_and_rings(location_cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(edges, cell pieces, outline edges with piece and ring labels) of every location.

    Links between cells and links between outline vertices never meet, so one search finds the components of both.
    """
    edges = classify_edges(directed_edges(location_cells)).withColumn("_loc", _location_id())
    cell_id = F.concat_ws(SEPARATOR, F.col("_loc"), F.col("h3_7"))
    touching = edges.filter(F.col("shared") == 2).groupBy("_loc", "ka", "kb").agg(
        F.min("h3_7").alias("_c1"), F.max("h3_7").alias("_c2"))
    links = touching.select(F.concat_ws(SEPARATOR, "_loc", "_c1").alias("src"), F.concat_ws(SEPARATOR, "_loc", "_c2").alias("dst"))
    outline = edges.filter(F.col("shared") == 1).withColumn("src", _vertex_id(F.col("_loc"), F.col("a"))).withColumn(
        "dst", _vertex_id(F.col("_loc"), F.col("b")))
    found = connected_components(edges.sparkSession, links.union(outline.select("src", "dst")), "src", "dst")
    # Only a cell without neighbours has no link; every outline vertex has one.
    pieces = edges.select(cell_id.alias("id")).distinct().join(found, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("label"))
    outline = outline.join(found.select(F.col("node").alias("src"), F.col("component").alias("ring")), "src")
    outline = outline.withColumn("_cell", cell_id).join(pieces.select(F.col("id").alias("_cell"), F.col("label").alias("piece")), "_cell")
    return edges, pieces, outline


def part_counts(cells: DataFrame, cell_boundaries: DataFrame, exclude=("FJI",)) -> DataFrame:
    locations, lc = location_cells(cells, cell_boundaries, exclude)
    _, pieces, outline = pieces_and_rings(lc)
    loc_of = F.substring_index(F.col("id"), SEPARATOR, 3)
    n_parts = pieces.groupBy(loc_of.alias("_loc")).agg(F.count_distinct("label").alias("parts"))
    n_rings = outline.groupBy("_loc").agg(F.count_distinct("ring").alias("rings"))
    out = locations.withColumn("_loc", _location_id()).join(n_parts, "_loc", "left").join(n_rings, "_loc", "left")
    parts = F.coalesce("parts", F.lit(0)).cast("long")
    rings = F.coalesce("rings", F.lit(0)).cast("long")
    return out.select(*LOCATION_KEYS, parts.alias("parts"), rings.alias("rings"), (rings - parts).alias("holes"))


# ---------------------------------------------------------------------------
# Polygons
# ---------------------------------------------------------------------------

_RING_SCHEMA = StructType([
    StructField("_loc", StringType()), StructField("piece", StringType()), StructField("ring", StringType()),
    StructField("signed_area", DoubleType()), StructField("start_lon", DoubleType()),
    StructField("start_lat", DoubleType()), StructField("n_points", LongType()), StructField("text", StringType()),
])


def _num(x: float) -> str:
    return repr(float(x))


def _loops(edges: list[tuple]) -> list[list[tuple]]:
    """Chain one piece's edges into closed rings; a ring that comes back to a vertex is split there."""
    following = {}
    for a, b in sorted(edges):
        following.setdefault(a, []).append(b)
    found = []
    while following:
        path, place = [min(following)], {min(following): 0}
        while following.get(path[-1]):
            at = path[-1]
            following[at].sort()
            end = following[at].pop(0)
            if not following[at]:
                del following[at]
            if end in place:
                found.append([*path[place[end]:], end])
                for vertex in path[place[end] + 1:]:
                    del place[vertex]
                path = path[:place[end] + 1]
            else:
                place[end] = len(path)
                path.append(end)
        if len(path) > 1:
            raise ValueError(f"the outline is open at {path[-1]}")
    return found


def _chain_rings(pdf: pd.DataFrame) -> pd.DataFrame:
    """Order connected outline edges into closed point sequences, each starting at its least vertex."""
    rows = []
    for piece, part in pdf.groupby("piece"):
        for points in _loops(list(zip(zip(part["a_lon"], part["a_lat"]), zip(part["b_lon"], part["b_lat"])))):
            first = points.index(min(points))
            points = [*points[first:-1], *points[:first + 1]] if first else points
            area = sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(points, points[1:]))
            text = "(" + ", ".join(f"{_num(x)} {_num(y)}" for x, y in points) + ")"
            rows.append((pdf["_loc"].iloc[0], piece, pdf["ring"].iloc[0], area / 2, *points[0], len(points), text))
    return pd.DataFrame(rows, columns=_RING_SCHEMA.names)


def dissolve(location_cells: DataFrame) -> DataFrame:
    """Per `_loc`, the polygons of the union of its cells (array `polys`, in order) and the number of their holes."""
    outline = pieces_and_rings(location_cells)[-1]
    ring_edges = outline.select(
        "_loc", "piece", "ring", F.col("a.lon").alias("a_lon"), F.col("a.lat").alias("a_lat"),
        F.col("b.lon").alias("b_lon"), F.col("b.lat").alias("b_lat"))
    rings = ring_edges.groupBy("_loc", "ring").applyInPandas(_chain_rings, _RING_SCHEMA)
    hole = (F.col("signed_area") <= 0).cast("int")
    per_piece = rings.groupBy("_loc", "piece").agg(F.sum(hole).alias("_holes"), F.sort_array(F.collect_list(
        F.struct(hole.alias("_hole"), "start_lon", "start_lat", "text"))).alias("_rings"))
    per_piece = per_piece.select("_loc", "_holes", F.struct(
        F.col("_rings")[0]["start_lon"].alias("lon"), F.col("_rings")[0]["start_lat"].alias("lat"),
        F.concat(F.lit("("), F.array_join(F.transform("_rings", lambda r: r["text"]), ", "), F.lit(")")).alias("text")).alias("_poly"))
    return per_piece.groupBy("_loc").agg(F.sort_array(F.collect_list("_poly")).alias("polys"), F.sum("_holes").alias("n_holes"))


def polygon_text(polys: Column) -> Column:
    """`POLYGON` or `MULTIPOLYGON` text of an array of polygons."""
    body = F.array_join(F.transform(polys, lambda p: p["text"]), ", ")
    return F.when(F.size(polys) == 1, F.concat(F.lit("POLYGON "), body)).otherwise(F.concat(F.lit("MULTIPOLYGON ("), body, F.lit(")")))


def polygons(cells: DataFrame, cell_boundaries: DataFrame, exclude=("FJI",)) -> DataFrame:
    """Per location, the union of its cells as ``POLYGON``/``MULTIPOLYGON`` WKT (NULL without cells)."""
    locations, lc = location_cells(cells, cell_boundaries, exclude)
    out = locations.withColumn("_loc", _location_id()).join(dissolve(lc), "_loc", "left")
    return out.select(*LOCATION_KEYS, polygon_text(F.col("polys")).alias("geom"), F.coalesce(F.size("polys"), F.lit(0)).cast("long").alias("n_parts"),
                      F.coalesce("n_holes", F.lit(0)).cast("long").alias("n_holes"))


# ---------------------------------------------------------------------------
# Cells on the 180th meridian
# ---------------------------------------------------------------------------

MERIDIAN = 180.0
SIDES = {"east": MERIDIAN, "west": -MERIDIAN}


def cut_at_meridian(vertices: Column, side: str) -> Column:
    """The part of a cell on one side of the 180th meridian; fewer than three vertices if it has none there.

    `east` is the side of positive longitudes; negative ones count as 360 more, so that cells near the meridian lie together.  Neighbours cut a shared edge at the same point, as it is worked out from the edge's eastern end.  A cell's
    boundary may cross the meridian once each way.
    """
    place = lambda v: F.when(v["lon"] < 0, v["lon"] + 360.0).otherwise(v["lon"])
    sign = 1 if side == "east" else -1
    inner = lambda v: sign * (MERIDIAN - place(v))
    edge = F.lit(SIDES[side])

    def kept(v: Column, i: Column) -> Column:
        after = F.element_at(vertices, (i + 1) % F.size(vertices) + 1)
        ends = [F.struct(place(x).alias("x"), x["lat"].alias("y")) for x in (v, after)]
        low, high = F.least(*ends), F.greatest(*ends)
        crossing = F.struct(edge.alias("lon"), (low["y"] + (MERIDIAN - low["x"]) / (high["x"] - low["x"]) * (high["y"] - low["y"])).alias("lat"))
        own = F.struct(F.when(inner(v) == 0, edge).otherwise(v["lon"]).alias("lon"), v["lat"].alias("lat"))
        return F.array_compact(F.array(F.when(inner(v) >= 0, own), F.when(inner(v) * inner(after) < 0, crossing)))

    part = F.flatten(F.transform(vertices, kept))
    return F.when(F.exists(vertices, lambda v: inner(v) > 0), part).otherwise(F.slice(part, 1, 0))


def meridian_polygons(cells: DataFrame, cell_boundaries: DataFrame, codes=("FJI",)) -> DataFrame:
    """Polygons of the locations of `codes`, cut at the 180th meridian, with their planar area on either side.

    Each side is dissolved by itself, so no edge or piece crosses the meridian.
    """
    locations, lc = location_cells(cells.filter(F.col("code").isin(*codes)), cell_boundaries, ())
    sides = F.array(*[F.struct(F.lit(s).alias("side"), cut_at_meridian(F.col("vertices"), s).alias("part")) for s in SIDES])
    parts = lc.select(*LOCATION_KEYS, "h3_7", F.inline(sides)).where(F.size("part") > 2).select(
        "code", "year", F.to_json(F.struct("loc_id", "side")).alias("loc_id"), "h3_7", F.col("part").alias("vertices"))
    whole = F.from_json(F.element_at(F.split("_loc", SEPARATOR), 3), "loc_id string, side string")
    area = cell_areas(directed_edges(parts)).withColumn("_loc", _location_id()).groupBy("_loc").agg(F.sum("area").alias("area"))
    found = dissolve(parts).join(area, "_loc").select(
        F.element_at(F.split("_loc", SEPARATOR), 1).alias("code"), F.element_at(F.split("_loc", SEPARATOR), 2).cast("int").alias("year"),
        whole.alias("_at"), "polys", "area")
    on = lambda side: F.coalesce(F.sum(F.when(F.col("_at.side") == side, F.col("area"))), F.lit(0.0))
    found = found.groupBy("code", "year", F.col("_at.loc_id").alias("loc_id")).agg(
        F.sort_array(F.flatten(F.collect_list("polys"))).alias("polys"), on("east").alias("area_east"), on("west").alias("area_west"))
    counted = lc.groupBy(*LOCATION_KEYS).agg(F.count("*").alias("n_cells"))
    out = locations.join(counted, list(LOCATION_KEYS), "left").join(found, list(LOCATION_KEYS), "left")
    return out.select(*LOCATION_KEYS, F.coalesce("n_cells", F.lit(0)).alias("n_cells"), F.coalesce(F.size("polys"), F.lit(0)).cast("long").alias("polygons"),
                      "area_east", "area_west", polygon_text(F.col("polys")).alias("geom"))
