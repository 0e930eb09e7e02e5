"""Dissolving cells: hand-built hexagon lattices and a brute-force check on the tables."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from surveyloom.operators import spatial
from surveyloom.plans import locations as L

# Hexagon corners relative to the centre, counter-clockwise, on an integer grid
# so that neighbouring cells share corners exactly.
CORNERS = ((1, 1), (0, 2), (-1, 1), (-1, -1), (0, -2), (1, -1))


def hex_wkt(q: int, r: int) -> str:
    cx, cy = 2 * q + r, 3 * r
    pts = [(cx + dx, cy + dy) for dx, dy in CORNERS]
    pts.append(pts[0])
    return "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in pts) + "))"


def frames(spark, locations: dict):
    cells, bounds = [], {}
    for loc, axial in locations.items():
        for q, r in axial:
            cid = f"c{q}_{r}"
            cells.append(("LOC/x/AAA_2020_X_H3.dta", "AAA", 2020, loc, cid))
            bounds[cid] = hex_wkt(q, r)
    c = spark.createDataFrame(cells, "source_path string, code string, year int, loc_id string, h3_7 string")
    b = spark.createDataFrame(list(bounds.items()), "h3_7 string, wkt string")
    return c, b


RING = [(1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1)]
CASES = {
    "one": [(0, 0)],
    "ring": RING,
    "two_apart": [(0, 0), (3, 0)],
    "pair": [(0, 0), (1, 0)],
    "ring_and_island": RING + [(5, 0)],
}
EXPECTED = {"one": (1, 1, 0), "ring": (1, 2, 1), "two_apart": (2, 2, 0), "pair": (1, 1, 0),
            "ring_and_island": (2, 3, 1)}


@pytest.fixture(scope="module")
def lattice(spark):
    return frames(spark, CASES)


def test_part_counts(spark, lattice):
    c, b = lattice
    got = {r["loc_id"]: (r["parts"], r["rings"], r["holes"]) for r in spatial.part_counts(c, b, ()).collect()}
    assert got == EXPECTED


def test_outlines(spark, lattice):
    c, b = lattice
    got = {r["loc_id"]: (r["n_cells"], r["perimeter_edges"], r["area"]) for r in spatial.outlines(c, b, ()).collect()}
    # each cell has area 6 on this grid; two touching cells hide one edge each
    assert got["one"] == (1, 6, 6.0)
    assert got["pair"] == (2, 10, 12.0)
    assert got["ring"] == (6, 24, 36.0)


def test_polygons(spark, lattice):
    c, b = lattice
    got = {r["loc_id"]: r for r in spatial.polygons(c, b, ()).collect()}
    assert got["one"]["geom"] == "POLYGON ((-1.0 -1.0, 0.0 -2.0, 1.0 -1.0, 1.0 1.0, 0.0 2.0, -1.0 1.0, -1.0 -1.0))"
    assert got["ring"]["geom"].startswith("POLYGON ((") and got["ring"]["geom"].count("), (") == 1
    assert got["two_apart"]["geom"].startswith("MULTIPOLYGON (((")
    assert (got["ring_and_island"]["n_parts"], got["ring_and_island"]["n_holes"]) == (2, 1)
    for r in got.values():
        for ring in re.findall(r"\(([^()]+)\)", r["geom"]):
            pts = ring.split(", ")
            assert pts[0] == pts[-1]


def _brute_parts(cells, bounds):
    """Union-find over shared edges and over outline end points, in plain Python."""
    def parse(wkt):
        pts = [tuple(float(v) for v in p.split()) for p in re.search(r"\(\((.*)\)\)", wkt).group(1).split(",")]
        return pts[:-1] if pts[0] == pts[-1] else pts

    def find(parent, x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_loc = defaultdict(set)
    for r in cells:
        if r["code"] != "FJI":
            by_loc[(r["code"], r["year"], r["loc_id"])].add(r["h3_7"])
    out = {}
    for loc, ids in by_loc.items():
        ids = [i for i in ids if i in bounds]
        edges = defaultdict(list)
        for i in ids:
            v = parse(bounds[i])
            for k in range(len(v)):
                a, b = v[k], v[(k + 1) % len(v)]
                edges[(min(a, b), max(a, b))].append((i, a, b))
        parent = {i: i for i in ids}
        vparent = {}
        for key, owners in edges.items():
            if len(owners) == 2:
                x, y = find(parent, owners[0][0]), find(parent, owners[1][0])
                parent[x] = y
            else:
                _, a, b = owners[0]
                vparent.setdefault(a, a)
                vparent.setdefault(b, b)
                x, y = find(vparent, a), find(vparent, b)
                vparent[x] = y
        parts = len({find(parent, i) for i in ids})
        rings = len({find(vparent, v) for v in vparent})
        out[loc] = (parts, rings, rings - parts)
    return out


def test_parts_match_brute_force(spark, root):
    df = L.location_connected_parts(spark, root)
    got = {(r["code"], r["year"], r["loc_id"]): (r["parts"], r["rings"], r["holes"]) for r in df.collect()}
    cells = spark.read.parquet(f"{root}/h3_cells.parquet").collect()
    bounds = {r["h3_7"]: r["wkt"] for r in spark.read.parquet(f"{root}/cell_boundaries.parquet").collect()}
    assert got == _brute_parts(cells, bounds)


def test_polygons_are_cut_at_the_meridian(spark):
    """The lattice laid across the 180th meridian: its centre column is halved, and longitudes beyond 180 turn negative."""
    shapes = {"ring": RING, "one": [(0, 0)], "east": [(-2, 0)], "west": [(2, 0), (3, 0)], "bare": []}
    cells, bounds = frames(spark, shapes)
    turn = lambda x: x + 180 if x + 180 <= 180 else x - 180
    rows = [(r.h3_7, re.sub(r"(-?\d+) (-?\d+)", lambda m: f"{turn(int(m[1]))} {m[2]}", r.wkt)) for r in bounds.collect()]
    cells = cells.union(spark.createDataFrame([("x", "AAA", 2020, "bare", "unknown")], cells.schema))
    found = spatial.meridian_polygons(cells, spark.createDataFrame(rows, bounds.schema), ("AAA",)).collect()
    got = {r.loc_id: (r.n_cells, r.polygons, r.area_east, r.area_west) for r in found}
    assert got == {"ring": (6, 2, 18.0, 18.0), "one": (1, 2, 3.0, 3.0), "east": (1, 1, 6.0, 0.0), "west": (2, 1, 0.0, 12.0), "bare": (0, 0, None, None)}
    for r in found:
        area = 0
        for ring in re.findall(r"\(([^()]+)\)", r.geom or ""):
            points = [tuple(map(float, p.split())) for p in ring.split(", ")]
            assert points[0] == points[-1] and len(set(points)) == len(points) - 1
            assert all(-180 <= x <= 180 for x, _ in points) and max(abs(a[0] - b[0]) for a, b in zip(points, points[1:])) < 180
            area += sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(points, points[1:])) / 2
        assert area == sum(x or 0 for x in (r.area_east, r.area_west))


def test_rings_that_touch_at_a_corner_are_told_apart():
    square = lambda x, y: [((x, y), (x + 1, y)), ((x + 1, y), (x + 1, y + 1)), ((x + 1, y + 1), (x, y + 1)), ((x, y + 1), (x, y))]
    loops = spatial._loops(square(0, 0) + square(1, 1))
    assert sorted(len(p) for p in loops) == [5, 5] and all(p[0] == p[-1] for p in loops)
