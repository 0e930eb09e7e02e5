"""Helpers that run SQL statements of the results in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "survey_catalog", "persons", "area_module", "price_factors", "official_rates", "survey_registry",
    "h3_cells", "cell_boundaries", "weather_files", "weather_monthly", "variable_list", "cell_shapes",
    "module_records", "published_outputs",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table as a view under its own name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, columns=None):
    """Multiset equality with a relative tolerance on floating-point values."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        assert _close(a, b), f"rows differ ({columns}):\n  spark {a}\n  sql   {b}"
