"""Welfare and weather models: weighted least squares with survey fixed effects.

Observations are household rows with their location's weather in the
interview month.  Weights are household population weights, and each person
module file has its own intercept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ..functions.expr import file_stem
from ..operators import derive, models
from ..session import work_dir
from ..sources.tables import Tables
from . import households as HP
from . import weather as WP

RESULT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("term", StringType()), StructField("estimate", DoubleType()),
    StructField("n_obs", LongType()),
])


def observations(t: Tables, spark: SparkSession, root: str) -> DataFrame:
    """Household outcomes joined to the household's interview-month weather on stem and hhid."""
    hh = HP.with_outcomes(t).filter((F.col("welf_ppp_2021") > 0) & (F.col("weight") > 0))
    hh = derive.dwelling_flags(hh).withColumn("_stem", file_stem(F.col("source_file")))
    hw = WP.household_weather_at_interview(spark, root).select(
        F.col("hhid"), file_stem(F.col("source_file")).alias("_stem"), F.struct("code", "year", "loc_id").alias("place"), "timestamp",
        "haz_t", "haz_tx35", "haz_r", "haz_spi6")
    return hh.join(hw, ["_stem", "hhid"]).withColumn("ln_welf_ppp_2021", F.log("welf_ppp_2021"))


def welfare_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    """Slopes of log household welfare on interview-month temperature and rainfall."""
    t = Tables(spark, root)
    obs = observations(t, spark, root).filter(F.col("haz_t").isNotNull() & F.col("haz_r").isNotNull())
    terms = ["haz_t", "haz_r"]
    est, n = models.fit(obs, "ln_welf_ppp_2021", terms, "weight", "source_file")
    rows = [(term, e, n) for term, e in zip(terms, est)]
    return spark.createDataFrame(rows, "term string, estimate double, n_obs bigint")


def weather_interaction_models(spark: SparkSession, root: str) -> DataFrame:
    """Weighted models of log welfare and $3.00 poverty on weather, weather x traits and file effects.

    The dictionary decides the terms: weather indices are the ``weather``
    variables available per household, and traits are the ``interact``
    0/1 variables present on the household rows other than the poverty
    flags (coded factors such as the internet code are not used as traits).
    """
    t = Tables(spark, root)
    work_dir(spark)
    roles = t.variable_list.select("name", "type", "weather", "interact").collect()
    obs = observations(t, spark, root)
    weather_terms = [r["name"] for r in roles if r["weather"] == 1 and r["name"] in obs.columns]
    traits = [r["name"] for r in roles if r["interact"] == 1 and r["type"] == "logical"
              and r["name"] in obs.columns and not r["name"].startswith("poor_")]
    products = {f"{w}_x_{tr}": F.col(w) * F.col(tr) for w in weather_terms for tr in traits}
    obs = obs.withColumns(products)
    xs = weather_terms + traits + list(products)
    needed = F.lit(True)
    for c in xs:
        needed = needed & F.col(c).isNotNull()
    rows = []
    for outcome in ("ln_welf_ppp_2021", "poor_300ln"):
        data = obs.filter(needed & F.col(outcome).isNotNull()).select("source_file", "weight", outcome, *xs)
        data = data.withColumn(outcome, F.col(outcome).cast("double")).checkpoint()
        est, n = models.fit(data, outcome, xs, "weight", "source_file")
        rows.extend((outcome, term, e, n) for term, e in zip(xs, est))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests
# ---------------------------------------------------------------------------

WELFARE_WEATHER_REGRESSION_SQL = "WITH" + HP.HOUSEHOLDS_CTE + "," + WP.LOCATION_WEATHER_CTE + """,
hw AS (
  SELECT DISTINCT source_file, code, year, hhid, loc_id, make_date(int_year, int_month, 1) AS timestamp
  FROM area_module WHERE int_year IS NOT NULL AND int_month BETWEEN 1 AND 12
),
hww AS (SELECT hw.*, lw.haz_t, lw.haz_r FROM hw LEFT JOIN lw USING (code, year, loc_id, timestamp)),
obs AS (
  SELECT h.source_file AS f, ln(h.welf_ppp_2021) AS y, w.haz_t AS xt, w.haz_r AS xr, h.weight AS wt
  FROM hh_flagged h JOIN hww w
    ON w.hhid = h.hhid AND regexp_extract(w.source_file, '^(.*_)', 1) = regexp_extract(h.source_file, '^(.*_)', 1)
  WHERE h.welf_ppp_2021 > 0 AND h.weight > 0 AND w.haz_t IS NOT NULL AND w.haz_r IS NOT NULL
),
m AS (SELECT f, sum(wt * y) / sum(wt) AS my, sum(wt * xt) / sum(wt) AS mt, sum(wt * xr) / sum(wt) AS mr
      FROM obs GROUP BY f),
c AS (SELECT o.wt, o.y - m.my AS y, o.xt - m.mt AS t, o.xr - m.mr AS r FROM obs o JOIN m USING (f)),
s AS (SELECT sum(wt * t * t) AS stt, sum(wt * t * r) AS str, sum(wt * r * r) AS srr, sum(wt * t * y) AS sty,
             sum(wt * r * y) AS sry, count(*) AS n FROM c)
SELECT 'haz_t' AS term, (srr * sty - str * sry) / nullif(stt * srr - str * str, 0) AS estimate, n AS n_obs FROM s
UNION ALL
SELECT 'haz_r' AS term, (stt * sry - str * sty) / nullif(stt * srr - str * str, 0) AS estimate, n AS n_obs FROM s"""
