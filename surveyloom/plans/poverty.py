"""Poverty beyond the headcount: its depth, inequality, sampling error, who the poor are, and what past weather would do.

Persons and households are only ever summed per file and a second key (value, primary sampling unit, trait or weather
year), with partial sums before each shuffle, so a survey with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import weighted_share
from ..operators import derive, models
from ..session import landed
from ..sources.tables import Tables
from . import gates as G
from . import households as HP
from . import indicators as IP
from . import models as MP
from . import persons as P
from . import weather as WP

# Slices per unit of log welfare in which values are ranked; finer slices give smaller tasks.
SLICES = 50


def depth_and_inequality(rows: DataFrame, line: float = K.HEADLINE_VALUE) -> DataFrame:
    """Poverty gap, severity and Gini index per source_file of rows with `x` (daily welfare) and `w` (weight above 0).

    The Gini index needs each value's rank.  Values are ranked within slices of a scale that grows
    with welfare, and the slices of a file, a few hundred, are then added up in order.
    """
    x, w = F.col("x"), F.col("w")
    place = F.signum(x) * F.floor(F.log1p(F.abs(x) * 1000) * SLICES)
    values = rows.groupBy("source_file", place.alias("slice"), "x").agg(F.sum("w").alias("w"))
    up_to = F.sum("w").over(Window.partitionBy("source_file", "slice").orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    short = F.when(x < line, (line - x) / line).otherwise(0.0)
    slices = values.withColumn("up_to", up_to).groupBy("source_file", "slice").agg(
        F.sum("w").alias("weight"), F.sum(w * x).alias("total"), F.sum(w * x * (2 * F.col("up_to") - w)).alias("ranked"),
        F.sum(w * short).alias("gap"), F.sum(w * short * short).alias("severity"))
    before = F.sum("weight").over(Window.partitionBy("source_file").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    files = slices.withColumn("before", F.coalesce(before, F.lit(0.0))).groupBy("source_file").agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total"), F.sum("gap").alias("gap"), F.sum("severity").alias("severity"),
        F.sum(F.col("ranked") + 2 * F.col("before") * F.col("total")).alias("ranked"))
    product = F.col("weight") * F.col("total")
    return files.select(
        "source_file", (F.col("gap") / F.col("weight")).alias("poverty_gap"), (F.col("severity") / F.col("weight")).alias("poverty_severity"),
        F.when(F.col("total") > 0, (F.col("ranked") - product) / product).alias("gini"))


def poverty_depth_and_inequality(spark: SparkSession, root: str) -> DataFrame:
    """How far the poor fall below $3.00 a day, and how unequal welfare is, per person file."""
    rows = P.with_welfare(Tables(spark, root)).select("source_file", F.col("welf_ppp_2021").alias("x"), F.col("weight").alias("w"))
    return depth_and_inequality(rows.where("x IS NOT NULL AND w > 0"))


def head_profile(hh: DataFrame) -> DataFrame:
    """Population, $3.00 headcount and share of the poor by each trait of the household head."""
    traits = {"male": F.col("male"), **derive.labor_status_columns(), **derive.sector_columns()}
    long = hh.select("source_file", "weight", K.HEADLINE_LINE, *[v.cast("int").alias(k) for k, v in traits.items()]).unpivot(
        ["source_file", "weight", K.HEADLINE_LINE], list(traits), "trait", "value")
    flag, w = F.col(K.HEADLINE_LINE), F.col("weight")
    groups = long.groupBy("source_file", "trait", "value").agg(
        F.sum(w).alias("population"), weighted_share(flag, w).alias("headcount"),
        F.sum(flag * w).alias("poor"), F.count_if(flag.isNull()).alias("unknown"))
    # Each household counts once in every trait, so a trait's groups add up to the whole file.
    whole = Window.partitionBy("source_file", "trait")
    share = F.when(F.sum("unknown").over(whole) == 0, F.try_divide(F.coalesce("poor", F.lit(0.0)), F.sum("poor").over(whole)))
    return groups.select("source_file", "trait", "value", "population", "headcount", share.alias("poor_share"))


def poverty_profile_by_head(spark: SparkSession, root: str) -> DataFrame:
    """Who the poor are in each survey: by sex, labour status and sector of the household head."""
    return head_profile(HP.with_outcomes(Tables(spark, root)))


def sampling_errors(flagged: DataFrame, flag: str = K.HEADLINE_LINE) -> DataFrame:
    """Headcount per source_file with its linearised standard error under the sampling design.

    Rows have strata and psu.  A headcount is a ratio, so each primary sampling unit adds its weighted deviation from it,
    and the variance is that of these sums between the units of a stratum.  Units alone in their stratum form
    one stratum together.  NULL is a stratum and a unit like any other.
    """
    w = F.col("weight")
    psus = flagged.groupBy("source_file", "strata", "psu").agg(
        F.sum(w).alias("w"), F.sum(F.col(flag) * w).alias("poor"), F.count_if(F.col(flag).isNull()).alias("unknown"),
        F.max("code").alias("code"), F.max("year").alias("year"))
    files = psus.groupBy("source_file").agg(
        F.max("code").alias("code"), F.max("year").alias("year"), F.count(F.lit(1)).alias("psus"), F.sum("w").alias("total"),
        F.when(F.sum("unknown") == 0, F.try_divide(F.sum("poor"), F.sum("w"))).alias("headcount"))
    share = (F.col("poor") - F.col("headcount") * F.col("w")) / F.col("total")
    strata = psus.drop("code", "year").join(files.where("headcount IS NOT NULL").select("source_file", "headcount", "total"), "source_file") \
        .withColumn("t", share).groupBy("source_file", "strata").agg(
            F.count(F.lit(1)).alias("n"), F.var_samp("t").alias("spread"), F.avg("t").alias("t"))
    alone = F.when(F.col("n") == 1, F.col("t"))
    errors = strata.groupBy("source_file").agg(F.sqrt(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") * F.col("spread"))), F.lit(0.0))
        + F.when(F.count(alone) > 1, F.count(alone) * F.var_samp(alone)).otherwise(0.0)).alias("std_error"))
    return files.join(errors, "source_file", "left").select("source_file", "code", "year", "headcount", "psus", "std_error")


def poverty_sampling_error(spark: SparkSession, root: str) -> DataFrame:
    """How precise each survey's $3.00 headcount is, and whether the published national rate lies outside its error."""
    t = Tables(spark, root)
    found = sampling_errors(P.with_poverty(t)).join(G.official_national(t.official_rates), ["code", "year"], "left")
    differs = F.abs(F.col("headcount") - F.col("official")) > G.CONFIDENCE * F.col("std_error")
    return found.select("source_file", "headcount", "psus", "std_error", "official", differs.cast("int").alias("differs"))


def simulated_headcounts(observed: DataFrame, monthly: DataFrame, slopes: list[float | None], line: float = K.HEADLINE_VALUE) -> DataFrame:
    """Headcount of every source_file under the weather of each year on record.

    `observed` has x (welfare), weight, haz_t, haz_r, the location as `place` and the interview's month as `timestamp`.
    `monthly` has place, timestamp, haz_t and haz_r; a location's years meet its households as one list.
    """
    years = monthly.where("haz_t IS NOT NULL AND haz_r IS NOT NULL").groupBy("place", F.month("timestamp").alias("month")).agg(
        F.collect_list(F.struct(F.year("timestamp").alias("weather_year"), F.col("haz_t").alias("t"), F.col("haz_r").alias("r"))).alias("years"))
    met = observed.withColumn("month", F.month("timestamp")).join(years, ["place", "month"]).select(
        "source_file", "x", "weight", "timestamp", "haz_t", "haz_r", F.inline("years"))
    warmer, wetter = (F.lit(b).cast("double") for b in slopes)
    change = F.exp(warmer * (F.col("t") - F.col("haz_t")) + wetter * (F.col("r") - F.col("haz_r")))
    moved = F.col("x") * F.when(F.year("timestamp") == F.col("weather_year"), 1.0).otherwise(change)
    w = F.col("weight")
    share = lambda value: F.sum(F.when(value < line, w).otherwise(0.0)) / F.sum(w)
    headcount = F.lit(None).cast("double") if None in slopes else share(moved)
    return met.groupBy("source_file", "weather_year").agg(
        F.count(F.lit(1)).alias("households"), headcount.alias("headcount"), share(F.col("x")).alias("baseline"))


def poverty_under_past_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each survey's $3.00 headcount as if its interviews had met the weather of every year on record."""
    t = Tables(spark, root)
    terms = ["haz_t", "haz_r"]
    observed = landed(spark, MP.observations(t, spark, root).where("haz_t IS NOT NULL AND haz_r IS NOT NULL").select(
        "source_file", "weight", F.col("welf_ppp_2021").alias("x"), F.col("ln_welf_ppp_2021").alias("y"), "place", "timestamp", *terms), "observations")
    slopes, _ = models.fit(observed, "y", terms, "weight", "source_file")
    places = observed.select("place.*").distinct()
    monthly = WP.location_weather(t.h3_cells.join(places, places.columns, "left_semi"), t.weather_monthly, terms)
    monthly = monthly.select(F.struct(*places.columns).alias("place"), "timestamp", *terms)
    return simulated_headcounts(observed, monthly, slopes)


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests
# ---------------------------------------------------------------------------

POVERTY_DEPTH_AND_INEQUALITY_SQL = "WITH" + P.PRICED_PERSONS_CTE + """,
v AS (
  SELECT source_file, welf_ppp_2021 AS x, sum(weight) AS w FROM welfared
  WHERE welf_ppp_2021 IS NOT NULL AND weight > 0 GROUP BY source_file, welf_ppp_2021
),
pairs AS (SELECT a.source_file, sum(a.w * b.w * abs(a.x - b.x)) AS apart FROM v a JOIN v b USING (source_file) GROUP BY a.source_file)
SELECT source_file, sum(CASE WHEN x < 3 THEN w * (3 - x) / 3 ELSE 0 END) / sum(w) AS poverty_gap,
  sum(CASE WHEN x < 3 THEN w * ((3 - x) / 3) ** 2 ELSE 0 END) / sum(w) AS poverty_severity,
  CASE WHEN sum(w * x) > 0 THEN any_value(apart) / (2 * sum(w) * sum(w * x)) END AS gini
FROM v JOIN pairs USING (source_file) GROUP BY source_file"""

_CODES = {"employed": ("lstatus", 1), "unemployed": ("lstatus", 2), "notinlf": ("lstatus", 3), "selfemployed": ("empstat", 4),
          "agriculture": ("industrycat4", 1), "industry": ("industrycat4", 2), "services": ("industrycat4", 3)}
_TRAITS = {"male": "male"} | {
    trait + period: f"CAST({column}{period} = {code} AS INTEGER)" for trait, (column, code) in _CODES.items() for period in ("", "_year")}

POVERTY_PROFILE_BY_HEAD_SQL = "WITH" + HP.HOUSEHOLDS_CTE + ",\nlong AS (" + " UNION ALL ".join(
    f"SELECT source_file, weight, poor_300ln, '{trait}' AS trait, {value} AS value FROM hh_flagged" for trait, value in _TRAITS.items()) + """),
files AS (
  SELECT source_file, CASE WHEN count(poor_300ln) = count(*) THEN nullif(sum(poor_300ln * weight), 0) END AS poor
  FROM hh_flagged GROUP BY source_file
)
SELECT source_file, trait, value, sum(weight) AS population,
  CASE WHEN count(poor_300ln) = count(*) THEN sum(poor_300ln * weight) / nullif(sum(weight), 0) END AS headcount,
  sum(poor_300ln * weight) / any_value(poor) AS poor_share
FROM long JOIN files USING (source_file) GROUP BY source_file, trait, value"""

POVERTY_SAMPLING_ERROR_SQL = "WITH" + IP.PERSON_HEADCOUNT_CTE + """,
units AS (
  SELECT source_file, strata, psu, sum(weight * (poor_300ln - headcount)) / any_value(total_weight) AS t,
    count(*) OVER (PARTITION BY source_file, strata) = 1 AS alone
  FROM flagged JOIN person_rates USING (source_file) GROUP BY source_file, strata, psu
),
strata AS (
  SELECT source_file, count(*) AS n, sum(t * t) - count(*) * avg(t) ** 2 AS squares
  FROM units GROUP BY source_file, alone, CASE WHEN NOT alone THEN strata END
),
errors AS (
  SELECT source_file, sum(n) AS psus, sqrt(sum(CASE WHEN n > 1 THEN greatest(squares, 0) * n / (n - 1) ELSE 0 END)) AS std_error
  FROM strata GROUP BY source_file
),
official AS (
  SELECT DISTINCT code, year, headcount AS official FROM official_rates WHERE poverty_line = 3.0 AND reporting_level = 'national'
)
SELECT source_file, headcount, psus, CASE WHEN headcount IS NOT NULL THEN std_error END AS std_error, official,
  CASE WHEN headcount IS NOT NULL THEN CAST(abs(headcount - official) > 1.96 * std_error AS INTEGER) END AS differs
FROM person_rates JOIN errors USING (source_file) LEFT JOIN official USING (code, year)"""

POVERTY_UNDER_PAST_WEATHER_SQL = "WITH" + HP.HOUSEHOLDS_CTE + "," + WP.LOCATION_WEATHER_CTE + "," + WP.INTERVIEW_MONTHS_CTE + """,
slopes AS (
  SELECT max(estimate) FILTER (WHERE term = 'haz_t') AS bt, max(estimate) FILTER (WHERE term = 'haz_r') AS br
  FROM (""" + MP.WELFARE_WEATHER_REGRESSION_SQL + """)
),
met AS (
  SELECT h.source_file, h.weight AS w, h.welf_ppp_2021 AS x, i.code, i.year, i.loc_id, i.timestamp, lw.haz_t AS t0, lw.haz_r AS r0
  FROM hh_flagged h
  JOIN hh i ON i.hhid = h.hhid AND regexp_extract(i.source_file, '^(.*_)', 1) = regexp_extract(h.source_file, '^(.*_)', 1)
  JOIN lw ON lw.code = i.code AND lw.year = i.year AND lw.loc_id = i.loc_id AND lw.timestamp = i.timestamp
  WHERE h.welf_ppp_2021 > 0 AND h.weight > 0 AND lw.haz_t IS NOT NULL AND lw.haz_r IS NOT NULL
),
moved AS (
  SELECT m.source_file, m.w, m.x, CAST(year(lw.timestamp) AS INTEGER) AS weather_year,
    m.x * exp(bt * (lw.haz_t - t0) + br * (lw.haz_r - r0)) AS simulated
  FROM met m JOIN lw ON lw.code = m.code AND lw.year = m.year AND lw.loc_id = m.loc_id AND month(lw.timestamp) = month(m.timestamp)
  CROSS JOIN slopes WHERE lw.haz_t IS NOT NULL AND lw.haz_r IS NOT NULL
)
SELECT source_file, weather_year, count(*) AS households,
  CASE WHEN count(simulated) = count(*) THEN sum(CASE WHEN simulated < 3 THEN w ELSE 0 END) / sum(w) END AS headcount,
  sum(CASE WHEN x < 3 THEN w ELSE 0 END) / sum(w) AS baseline
FROM moved GROUP BY source_file, weather_year"""
