"""Per-file indicators: poverty headcounts, welfare, labour market, education and assets.

Every indicator is a grouped aggregation keyed by the module file (plus a
breakdown column where asked), so Spark computes partial sums per partition
and shuffles only one small row per file and partition.  A file holding a
large share of the rows is therefore spread over as many tasks as its rows
need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import weighted_mean_present, weighted_share
from ..operators import derive, household, sketches
from ..sources.tables import Tables
from . import catalog as CP
from . import households as HP
from . import persons as P


def person_headcounts(t: Tables) -> DataFrame:
    df = P.with_poverty(t)
    w = F.col("weight")
    return df.groupBy("source_file").agg(
        F.max("code").alias("code"), F.max("year").alias("year"), F.max("survname").alias("survname"),
        F.count(F.lit(1)).alias("persons"), F.sum(w).alias("total_weight"),
        weighted_share(F.col(K.HEADLINE_LINE), w).alias("headcount"),
    )


def household_headcounts(t: Tables) -> DataFrame:
    df = HP.with_outcomes(t)
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("households"),
        weighted_share(F.col(K.HEADLINE_LINE), F.col("weight")).alias("headcount"),
    )


def person_poverty_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Weighted share of people below $3.00 a day (2021 PPP) per person file."""
    return person_headcounts(Tables(spark, root))


def household_poverty_headcount(spark: SparkSession, root: str) -> DataFrame:
    """The same headcount computed from household rows and population weights."""
    return household_headcounts(Tables(spark, root))


def poverty_rates_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Weighted headcounts at the nine international lines per person file."""
    df = P.with_poverty(Tables(spark, root))
    aggs = [
        weighted_share(F.col(name), F.col("weight")).alias(name.replace("poor_", "rate_").replace("ln", ""))
        for name in derive.poverty_columns()
    ]
    return df.groupBy("source_file").agg(*aggs)


def poverty_by_urban(spark: SparkSession, root: str) -> DataFrame:
    """$3.00 headcount and population of urban and rural people per person file."""
    df = P.with_poverty(Tables(spark, root))
    return df.groupBy("source_file", "urban").agg(
        F.sum("weight").alias("population"),
        weighted_share(F.col(K.HEADLINE_LINE), F.col("weight")).alias("headcount"),
    )


def poverty_by_region(spark: SparkSession, root: str) -> DataFrame:
    """$3.00 headcount and population per first-level region per person file."""
    df = P.with_poverty(Tables(spark, root))
    return df.groupBy("source_file", "subnatid1").agg(
        F.sum("weight").alias("population"),
        weighted_share(F.col(K.HEADLINE_LINE), F.col("weight")).alias("headcount"),
    )


def welfare_by_survey(spark: SparkSession, root: str) -> DataFrame:
    """Population, covered rows and weighted mean daily welfare at 2021 PPP per person file."""
    df = P.with_welfare(Tables(spark, root))
    v = F.col("welf_ppp_2021")
    return df.groupBy("source_file").agg(
        F.sum("weight").alias("population"),
        F.count(v).alias("covered"),
        weighted_mean_present(v, F.col("weight")).alias("mean_welf_ppp_2021"),
    )


def labor_market_rates(spark: SparkSession, root: str) -> DataFrame:
    """Weighted employed, unemployed and out-of-labour-force shares per person file."""
    df = derive.labor_status_flags(P.complete(Tables(spark, root))).filter(F.col("lstatus").isNotNull())
    w = F.col("weight")
    return df.groupBy("source_file").agg(
        F.sum(w).alias("population"),
        *[F.try_divide(F.sum(F.col(c) * w), F.sum(w)).alias(f"{c}_share") for c in ("employed", "unemployed", "notinlf")],
    )


def education_completion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Weighted share of people in households where an adult completed each education level."""
    hh = household.with_adult_education(HP.rolled_up(Tables(spark, root)))
    w = F.col("weight")
    return hh.groupBy("source_file").agg(
        *[weighted_mean_present(F.col(f"educ_com{k}"), w).alias(f"share_{k}") for k in (1, 2, 3)]
    )


def household_asset_access(spark: SparkSession, root: str) -> DataFrame:
    """Weighted share of people in households with a cellphone, internet, solid fuel and secure tenure."""
    hh = derive.dwelling_flags(HP.rolled_up(Tables(spark, root)))
    w = F.col("weight")
    return hh.groupBy("source_file").agg(
        *[weighted_mean_present(F.col(c), w).alias(f"{c}_share")
          for c in ("cellphone", "internet_access", "solidcookfuel", "ownhouse_secure")]
    )


def interview_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Interviewed households and area rows per area file and interview month."""
    area = Tables(spark, root).area_module
    return area.groupBy("source_file", "int_year", "int_month").agg(
        F.count_distinct("hhid").alias("households"), F.count(F.lit(1)).alias("area_rows"),
    )


def poverty_trend_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Change in the $3.00 headcount between consecutive surveys of each country."""
    t = Tables(spark, root)
    surveys = (
        CP.resolved(t).filter(F.col("person_file").isNotNull())
        .groupBy("code", "year").agg(F.min_by("person_file", "stem").alias("person_file"))
    )
    rates = person_headcounts(t).select(F.col("source_file").alias("person_file"), "headcount")
    s = surveys.join(rates, "person_file", "left")
    w = Window.partitionBy("code").orderBy("year")
    pairs = s.select(
        "code", F.col("year").alias("year_from"), F.col("headcount").alias("headcount_from"),
        F.lead("year").over(w).alias("year_to"), F.lead("headcount").over(w).alias("headcount_to"),
    ).filter(F.col("year_to").isNotNull())
    return pairs.select(
        "code", "year_from", "year_to", "headcount_from", "headcount_to",
        (F.col("headcount_to") - F.col("headcount_from")).alias("change"),
    )


def survey_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Person rows, complete persons, area rows, households and locations of each chosen survey."""
    t = Tables(spark, root)
    res = CP.resolved(t)
    person_counts = P.harmonised(t).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("person_rows"),
        F.count_if(F.col("welfare").isNotNull() & F.col("weight").isNotNull() & F.col("urban").isNotNull())
        .alias("complete_rows"),
    )
    area_counts = t.area_module.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("area_rows"), F.count_distinct("hhid").alias("households"),
        F.count_distinct("loc_id").alias("locations"),
    )
    pc = person_counts.withColumnRenamed("source_file", "person_file")
    ac = area_counts.withColumnRenamed("source_file", "_spat")
    out = res.withColumn("_spat", F.concat("stem", F.lit("SPAT.dta")))
    out = out.join(pc, "person_file", "left").join(ac, "_spat", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "stem", "module",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("person_rows", "complete_rows", "area_rows", "households",
                                                        "locations")],
    )


def welfare_deciles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Weighted deciles of daily welfare at 2021 PPP per person file, within 0.01 in weighted share."""
    df = P.with_welfare(Tables(spark, root)).filter(F.col("welf_ppp_2021").isNotNull() & (F.col("weight") > 0))
    return sketches.weighted_quantiles(df, "source_file", "welf_ppp_2021", "weight",
                                       [k / 10 for k in range(1, 10)], tolerance=0.01)


def distinct_households_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct household ids per person file: a sketch estimate, exact for small files."""
    return sketches.distinct_count(Tables(spark, root).persons, "source_file", "hhid", exact_below=2000)


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests
# ---------------------------------------------------------------------------


def _share(flag: str, weight: str = "weight") -> str:
    return (f"CASE WHEN count({flag}) = count(*) THEN sum({flag} * {weight}) / nullif(sum({weight}), 0) END")


def _present_share(flag: str, weight: str = "weight") -> str:
    return (f"sum({flag} * {weight}) / nullif(sum(CASE WHEN {flag} IS NOT NULL THEN {weight} END), 0)")


PERSON_HEADCOUNT_CTE = P.PRICED_PERSONS_CTE + f""",
person_rates AS (
  SELECT source_file, max(code) AS code, max(year) AS year, max(survname) AS survname,
    count(*) AS persons, sum(weight) AS total_weight, {_share("poor_300ln")} AS headcount
  FROM flagged GROUP BY source_file
)"""

PERSON_POVERTY_HEADCOUNT_SQL = "WITH" + PERSON_HEADCOUNT_CTE + " SELECT * FROM person_rates"

HOUSEHOLD_RATES_BODY = f""",
household_rates AS (
  SELECT source_file, count(*) AS households, {_share("poor_300ln")} AS headcount
  FROM hh_flagged GROUP BY source_file
)"""

HOUSEHOLD_HEADCOUNT_CTE = HP.HOUSEHOLDS_CTE + HOUSEHOLD_RATES_BODY

# Person and household rates side by side, sharing the harmonised persons.
BOTH_RATES_CTE = PERSON_HEADCOUNT_CTE + HP.HOUSEHOLDS_BODY + HOUSEHOLD_RATES_BODY

HOUSEHOLD_POVERTY_HEADCOUNT_SQL = "WITH" + HOUSEHOLD_HEADCOUNT_CTE + " SELECT * FROM household_rates"

POVERTY_RATES_ALL_LINES_SQL = "WITH" + P.PRICED_PERSONS_CTE + "\nSELECT source_file, " + ", ".join(
    f"{_share(f'poor_{c}ln')} AS rate_{c}" for c in ("190", "320", "550", "215", "365", "685", "300", "420", "830")
) + " FROM flagged GROUP BY source_file"

POVERTY_BY_URBAN_SQL = "WITH" + P.PRICED_PERSONS_CTE + f"""
SELECT source_file, urban, sum(weight) AS population, {_share("poor_300ln")} AS headcount
FROM flagged GROUP BY source_file, urban"""

POVERTY_BY_REGION_SQL = "WITH" + P.PRICED_PERSONS_CTE + f"""
SELECT source_file, subnatid1, sum(weight) AS population, {_share("poor_300ln")} AS headcount
FROM flagged GROUP BY source_file, subnatid1"""

WELFARE_BY_SURVEY_SQL = "WITH" + P.PRICED_PERSONS_CTE + f"""
SELECT source_file, sum(weight) AS population, count(welf_ppp_2021) AS covered,
  {_present_share("welf_ppp_2021")} AS mean_welf_ppp_2021
FROM welfared GROUP BY source_file"""

LABOR_MARKET_RATES_SQL = "WITH" + P.HARMONISED_PERSONS_CTE + """
SELECT source_file, sum(weight) AS population,
  sum(CAST(lstatus = 1 AS INTEGER) * weight) / nullif(sum(weight), 0) AS employed_share,
  sum(CAST(lstatus = 2 AS INTEGER) * weight) / nullif(sum(weight), 0) AS unemployed_share,
  sum(CAST(lstatus = 3 AS INTEGER) * weight) / nullif(sum(weight), 0) AS notinlf_share
FROM complete WHERE lstatus IS NOT NULL GROUP BY source_file"""

EDUCATION_COMPLETION_RATES_SQL = "WITH" + HP.HOUSEHOLDS_CTE + """,
hh_edu AS (
  SELECT source_file, weight,
    CASE WHEN educat7 >= 3 OR educat5 >= 3 OR educat4 >= 2 THEN 1
         WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS e1,
    CASE WHEN educat7 >= 3 OR educat5 >= 4 OR educat4 >= 5 THEN 1
         WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS e2,
    CASE WHEN educat7 >= 4 OR educat5 >= 5 OR educat4 >= 6 THEN 1
         WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS e3
  FROM households
)
SELECT source_file, """ + ", ".join(f"{_present_share(f'e{k}')} AS share_{k}" for k in (1, 2, 3)) + """
FROM hh_edu GROUP BY source_file"""

HOUSEHOLD_ASSET_ACCESS_SQL = "WITH" + HP.HOUSEHOLDS_CTE + """,
hh_assets AS (
  SELECT source_file, weight, cellphone,
    CASE WHEN internet <= 3 THEN 1 WHEN internet = 4 THEN 0 END AS internet_access,
    CAST(cooksource IN (1, 3) AS INTEGER) AS solidcookfuel, CAST(ownhouse = 1 AS INTEGER) AS ownhouse_secure
  FROM households
)
SELECT source_file, """ + ", ".join(
    f"{_present_share(c)} AS {c}_share" for c in ("cellphone", "internet_access", "solidcookfuel", "ownhouse_secure")
) + " FROM hh_assets GROUP BY source_file"

INTERVIEW_CALENDAR_SQL = """
SELECT source_file, int_year, int_month, count(DISTINCT hhid) AS households, count(*) AS area_rows
FROM area_module GROUP BY source_file, int_year, int_month"""

POVERTY_TREND_BY_COUNTRY_SQL = "WITH" + CP.RESOLVED_MODULES_CTE + "," + PERSON_HEADCOUNT_CTE + """,
chosen AS (
  SELECT code, year, arg_min(person_file, stem) AS person_file FROM resolved
  WHERE person_file IS NOT NULL GROUP BY code, year
),
rated AS (SELECT c.code, c.year, r.headcount FROM chosen c LEFT JOIN person_rates r ON r.source_file = c.person_file),
paired AS (
  SELECT code, year AS year_from, headcount AS headcount_from,
    lead(year) OVER (PARTITION BY code ORDER BY year) AS year_to,
    lead(headcount) OVER (PARTITION BY code ORDER BY year) AS headcount_to
  FROM rated
)
SELECT code, year_from, year_to, headcount_from, headcount_to, headcount_to - headcount_from AS change
FROM paired WHERE year_to IS NOT NULL"""

SURVEY_COVERAGE_REPORT_SQL = "WITH" + CP.RESOLVED_MODULES_CTE + "," + P.HARMONISED_PERSONS_CTE + """,
pc AS (SELECT source_file, count(*) AS person_rows,
         count(*) FILTER (WHERE welfare IS NOT NULL AND weight IS NOT NULL AND urban IS NOT NULL) AS complete_rows
       FROM harmonised GROUP BY source_file),
ac AS (SELECT source_file, count(*) AS area_rows, count(DISTINCT hhid) AS households,
         count(DISTINCT loc_id) AS locations FROM area_module GROUP BY source_file)
SELECT r.stem, r.module, coalesce(pc.person_rows, 0) AS person_rows, coalesce(pc.complete_rows, 0) AS complete_rows,
  coalesce(ac.area_rows, 0) AS area_rows, coalesce(ac.households, 0) AS households,
  coalesce(ac.locations, 0) AS locations
FROM resolved r LEFT JOIN pc ON pc.source_file = r.person_file LEFT JOIN ac ON ac.source_file = r.stem || 'SPAT.dta'"""
