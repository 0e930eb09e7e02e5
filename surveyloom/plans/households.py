"""Household-level jobs: the roll-up of complete persons and what derives from it.

All household measures come from one grouped aggregation (see
``operators.household.rollup``), computed with map-side partial aggregation,
so a survey or household holding a large share of the rows never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import constants as K
from ..operators import household
from ..sources.tables import Tables
from . import persons as P


def rolled_up(t: Tables) -> DataFrame:
    return household.rollup(P.complete(t))


def with_outcomes(t: Tables) -> DataFrame:
    return household.outcomes(rolled_up(t), t.price_factors)


def household_totals(spark: SparkSession, root: str) -> DataFrame:
    """Mean welfare, summed weight, wages and labour income and any cellphone per household."""
    return rolled_up(Tables(spark, root)).select(
        "source_file", "hhid", "urban", "hhsize", "members", "welfare", "weight", "t_wage_total",
        "laborincome", "cellphone",
    )


def household_adult_education(spark: SparkSession, root: str) -> DataFrame:
    """Highest literacy and education levels and mean schooling among adults, with completion flags."""
    hh = household.with_adult_education(rolled_up(Tables(spark, root)))
    return hh.select("source_file", "hhid", "urban", "literacy", "educat7", "educat5", "educat4", "educy",
                     *K.EDUCATION_THRESHOLDS.keys())


def household_dependency_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Children and older members per working-age member."""
    return rolled_up(Tables(spark, root)).select("source_file", "hhid", "urban", "depend")


def household_head_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Sex, job count and labour codes of the household head (lowest line number)."""
    return rolled_up(Tables(spark, root)).select("source_file", "hhid", "urban", *K.HEAD_ATTRIBUTES)


def household_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Household welfare at 2021 PPP, the $3.00 flag and per-member daily wages and labour income."""
    return with_outcomes(Tables(spark, root)).select(
        "source_file", "hhid", "urban", "weight", "welf_ppp_2021", "poor_300ln", "wages_ppp_2021",
        "laborincome_ppp_2021",
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests
# ---------------------------------------------------------------------------

_HEAD = ",\n    ".join(
    f"arg_min_null({c}, line_no) FILTER (WHERE relationharm = 1) AS {c}" for c in K.HEAD_ATTRIBUTES
)

HOUSEHOLDS_BODY = f""",
households AS (
  SELECT source_file, hhid, {", ".join(K.HOUSEHOLD_CONSTANTS)},
    count(*) AS members, avg(welfare) AS welfare, sum(weight) AS weight,
    sum(t_wage_total) AS t_wage_total, sum(laborincome) AS laborincome, max(cellphone) AS cellphone,
    max(CASE WHEN age >= 15 THEN literacy END) AS literacy,
    max(CASE WHEN age >= 15 THEN educat7 END) AS educat7,
    max(CASE WHEN age >= 15 THEN educat5 END) AS educat5,
    max(CASE WHEN age >= 15 THEN educat4 END) AS educat4,
    avg(CASE WHEN age >= 15 THEN educy END) AS educy,
    CAST(count(CASE WHEN age < 15 OR age >= 65 THEN 1 END) AS DOUBLE)
      / nullif(count(CASE WHEN age >= 15 AND age < 65 THEN 1 END), 0) AS depend,
    {_HEAD}
  FROM complete
  GROUP BY source_file, hhid, {", ".join(K.HOUSEHOLD_CONSTANTS)}
),
hh_outcomes AS (
  SELECT h.*, f.cpi2021, f.icp2021,
    h.welfare / nullif(f.cpi2021, 0) / nullif(f.icp2021, 0) / 365.0 AS welf_ppp_2021,
    h.t_wage_total / nullif(h.hhsize, 0) / nullif(f.cpi2021, 0) / nullif(f.icp2021, 0) / 365.0 AS wages_ppp_2021,
    h.laborincome / nullif(h.hhsize, 0) / nullif(f.cpi2021, 0) / nullif(f.icp2021, 0) / 365.0
      AS laborincome_ppp_2021
  FROM households h LEFT JOIN price_factors f
    ON h.code = f.code AND h.year = f.year AND h.survname = f.survname
   AND f.datalevel = CASE WHEN h.code IN ('CHN', 'IND') THEN h.urban ELSE 2 END
),
hh_flagged AS (
  SELECT *, CAST(welf_ppp_2021 < 3.00 AS INTEGER) AS poor_300ln FROM hh_outcomes
)"""

HOUSEHOLDS_CTE = P.HARMONISED_PERSONS_CTE + HOUSEHOLDS_BODY

HOUSEHOLD_TOTALS_SQL = "WITH" + HOUSEHOLDS_CTE + """
SELECT source_file, hhid, urban, hhsize, members, welfare, weight, t_wage_total, laborincome, cellphone
FROM households"""

HOUSEHOLD_ADULT_EDUCATION_SQL = "WITH" + HOUSEHOLDS_CTE + """
SELECT source_file, hhid, urban, literacy, educat7, educat5, educat4, educy,
  CASE WHEN educat7 >= 3 OR educat5 >= 3 OR educat4 >= 2 THEN 1
       WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS educ_com1,
  CASE WHEN educat7 >= 3 OR educat5 >= 4 OR educat4 >= 5 THEN 1
       WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS educ_com2,
  CASE WHEN educat7 >= 4 OR educat5 >= 5 OR educat4 >= 6 THEN 1
       WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS educ_com3
FROM households"""

HOUSEHOLD_DEPENDENCY_RATIO_SQL = "WITH" + HOUSEHOLDS_CTE + """
SELECT source_file, hhid, urban, depend FROM households"""

HOUSEHOLD_HEAD_ATTRIBUTES_SQL = "WITH" + HOUSEHOLDS_CTE + f"""
SELECT source_file, hhid, urban, {", ".join(K.HEAD_ATTRIBUTES)} FROM households"""

HOUSEHOLD_OUTCOMES_SQL = "WITH" + HOUSEHOLDS_CTE + """
SELECT source_file, hhid, urban, weight, welf_ppp_2021, poor_300ln, wages_ppp_2021, laborincome_ppp_2021
FROM hh_flagged"""
