"""Person-level jobs: harmonising, completing, pricing and flagging person rows.

Each public job takes a session and the folder holding the input tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the input tables (registered as views under their names); the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as K
from ..operators import conform, derive
from ..sources.tables import Tables

# ---------------------------------------------------------------------------
# Shared building blocks.  Every person job starts from one of these chains,
# so the plans differ only in their last projection or aggregation.
# ---------------------------------------------------------------------------


def harmonised(t: Tables) -> DataFrame:
    return conform.harmonise(t.persons)


def complete(t: Tables) -> DataFrame:
    return conform.complete(harmonised(t))


def priced(t: Tables) -> DataFrame:
    """Complete persons with their price level and factors (k matches give k rows)."""
    return derive.attach_price_factors(complete(t), t.price_factors)


def with_welfare(t: Tables) -> DataFrame:
    return derive.welfare_ppp(priced(t))


def with_poverty(t: Tables) -> DataFrame:
    return derive.poverty_flags(with_welfare(t))


def with_area(t: Tables) -> DataFrame:
    return conform.attach_area(complete(t), conform.trim_area(t.area_module))


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def harmonise_persons(spark: SparkSession, root: str) -> DataFrame:
    """Person rows with primary columns filled from aliases and the survey id."""
    return harmonised(_tables(spark, root)).select(
        "sid", "module", "source_file", "line_no", "code", "year", "survname", "hhid", "pid",
        "subnatid1", "urban", "hhsize", "weight", "welfare",
    )


def complete_persons(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised rows with welfare, weight and urban status present."""
    return complete(_tables(spark, root)).select("sid", "source_file", "line_no", "hhid", "pid")


def trim_area_module(spark: SparkSession, root: str) -> DataFrame:
    """The area module without survey name, urban status and helper columns."""
    return conform.trim_area(_tables(spark, root).area_module)


def attach_area(spark: SparkSession, root: str) -> DataFrame:
    """Complete persons with their household's area row (left join)."""
    return with_area(_tables(spark, root)).select(
        "source_file", "line_no", "hhid", "int_year", "int_month", "loc_id", "loc_type",
        "road_density", "viirs_ntl", "pop_2020",
    )


def interview_dates(spark: SparkSession, root: str) -> DataFrame:
    """Interview date and interview month of each person after the area join."""
    return conform.interview_dates(with_area(_tables(spark, root))).select(
        "source_file", "line_no", "int_year", "int_month", "int_day", "int_date", "timestamp",
    )


def price_level_factors(spark: SparkSession, root: str) -> DataFrame:
    """Complete persons with the CPI and PPP factors of their price level."""
    return priced(_tables(spark, root)).select("source_file", "line_no", "datalevel", *derive.FACTOR_COLUMNS)


def welfare_ppp(spark: SparkSession, root: str) -> DataFrame:
    """Daily welfare at 2011, 2017 and 2021 PPP and in deflated local currency."""
    cols = [f"welf_ppp_{y}" for y in K.PPP_YEARS] + [f"welf_lcu_{y}" for y in K.PPP_YEARS]
    return with_welfare(_tables(spark, root)).select("source_file", "line_no", *cols)


def poverty_flags(spark: SparkSession, root: str) -> DataFrame:
    """Below-the-line flags at the nine international poverty lines."""
    return with_poverty(_tables(spark, root)).select("source_file", "line_no", *derive.poverty_columns().keys())


def wages_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Per-member daily wages at PPP and in deflated local currency."""
    df = derive.wages_per_capita(priced(_tables(spark, root)))
    cols = [f"wages_ppp_{y}" for y in K.PPP_YEARS] + [f"wages_lcu_{y}" for y in K.PPP_YEARS]
    return df.select("source_file", "line_no", *cols)


def labor_income_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Per-member daily labour income at PPP and in deflated local currency."""
    df = derive.labor_income_per_capita(priced(_tables(spark, root)))
    cols = [f"laborincome_ppp_{y}" for y in K.PPP_YEARS] + [f"laborincome_lcu_{y}" for y in K.PPP_YEARS]
    return df.select("source_file", "line_no", *cols)


def education_flags(spark: SparkSession, root: str) -> DataFrame:
    """Completed primary, secondary and post-secondary education per person row."""
    cols = derive.education_columns()
    return _tables(spark, root).persons.select("source_file", "line_no", *[v.alias(k) for k, v in cols.items()])


def labor_status_flags(spark: SparkSession, root: str) -> DataFrame:
    """Employed, unemployed, out-of-labour-force and self-employed flags per person row."""
    cols = derive.labor_status_columns()
    return _tables(spark, root).persons.select("source_file", "line_no", *[v.alias(k) for k, v in cols.items()])


def sector_flags(spark: SparkSession, root: str) -> DataFrame:
    """Agriculture, industry and services flags per person row."""
    cols = derive.sector_columns()
    return _tables(spark, root).persons.select("source_file", "line_no", *[v.alias(k) for k, v in cols.items()])


def dwelling_flags(spark: SparkSession, root: str) -> DataFrame:
    """Solid cooking fuel, internet access, ownership and renting flags per person row."""
    cols = derive.dwelling_columns()
    return _tables(spark, root).persons.select("source_file", "line_no", *[v.alias(k) for k, v in cols.items()])


def finished_material_flags(spark: SparkSession, root: str) -> DataFrame:
    """Optional finished roof, wall and floor flags per person row."""
    cols = derive.finished_material_columns()
    return _tables(spark, root).persons.select("source_file", "line_no", *[v.alias(k) for k, v in cols.items()])


def survey_column_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per person file and column, 1 when the column holds a usable value."""
    return conform.column_availability(_tables(spark, root).persons)


def dictionary_schema(spark: SparkSession, root: str) -> DataFrame:
    """Output column order and Spark types from the variable dictionary."""
    return conform.dictionary_schema(_tables(spark, root).variable_list)


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests.  Common table expressions shared below.
# ---------------------------------------------------------------------------

HARMONISED_PERSONS_CTE = r"""
harmonised AS (
  SELECT regexp_extract(source_file, '^(.*_)', 1) AS sid,
         regexp_replace(regexp_extract(source_file, '([^_]*)$', 1), '\.dta$', '') AS module,
         * REPLACE (coalesce(code, countrycode) AS code, coalesce(hhsize, hsize) AS hhsize,
                    coalesce(weight, weight_p) AS weight, coalesce(subnatid1, subnatid) AS subnatid1)
  FROM persons
),
complete AS (
  SELECT * FROM harmonised WHERE welfare IS NOT NULL AND weight IS NOT NULL AND urban IS NOT NULL
)"""

PRICED_PERSONS_CTE = HARMONISED_PERSONS_CTE + r""",
leveled AS (
  SELECT *, CAST(CASE WHEN code IN ('CHN', 'IND') THEN urban ELSE 2 END AS INTEGER) AS datalevel FROM complete
),
priced AS (
  SELECT p.*, f.cpi2011, f.cpi2017, f.cpi2021, f.icp2011, f.icp2017, f.icp2021
  FROM leveled p LEFT JOIN price_factors f
    ON p.code = f.code AND p.year = f.year AND p.survname = f.survname AND p.datalevel = f.datalevel
),
welfared AS (
  SELECT *,
    welfare / nullif(cpi2011, 0) / nullif(icp2011, 0) / 365.0 AS welf_ppp_2011,
    welfare / nullif(cpi2017, 0) / nullif(icp2017, 0) / 365.0 AS welf_ppp_2017,
    welfare / nullif(cpi2021, 0) / nullif(icp2021, 0) / 365.0 AS welf_ppp_2021,
    welfare / nullif(cpi2011, 0) / 365.0 AS welf_lcu_2011,
    welfare / nullif(cpi2017, 0) / 365.0 AS welf_lcu_2017,
    welfare / nullif(cpi2021, 0) / 365.0 AS welf_lcu_2021
  FROM priced
),
flagged AS (
  SELECT *,
    CAST(welf_ppp_2011 < 1.90 AS INTEGER) AS poor_190ln, CAST(welf_ppp_2011 < 3.20 AS INTEGER) AS poor_320ln,
    CAST(welf_ppp_2011 < 5.50 AS INTEGER) AS poor_550ln, CAST(welf_ppp_2017 < 2.15 AS INTEGER) AS poor_215ln,
    CAST(welf_ppp_2017 < 3.65 AS INTEGER) AS poor_365ln, CAST(welf_ppp_2017 < 6.85 AS INTEGER) AS poor_685ln,
    CAST(welf_ppp_2021 < 3.00 AS INTEGER) AS poor_300ln, CAST(welf_ppp_2021 < 4.20 AS INTEGER) AS poor_420ln,
    CAST(welf_ppp_2021 < 8.30 AS INTEGER) AS poor_830ln
  FROM welfared
)"""

AREA_JOINED_CTE = HARMONISED_PERSONS_CTE + r""",
area_joined AS (
  SELECT p.* EXCLUDE (int_year, int_month), a.int_year, a.int_month, a.loc_id, a.loc_type,
         a.road_density, a.viirs_ntl, a.pop_2020
  FROM complete p LEFT JOIN area_module a
    ON a.source_file = p.sid || 'SPAT.dta' AND a.hhid = p.hhid
)"""

HARMONISED_PERSONS_SQL = "WITH" + HARMONISED_PERSONS_CTE + """
SELECT sid, module, source_file, line_no, code, year, survname, hhid, pid, subnatid1, urban, hhsize, weight, welfare
FROM harmonised"""

COMPLETE_PERSONS_SQL = "WITH" + HARMONISED_PERSONS_CTE + """
SELECT sid, source_file, line_no, hhid, pid FROM complete"""

TRIMMED_AREA_SQL = """
SELECT source_file, code, year, hhid, int_year, int_month, loc_id, loc_type, road_density, ttime_city,
       ttime_health, viirs_ntl, viirs_ntl_5y, pop_2020, built_area, flood_pop_pct, GID_1, GID_2
FROM area_module"""

AREA_ATTACHED_SQL = "WITH" + AREA_JOINED_CTE + """
SELECT source_file, line_no, hhid, int_year, int_month, loc_id, loc_type, road_density, viirs_ntl, pop_2020
FROM area_joined"""

INTERVIEW_DATES_SQL = "WITH" + AREA_JOINED_CTE + """,
dated AS (
  SELECT *, CASE WHEN int_year IS NOT NULL AND int_month IS NOT NULL THEN
      try_cast(lpad(CAST(int_year AS VARCHAR), 4, '0') || '-' || lpad(CAST(int_month AS VARCHAR), 2, '0') || '-'
               || lpad(CAST(coalesce(int_day, 1) AS VARCHAR), 2, '0') AS DATE) END AS int_date
  FROM area_joined
)
SELECT source_file, line_no, int_year, int_month, int_day, int_date,
       CAST(date_trunc('month', int_date) AS DATE) AS timestamp
FROM dated"""

PRICE_LEVEL_FACTORS_SQL = "WITH" + PRICED_PERSONS_CTE + """
SELECT source_file, line_no, datalevel, cpi2011, cpi2017, cpi2021, icp2011, icp2017, icp2021 FROM priced"""

WELFARE_PPP_SQL = "WITH" + PRICED_PERSONS_CTE + """
SELECT source_file, line_no, welf_ppp_2011, welf_ppp_2017, welf_ppp_2021, welf_lcu_2011, welf_lcu_2017, welf_lcu_2021
FROM welfared"""

POVERTY_FLAGS_SQL = "WITH" + PRICED_PERSONS_CTE + """
SELECT source_file, line_no, poor_190ln, poor_320ln, poor_550ln, poor_215ln, poor_365ln, poor_685ln,
       poor_300ln, poor_420ln, poor_830ln
FROM flagged"""

WAGES_PER_CAPITA_SQL = "WITH" + PRICED_PERSONS_CTE + """
SELECT source_file, line_no,
  t_wage_total / nullif(hhsize, 0) / nullif(cpi2011, 0) / nullif(icp2011, 0) / 365.0 AS wages_ppp_2011,
  t_wage_total / nullif(hhsize, 0) / nullif(cpi2017, 0) / nullif(icp2017, 0) / 365.0 AS wages_ppp_2017,
  t_wage_total / nullif(hhsize, 0) / nullif(cpi2021, 0) / nullif(icp2021, 0) / 365.0 AS wages_ppp_2021,
  t_wage_total / nullif(hhsize, 0) / nullif(cpi2011, 0) / 365.0 AS wages_lcu_2011,
  t_wage_total / nullif(hhsize, 0) / nullif(cpi2017, 0) / 365.0 AS wages_lcu_2017,
  t_wage_total / nullif(hhsize, 0) / nullif(cpi2021, 0) / 365.0 AS wages_lcu_2021
FROM priced"""

LABOR_INCOME_PER_CAPITA_SQL = "WITH" + PRICED_PERSONS_CTE + """
SELECT source_file, line_no,
  laborincome / nullif(hhsize, 0) / nullif(cpi2011, 0) / nullif(icp2011, 0) / 365.0 AS laborincome_ppp_2011,
  laborincome / nullif(hhsize, 0) / nullif(cpi2017, 0) / nullif(icp2017, 0) / 365.0 AS laborincome_ppp_2017,
  laborincome / nullif(hhsize, 0) / nullif(cpi2021, 0) / nullif(icp2021, 0) / 365.0 AS laborincome_ppp_2021,
  laborincome / nullif(hhsize, 0) / nullif(cpi2011, 0) / 365.0 AS laborincome_lcu_2011,
  laborincome / nullif(hhsize, 0) / nullif(cpi2017, 0) / 365.0 AS laborincome_lcu_2017,
  laborincome / nullif(hhsize, 0) / nullif(cpi2021, 0) / 365.0 AS laborincome_lcu_2021
FROM priced"""

EDUCATION_FLAGS_SQL = """
SELECT source_file, line_no,
  CASE WHEN educat7 >= 3 OR educat5 >= 3 OR educat4 >= 2 THEN 1
       WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS educ_com1,
  CASE WHEN educat7 >= 3 OR educat5 >= 4 OR educat4 >= 5 THEN 1
       WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS educ_com2,
  CASE WHEN educat7 >= 4 OR educat5 >= 5 OR educat4 >= 6 THEN 1
       WHEN coalesce(educat7, educat5, educat4) IS NOT NULL THEN 0 END AS educ_com3
FROM persons"""

LABOR_STATUS_FLAGS_SQL = """
SELECT source_file, line_no,
  CAST(lstatus = 1 AS INTEGER) AS employed, CAST(lstatus = 2 AS INTEGER) AS unemployed,
  CAST(lstatus = 3 AS INTEGER) AS notinlf, CAST(lstatus_year = 1 AS INTEGER) AS employed_year,
  CAST(lstatus_year = 2 AS INTEGER) AS unemployed_year, CAST(lstatus_year = 3 AS INTEGER) AS notinlf_year,
  CAST(empstat = 4 AS INTEGER) AS selfemployed, CAST(empstat_year = 4 AS INTEGER) AS selfemployed_year
FROM persons"""

SECTOR_FLAGS_SQL = """
SELECT source_file, line_no,
  CAST(industrycat4 = 1 AS INTEGER) AS agriculture, CAST(industrycat4 = 2 AS INTEGER) AS industry,
  CAST(industrycat4 = 3 AS INTEGER) AS services, CAST(industrycat4_year = 1 AS INTEGER) AS agriculture_year,
  CAST(industrycat4_year = 2 AS INTEGER) AS industry_year, CAST(industrycat4_year = 3 AS INTEGER) AS services_year
FROM persons"""

DWELLING_FLAGS_SQL = """
SELECT source_file, line_no,
  CAST(cooksource IN (1, 3) AS INTEGER) AS solidcookfuel,
  CASE WHEN internet <= 3 THEN 1 WHEN internet = 4 THEN 0 END AS internet_access,
  CAST(ownhouse = 1 AS INTEGER) AS ownhouse_secure, CAST(ownhouse = 2 AS INTEGER) AS renthouse
FROM persons"""

FINISHED_MATERIAL_FLAGS_SQL = """
SELECT source_file, line_no,
  CAST(roof > 30 AND roof < 40 AS INTEGER) AS roof_finished,
  CAST(wall > 30 AND wall < 40 AS INTEGER) AS wall_finished,
  CAST(floor > 30 AND floor < 40 AS INTEGER) AS floor_finished
FROM persons"""

DICTIONARY_SCHEMA_SQL = """
SELECT name, CAST(row_number() OVER () AS INTEGER) AS position,
  CASE type WHEN 'character' THEN 'string' WHEN 'integer' THEN 'int' WHEN 'logical' THEN 'int'
            WHEN 'factor' THEN 'int' WHEN 'numeric' THEN 'double' WHEN 'Date' THEN 'date' END AS spark_type
FROM variable_list"""
