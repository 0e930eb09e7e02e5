"""Household roll-up.

Persons are grouped by file, ``hhid`` and every household-level constant, so
members that disagree on a constant form separate rows (a quality gate then
catches the repeated ``hhid``).  All measures come from one aggregation with
partial (map-side) aggregation, so a large survey or household never has to
sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import chain_divide
from . import derive

GROUP_KEYS = ("source_file", "hhid") + K.HOUSEHOLD_CONSTANTS


def rollup(persons: DataFrame, constants=K.HOUSEHOLD_CONSTANTS, adult_age: int = K.ADULT_AGE,
           old_age: int = K.OLD_AGE, head_attributes=K.HEAD_ATTRIBUTES) -> DataFrame:
    """One row per household group with every household measure.

    NULL grouping values form their own group (NULL equals NULL).
    """
    keys = ["source_file", "sid", "hhid", *constants]
    age = F.col("age")
    adult = age >= adult_age
    head_order = F.when(F.col("relationharm") == 1, F.col("line_no"))
    aggs = [
        F.count(F.lit(1)).alias("members"),
        F.avg("welfare").alias("welfare"),
        F.sum("weight").alias("weight"),
        F.sum("t_wage_total").alias("t_wage_total"),
        F.sum("laborincome").alias("laborincome"),
        F.max("cellphone").alias("cellphone"),
    ]
    for c in ("literacy", "educat7", "educat5", "educat4"):
        aggs.append(F.max(F.when(adult, F.col(c))).alias(c))
    aggs.append(F.avg(F.when(adult, F.col("educy"))).alias("educy"))
    aggs.append(F.try_divide(
        F.count_if((age < adult_age) | (age >= old_age)).cast("double"),
        F.count_if((age >= adult_age) & (age < old_age)).cast("double"),
    ).alias("depend"))
    for c in head_attributes:
        aggs.append(F.min_by(F.col(c), head_order).alias(c))
    return persons.groupBy(*keys).agg(*aggs)


def with_adult_education(hh: DataFrame, thresholds=K.EDUCATION_THRESHOLDS) -> DataFrame:
    """Education completion flags applied to the household's adult maxima."""
    return derive.education_flags(hh, thresholds)


def outcomes(hh: DataFrame, factors: DataFrame, years=(2021,), lines=((2021, 3.00),)) -> DataFrame:
    """Household welfare at PPP, poverty and per-member daily wages and labour income.

    Factors are matched with the household's code, year, survey name and price
    level; k matching rows give k rows.
    """
    df = derive.attach_price_factors(hh, factors)
    cols = {}
    for y in years:
        cols[f"welf_ppp_{y}"] = chain_divide(F.col("welfare"), F.col(f"cpi{y}"), F.col(f"icp{y}"), F.lit(365.0))
    df = df.withColumns(cols)
    df = df.withColumns(derive.poverty_columns(lines))
    cols = {}
    for y in years:
        cols[f"wages_ppp_{y}"] = chain_divide(F.col("t_wage_total"), F.col("hhsize"), F.col(f"cpi{y}"),
                                               F.col(f"icp{y}"), F.lit(365.0))
        cols[f"laborincome_ppp_{y}"] = chain_divide(F.col("laborincome"), F.col("hhsize"), F.col(f"cpi{y}"),
                                                     F.col(f"icp{y}"), F.lit(365.0))
    return df.withColumns(cols)


def full_outcomes(hh: DataFrame, factors: DataFrame) -> DataFrame:
    """All price, welfare, poverty and per-member income columns for the published table."""
    df = derive.attach_price_factors(hh, factors)
    df = derive.welfare_ppp(df)
    df = derive.poverty_flags(df)
    df = derive.wages_per_capita(df)
    return derive.labor_income_per_capita(df)
