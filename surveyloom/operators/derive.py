"""Derived person and household variables: prices, welfare, poverty and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import below, chain_divide, flag
from ..functions.joins import broadcast_if_small

FACTOR_COLUMNS = tuple(f"{k}{y}" for k in ("cpi", "icp") for y in K.PPP_YEARS)
FACTOR_KEYS = ("code", "year", "survname", "datalevel")


def price_level(df: DataFrame, split_codes=K.SPLIT_PRICE_LEVEL_CODES) -> DataFrame:
    """``datalevel``: urban (0/1) for countries with split price levels, else national (2)."""
    return df.withColumn(
        "datalevel",
        F.when(F.col("code").isin(*split_codes), F.col("urban")).otherwise(F.lit(K.NATIONAL_LEVEL)).cast("int"),
    )


def factor_table(factors: DataFrame) -> DataFrame:
    """Price factors projected to the join keys and the factors used."""
    return factors.select(*FACTOR_KEYS, *FACTOR_COLUMNS)


def attach_price_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Left join to the price factors at the row's price level.

    The factor table grows with the number of surveys, not with persons, so it
    is broadcast after a size check; a row matching k factor rows gives k rows.
    """
    with_level = price_level(df).drop(*[c for c in FACTOR_COLUMNS if c in df.columns])
    f = broadcast_if_small(factor_table(factors))
    return with_level.join(f, list(FACTOR_KEYS), "left")


def welfare_ppp(df: DataFrame, years=K.PPP_YEARS) -> DataFrame:
    """Daily welfare at PPP (``welf_ppp_Y``) and in deflated local currency (``welf_lcu_Y``)."""
    cols = {}
    for y in years:
        cols[f"welf_ppp_{y}"] = chain_divide(F.col("welfare"), F.col(f"cpi{y}"), F.col(f"icp{y}"), F.lit(365.0))
    for y in years:
        cols[f"welf_lcu_{y}"] = chain_divide(F.col("welfare"), F.col(f"cpi{y}"), F.lit(365.0))
    return df.withColumns(cols)


def poverty_columns(lines=K.POVERTY_LINES) -> dict:
    return {f"poor_{round(line * 100):d}ln": below(F.col(f"welf_ppp_{y}"), line) for y, line in lines}


def poverty_flags(df: DataFrame, lines=K.POVERTY_LINES) -> DataFrame:
    """1 when daily PPP welfare is strictly below the line, 0 at or above, NULL when unknown."""
    return df.withColumns(poverty_columns(lines))


def per_capita_amounts(df: DataFrame, source: str, prefix: str, years=K.PPP_YEARS) -> DataFrame:
    """``{prefix}_ppp_Y`` and ``{prefix}_lcu_Y``: amount / hhsize / cpiY [/ icpY] / 365."""
    cols = {}
    for y in years:
        cols[f"{prefix}_ppp_{y}"] = chain_divide(
            F.col(source), F.col("hhsize"), F.col(f"cpi{y}"), F.col(f"icp{y}"), F.lit(365.0))
    for y in years:
        cols[f"{prefix}_lcu_{y}"] = chain_divide(F.col(source), F.col("hhsize"), F.col(f"cpi{y}"), F.lit(365.0))
    return df.withColumns(cols)


def wages_per_capita(df: DataFrame, years=K.PPP_YEARS) -> DataFrame:
    return per_capita_amounts(df, "t_wage_total", "wages", years)


def labor_income_per_capita(df: DataFrame, years=K.PPP_YEARS) -> DataFrame:
    return per_capita_amounts(df, "laborincome", "laborincome", years)


def education_columns(thresholds=K.EDUCATION_THRESHOLDS) -> dict:
    e7, e5, e4 = F.col("educat7"), F.col("educat5"), F.col("educat4")
    any_present = F.coalesce(e7, e5, e4)
    out = {}
    for name, (t7, t5, t4) in thresholds.items():
        test = F.coalesce(e7 >= t7, F.lit(False)) | F.coalesce(e5 >= t5, F.lit(False)) | F.coalesce(e4 >= t4, F.lit(False))
        out[name] = flag(test, any_present)
    return out


def education_flags(df: DataFrame, thresholds=K.EDUCATION_THRESHOLDS) -> DataFrame:
    """Completed primary / secondary / post-secondary from any of the three scales."""
    return df.withColumns(education_columns(thresholds))


def labor_status_columns() -> dict:
    out = {}
    for suffix in ("", "_year"):
        ls = F.col(f"lstatus{suffix}")
        out[f"employed{suffix}"] = flag(ls == 1, ls)
        out[f"unemployed{suffix}"] = flag(ls == 2, ls)
        out[f"notinlf{suffix}"] = flag(ls == 3, ls)
    for suffix in ("", "_year"):
        es = F.col(f"empstat{suffix}")
        out[f"selfemployed{suffix}"] = flag(es == 4, es)
    return out


def labor_status_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(labor_status_columns())


def sector_columns() -> dict:
    out = {}
    for suffix in ("", "_year"):
        ic = F.col(f"industrycat4{suffix}")
        out[f"agriculture{suffix}"] = flag(ic == 1, ic)
        out[f"industry{suffix}"] = flag(ic == 2, ic)
        out[f"services{suffix}"] = flag(ic == 3, ic)
    return out


def sector_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(sector_columns())


def dwelling_columns() -> dict:
    cook, net, own = F.col("cooksource"), F.col("internet"), F.col("ownhouse")
    return {
        "solidcookfuel": flag(cook.isin(1, 3), cook),
        "internet_access": F.when(net <= 3, F.lit(1)).when(net == 4, F.lit(0)),
        "ownhouse_secure": flag(own == 1, own),
        "renthouse": flag(own == 2, own),
    }


def dwelling_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(dwelling_columns())


def finished_material_columns() -> dict:
    out = {}
    for c in ("roof", "wall", "floor"):
        x = F.col(c)
        out[f"{c}_finished"] = flag((x > 30) & (x < 40), x)
    return out


def finished_material_flags(df: DataFrame) -> DataFrame:
    """Finished roof, wall and floor (code strictly between 30 and 40).  Off by default in runs."""
    return df.withColumns(finished_material_columns())


def person_flags(df: DataFrame, thresholds=K.EDUCATION_THRESHOLDS, finished_materials: bool = False) -> DataFrame:
    cols = {**education_columns(thresholds), **labor_status_columns(), **sector_columns(), **dwelling_columns()}
    if finished_materials:
        cols.update(finished_material_columns())
    return df.withColumns(cols)
