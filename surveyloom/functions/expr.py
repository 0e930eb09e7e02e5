"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(test: Column, value: Column) -> Column:
    """1 when ``test`` holds, 0 when ``value`` is present, otherwise NULL."""
    return F.when(test, F.lit(1)).when(value.isNotNull(), F.lit(0))


def chain_divide(numerator: Column, *divisors: Column) -> Column:
    """Divide left to right; NULL when an operand is NULL or a divisor is 0."""
    return reduce(lambda acc, d: F.try_divide(acc, d), divisors, numerator)


def below(value: Column, line: float) -> Column:
    """1 when ``value`` is strictly below ``line``, 0 at or above, NULL when NULL."""
    return (value < F.lit(line)).cast("int")


def weighted_share(flag_col: Column, weight: Column) -> Column:
    """sum(flag * weight) / sum(weight), NULL when any flag is NULL or weights sum to 0."""
    return F.when(
        F.count(flag_col) == F.count(F.lit(1)),
        F.try_divide(F.sum(flag_col * weight), F.sum(weight)),
    )


def weighted_mean_present(value: Column, weight: Column) -> Column:
    """sum(value * weight) / sum(weight) over rows with a value; NULL if none or weights sum to 0."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_stem(source_file: Column) -> Column:
    """Text up to and including the last '_' (the survey id of a module file)."""
    return F.regexp_extract(source_file, r"^(.*_)", 1)


def module_name(source_file: Column) -> Column:
    """Text after the last '_' without the '.dta' extension."""
    return F.regexp_replace(F.regexp_extract(source_file, r"([^_]*)$", 1), r"\.dta$", "")
