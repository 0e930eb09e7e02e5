"""Conforming module files to one layout.

Person modules arrive with differing columns: a primary variable may be empty
in one survey and carried by its alias instead.  These operators fill primary
columns from aliases row by row, derive the survey id from the file name, keep
the rows the welfare measures need, and attach each household's area row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import constants as K
from ..functions.expr import file_stem, module_name

# Spark type names for the dictionary's declared types.  Logicals are stored as
# 0/1 integers and factors as their integer codes.
DICTIONARY_TYPES = {
    "character": "string",
    "integer": "int",
    "logical": "int",
    "factor": "int",
    "numeric": "double",
    "Date": "date",
}

# Yes/no flags of columns that are held together in one 64-bit number.
FLAGS_PER_NUMBER = 60


def pad_columns(df: DataFrame, columns: dict) -> DataFrame:
    """Add each absent column of ``columns`` (name -> Spark type) as all-NULL."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def fit_types(df: DataFrame, types: dict, misfit: str = "_misfit") -> tuple[DataFrame, bool]:
    """Columns whose stored type can hold values that their type in ``types`` cannot, converted value by value.

    ``misfit`` names a column whose value does not fit in a row (NULL where all do); the value itself becomes NULL.
    Blank text is a missing value.  Returns the table, and whether any column needed converting; if none did, the
    table is unchanged and no row has to be looked at.
    """
    stored, fitted, wrong = dict(df.dtypes), {}, []
    for name, kind in types.items():
        value = F.col(name)
        if stored.get(name) == "string" and kind != "string":
            value = F.when(F.trim(value) != "", F.trim(value))
            number = value.try_cast("double")
            whole = F.when(number == F.floor(number), number).try_cast("int")
            fitted[name] = whole if kind == "int" else number if kind == "double" else value.try_cast(kind)
        elif stored.get(name) in ("double", "float", "bigint") and kind == "int":
            fitted[name] = F.when(value.between(-2147483648, 2147483647), value)
        else:
            continue
        wrong.append(F.when(value.isNotNull() & fitted[name].isNull(), F.lit(name)))
    if not fitted:
        return df, False
    return df.withColumns({misfit: F.coalesce(*wrong), **fitted}), True


def harmonise(persons: DataFrame, aliases=K.ALIASES) -> DataFrame:
    """Fill primary columns from their aliases per row; add ``sid`` and ``module``."""
    present = set(persons.columns)
    fills = {}
    for primary, alias in aliases:
        if primary in present and alias in present:
            fills[primary] = F.coalesce(F.col(primary), F.col(alias))
        elif alias in present:
            fills[primary] = F.col(alias)
    fills["sid"] = file_stem(F.col("source_file"))
    fills["module"] = module_name(F.col("source_file"))
    return persons.withColumns(fills)


def complete(harmonised: DataFrame, required=K.REQUIRED_PERSON_COLUMNS) -> DataFrame:
    """Rows with every required column present (after the alias fill)."""
    cond = None
    for c in required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return harmonised.filter(cond)


def trim_area(area: DataFrame, drop=K.AREA_DROP_COLUMNS, suffixes=K.AREA_DROP_SUFFIXES) -> DataFrame:
    """Drop the survey name, urban status and helper columns before joining."""
    gone = [c for c in area.columns if c in drop or any(c.endswith(s) for s in suffixes)]
    return area.drop(*gone)


def attach_area(persons: DataFrame, area_trimmed: DataFrame, keep_person_columns=None) -> DataFrame:
    """Left join each person to the area rows of its household.

    The area file of a person is ``sid + 'SPAT.dta'``; households match on the
    exact ``hhid`` text.  Interview year and month come only from the area row.
    Other columns the two sides share keep the person's value.  Both sides are
    large, so this is a shuffle join on (file, hhid); adaptive execution splits
    skewed partitions.
    """
    a = area_trimmed
    shared = [c for c in a.columns if c in persons.columns and c not in ("hhid",)]
    area_cols = [c for c in a.columns if c not in ("source_file", "hhid")]
    p = persons.drop("int_year", "int_month").withColumn("_spat_file", F.concat(F.col("sid"), F.lit("SPAT.dta")))
    renamed = a.select(
        F.col("source_file").alias("_a_file"), F.col("hhid").alias("_a_hhid"),
        *[F.col(c).alias(f"_a_{c}") for c in area_cols],
    )
    joined = p.join(renamed, (p["_spat_file"] == renamed["_a_file"]) & (p["hhid"] == renamed["_a_hhid"]), "left")
    out_cols = {}
    for c in area_cols:
        if c in ("int_year", "int_month"):
            out_cols[c] = F.col(f"_a_{c}")
        elif c in shared:
            out_cols[c] = F.coalesce(F.col(c), F.col(f"_a_{c}"))
        else:
            out_cols[c] = F.col(f"_a_{c}")
    joined = joined.withColumns(out_cols)
    return joined.drop("_spat_file", "_a_file", "_a_hhid", *[f"_a_{c}" for c in area_cols])


def interview_dates(df: DataFrame) -> DataFrame:
    """``int_date`` from year, month and day (day 1 when missing); ``timestamp`` its month start.

    A date that does not exist (30 February, month 13) gives NULL.
    """
    parts = F.concat_ws(
        "-",
        F.lpad(F.col("int_year").cast("string"), 4, "0"),
        F.lpad(F.col("int_month").cast("string"), 2, "0"),
        F.lpad(F.coalesce(F.col("int_day"), F.lit(1)).cast("string"), 2, "0"),
    )
    date = F.when(
        F.col("int_year").isNotNull() & F.col("int_month").isNotNull()
        & F.col("int_month").between(1, 12) & F.coalesce(F.col("int_day"), F.lit(1)).between(1, 31),
        F.try_to_date(parts, "yyyy-MM-dd"),
    )
    return df.withColumn("int_date", date).withColumn("timestamp", F.trunc("int_date", "month"))


def dictionary_schema(variables: DataFrame) -> DataFrame:
    """Output column order and Spark types from the variable dictionary.

    The position is the row's place in the dictionary file.  The dictionary is
    a fixed-size configuration table, so one ordered window over it is cheap.
    """
    mapping = F.create_map(*[x for k, v in DICTIONARY_TYPES.items() for x in (F.lit(k), F.lit(v))])
    ordered = variables.select(
        "name", "type",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
    w = Window.orderBy("_file", "_row")
    return ordered.select(
        "name", F.row_number().over(w).cast("int").alias("position"),
        mapping[F.col("type")].alias("spark_type"),
    )


def column_availability(df: DataFrame, by: str = "source_file", skip=("source_file", "line_no")) -> DataFrame:
    """Per file and column, 1 when the column holds a usable value, else 0.

    A string value counts when it is not the empty string.  One grouped
    aggregation computes every column's flag, then an unpivot gives one row per
    column.  The flags are bits of a few numbers, which a wide table's groups
    update much faster than a number per column.
    """
    cols = [c for c in df.columns if c not in skip and c != by]
    bits = []
    for i, c in enumerate(cols):
        usable = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, StringType):
            usable = usable & (F.col(c) != F.lit(""))
        bits.append(F.when(usable, F.lit(1 << i % FLAGS_PER_NUMBER).cast("long")).otherwise(F.lit(0).cast("long")))
    packs = [bits[k:k + FLAGS_PER_NUMBER] for k in range(0, len(bits), FLAGS_PER_NUMBER)]
    packed = df.groupBy(by).agg(*[F.bit_or(reduce(Column.bitwiseOR, pack)).alias(f"_flags{k}") for k, pack in enumerate(packs)])
    wide = packed.select(by, *[
        F.getbit(f"_flags{i // FLAGS_PER_NUMBER}", F.lit(i % FLAGS_PER_NUMBER)).cast("int").alias(c) for i, c in enumerate(cols)])
    return wide.unpivot(by, cols, "column_name", "has_data")
