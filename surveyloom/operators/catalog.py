"""Catalog selection: which survey files a run uses.

The catalog lists every module file of every survey version on the survey
server.  A run keeps the area (SPAT) rows of the GMD collection, picks the
latest master and then alternative version per country and year, and derives
the sibling module files from the file stem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import base_name
from ..functions.joins import broadcast_if_small

CELL_FILE_END = "_H3.dta"
LATEST_COLUMNS = (
    "country", "year", "country_code", "survey_year", "survey_acronym", "vermast", "veralt",
    "file_name", "stem",
)


def spat_rows(catalog: DataFrame, collection: str = K.COLLECTION, module: str = K.AREA_MODULE) -> DataFrame:
    """Rows listing the area module of the collection; exact text comparison."""
    return catalog.filter((F.col("collection") == collection) & (F.col("module") == module))


def stem_of(file_name: Column) -> Column:
    """A module file's name without the 8 characters of its module and extension."""
    return F.substring(file_name, F.lit(1), F.length(file_name) - 8)


def latest_versions(spat: DataFrame, by=("year", "country")) -> DataFrame:
    """Keep each group's rows at the greatest master, then alternative, version.

    Versions compare as upper-cased text.  A group with any NULL master version
    is dropped whole; a NULL alternative version drops only its row.  Ties all
    survive.  The per-group maxima are a window over a small catalog table.
    """
    group = Window.partitionBy(*by)
    vm = F.upper(F.col("vermast"))
    va = F.upper(F.col("veralt"))
    by_master = (
        spat.withColumn("_vm_max", F.max(vm).over(group))
        .withColumn("_vm_all", F.count("vermast").over(group) == F.count(F.lit(1)).over(group))
        .filter(F.col("_vm_all") & (vm == F.col("_vm_max")))
    )
    by_alt = by_master.withColumn("_va_max", F.max(va).over(group)).filter(va == F.col("_va_max"))
    return by_alt.withColumn("stem", stem_of(F.col("file_name"))).select(*LATEST_COLUMNS)


def ordered(latest: DataFrame) -> DataFrame:
    """The run order: country, then year, then file name."""
    return latest.orderBy("country", "year", "file_name")


def resolve_modules(latest: DataFrame, persons: DataFrame, area: DataFrame) -> DataFrame:
    """Name each chosen survey's area file and person file (ALL, else GPWG, else none).

    A file is present when its module table holds a row for it.  The module
    tables are first reduced to their distinct file names (partial aggregation
    leaves one row per file and partition).  That table is bounded by the
    number of files; adaptive execution measures it after the aggregation and
    broadcasts it when it is small.
    """
    person_files = persons.select("source_file").distinct()
    area_files = area.select("source_file").distinct()

    def attach(df, files, suffix, name):
        f = files.select(F.col("source_file").alias(name))
        return df.join(f, F.concat(df["stem"], F.lit(suffix)) == f[name], "left")

    cands = latest.select(
        "stem", F.col("country_code").alias("code"), F.col("survey_year").alias("year"),
        F.col("survey_acronym").alias("survname"),
    )
    cands = attach(cands, area_files, "SPAT.dta", "spat_file")
    cands = attach(cands, person_files, "ALL.dta", "_all")
    cands = attach(cands, person_files, "GPWG.dta", "_gpwg")
    return cands.select(
        "stem", "code", "year", "survname", "spat_file",
        F.coalesce("_all", "_gpwg").alias("person_file"),
        F.when(F.col("_all").isNotNull(), F.lit("ALL")).when(F.col("_gpwg").isNotNull(), F.lit("GPWG")).alias("module"),
    )


def country_names(spat: DataFrame, factors: DataFrame) -> DataFrame:
    """First country name per code in the price-factor table (lowest line_no), NULL kept."""
    first = factors.groupBy("code").agg(
        F.min_by("countryname", "line_no").alias("countryname")
    )
    codes = spat.select(F.col("country_code").alias("code")).distinct()
    return codes.join(first, "code", "left")


def registered_flags(latest: DataFrame, registry: DataFrame, source: str = K.SOURCE_TAG) -> DataFrame:
    """Mark candidates whose (code, year) is registered from ``source``."""
    reg = broadcast_if_small(
        registry.filter(F.col("source") == source)
        .select(F.col("code").alias("_rc"), F.col("year").alias("_ry")).distinct()
        .withColumn("_hit", F.lit(1))
    )
    out = latest.join(reg, (latest["country_code"] == reg["_rc"]) & (latest["survey_year"] == reg["_ry"]), "left")
    return out.select(
        "stem", F.col("country_code").alias("code"), F.col("survey_year").alias("year"),
        F.col("survey_acronym").alias("survname"), F.coalesce("_hit", F.lit(0)).alias("registered"),
    )


def survey_key(code_col, year_col):
    return F.concat(code_col, F.lit("_"), year_col.cast("string"))


def match_cell_files(surveys: DataFrame, cells: DataFrame) -> DataFrame:
    """Count the cell files whose base name is ``{code}_{year}``, at least one more character, and ``_H3.dta``.

    ``surveys`` holds distinct (code, year).  Matching is a prefix test, so the
    distinct file names (one per file, bounded by the number of files) are
    joined on the 8-character key taken from the name and then tested.
    """
    files = cells.select("source_path").distinct().withColumn("_base", base_name(F.col("source_path")))
    files = files.filter(F.col("_base").endswith(CELL_FILE_END))
    s = surveys.withColumn("_key", survey_key(F.col("code"), F.col("year")))
    cand = files.withColumn("_fcode", F.substring_index("_base", "_", 1))
    joined = s.join(cand, (s["code"] == cand["_fcode"]) & (F.length("_base") > F.length("_key") + len(CELL_FILE_END))
                    & F.col("_base").startswith(F.col("_key")), "left")
    counted = joined.groupBy("code", "year").agg(
        F.count("source_path").alias("n_files"),
        F.min("source_path").alias("source_path"),
    )
    return counted.withColumn(
        "status",
        F.when(F.col("n_files") == 1, "ok").when(F.col("n_files") == 0, "missing").otherwise("ambiguous"),
    )
