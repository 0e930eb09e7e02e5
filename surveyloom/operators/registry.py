"""The survey registry: which surveys earlier runs published.

A run appends its rows only after every data table is written, so a survey
appears in the registry only once its outputs are complete.  The registry is
kept under ``{out}/registry`` as versions ``v={n}``, each one CSV file holding
the whole registry; a run writes a new version and never rewrites an old one,
so a run stopped part-way leaves the previous version intact.  Runs that overlap
in time take the next number in turn, each adding to what the other has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..functions import constants as K

REGISTRY_SCHEMA = StructType([
    StructField("countryname", StringType()), StructField("code", StringType()), StructField("year", IntegerType()),
    StructField("survname", StringType()), StructField("level", StringType()), StructField("obs", LongType()),
    StructField("source", StringType()),
])
# Texts survive the round trip: outer spaces, quotes, line breaks, and empty text apart from NULL.
CSV_FORMAT = {
    "header": True, "encoding": "UTF-8", "nullValue": "\\N", "escape": '"',
    "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]


# What tells a survey's registry rows apart.
REGISTRY_KEYS = ("code", "year", "survname", "level", "source")


def fix_country_names(df: DataFrame, fixes=None) -> DataFrame:
    fixes = K.COUNTRY_NAME_FIXES if fixes is None else fixes
    name = F.col("countryname")
    for code, fixed in fixes.items():
        name = F.when(F.col("code") == code, F.lit(fixed)).otherwise(name)
    return df.withColumn("countryname", name)


def append(previous: DataFrame, added: DataFrame) -> DataFrame:
    """Earlier rows as they are plus the new rows, matched by name; names fixed where listed."""
    return fix_country_names(previous.unionByName(added, allowMissingColumns=True)).select(*REGISTRY_COLUMNS)


def extended(previous: DataFrame, added: DataFrame) -> DataFrame:
    """``append`` without the surveys that another run has registered in the meantime."""
    known = previous.select(*[F.col(c).alias(f"_{c}") for c in REGISTRY_KEYS]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REGISTRY_KEYS]
    return append(previous, added.join(known, same, "left_anti"))


def observation_rows(published: DataFrame, names: DataFrame, source: str = K.SOURCE_TAG) -> DataFrame:
    """Two registry rows per published survey: person (``ind``) and household (``hh``) counts."""
    levels = F.array(
        F.struct(F.lit("ind").alias("level"), F.coalesce("ind_obs", F.lit(0)).cast("long").alias("obs")),
        F.struct(F.lit("hh").alias("level"), F.coalesce("hh_obs", F.lit(0)).cast("long").alias("obs")),
    )
    rows = published.select("code", "year", "survname", F.explode(levels).alias("_l"))
    rows = rows.select("code", "year", "survname", "_l.level", "_l.obs").join(names, "code", "left")
    return fix_country_names(rows.withColumn("source", F.lit(source))).select(*REGISTRY_COLUMNS)
