"""Module files landed as JSON lines, one folder per file (`source_file=NAME`).

Each file keeps its own columns.  Read together they share one schema, in which a column that a file lacks is
NULL.  Lines repeat their column names, so they are written compressed; a large file comes in several parts, which
tasks read side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

TAGS = ("source_file", "position")
ROWS_PER_PART = 500_000


def write_modules(rows: DataFrame, path: str) -> None:
    """Land rows tagged with `source_file` and `position`; columns without a value in a row are left out of its line."""
    line = F.to_json(F.struct(*[c for c in rows.columns if c != "source_file"]))
    lines = rows.sortWithinPartitions("source_file").select("source_file", line.alias("value"))
    (lines.write.mode("append").option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_PART)
          .partitionBy("source_file").text(path))


def read_modules(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All module files under `path` as one table: source_file, position in the file, then the columns of `schema`."""
    fields = [f for f in schema.fields if f.name not in TAGS]
    tags = [StructField("source_file", StringType()), StructField("position", LongType())]
    return spark.read.schema(StructType(tags + fields)).json(path).select(*TAGS, *[f.name for f in fields])
