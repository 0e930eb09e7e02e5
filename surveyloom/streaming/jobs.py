"""Streaming versions of the catalog, headcount, weather and intake jobs.

Each job reads its growing table as a file stream, keeps its state in Spark's
state store under a checkpoint folder, and can be stopped and restarted from
that folder without losing or repeating rows.  Every job also accepts
``once=True`` to process what has arrived and stop (``availableNow``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..functions import constants as K
from ..functions.expr import file_stem
from ..functions.joins import broadcast_if_small
from ..operators import catalog as C
from ..operators import conform, derive
from ..operators import registry as R
from ..plans import catalog as CP
from ..plans.publish import SurveyRun, write_partitioned
from ..session import landed
from ..sources.tables import Tables


def _start(df: DataFrame, checkpoint: str, once: bool, mode: str, batch=None, sink=None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    if batch is not None:
        return w.foreachBatch(batch).start()
    return sink(w)


def catalog_latest(spark: SparkSession, source: str, schema, out: str, checkpoint: str, once: bool = True,
                   files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the latest versions per (year, country) current as catalog files arrive.

    State is the SPAT rows of each (year, country) group, a handful of file
    versions per group.  After every batch the groups are re-decided and the
    result folder is rewritten whole, so a late row with a higher version, or
    with a NULL master version, changes its group's winners.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    spat = C.spat_rows(reader.parquet(source))
    fields = ("country_code", "survey_year", "survey_acronym", "vermast", "veralt", "file_name")
    groups = spat.groupBy("year", "country").agg(F.collect_list(F.struct(*fields)).alias("_rows"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select("year", "country", F.explode("_rows").alias("_r")).select("year", "country", "_r.*")
        C.ordered(C.latest_versions(rows)).write.mode("overwrite").parquet(out)

    return _start(groups, checkpoint, once, "complete", batch=publish)


def person_headcount(spark: SparkSession, source: str, schema, factors: DataFrame, out: str, checkpoint: str,
                     once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Running weighted $3.00 headcount per person file as person rows arrive.

    State per file is four running sums: rows, weight, weight of poor persons
    and rows whose flag is NULL.  A single NULL flag makes the headcount NULL
    however late it arrives, as in the batch job.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    persons = conform.complete(conform.harmonise(reader.parquet(source)))
    flagged = derive.poverty_flags(derive.welfare_ppp(derive.attach_price_factors(persons, factors)))
    flag, w = F.col(K.HEADLINE_LINE), F.col("weight")
    sums = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("persons"), F.sum(w).alias("total_weight"),
        F.sum(flag * w).alias("_poor_weight"), F.count_if(flag.isNull()).alias("_unknown"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.select(
            "source_file", "persons", "total_weight",
            F.when(F.col("_unknown") == 0, F.try_divide(F.col("_poor_weight"), F.col("total_weight"))).alias("headcount"),
        ).write.mode("overwrite").parquet(out)

    return _start(sums, checkpoint, once, "complete", batch=publish)


def weather_staging(spark: SparkSession, source: str, schema, files: DataFrame, registry: DataFrame, out: str,
                    checkpoint: str, once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append arriving weather rows of qualifying files to Parquet partitioned by country.

    The file sink and the checkpoint together write each row exactly once,
    also across restarts.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    chosen = CP.weather_file_choice(files, registry).filter(F.col("keep") == 1)
    chosen = broadcast_if_small(chosen.select(F.col("file_path").alias("source_file"), "code"))
    rows = reader.parquet(source).join(chosen, "source_file").select(
        "code", "source_file", "h3", "timestamp", *K.WEATHER_INDICES)
    return _start(rows, checkpoint, once, "append",
                  sink=lambda w: w.format("parquet").partitionBy("code").option("path", out).start())


ARRIVING = ("survey_catalog", "persons", "area_module")


def survey_intake(spark: SparkSession, tables: Tables, sources: dict[str, str], out: str, checkpoint: str,
                  once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Publish each survey once its catalog rows and module files are there, in whatever order they arrive.

    `sources` names the folder in which the files of each arriving table appear; all other tables, and the columns of
    the arriving ones, come from `tables`.  Rows are kept under ``out`` as they arrive.  Each batch judges anew the countries
    and years it has rows for, on everything that has arrived for them, and replaces what was published of them: a newer
    version takes the place of an older one, and a survey that late rows spoil is withdrawn.  So the result depends on what
    has arrived, not on when.  Surveys registered in ``tables`` are left alone.
    """
    out = out.rstrip("/")
    schemas = {table: tables.schema(table) for table in ARRIVING}

    def stream(table: str) -> DataFrame:
        reader = spark.readStream.schema(schemas[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(sources[table]).select(*[
            F.struct("*").alias(t) if t == table else F.lit(None).cast(schemas[t]).alias(t) for t in ARRIVING])

    def process(batch: DataFrame, batch_id: int) -> None:
        seen, new = {}, {}
        for table, schema in schemas.items():
            rows = batch.where(F.col(table).isNotNull()).select(f"{table}.*")
            # Written over when a stopped batch is run again.
            rows.write.mode("overwrite").parquet(f"{out}/arrived/{table}/batch={batch_id}")
            everything = spark.read.schema(StructType(schema.fields + [StructField("batch", LongType())])).parquet(f"{out}/arrived/{table}")
            seen[table], new[table] = everything.drop("batch"), everything.where(F.col("batch") == batch_id).drop("batch")

        group = F.struct("country", "year")
        listed = C.spat_rows(seen["survey_catalog"]).withColumn("stem", C.stem_of(F.col("file_name")))
        arrived = new["persons"].select("source_file").union(new["area_module"].select("source_file")).distinct().select(
            file_stem(F.col("source_file")).alias("stem")).distinct()
        changed = listed.join(arrived, "stem", "left_semi").select(group.alias("g")).union(
            C.spat_rows(new["survey_catalog"]).select(group.alias("g"))).distinct()
        listed = landed(spark, listed.join(changed, group == F.col("g"), "left_semi"), "changed-surveys")
        if listed.isEmpty():
            return
        stems = broadcast_if_small(listed.select("stem").distinct())
        modules = {t: seen[t].join(stems, file_stem(F.col("source_file")) == F.col("stem"), "left_semi") for t in ("persons", "area_module")}
        run = SurveyRun(spark, Tables(spark, tables.root, tables.overrides | {"survey_catalog": listed.drop("stem")} | modules), out)
        added = run.run(register=False)
        judged = listed.select(F.col("country_code").alias("code"), F.col("survey_year").alias("year")).distinct()
        write_partitioned(judged.join(added, ["code", "year"], "left"), f"{out}/outcomes")

    streams = [stream(table) for table in ARRIVING]
    return _start(reduce(DataFrame.union, streams), checkpoint, once, "append", batch=process)


def taken_in(spark: SparkSession, out: str, table: str | None = None) -> DataFrame:
    """What the intake has published so far: its registry rows, or the rows of a published table."""
    rows = spark.read.schema(R.REGISTRY_SCHEMA).parquet(f"{out.rstrip('/')}/outcomes").where("level IS NOT NULL").select(*R.REGISTRY_COLUMNS)
    return rows if table is None else spark.read.parquet(f"{out.rstrip('/')}/{table}").join(
        rows.select("code", "year").distinct(), ["code", "year"], "left_semi")
