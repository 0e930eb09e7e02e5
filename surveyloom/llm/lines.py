"""Line deduplication: lines that many documents share are dropped, and the rest is put back in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.tokens import SPACE_CHARS, ascii_lower, landed
from surveyloom.sources.tables import read_table

MIN_DOCUMENTS = 10


def line_key(line: Column) -> Column:
    """A line without outer white space and with A-Z in lower case; other letters stay as they are."""
    return ascii_lower(F.btrim(line, F.lit(SPACE_CHARS)))


def line_hashes(text: Column) -> Column:
    """One 64-bit hash per line of a text; lines without a visible character give NULL."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.when(
        F.length(F.btrim(x, F.lit(SPACE_CHARS))) > 0, F.xxhash64(line_key(x))))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with every line gone that at least `min_documents` documents hold.

    Adds n_lines (before) and n_dropped, in place of columns of these names; all other columns stay.  A NULL text counts as one empty
    line and becomes empty.  Each row counts as a document, also when rows repeat.

    Only hashes are shuffled to find shared lines, counted on the map side first, so a line that
    stands in a third of all documents is no hot group.  The texts are shuffled once, to meet the
    positions to drop.
    """
    document = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text"))
    hashes = landed(spark, docs.select(document.alias("d"), line_hashes(F.col("text")).alias("lines")), "line-hashes")
    shared = (
        hashes.select(F.explode(F.array_compact(F.array_distinct("lines"))).alias("shared"))
        .groupBy("shared").count().where(F.col("count") >= min_documents).select("shared")
    )
    drops = (
        hashes.select("d", F.posexplode("lines").alias("at", "line")).where("line IS NOT NULL")
        .join(shared, F.col("line") == F.col("shared"), "left_semi")
        .groupBy(F.col("d").alias("dropped_d")).agg(F.collect_set("at").alias("dropped_at"))
    )
    rows = docs.select(F.struct("*").alias("row"), document.alias("d"),
                       F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped_at"))
    text = F.when(F.col("dropped_at").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n"))
    dropped = F.when(F.col("dropped_at").isNull(), 0).otherwise(F.size("dropped_at"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return rows.join(drops, F.col("d") == F.col("dropped_d"), "left").select(
        *others, text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
        dropped.cast("long").alias("n_dropped"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the fingerprint of what line deduplication leaves of it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(spark, docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
