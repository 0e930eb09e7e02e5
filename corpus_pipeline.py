"""Preparing a training corpus: filter, deduplicate, decontaminate and mix the documents.

Each stage takes the documents that the one before has kept, and is written and read again before the next.
Documents are told apart by `doc_id`: rows without one are left out, and rows that share one are kept or dropped together.
Other columns pass through unchanged, whatever their names, but for `n_chars`, which follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.contamination import leaks
from surveyloom.llm.lines import drop_shared_lines
from surveyloom.llm.mixing import mix
from surveyloom.llm.near_duplicates import duplicate_classes
from surveyloom.llm.quality import judge
from surveyloom.llm.tokens import landed
from surveyloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that mostly does."""
    kept = judge(spark, docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many share; those with no word left go."""
    own = F.struct(*[c for c in docs.columns if c != "text"])
    left = drop_shared_lines(spark, docs.select("doc_id", "text", own.alias("own")))
    left = left.where(F.col("n_dropped").eqNullSafe(0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(c, F.col("own")[c]).alias(c) for c in docs.columns])


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    first = duplicate_classes(spark, docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = leaks(spark, docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with how often it repeats each and how many words that makes.

    The two new columns take the place of any named `repetitions` or `taken`.
    """
    taken = mix(spark, docs).where("taken > 0").select("doc_id", "repetitions", "taken")
    return docs.drop("repetitions", "taken").join(taken.distinct(), "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", drop_lines),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = landed(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
