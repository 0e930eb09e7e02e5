"""How quality filters interact: what each one removes at every place of every order, and its fair share of the losses.

Each document has a mask of the filters that it fails.  Documents with equal masks share a cell, so whatever the size of
the corpus, the 2^n subsets of n filters are walked over at most 2^n cells per part.
"""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.tokens import CAPITALS, landed, words
from surveyloom.sources.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "[#$%&*|]"
# The filters by letter, in the order of their bits in a mask.  The last one looks at the whole table.
FILTERS = "ABCDE"
COUNTS = ("docs", "good", "toxic")
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """The mask of the filters that look at one text alone.

    A: too few words.  B: too few distinct words.  C: too many capitals.  D: holds a symbol.
    """
    tokens = words(text)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    tests = (
        F.size(tokens) < MIN_WORDS,
        100 * F.size(F.array_distinct(tokens)) < MIN_DISTINCT_PERCENT * F.size(tokens),
        100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    )
    return sum((F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(tests)), F.lit(0))


def cells(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask (columns docs, good and toxic).

    Equal texts fail the same filters but for E (a copy of a text with a smaller id), which all but the first of them
    fail.  So all documents are counted as copies, and the firsts are then moved over.  No document is joined to its
    copies: a text that fills a third of the table is reduced before it is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"),
                       text_failures(text).alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = landed(spark, rows.join(marks.where("good = 1 OR toxic = 1"), F.col("doc_id") == F.col("labelled"), "left").select(
        "same", "doc_id", "part", "mask", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]), "filter-failures")
    kind = ("part", "mask", "good", "toxic")
    copy = F.lit(1 << FILTERS.index("E"))
    copies = marked.groupBy(*kind).agg(F.count("*").alias("docs")).withColumn("mask", F.col("mask") + copy)
    firsts = marked.groupBy("same").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*").groupBy(*kind).agg(
        F.count("*").alias("docs"))
    moved = firsts.union(firsts.select("part", F.col("mask") + copy, "good", "toxic", -F.col("docs")))
    return copies.union(moved).groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("good")).alias("good"), F.sum(F.col("docs") * F.col("toxic")).alias("toxic"))


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left (one row of counts) after each subset of the filters, by a walk in Gray-code order.

    Consecutive subsets differ by one filter.  Each cell holds how many active filters its documents fail; only cells
    whose number leaves or reaches 0 change the running counts.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active = np.zeros(len(masks), np.int64)
    left, subset = counts.sum(axis=0), 0
    states[0] = left
    for turn in range(1, 1 << filters):
        bit = turn & -turn
        subset ^= bit
        failing = masks & bit > 0
        if subset & bit:
            left = left - counts[failing & (active == 0)].sum(axis=0)
            active += failing
        else:
            active -= failing
            left = left + counts[failing & (active == 0)].sum(axis=0)
        states[subset] = left
    return states


def order_steps(states: np.ndarray, filters: str = FILTERS) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for all orders."""
    everything = (1 << len(filters)) - 1
    rows, share = [], Counter()
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            lost = states[before] - states[before | 1 << f]
            failing = states[0, 0] - states[1 << f, 0]
            alone = states[everything ^ 1 << f, 0] - states[everything, 0]
            before |= 1 << f
            share[f] += int(lost[0])
            rows.append(("".join(filters[i] for i in order), step, states[before, 0], lost[0], failing - lost[0], alone, lost[1], lost[2], f))
    return [(*r[:-1], share[r[-1]]) for r in rows]


def audit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (language), order of the filters and step.

    kept counts the documents left after the step, removed those that its filter takes there.  redundant ones
    fail it but went earlier, and unique_fails fail no other filter.  good_lost and toxic_lost are removed
    documents with these labels.  shapley sums what the filter removes over all orders.

    A NULL text is empty and a NULL language is the part ''.  A NULL doc_id counts as the smallest; of rows with equal id
    and text, one is the first and the others are copies.  Labels that repeat an id count once, if any of them is set.
    An empty table gives no rows.
    """

    def walk(part: pd.DataFrame) -> pd.DataFrame:
        states = survivors(part["mask"].to_numpy(np.int64), part[list(COUNTS)].to_numpy(np.int64), len(FILTERS))
        names = [c.split()[0] for c in AUDIT.split(", ")]
        found = pd.DataFrame(order_steps(states), columns=names[1:])
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return cells(spark, docs, labels).groupBy("part").applyInPandas(walk, AUDIT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How the quality filters overlap on all documents, per language and order."""
    return audit(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
