"""Host-level quality rules: failures counted per host, rates shrunk by a fitted beta prior, verdicts joined back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.tokens import SPACE_CHARS, landed, words
from surveyloom.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 0.5
MAX_REPEATED_LINE_CHARS = 0.3
MAX_HOST_RATE = 0.5
WINDOW = 5
SYMBOLS = "#*$%&|<>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def repeated_word_count(tokens: Column, width: int = WINDOW) -> Column:
    """Words inside runs of `width` words that occur at least twice in one text.

    Texts without a repeated run, the usual case, stop at a hash-set count.  Others sort
    their runs by fingerprint, so the work per text is n log n.
    """

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bind(ordered, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        places = F.array_sort(F.transform(repeats, lambda x: x["i"]))
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            p.alias("last"), (a["total"] + F.least(F.lit(width), p - a["last"])).alias("total")), lambda a: a["total"])

    def count(codes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(codes) - width),
                           lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(width)]))
        return bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))

    codes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= width, 0).otherwise(bind(codes, count)).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, source and the measures of every whole text; a NULL text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE_CHARS))) > 0)
    return (
        docs.select("doc_id", "source", text.alias("text"), words(F.col("text")).alias("tokens"), lines.alias("lines"))
        .select(
            "doc_id", "source", F.size("tokens").cast("long").alias("n_words"),
            F.length(F.translate("text", SPACE_CHARS, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").alias("n_lines"),
            repeated_word_count(F.col("tokens")).alias("n_repeat_words"))
    )


def failures(measured: DataFrame) -> DataFrame:
    """Adds `base_failed` (too short or repetitive) and `failed` (that, or mostly symbols or repeated lines)."""
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    other = ((F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
             | (F.col("n_dup_lines") > MAX_REPEATED_LINE_CHARS * F.col("n_lines")))
    return measured.withColumn("base_failed", base).withColumn("failed", base | other)


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """Failure rate per host, drawn towards the overall rate by a beta prior fitted by moments.

    Hosts with few documents lean on the prior; hosts with many keep their own rate.  NULL is a host.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("fails"))
    rate = F.col("fails") / F.col("docs")
    fit = hosts.agg(
        (F.sum("fails") / F.sum("docs")).alias("mean"),
        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("docs")).alias("noise"))
    between = F.greatest(F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-6))
    strength = F.least(F.greatest(F.col("mean") * (1 - F.col("mean")) / between - 1, F.lit(2.0)), F.lit(1000.0))
    prior = fit.select(F.col("mean"), strength.alias("strength"))
    return hosts.join(F.broadcast(prior)).select(
        host, ((F.col("fails") + F.col("mean") * F.col("strength")) / (F.col("docs") + F.col("strength"))).alias("host_rate"))


def judge(spark: SparkSession, docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict of every document.

    A document is kept unless it fails a base rule, or its host's shrunk failure rate is above
    `max_host_rate`.  Repeated rows are judged each; an empty table gives no rows; other columns
    are ignored.
    """
    judged = landed(spark, failures(measures(docs)), "quality-measures")
    hosts = host_rates(judged).withColumnRenamed("source", "host")
    return judged.join(hosts, F.col("source").eqNullSafe(F.col("host"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition measures of every document, and whether the quality rules keep it."""
    return judge(spark, read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")
