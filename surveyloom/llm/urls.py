"""URL filtering: allow and block rules, and character models of accepted and rejected URLs for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from surveyloom.llm.tokens import ascii_lower, landed
from surveyloom.sources.tables import read_table

# Host suffix and path prefix of each rule; the longest rule that fits decides.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
ORDER = 4
PRIOR = 2.0
ALPHABET = 256
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest (rule, verdict) for a host, its parent domains and the start of its path; else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(text: Column, order: int = ORDER) -> Column:
    """Every character of a text with the `order` characters before it; the end counts as a character."""
    letters = F.concat(F.array(*[F.lit("\u0002")] * order), F.array_remove(F.split(text, ""), ""), F.array(F.lit("\u0003")))
    return F.transform(F.sequence(F.lit(0), F.size(letters) - order - 1),
                       lambda i: F.concat(*[F.get(letters, i + k) for k in range(order + 1)]))


def log_ratios(counts: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Log-likelihood ratio of the last character of each gram under the accepted and the rejected model.

    `counts` has gram, accepted and rejected.  Each order's estimate is smoothed towards the next shorter
    context, so a context never seen in training falls back to the longest one that was.
    """
    shorter = None
    for k in range(order + 1):
        gram = F.substring("gram", order + 1 - k, k + 1)
        level = counts.groupBy(gram.alias("gram")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
        context = W.partitionBy(F.substring("gram", 1, k))
        level = level.withColumns({"all_a": F.sum("a").over(context), "all_r": F.sum("r").over(context)})
        if shorter is None:
            level = level.withColumns({"p_a": F.lit(1 / ALPHABET), "p_r": F.lit(1 / ALPHABET)})
        else:
            level = level.join(shorter, F.substring("gram", 2, k) == F.col("tail"))
        shorter = level.select(
            F.col("gram").alias("tail"), *[
                ((F.col(x) + prior * F.col(f"p_{x}")) / (F.col(f"all_{x}") + prior)).alias(f"p_{x}") for x in "ar"])
    return shorter.select(F.col("tail").alias("known"), (F.ln("p_a") - F.ln("p_r")).alias("ratio"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, the rule that decides (or NULL), verdict and score of every page.

    URLs that a rule settles train the two models.  A URL without a rule is allowed if its mean log ratio
    reaches the point where both groups of training URLs would be wrong equally often.  NULL
    URLs, and those without "://", have an empty host and path.  If either group is empty, URLs
    without a rule are allowed.
    """
    part = lambda k: F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS, k)
    urls = (
        pages.select("page_id", ascii_lower(part(1)).alias("host"), part(2).alias("path"))
        .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"))
    )
    same = F.xxhash64("page_id", "host", "path")
    spelled = urls.select(same.alias("page"), "ruled", F.explode(grams(F.concat("host", "path"))).alias("gram"))
    counts = spelled.groupBy("gram").agg(
        F.count_if(F.col("ruled") == "allow").alias("accepted"), F.count_if(F.col("ruled") == "block").alias("rejected"))
    ratios = log_ratios(landed(spark, counts, "url-grams"))
    scores = landed(spark, spelled.join(ratios, F.col("gram") == F.col("known")).groupBy("page", "ruled").agg(
        F.avg("ratio").alias("score")), "url-scores")
    group = lambda f, verdict: f(F.when(F.col("ruled") == verdict, F.col("score")))
    spread = lambda verdict: F.greatest(group(F.stddev_pop, verdict), F.lit(1e-9))
    limit = scores.agg(
        ((group(F.avg, "allow") * spread("block") + group(F.avg, "block") * spread("allow"))
         / (spread("allow") + spread("block"))).alias("limit"))
    scored = scores.drop("ruled").join(F.broadcast(limit))
    verdict = F.coalesce("ruled", F.when(F.col("score") < F.col("limit"), "block").otherwise("allow"))
    return urls.withColumn("same", same).join(scored, F.col("same") == F.col("page")).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, judged by its URL alone."""
    return judge_urls(spark, read_table(spark, folder, "pages"))
