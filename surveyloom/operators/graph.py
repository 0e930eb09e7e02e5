"""Connected components of any size with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.session import new_run_dir


def _towards_least(edges: DataFrame, downwards: bool) -> DataFrame:
    """Link every node's neighbours to the least of them.

    `edges` holds (a, b) with a > b.  Downwards, the smaller neighbours of a node and the node itself are
    linked to the least one; otherwise its larger neighbours are, and to the node itself if it is least.
    """
    if downwards:
        least = edges.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        moved = edges.join(least, F.col("a") == F.col("k"))
        linked = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("k").alias("a"), F.col("m").alias("b")))
    else:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        linked = edges.join(least, F.col("b") == F.col("k")).select("a", F.least("k", "m").alias("b"))
    return linked.where(F.col("a") != F.col("b")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an undirected graph; a component is named by its least node.

    Alternates two linking steps until nothing changes, which takes a number of rounds that
    grows with the logarithm of the graph's size and has no upper limit.  A hub with most of the edges is only ever
    joined on, never gathered in one row.  Each round is a written table, so lost executors cost one round.
    """
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    seen = None
    while True:
        path = new_run_dir(spark, "components")
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        links = _towards_least(_towards_least(links, downwards=False), downwards=True)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
