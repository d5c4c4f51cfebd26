"""Connected components of a link table, computed by star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.session import new_work_dir


def _star(links: DataFrame, toward_larger: bool) -> DataFrame:
    """Tie neighbours to the smallest node around: the larger ones, or the smaller ones and the node itself."""
    both = links.union(links.select("b", "a")) if toward_larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = both.join(least, "a")
    if toward_larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return tied.where("a > b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it reaches.

    The rounds grow with the logarithm of the longest chain. Each round's links are written
    to the shared checkpoint folder, so losing an executor repeats one round at most.
    """
    root = new_work_dir(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, step = None, 0
    while True:
        links.write.parquet(f"{root}/round={step}")
        links = spark.read.parquet(f"{root}/round={step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        links = _star(_star(links, True), False)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
