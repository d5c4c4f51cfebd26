"""Influence of authors: attention from influential authors counts for more.

An author passes 85 % of the own score on, shared out over the links to others; the rest, and all
that authors without links would pass on, goes to everybody alike. So every author gets the same
base amount, and scores are in proportion to ``weight``, which solves

    weight(b) = 1 + 0.85 * sum over a of share(a, b) * weight(a)

That sum has no term for authors without links. It is added up link by link: ``gain`` is what came
in over paths of the latest length. Gains never grow against weights, and their total shrinks by 15 % a
step at least; so once every gain is below five millionths of its weight, all later ones together stay
below a thousandth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 5e-6
STEPS_A_ROUND = 6  # steps between two written tables


def author_links(posts: DataFrame) -> DataFrame:
    """(source, target, links): how often each author answers or reposts each other author.

    ``posts``: one row a post (post_id, user_id, reply_to_post_id, repost_of_post_id). Links of an author to
    one post are added up before they meet that post."""
    attention = (posts.where("user_id IS NOT NULL")
                 .select(F.col("user_id").alias("source"), F.explode(F.array("reply_to_post_id", "repost_of_post_id")).alias("post_id"))
                 .where("post_id IS NOT NULL").groupBy("source", "post_id").agg(F.count(F.lit(1)).alias("n")))
    written = posts.where("user_id IS NOT NULL").select("post_id", F.col("user_id").alias("target"))
    return (attention.join(written, "post_id").where("source != target")
            .groupBy("source", "target").agg(F.sum("n").alias("links")))


def author_weights(authors: DataFrame, links: DataFrame, root: str) -> DataFrame:
    """(user_id, weight) of each of ``authors`` (user_id), in proportion to their scores.

    Each round is written under ``root``, so a lost executor repeats one round at most."""
    spark = authors.sparkSession
    totals = links.groupBy("source").agg(F.sum("links").alias("total"))
    shares = links.join(totals, "source").select(
        F.col("source").alias("user_id"), "target", (F.lit(DAMPING) * F.col("links") / F.col("total")).alias("share"))
    # An edge of every author to itself, without a share, carries the weight over to the next step.
    shares.unionByName(authors.select("user_id", F.col("user_id").alias("target"), F.lit(None).cast("double").alias("share"))
                       ).write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    state = authors.select("user_id", F.lit(1.0).alias("weight"), F.lit(1.0).alias("gain"))
    number = 0
    while True:
        for _ in range(STEPS_A_ROUND):
            passed = F.coalesce(F.col("share") * F.col("gain"), F.lit(0.0))
            kept = F.when(F.col("share").isNull(), F.col("weight")).otherwise(0.0)
            state = (edges.join(state, "user_id").groupBy(F.col("target").alias("user_id"))
                     .agg(F.sum(kept + passed).alias("weight"), F.sum(passed).alias("gain")))
        state.write.parquet(f"{root}/round={number}")
        state = spark.read.schema("user_id BIGINT, weight DOUBLE, gain DOUBLE").parquet(f"{root}/round={number}")
        if state.where(F.col("gain") > TOLERANCE * F.col("weight")).isEmpty():
            return state.select("user_id", "weight")
        number += 1
