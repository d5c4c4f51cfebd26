"""Conversations rebuilt from reply links, whatever their length, and loops among them.

Each reply points at the post it answers. Pointer doubling lets every pointer jump twice as far
in each round until it stands on a root, a post that is no reply itself; so a chain of n replies takes
log2(n) rounds. Once a round brings no pointer to its end, those still under way all run into loops.
They go on until they have made as many steps as there are of them, and so passed a whole loop. A post that
meets itself there, and no smaller one before, is the root of its loop; the loop is cut in front of
it, and the rest climbs again.

Each round is written to a shared folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _climb(replies: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Follow ``replies`` (post_id, parent) up: those that end, and those that run into loops.

    Both have (post_id, at, steps, least, ended): where a pointer stands after ``steps`` replies, and
    the least post it passed."""
    spark = replies.sparkSession
    moving = replies.select("post_id", F.col("parent").alias("at"), F.lit(1).cast("long").alias("steps"),
                            F.col("parent").alias("least"), F.lit(False).alias("ended"))
    before, step = None, 0
    while True:
        moving.write.parquet(f"{root}/round={step}")
        state = spark.read.schema(moving.schema).parquet(f"{root}/round={step}")
        under_way = state.where("NOT ended")
        count = under_way.count()
        if not count or (count == before and 2**step >= count):
            return state.where("ended"), under_way
        ahead = state.select(F.col("post_id").alias("at"), *(F.col(c).alias(f"_{c}") for c in ("at", "steps", "least", "ended")))
        known = F.col("_at").isNotNull()
        moved = under_way.join(ahead, "at", "left").select(
            "post_id", F.coalesce("_at", "at").alias("at"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.least("least", "_least").alias("least"), F.when(known, F.col("_ended")).otherwise(True).alias("ended"))
        moving = state.where("ended").union(moved)
        before, step = count, step + 1


def thread_roots(posts: DataFrame, root: str) -> DataFrame:
    """(post_id, root_id, depth) of every reply in ``posts`` (post_id, reply_to_post_id).

    The root of a loop is its smallest post, at depth 0. Rounds are written under ``root``."""
    replies = posts.where("reply_to_post_id IS NOT NULL").select("post_id", F.col("reply_to_post_id").alias("parent"))
    ended, looping = _climb(replies, f"{root}/climb")
    if not looping.isEmpty():
        starts = looping.where("least = post_id").select("post_id")
        open_ = replies.join(looping, "post_id", "left_semi").join(starts, "post_id", "left_anti")
        ended = ended.union(_climb(open_, f"{root}/opened")[0]).union(starts.select(
            "post_id", F.col("post_id").alias("at"), F.lit(0).cast("long"), F.col("post_id").alias("least"), F.lit(True)))
    return ended.select("post_id", F.col("at").alias("root_id"), F.col("steps").cast("int").alias("depth"))


def threads(posts: DataFrame, root: str) -> DataFrame:
    """(root_id, posts, authors, depth, started_at, last_at) of every thread with a post besides its root."""
    found = thread_roots(posts, root)
    roots = found.where("post_id != root_id").select(F.col("root_id").alias("post_id")).distinct()
    members = found.where("post_id != root_id").unionByName(
        roots.select("post_id", F.col("post_id").alias("root_id"), F.lit(0).alias("depth")))
    details = posts.select("post_id", "user_id", "created_at")
    return (members.join(details, "post_id").groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors"),
                 F.max("depth").alias("depth"), F.min("created_at").alias("started_at"), F.max("created_at").alias("last_at")))
