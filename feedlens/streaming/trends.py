"""Rising words of each hour, kept up to date while posts land.

Three tables live under the job's folder. ``versions`` has the post versions that each micro-batch
brought, ``counts`` how it changed the posts of an hour that hold a token, and ``trends`` the best
tokens of every hour. A newer version takes its predecessor's tokens out of their hour. A micro-batch
changes the hours of its posts and the 24 after them, so only the counts that these need are read.
Everything is written by micro-batch, so one that runs again replaces what it wrote.

The row of an hour without a token counts all its posts; it has rank 0 among the trends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.common import latest_versions
from feedlens.operators.text import text_tokens
from feedlens.sources import store
from feedlens.streaming.runner import run_stream

HOURS_BEFORE = 24
VERSION = ["batch_id", "arrived_at", "created_at", "user_id", "text"]  # the order that versions are compared in
VERSION_SCHEMA = "post_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, created_at TIMESTAMP, user_id BIGINT, text STRING"
COUNT_SCHEMA = "token STRING, n BIGINT, hour_key BIGINT, epoch BIGINT"
TREND_SCHEMA = "hour_key BIGINT, rank INT, token STRING, posts BIGINT, prev_posts BIGINT, score DOUBLE"


def _changes(batch: DataFrame, older: DataFrame) -> DataFrame:
    """(post_id, new, old): versions that are newer than those stored, and what they replace."""
    landed = latest_versions(batch.select("post_id", *VERSION))
    stored = older.join(landed.select("post_id"), "post_id", "left_semi")
    both = landed.withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True)))
    version = F.struct(*VERSION)
    return both.groupBy("post_id").agg(F.max(version).alias("new"), F.max(F.when(F.col("stored"), version)).alias("old")
                                       ).where("old IS NULL OR new > old")


def token_changes(changes: DataFrame) -> DataFrame:
    """(hour_key, token, n): by how many posts each hour's count of a token changes."""
    sides = F.array(F.struct(F.col("new").alias("v"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("v"), F.lit(-1).alias("sign")))
    posts = changes.select(F.explode(sides).alias("side")).where("side.v IS NOT NULL").select(
        F.floor(F.unix_seconds("side.v.created_at") / 3600).alias("hour_key"), "side.sign", F.col("side.v.text").alias("text"))
    no_token = F.array(F.lit(None).cast("string"))
    held = F.concat(F.coalesce(F.array_distinct("tokens"), F.array().cast("array<string>")), no_token)
    return (text_tokens(posts).select("hour_key", "sign", F.explode(held).alias("token"))
            .groupBy("hour_key", "token").agg(F.sum("sign").alias("n")).where("n != 0"))


def rank_tokens(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` tokens of each hour that rise most against the 24 hours before, and the hour's posts at rank 0.

    ``counts``: (hour_key, token, n). Scores are compared as fractions, by whole part and 18 further digits."""
    before = Window.partitionBy("token").orderBy("hour_key").rangeBetween(-HOURS_BEFORE, -1)
    scored = (counts.withColumn("p", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("rise", F.expr(f"{HOURS_BEFORE} * n - p")).withColumn("parts", F.expr(f"p + {HOURS_BEFORE}")))
    rising = (scored.where("token IS NOT NULL AND rise > 0")
              .withColumn("whole", F.expr("rise * rise div parts"))
              .withColumn("digits", F.expr("cast(rise * rise % parts as decimal(19, 0)) * 1000000000000000000BD div parts")))
    best = Window.partitionBy("hour_key").orderBy(F.desc("whole"), F.desc("digits"), "token")
    ranked = rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    columns = ["hour_key", "rank", "token", F.col("n").alias("posts"), F.col("p").alias("prev_posts"),
               F.expr(f"cast(rise as double) * rise / ({HOURS_BEFORE} * parts)").alias("score")]
    return ranked.select(columns).unionByName(scored.where("token IS NULL").withColumn("rank", F.lit(0)).select(columns))


def _counts(spark: SparkSession, path: str, hours: set[int], epoch: int) -> DataFrame:
    """Counts of ``hours`` after micro-batch ``epoch``; only the folders of these hours are read."""
    found = [p for h in sorted(hours) if store.path_exists(spark, p := f"{path}/hour_key={h}")]
    return (spark.read.schema(COUNT_SCHEMA).option("basePath", path).parquet(*found).where(F.col("epoch") <= epoch)
            .groupBy("hour_key", "token").agg(F.sum("n").alias("n")).where("n > 0"))


def current_trends(spark: SparkSession, root: str) -> DataFrame:
    """(hour, rank, token, posts, prev_posts, score) of all hours that have a whole day before them."""
    trends = store.read_latest(spark, f"{root}/trends", TREND_SCHEMA)
    first = trends.agg(F.min("hour_key")).first()[0] or 0
    return trends.where((F.col("rank") > 0) & (F.col("hour_key") >= first + HOURS_BEFORE)).select(
        F.timestamp_seconds(F.col("hour_key") * 3600).alias("hour"), "rank", "token", "posts", "prev_posts", "score")


def trending_terms(spark: SparkSession, stream: DataFrame, root: str, k: int = 10,
                   every: str | None = None) -> DataFrame | StreamingQuery:
    """Keep the trends under ``root`` up to date with ``stream``.

    Returns them once everything landed is counted. With ``every``, such as "5 seconds", the job runs until it is
    stopped and the running query is returned; ``current_trends`` reads the table meanwhile."""

    def handle(batch: DataFrame, epoch: int) -> None:
        own = batch.sparkSession
        older = store.read_epochs(own, f"{root}/versions", VERSION_SCHEMA, below=epoch)
        changes = _changes(batch, older).persist()
        deltas = token_changes(changes).persist()
        try:
            touched = [r[0] for r in deltas.select("hour_key").distinct().collect()]  # one row an hour
            store.write_epoch(changes.select("post_id", "new.*"), f"{root}/versions", epoch)
            if not touched:
                return
            # A busy hour is written by several tasks.
            (deltas.withColumn("epoch", F.lit(epoch)).repartition("hour_key", F.pmod(F.xxhash64("token"), F.lit(8)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_key", "epoch")
             .parquet(f"{root}/counts"))
            changed = {h + d for h in touched for d in range(HOURS_BEFORE + 1)}
            needed = changed | {h - d for h in touched for d in range(HOURS_BEFORE + 1)}
            hours = own.createDataFrame([(h,) for h in sorted(changed)], "hour_key BIGINT")
            fresh = rank_tokens(_counts(own, f"{root}/counts", needed, epoch), k).join(hours, "hour_key", "left_semi")
            last = store.latest_before(own, f"{root}/trends", epoch)
            kept = store.read_epochs(own, f"{root}/trends", TREND_SCHEMA, only=[] if last is None else [last])
            store.write_epoch(kept.join(hours, "hour_key", "left_anti").unionByName(fresh), f"{root}/trends", epoch)
        finally:
            deltas.unpersist()
            changes.unpersist()

    query = run_stream(stream, handle, f"{root}/_checkpoint", every)
    return query if every else current_trends(spark, root)
