"""Streaming aggregates that absorb late rows: hourly post counts and hourly sentiment.

Both keep their running result as one complete version per micro-batch (epoch
folder), computed from the previous version plus the batch's delta, so a replayed
batch recomputes the same version instead of counting twice.

* posts_per_hour counts distinct posts per (hour, lang_hint); a state table of the
  (hour, lang_hint, post_id) keys already counted makes the distinct count exact
  however late a row lands.
* sentiment_trend aggregates the latest version of each post. A state table holds
  each post's current version and rating; when a newer delivery replaces it, the
  old contribution is retracted and the new one added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.common import latest_versions
from feedlens.operators.language import detect_language
from feedlens.operators.sentiment import sentence_sentiment, weighted_sentiment
from feedlens.operators.text import sentence_split
from feedlens.sources import store
from feedlens.streaming.runner import run_stream

PPH_KEYS_SCHEMA = "lang_hint STRING, post_id BIGINT, hour_key BIGINT, epoch BIGINT"
PPH_SCHEMA = "hour TIMESTAMP, lang_hint STRING, posts BIGINT, deliveries BIGINT"


def posts_per_hour_table(posts: DataFrame) -> DataFrame:
    """The table form: (hour, lang_hint, posts, deliveries)."""
    return (posts.groupBy(F.date_trunc("hour", "created_at").alias("hour"),
                          F.lower("lang_hint").alias("lang_hint"))
            .agg(F.countDistinct("post_id").alias("posts"), F.count(F.lit(1)).alias("deliveries")))


def _merge_counts(previous: DataFrame, delta: DataFrame, keys: list[str],
                  measures: list[str]) -> DataFrame:
    """previous + delta per key; NULL keys form their own group."""
    both = previous.select(*keys, *measures).unionByName(delta.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def _hour_key(ts) -> F.Column:
    return F.floor(F.unix_seconds(ts) / F.lit(3600)).cast("long")


def _seen_keys(spark: SparkSession, root: str, hour_keys: list[int], epoch: int) -> DataFrame:
    """Keys counted by earlier micro-batches, read only from the hours this batch touches."""
    fs_paths = [f"{root}/hour_key={h}" for h in hour_keys]
    existing = [p for p in fs_paths if store.path_exists(spark, p)]
    if not existing:
        return spark.createDataFrame([], PPH_KEYS_SCHEMA)
    return (spark.read.schema(PPH_KEYS_SCHEMA).option("basePath", root).parquet(*existing)
            .filter(F.col("epoch") < epoch))


def posts_per_hour(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the hourly count over everything landed; return the newest result version.

    The counted keys are stored partitioned by hour and micro-batch, so each batch
    anti-joins only against the hours it touches (a batch spans a few hours of
    creation time, late rows included), not against the whole history.
    """
    keys_root, result_root = f"{root}/seen_keys", f"{root}/result"

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(F.date_trunc("hour", "created_at").alias("hour"),
                            F.lower("lang_hint").alias("lang_hint"), "post_id").persist()
        cached = [rows]
        try:
            hours = [r[0] for r in rows.select(_hour_key(F.col("hour"))).distinct().collect()]
            if not hours:
                return
            seen = _seen_keys(spark, keys_root, hours, epoch).select(
                F.col("hour_key").alias("_hk"), F.col("lang_hint").alias("_lh"),
                F.col("post_id").alias("_pid"))
            fresh = (rows.dropDuplicates(["hour", "lang_hint", "post_id"])
                     .withColumn("hour_key", _hour_key(F.col("hour"))))
            new_keys = (fresh.join(seen, [F.col("hour_key") == F.col("_hk"),
                                          F.col("lang_hint").eqNullSafe(F.col("_lh")),
                                          F.col("post_id") == F.col("_pid")], "left_anti")
                        .persist())
            cached.append(new_keys)
            writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
            (new_keys.select("lang_hint", "post_id", "hour_key", F.lit(epoch).alias("epoch"))
             .repartition(writers, "hour_key")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour_key", "epoch").parquet(keys_root))
            delta = _merge_counts(
                rows.groupBy("hour", "lang_hint").agg(F.lit(0).alias("posts"),
                                                      F.count(F.lit(1)).alias("deliveries")),
                new_keys.groupBy("hour", "lang_hint").agg(F.count(F.lit(1)).alias("posts"),
                                                          F.lit(0).alias("deliveries")),
                ["hour", "lang_hint"], ["posts", "deliveries"])
            before = store.latest_before(spark, result_root, epoch)
            previous = (store.read_epochs(spark, result_root, PPH_SCHEMA, only=[before])
                        if before is not None else spark.createDataFrame([], PPH_SCHEMA))
            store.write_epoch(_merge_counts(previous, delta, ["hour", "lang_hint"],
                                            ["posts", "deliveries"]), result_root, epoch)
        finally:
            for df in cached:
                df.unpersist()

    run_stream(stream, handle, f"{root}/_checkpoint")
    return store.read_latest(spark, result_root, PPH_SCHEMA)


TREND_STATE_SCHEMA = ("post_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, text STRING, "
                      "hour TIMESTAMP, english BOOLEAN, sentiment INT")
TREND_SCHEMA = ("hour TIMESTAMP, posts BIGINT, rated BIGINT, c0 BIGINT, c1 BIGINT, c2 BIGINT, "
                "c3 BIGINT, c4 BIGINT, sentiment_sum BIGINT")
_TREND_MEASURES = ["posts", "rated", "c0", "c1", "c2", "c3", "c4", "sentiment_sum"]


def rated_versions(versions: DataFrame, profiles: DataFrame, lex: DataFrame,
                   cached: list | None = None, lang: str = "en") -> DataFrame:
    """(post_id, batch_id, arrived_at, text, hour, english, sentiment) for post versions.

    With ``cached``, the versions marked by language are persisted and listed there for the caller to release.
    """
    detected = detect_language(versions.select("post_id", "text"), profiles)
    eng = detected.select("post_id", (F.lower(F.trim("lang")) == lang).alias("english"))
    marked = versions.join(eng, "post_id")
    if cached is not None:
        cached.append(marked.persist())
    english = marked.filter(F.coalesce("english", F.lit(False)))
    rated = weighted_sentiment(sentence_sentiment(sentence_split(english), lex))
    return (marked.join(rated.select("post_id", "sentiment"), "post_id", "left")
            .select("post_id", "batch_id", "arrived_at", "text",
                    F.date_trunc("hour", "created_at").alias("hour"),
                    F.coalesce("english", F.lit(False)).alias("english"), "sentiment"))


def _contributions(state_rows: DataFrame, sign: int) -> DataFrame:
    s = F.col("sentiment")
    e = state_rows.filter("english")
    return e.groupBy("hour").agg(
        (F.count(F.lit(1)) * sign).alias("posts"), (F.count(s) * sign).alias("rated"),
        *[(F.count(F.when(s == k, 1)) * sign).alias(f"c{k}") for k in range(5)],
        (F.coalesce(F.sum(s), F.lit(0)) * sign).alias("sentiment_sum"))


def trend_view(result: DataFrame) -> DataFrame:
    return (result.filter(F.col("posts") > 0)
            .select("hour", "posts", "rated", "c0", "c1", "c2", "c3", "c4",
                    F.when(F.col("rated") > 0, F.col("sentiment_sum") / F.col("rated"))
                    .alias("mean_sentiment")))


def sentiment_trend_table(versions: DataFrame, profiles: DataFrame, lex: DataFrame) -> DataFrame:
    """The table form over already chosen post versions."""
    return trend_view(_contributions(rated_versions(versions, profiles, lex), 1))


def sentiment_trend(spark: SparkSession, stream: DataFrame, profiles: DataFrame,
                    lexicon: DataFrame, root: str) -> DataFrame:
    """Hourly sentiment of English posts, each post counted in its latest version."""
    prof, lex = profiles.cache(), lexicon.cache()
    state_root, result_root = f"{root}/versions", f"{root}/result"
    version_key = F.struct("batch_id", "arrived_at", "text")

    def handle(batch: DataFrame, epoch: int) -> None:
        cand = latest_versions(batch).persist()
        cached = [cand]
        try:
            older = store.read_epochs(spark, state_root, TREND_STATE_SCHEMA, below=epoch)
            current = (older.join(cand.select("post_id"), "post_id", "left_semi")
                       .groupBy("post_id").agg(F.max(F.struct(version_key.alias("k"), *[
                           F.col(c) for c in ["batch_id", "arrived_at", "text", "hour", "english",
                                              "sentiment"]])).alias("s"))
                       .select("post_id", "s.batch_id", "s.arrived_at", "s.text", "s.hour",
                               "s.english", "s.sentiment"))
            challengers = cand.join(current.select("post_id", version_key.alias("_old")),
                                    "post_id", "left")
            winners = (challengers.filter(F.col("_old").isNull()
                                          | (F.struct("batch_id", "arrived_at", "text")
                                             > F.col("_old")))
                       .drop("_old"))
            new_state = rated_versions(winners, prof, lex, cached)
            store.write_epoch(new_state, state_root, epoch)
            written = store.read_epochs(spark, state_root, TREND_STATE_SCHEMA, only=[epoch])
            replaced = current.join(written.select("post_id"), "post_id", "left_semi")
            delta = _merge_counts(_contributions(written, 1), _contributions(replaced, -1),
                                  ["hour"], _TREND_MEASURES)
            before = store.latest_before(spark, result_root, epoch)
            previous = (store.read_epochs(spark, result_root, TREND_SCHEMA, only=[before])
                        if before is not None else spark.createDataFrame([], TREND_SCHEMA))
            store.write_epoch(_merge_counts(previous, delta, ["hour"], _TREND_MEASURES),
                              result_root, epoch)
        finally:
            for df in cached:
                df.unpersist()

    run_stream(stream, handle, f"{root}/_checkpoint")
    return trend_view(store.read_latest(spark, result_root, TREND_SCHEMA))
