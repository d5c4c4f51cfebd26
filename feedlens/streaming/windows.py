"""Event-time window counts behind a watermark: keyword matches and language mix.

Windows are ten minutes of created_at, aligned to the hour. Before landing batch b
the watermark is the greatest created_at of all earlier batches minus the delay
(none before the first); a row of batch b is dropped when its window ends at or
before that watermark. Within a micro-batch the landing batches are taken in
batch_id order, so the rule is exact whatever the micro-batch boundaries.

Open windows live in a state table of (window_start, key, post_id, deliveries);
once the watermark passes a window's end it is emitted to the output and dropped
from the state. Each micro-batch writes its own folders, so a replay rewrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.keywords import phrase_matches
from feedlens.operators.language import detect_language
from feedlens.sources import store
from feedlens.streaming.runner import run_stream
from feedlens.streaming.scoring import ROW_ID, with_row_ids

WINDOW = "10 minutes"
WINDOW_SECONDS = 600

OPEN_SCHEMA = "window_start TIMESTAMP, key STRING, post_id BIGINT, deliveries BIGINT"
OUT_SCHEMA = "window_start TIMESTAMP, key STRING, deliveries BIGINT, posts BIGINT"
MAX_SCHEMA = "max_created TIMESTAMP"


def window_start(ts) -> F.Column:
    return F.window(ts, WINDOW).start


def batch_marks(rows: DataFrame, delay_seconds: int, prior_max=None) -> DataFrame:
    """(batch_id, _wm): the watermark before each landing batch, from all of its rows.

    ``prior_max`` is the greatest created_at seen before these rows. The table has
    one row per landing batch, so its ordered window is small.
    """
    per_batch = rows.groupBy("batch_id").agg(F.max("created_at").alias("_mx"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    running = F.max("_mx").over(earlier)
    if prior_max is not None:
        running = F.coalesce(F.greatest(running, F.lit(prior_max).cast("timestamp")),
                             F.lit(prior_max).cast("timestamp"))
    return per_batch.select("batch_id", (running - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
                            .alias("_wm"))


def on_time_rows(keyed: DataFrame, marks: DataFrame) -> DataFrame:
    """Keyed rows whose window ends after the watermark of their landing batch."""
    with_wm = keyed.join(F.broadcast(marks), "batch_id")
    end = window_start(F.col("created_at")) + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    return with_wm.filter(F.col("_wm").isNull() | (end > F.col("_wm"))).drop("_wm")


def window_counts_table(rows: DataFrame, keyed: DataFrame, delay_seconds: int) -> DataFrame:
    """The table form: ``rows`` are all landed rows, ``keyed`` their (batch_id, created_at, post_id, key)."""
    kept = on_time_rows(keyed, batch_marks(rows, delay_seconds))
    return (kept.groupBy(window_start(F.col("created_at")).alias("window_start"), "key")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.countDistinct("post_id").alias("posts")))


def window_counts_stream(spark: SparkSession, stream: DataFrame, root: str,
                         keyer, delay_seconds: int) -> DataFrame:
    """Run the windowed count over everything landed.

    ``keyer(rows, cached)`` maps a micro-batch to (batch_id, created_at, post_id, key)
    and lists in ``cached`` what it persisted, released after the batch is written.
    """
    open_root, out_root, max_root = f"{root}/open", f"{root}/emitted", f"{root}/max_created"

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.persist()
        cached = [rows]
        try:
            prior = store.read_epochs(spark, max_root, MAX_SCHEMA, below=epoch) \
                .agg(F.max("max_created")).first()[0]
            batch_max = rows.agg(F.max("created_at")).first()[0]
            if batch_max is None:
                return
            kept = on_time_rows(keyer(rows, cached), batch_marks(rows, delay_seconds, prior))
            fresh = (kept.groupBy(window_start(F.col("created_at")).alias("window_start"), "key",
                                  "post_id").agg(F.count(F.lit(1)).alias("deliveries")))
            before = store.latest_before(spark, open_root, epoch)
            previous = (store.read_epochs(spark, open_root, OPEN_SCHEMA, only=[before])
                        if before is not None else spark.createDataFrame([], OPEN_SCHEMA))
            merged = (previous.unionByName(fresh)
                      .groupBy("window_start", "key", "post_id")
                      .agg(F.sum("deliveries").alias("deliveries")))
            new_max = max(batch_max, prior) if prior is not None else batch_max
            mark = F.lit(new_max).cast("timestamp") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
            end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
            merged = merged.persist()
            cached.append(merged)
            closed = merged.filter(end <= mark)
            store.write_epoch(
                closed.groupBy("window_start", "key")
                .agg(F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("posts")),
                out_root, epoch)
            store.write_epoch(merged.filter(end > mark), open_root, epoch)
            store.write_epoch(spark.createDataFrame([(new_max,)], MAX_SCHEMA), max_root, epoch)
        finally:
            for df in cached:
                df.unpersist()

    run_stream(stream, handle, f"{root}/_checkpoint")
    emitted = store.read_epochs(spark, out_root, OUT_SCHEMA)
    still_open = (store.read_latest(spark, open_root, OPEN_SCHEMA)
                  .groupBy("window_start", "key")
                  .agg(F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("posts")))
    return emitted.unionByName(still_open)


def keyword_keyer(phrases: DataFrame):
    def keyer(rows: DataFrame, cached: list) -> DataFrame:
        ids = with_row_ids(rows)
        cached.append(ids)
        hits = phrase_matches(ids.select(ROW_ID, "text"), phrases, id_col=ROW_ID)
        return (ids.join(hits, ROW_ID)
                .select("batch_id", "created_at", "post_id",
                        F.col("phrase_id").cast("string").alias("key")))
    return keyer


def language_keyer(profiles: DataFrame):
    def keyer(rows: DataFrame, cached: list) -> DataFrame:
        ids = with_row_ids(rows)
        cached.append(ids)
        det = detect_language(ids.select(ROW_ID, "text"), profiles, id_col=ROW_ID)
        return ids.join(det, ROW_ID).select("batch_id", "created_at", "post_id",
                                            F.col("lang").alias("key"))
    return keyer


def keyword_window_view(counts: DataFrame) -> DataFrame:
    return counts.select("window_start", F.col("key").cast("int").alias("phrase_id"),
                         "deliveries", "posts")


def language_trend_view(counts: DataFrame) -> DataFrame:
    return counts.select("window_start", F.col("key").alias("lang"), "deliveries")
