"""Live scoring jobs: the cluster filter, the sentiment tracker, batch previews and landing.

Models (centroids, profiles, lexicon, phrases) are read once when the job starts,
cached, and broadcast to every micro-batch. Each arriving row is scored alone,
repeats included, so rows get a per-batch row id before the per-post operators
run. Results go to one folder per micro-batch, overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import clusters as C
from feedlens.operators import keywords as K
from feedlens.operators import language as L
from feedlens.operators import sentiment as S
from feedlens.operators.text import sentence_split
from feedlens.sources import store
from feedlens.streaming.runner import run_stream

ROW_ID = "_row"

CLUSTER_OUT_SCHEMA = "batch_id BIGINT, post_id BIGINT, text STRING"
SENTIMENT_OUT_SCHEMA = "batch_id BIGINT, post_id BIGINT, text STRING, sentiment INT, label STRING"
PREVIEW_SCHEMA = "batch_id BIGINT, post_id BIGINT, text STRING"


def with_row_ids(batch: DataFrame) -> DataFrame:
    """The micro-batch with a row id, hash-partitioned by that id and cached.

    Repeated rows are scored apart, so the row id is the key of every per-row
    aggregation downstream; partitioning by it lets all of them run without a
    further shuffle. A micro-batch arrives split like its files, so the
    repartition also spreads the text work over every core.
    """
    parts = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (batch.withColumn(ROW_ID, F.monotonically_increasing_id())
            .repartition(parts, ROW_ID).persist())


def batch_preview(df: DataFrame, n: int = 10, order: str = "post_id") -> DataFrame:
    """The ``n`` first rows of every landing batch by ``order``; the cap is per batch_id.

    ``row_number() <= n`` is planned as a per-task group limit before the shuffle.
    """
    w = Window.partitionBy("batch_id").orderBy(F.col(order), F.col("text"))
    return (df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
            .drop("_rn"))


def show_preview(df: DataFrame, n: int = 10, order: str = "post_id", batches: int = 10) -> None:
    """Print the first rows of the newest landing batches on the console, as a live view.

    At most ``batches * n`` rows come to the console, however much has landed since the last view.
    """
    newest = [r["batch_id"] for r in df.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(batches).collect()]
    batch = None
    for row in batch_preview(df.where(F.col("batch_id").isin(newest)), n, order).orderBy("batch_id", order).collect():
        if row["batch_id"] != batch:
            batch = row["batch_id"]
            print(f"batch {batch}")
        print("  " + " | ".join(str(value)[:80] for name, value in row.asDict().items() if name != "batch_id"))


def cluster_stream(spark: SparkSession, stream: DataFrame, centroids: DataFrame, root: str,
                   cluster: int = 8, num_features: int = 1000, normalize: bool = False,
                   show: bool = True, every: str | None = None) -> DataFrame | StreamingQuery:
    """Pass on the rows whose nearest centroid is ``cluster``; return the written result.

    With ``every`` the job keeps running and its query is returned."""
    model = centroids.select("cluster", "center").cache()
    model.count()
    out = f"{root}/matches"

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = with_row_ids(batch.filter(F.col("text").isNotNull()))
        try:
            assigned = C.cluster_assign(rows, model, num_features, normalize, id_col=ROW_ID)
            keep = assigned.filter(F.col("cluster") == cluster).select(F.col("post_id").alias(ROW_ID))
            matched = rows.join(keep, ROW_ID, "left_semi").select("batch_id", "post_id", "text")
            store.write_epoch(matched, out, epoch)
            if show:
                show_preview(store.read_epochs(spark, out, CLUSTER_OUT_SCHEMA, only=[epoch]))
        finally:
            rows.unpersist()

    query = run_stream(stream, handle, f"{root}/_checkpoint", every)
    if every:
        return query
    model.unpersist()
    return store.read_epochs(spark, out, CLUSTER_OUT_SCHEMA)


def rate_rows(rows: DataFrame, profiles: DataFrame, lex: DataFrame, phrases: DataFrame | None,
              lang: str = "en", cached: list | None = None) -> DataFrame:
    """Keyword filter, then language filter, then weighted sentiment, row by row.

    The rows left after each filter are persisted (and listed in ``cached`` for the
    caller to release after writing), so the later steps and their size checks
    do not redo the matching and detection upstream.
    """
    cached = cached if cached is not None else []
    current = rows
    if phrases is not None and K.usable_phrase_tokens(phrases).limit(1).count() > 0:
        hits = K.phrase_matches(rows.select(ROW_ID, "text"), phrases, id_col=ROW_ID)
        current = current.join(hits.select(ROW_ID).distinct(), ROW_ID, "left_semi").persist()
        cached.append(current)
    detected = L.detect_language(current.select(ROW_ID, "text"), profiles, id_col=ROW_ID)
    english = L.language_filter(current, detected, lang, id_col=ROW_ID).persist()
    cached.append(english)
    sents = sentence_split(english.select(ROW_ID, "text"), id_col=ROW_ID)
    rated = S.weighted_sentiment(S.sentence_sentiment(sents, lex),
                                 english.select(F.col(ROW_ID).alias("post_id")))
    return (english.join(rated.withColumnRenamed("post_id", ROW_ID), ROW_ID)
            .select("batch_id", "post_id", "text", "sentiment", "label"))


def sentiment_stream(spark: SparkSession, stream: DataFrame, profiles: DataFrame,
                     lexicon: DataFrame, phrases: DataFrame | None, root: str,
                     lang: str = "en", show: bool = True, every: str | None = None) -> DataFrame | StreamingQuery:
    """Track keywords, keep one language, rate each row; return the written result.

    With ``every`` the job keeps running and its query is returned."""
    prof = profiles.cache()
    lex = lexicon.cache()
    phr = phrases.cache() if phrases is not None else None
    prof.count(), lex.count()
    out = f"{root}/rated"

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = with_row_ids(batch)
        cached = [rows]
        try:
            store.write_epoch(rate_rows(rows, prof, lex, phr, lang, cached), out, epoch)
            if show:
                show_preview(store.read_epochs(spark, out, SENTIMENT_OUT_SCHEMA, only=[epoch]))
        finally:
            for df in cached:
                df.unpersist()

    query = run_stream(stream, handle, f"{root}/_checkpoint", every)
    if every:
        return query
    for model in (prof, lex, phr):
        if model is not None:
            model.unpersist()
    return store.read_epochs(spark, out, SENTIMENT_OUT_SCHEMA)


def preview_stream(spark: SparkSession, stream: DataFrame, root: str, n: int = 10,
                   show: bool = True) -> DataFrame:
    """Per landing batch, its ``n`` rows with the smallest post ids, shown and written."""
    out = f"{root}/preview"

    def handle(batch: DataFrame, epoch: int) -> None:
        preview = batch_preview(batch.select("batch_id", "post_id", "text"), n)
        store.write_epoch(preview, out, epoch)
        if show:
            show_preview(store.read_epochs(spark, out, PREVIEW_SCHEMA, only=[epoch]), n)

    run_stream(stream, handle, f"{root}/_checkpoint")
    return store.read_epochs(spark, out, PREVIEW_SCHEMA)


def land_stream(spark: SparkSession, stream: DataFrame, root: str, schema: str) -> DataFrame:
    """Copy every micro-batch unchanged into the landed table; return the table."""
    out = f"{root}/landed"

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write_epoch(batch, out, epoch)

    run_stream(stream, handle, f"{root}/_checkpoint")
    return store.read_epochs(spark, out, schema)
