"""Live jobs over the landed post files, each run until everything landed is processed.

The source is the folder holding the landed tables, read as a file stream with the
declared post schema; a run catches up on all landed files and ends (availableNow),
so the same job serves a scheduled backfill and a continuous deployment. Each job
writes its tables under ``root`` and returns what they hold; a later run with the same
``root`` takes only files that landed since. Without one, a run gets a fresh folder of the
shared checkpoint folder.

Ingest, the cluster filter, the sentiment tracker and the trending terms also run on a timer: with ``every``,
such as "10 seconds", they return the running query, which goes on until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.language import profile_scan
from feedlens.operators.merge import archive_from_versions
from feedlens.operators.sentiment import lexicon_load
from feedlens.plans.archive import LATEST_POSTS_SQL, latest_texts, with_payload
from feedlens.plans.clusters import NEAREST_SQL
from feedlens.plans.language import DISTINCT_TEXTS_SQL, LANGUAGE_DETECT_SQL, per_text
from feedlens.plans.sentiment import MATCHES_SQL, PHRASE_LOAD_SQL, WEIGHTED_SENTIMENT_SQL
from feedlens.schemas import POST_SCHEMA, RAW_FEED_SCHEMA
from feedlens.session import new_work_dir
from feedlens.sources.store import read_batches
from feedlens.sources.tables import post_source, read_table, table_path
from feedlens.streaming import aggregates as A
from feedlens.streaming import dedup as D
from feedlens.streaming import feed_archive as FA
from feedlens.streaming import ingest as I
from feedlens.streaming import scoring as SC
from feedlens.streaming import trends as TR
from feedlens.streaming import windows as W

WINDOW_DELAY_SECONDS = 30 * 60

# Final results of the live jobs, stated over the whole posts table. Stream jobs
# score each row by its own text, so per-text results are joined back by text.
POST_SOURCE_SQL = "SELECT * FROM posts"

POSTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', created_at) AS hour, lower(lang_hint) AS lang_hint,
       count(DISTINCT post_id) AS posts, count(*) AS deliveries
FROM posts GROUP BY 1, 2
"""

CLUSTER_STREAM_SQL = f"""
WITH t AS ({DISTINCT_TEXTS_SQL}), n AS ({per_text(NEAREST_SQL)})
SELECT p.batch_id, p.post_id, p.text
FROM posts p JOIN t ON p.text = t.text JOIN n ON n.post_id = t.post_id
WHERE n.cluster = 8
"""

# Texts (by stand-in id) that match a usable phrase, with the phrase.
_TEXT_MATCHES_SQL = per_text(MATCHES_SQL)

SENTIMENT_STREAM_SQL = f"""
WITH t AS ({DISTINCT_TEXTS_SQL}),
m AS (SELECT DISTINCT post_id FROM ({_TEXT_MATCHES_SQL})),
ph AS (SELECT count(*) AS usable FROM ({PHRASE_LOAD_SQL}) WHERE usable),
d AS ({per_text(LANGUAGE_DETECT_SQL)}),
w AS ({per_text(WEIGHTED_SENTIMENT_SQL)})
SELECT p.batch_id, p.post_id, p.text, w.sentiment, w.label
FROM posts p JOIN t ON p.text = t.text
JOIN d ON d.post_id = t.post_id JOIN w ON w.post_id = t.post_id
WHERE lower(trim(d.lang)) = 'en'
  AND ((SELECT usable FROM ph) = 0 OR t.post_id IN (SELECT post_id FROM m))
"""

# The per-batch watermark: the greatest created_at of earlier batches minus the delay.
_ON_TIME_SQL = """
b AS (SELECT batch_id, max(created_at) AS mx FROM posts GROUP BY batch_id),
wm AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING) - INTERVAL 30 MINUTE AS wm FROM b)
"""

LANGUAGE_TREND_STREAM_SQL = f"""
WITH t AS ({DISTINCT_TEXTS_SQL}), d AS ({per_text(LANGUAGE_DETECT_SQL)}), {_ON_TIME_SQL},
r AS (SELECT time_bucket(INTERVAL 10 MINUTE, p.created_at) AS window_start, d.lang, wm.wm
      FROM posts p JOIN wm USING (batch_id)
      LEFT JOIN t ON p.text = t.text LEFT JOIN d ON d.post_id = t.post_id)
SELECT window_start, lang, count(*) AS deliveries FROM r
WHERE wm IS NULL OR window_start + INTERVAL 10 MINUTE > wm
GROUP BY 1, 2
"""

KEYWORD_WINDOW_STREAM_SQL = f"""
WITH t AS ({DISTINCT_TEXTS_SQL}), m AS ({_TEXT_MATCHES_SQL}), {_ON_TIME_SQL},
r AS (SELECT time_bucket(INTERVAL 10 MINUTE, p.created_at) AS window_start, m.phrase_id,
             p.post_id, wm.wm
      FROM posts p JOIN wm USING (batch_id) JOIN t ON p.text = t.text
      JOIN m ON m.post_id = t.post_id)
SELECT window_start, phrase_id, count(*) AS deliveries, count(DISTINCT post_id) AS posts FROM r
WHERE wm IS NULL OR window_start + INTERVAL 10 MINUTE > wm
GROUP BY 1, 2
"""

TRENDING_TERMS_STREAM_SQL = f"""
WITH v AS ({LATEST_POSTS_SQL}),
t AS (SELECT date_trunc('hour', created_at) AS hour,
             unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(text)), '[\\p{{L}}\\p{{N}}_]+'))) AS token FROM v),
c AS (SELECT hour, token, count(*) AS n FROM t GROUP BY 1, 2),
p AS (SELECT *, CAST(coalesce(sum(n) OVER (PARTITION BY token ORDER BY hour RANGE BETWEEN INTERVAL 24 HOURS PRECEDING
                                           AND INTERVAL 1 HOUR PRECEDING), 0) AS BIGINT) AS p FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY CAST((24 * n - p) * (24 * n - p) AS HUGEINT)
                                        * 1000000000000000000 // (p + 24) DESC, token) AS INTEGER) AS rank
      FROM p WHERE 24 * n > p)
SELECT hour, rank, token, n AS posts, p AS prev_posts, (24 * n - p) ** 2 / (24 * (p + 24)) AS score
FROM r WHERE rank <= 10 AND hour >= (SELECT min(date_trunc('hour', created_at)) FROM v) + INTERVAL 24 HOURS
"""


def landed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed posts as a stream, files read once each.

    ``posts.parquet`` may be one file or a folder of part files. All files that have landed
    by a trigger form one micro-batch, so the rules that go by batch_id hold however the
    rows are dealt over files.
    """
    return post_source(spark, table_path(data_dir, "posts") + "*", streaming=True)


def post_source_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read landed posts as a stream and land them unchanged; the union equals the table."""
    root = root or new_work_dir(spark, "post_source")
    return SC.land_stream(spark, landed_posts(spark, data_dir), root, POST_SCHEMA)


def batch_preview_job(spark: SparkSession, data_dir: str, n: int = 10, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "batch_preview")
    return SC.preview_stream(spark, landed_posts(spark, data_dir), root, n, show=True)


def file_export(posts: DataFrame, path: str, partitions: int = 1) -> None:
    """Write each landing batch's JSON payloads into exactly ``partitions`` files of its folder.

    The rows of a batch take turns over ``partitions`` slots, and the slots of a batch go
    to different tasks, each of which writes one file; a batch of fewer rows gets a file a
    row. All tasks write folders in parallel, and dynamic overwrite replaces the folders of
    the batches written and leaves the others alone.
    """
    payloads = with_payload(posts).select("batch_id", F.col("payload").alias("value"))
    turns = Window.partitionBy("batch_id").orderBy("value")
    slot = F.row_number().over(turns) % partitions if partitions > 1 else F.lit(0)
    # An explicit task count: the payloads are small next to the folders they fill,
    # and a size-based coalesce would leave one task creating every folder.
    writers = max(int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")), partitions)
    (payloads.withColumn("_slot", slot)
     .repartitionById(writers, F.pmod(F.xxhash64("batch_id") + F.col("_slot"), F.lit(writers)).cast("int"))
     .drop("_slot")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").text(path))


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """(batch_id, line) read back from every batch folder."""
    back = read_batches(spark, path, "value STRING, batch_id BIGINT", "text")
    return back.select("batch_id", F.col("value").alias("line"))


def file_export_job(spark: SparkSession, data_dir: str, partitions: int = 1) -> DataFrame:
    path = f"{new_work_dir(spark, 'file_export')}/batches"
    file_export(read_table(spark, data_dir, "posts"), path, partitions)
    return read_exported(spark, path)


def bounded_ingest_run(spark: SparkSession, data_dir: str, limit: int = 10000, root: str | None = None) -> str:
    root = root or new_work_dir(spark, "bounded_ingest")
    I.bounded_ingest(spark, landed_posts(spark, data_dir), root, limit)
    return root


def bounded_ingest_job(spark: SparkSession, data_dir: str, limit: int = 10000, root: str | None = None,
                       every: str | None = None) -> DataFrame | StreamingQuery:
    if every:
        root = root or new_work_dir(spark, "bounded_ingest")
        return I.bounded_ingest(spark, landed_posts(spark, data_dir), root, limit, every)
    return I.committed_archive(spark, bounded_ingest_run(spark, data_dir, limit, root))


def committed_archive_read_job(spark: SparkSession, data_dir: str, limit: int = 10000) -> DataFrame:
    """Ingest, then read the archive as of its last commit (ledgered micro-batches only)."""
    root = bounded_ingest_run(spark, data_dir, limit)
    return I.committed_archive(spark, root)


def archive_index_audit_job(spark: SparkSession, data_dir: str, limit: int = 10000) -> DataFrame:
    """Ingest in two runs (half the limit, then the full limit) and audit what was written."""
    root = new_work_dir(spark, "archive_index_audit")
    I.bounded_ingest(spark, landed_posts(spark, data_dir), root, max(limit // 2, 0))
    I.bounded_ingest(spark, landed_posts(spark, data_dir), root, limit)
    return I.audit(spark, read_table(spark, data_dir, "posts"), root, limit)


def cluster_stream_job(spark: SparkSession, data_dir: str, cluster: int = 8, root: str | None = None,
                       every: str | None = None) -> DataFrame | StreamingQuery:
    root = root or new_work_dir(spark, "cluster_stream")
    centroids = read_table(spark, data_dir, "cluster_centers")
    return SC.cluster_stream(spark, landed_posts(spark, data_dir), centroids, root, cluster, every=every)


def sentiment_stream_job(spark: SparkSession, data_dir: str, root: str | None = None,
                         every: str | None = None) -> DataFrame | StreamingQuery:
    root = root or new_work_dir(spark, "sentiment_stream")
    return SC.sentiment_stream(
        spark, landed_posts(spark, data_dir),
        profile_scan(read_table(spark, data_dir, "lang_profiles")),
        lexicon_load(read_table(spark, data_dir, "lexicon")),
        read_table(spark, data_dir, "tracked_phrases"), root, every=every)


def posts_per_hour_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "posts_per_hour")
    return A.posts_per_hour(spark, landed_posts(spark, data_dir), root)


def sentiment_trend_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "sentiment_trend")
    return A.sentiment_trend(spark, landed_posts(spark, data_dir),
                             profile_scan(read_table(spark, data_dir, "lang_profiles")),
                             lexicon_load(read_table(spark, data_dir, "lexicon")), root)


def trending_terms_stream_job(spark: SparkSession, data_dir: str, root: str | None = None,
                              every: str | None = None) -> DataFrame | StreamingQuery:
    """The ten words of each hour that rise most against the day before."""
    return TR.trending_terms(spark, landed_posts(spark, data_dir), root or new_work_dir(spark, "trending_terms"), every=every)


def keyword_window_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "keyword_window_stream")
    phrases = read_table(spark, data_dir, "tracked_phrases").cache()
    counts = W.window_counts_stream(spark, landed_posts(spark, data_dir), root,
                                    W.keyword_keyer(phrases), WINDOW_DELAY_SECONDS)
    return W.keyword_window_view(counts)


def language_trend_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "language_trend_stream")
    profiles = profile_scan(read_table(spark, data_dir, "lang_profiles")).cache()
    counts = W.window_counts_stream(spark, landed_posts(spark, data_dir), root,
                                    W.language_keyer(profiles), WINDOW_DELAY_SECONDS)
    return W.language_trend_view(counts)


def stream_dedup_job(spark: SparkSession, data_dir: str, horizon_seconds: int = 86400, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "stream_dedup")
    return D.stream_dedup(spark, landed_posts(spark, data_dir), root, horizon_seconds)


def feed_stream_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the archive from the posts, then decode and merge the landed raw feed."""
    root = new_work_dir(spark, "feed_stream_archive")
    FA.seed_archive(archive_from_versions(latest_texts(spark, data_dir)), root)
    lines = spark.readStream.schema(RAW_FEED_SCHEMA).parquet(table_path(data_dir, "raw_feed") + "*")
    merged = FA.feed_stream_archive(spark, lines, root)
    return merged.select("post_id", "created_at", "user_id", "text", "updated_at", "origin")
