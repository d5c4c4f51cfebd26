"""Archive and feed-health jobs over the landed posts table.

Each job takes the folder that holds the tables and returns a DataFrame. The SQL
constants state the same results over views named after the tables; the tests
compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.common import latest_versions
from feedlens.operators.text import text_projection
from feedlens.session import new_work_dir
from feedlens.sources.store import append_absent, read_batches, write_batches
from feedlens.sources.tables import read_table

# ISO-8601 in UTC with microseconds, the timestamp form inside JSON payloads.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                "ignoreNullFields": "true"}

# The latest version of each post: greatest batch_id, then latest arrived_at; rows
# equal in both resolve by the remaining columns in table order, NULL lowest.
LATEST_POSTS_SQL = """
SELECT * FROM posts
QUALIFY row_number() OVER (
  PARTITION BY post_id
  ORDER BY batch_id DESC, arrived_at DESC, created_at DESC NULLS LAST, user_id DESC NULLS LAST,
           text DESC NULLS LAST, lang_hint DESC NULLS LAST, source DESC NULLS LAST,
           reply_to_post_id DESC NULLS LAST, repost_of_post_id DESC NULLS LAST,
           hashtags DESC NULLS LAST, like_count DESC NULLS LAST, geo DESC NULLS LAST) = 1
"""


def posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per post_id, as an archive that received every delivery holds it."""
    return latest_versions(posts_table(spark, data_dir))


def latest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``latest_posts`` with author, time and text only, so only those columns are read.

    These are the first columns that versions are compared by, so the same ones win.
    """
    return latest_versions(posts_table(spark, data_dir).select(
        "post_id", "batch_id", "arrived_at", "created_at", "user_id", "text"))


def with_payload(posts: DataFrame) -> DataFrame:
    """Add ``payload``: the whole row as one JSON object, NULL fields left out."""
    return posts.withColumn("payload", F.to_json(F.struct(*[F.col(c) for c in posts.columns]),
                                                 JSON_OPTIONS))


def keyed_json(posts: DataFrame) -> DataFrame:
    """(post_id, payload) for every row, repeats included."""
    return with_payload(posts).select("post_id", "payload")


ARCHIVE_SCHEMA = "post_id BIGINT, arrived_at TIMESTAMP, like_count BIGINT, payload STRING, batch_id BIGINT"


def archive_deliveries(posts: DataFrame, path: str) -> None:
    """Store every delivery with its payload, in a folder for each batch.

    Storing a batch again replaces its folder and leaves the others alone."""
    write_batches(with_payload(posts).select("post_id", "arrived_at", "like_count", "payload", "batch_id"), path)


def archived_posts(spark: SparkSession, path: str) -> DataFrame:
    """(post_id, batch_id, arrived_at, like_count, payload) of the latest stored version of each post."""
    version = F.max(F.struct("batch_id", "arrived_at", "payload", "like_count")).alias("v")
    return (read_batches(spark, path, ARCHIVE_SCHEMA).groupBy("post_id").agg(version)
            .select("post_id", "v.batch_id", "v.arrived_at", "v.like_count", "v.payload"))


def key_index(posts: DataFrame) -> DataFrame:
    """The set of post ids as plain decimal strings."""
    return posts.select(F.col("post_id").cast("string").alias("key")).distinct()


def batch_counts(posts: DataFrame) -> DataFrame:
    """(batch_id, n): rows landed per micro-batch, repeats included."""
    return posts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))


def running_total(counts: DataFrame) -> DataFrame:
    """(batch_id, n, total): cumulative rows after each batch.

    The ledger holds one row per batch, a few per minute of feed, so the ordered
    window over it runs on a table that grows with feed time, not with post volume.
    """
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("batch_id", "n", F.sum("n").over(upto).alias("total"))


def duplicate_deliveries(posts: DataFrame) -> DataFrame:
    """Posts delivered more than once: how often, over which batches and whether copies differed."""
    whole_row = F.struct(*[F.col(c) for c in posts.columns])
    return (posts.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.countDistinct("batch_id").alias("distinct_batches"),
                 F.countDistinct(whole_row).alias("_rows"),
                 F.min("arrived_at").alias("first_arrived_at"),
                 F.max("arrived_at").alias("last_arrived_at"),
                 F.countDistinct("text").alias("_texts"))
            .filter(F.col("deliveries") >= 2)
            .select("post_id", "deliveries", "distinct_batches",
                    (F.col("deliveries") - F.col("_rows")).alias("exact_copies"),
                    "first_arrived_at", "last_arrived_at",
                    (F.col("_texts") > 1).alias("text_changed")))


def late_arrivals(posts: DataFrame) -> DataFrame:
    """Lateness (arrived_at - created_at, whole seconds) per hour of creation.

    The 99th percentile is exact: lateness values are counted per (hour, second) and
    a running sum over each hour's distinct values finds the first value that
    covers 99% of the hour's rows, so no hour's rows are ever gathered in one place.
    """
    late = posts.select(
        F.date_trunc("hour", "created_at").alias("hour"),
        F.floor((F.unix_micros("arrived_at") - F.unix_micros("created_at")) / F.lit(1_000_000))
        .cast("long").alias("lateness"))
    summary = (late.groupBy("hour")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(F.col("lateness") > 600, 1)).alias("late_10m"),
                    F.count(F.when(F.col("lateness") > 3600, 1)).alias("late_1h"),
                    F.count(F.when(F.col("lateness") > 86400, 1)).alias("late_1d"),
                    F.max("lateness").alias("max_lateness_s")))
    hist = late.groupBy("hour", "lateness").agg(F.count(F.lit(1)).alias("c"))
    upto = (Window.partitionBy("hour").orderBy("lateness")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = hist.withColumn("cum", F.sum("c").over(upto)).join(summary.select("hour", "n"), "hour")
    p99 = (cum.filter(F.col("cum") * 100 >= F.col("n") * 99)
           .groupBy("hour").agg(F.min("lateness").alias("p99_lateness_s")))
    return summary.join(p99, "hour").select(
        "hour", "n", "late_10m", "late_1h", "late_1d", "max_lateness_s", "p99_lateness_s")


def approx_distinct_posts(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact rows, and HyperLogLog estimates of distinct posts and authors."""
    return (posts.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("post_id", rsd).cast("double").alias("posts_est"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_est")))


def competition_rank(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Add ``out``: 1 + the number of rows with a strictly greater ``value`` (1, 1, 3).

    Only the histogram of distinct values is ordered in one window; it has at most
    about sqrt(2 * total) rows when the values are counts, and is joined back.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_c").over(above), F.lit(0)) + 1)
                        .cast("int").alias(out))
    return df.join(F.broadcast(ranks), value)


def author_post_counts(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Authors ranked by archived posts, with handle and followers when an account matches."""
    per = (versions.filter(F.col("user_id").isNotNull())
           .groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("posts"),
                F.count("repost_of_post_id").alias("reposts"),
                F.min("created_at").alias("first_post_at"),
                F.max("created_at").alias("last_post_at")))
    ranked = competition_rank(per, "posts")
    return (ranked.join(accounts.select("user_id", "handle", "followers"), "user_id", "left")
            .select("user_id", "handle", "followers", "posts", "reposts",
                    "first_post_at", "last_post_at", "rank"))


def post_enrichment(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each post's chosen version with its author's account details; no post is dropped."""
    acc = accounts.select("user_id", "handle", "display_name", "followers", "verified",
                          F.lower(F.trim("lang")).alias("account_lang"))
    return (versions.select("post_id", "created_at", "text", "user_id")
            .join(acc, "user_id", "left")
            .select("post_id", "created_at", "text", "user_id", "handle", "display_name",
                    "followers", "verified", "account_lang"))


# --- jobs -------------------------------------------------------------------------

def text_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_projection(posts_table(spark, data_dir))


TEXT_PROJECTION_SQL = "SELECT post_id AS id, text FROM posts"


def keyed_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_json(posts_table(spark, data_dir))


def keyed_archive_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add landed posts to the lasting archive under ``root`` (without one: a new archive) and read it."""
    path = f"{root or new_work_dir(spark, 'keyed_archive')}/archive"
    archive_deliveries(posts_table(spark, data_dir), path)
    return archived_posts(spark, path)


def key_index_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the ids of landed posts to the lasting key set under ``root`` (without one: a new set)."""
    root = root or new_work_dir(spark, "key_index")
    return append_absent(key_index(posts_table(spark, data_dir)), f"{root}/keys", "key")


KEY_INDEX_SQL = "SELECT DISTINCT CAST(post_id AS VARCHAR) AS key FROM posts"


def batch_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_counts(posts_table(spark, data_dir))


BATCH_COUNTS_SQL = "SELECT batch_id, count(*) AS n FROM posts GROUP BY batch_id"


def running_total_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Enter landed batches in the lasting ledger under ``root`` (without one: a new ledger) and total it."""
    root = root or new_work_dir(spark, "running_total")
    return running_total(append_absent(batch_counts(posts_table(spark, data_dir)), f"{root}/ledger", "batch_id"))


RUNNING_TOTAL_SQL = """
SELECT batch_id, n, CAST(sum(n) OVER (ORDER BY batch_id) AS BIGINT) AS total
FROM (SELECT batch_id, count(*) AS n FROM posts GROUP BY batch_id)
"""


def duplicate_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_deliveries(posts_table(spark, data_dir))


DUPLICATE_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts),
rows_per AS (SELECT post_id, count(*) AS distinct_rows FROM d GROUP BY post_id)
SELECT p.post_id, count(*) AS deliveries, count(DISTINCT batch_id) AS distinct_batches,
       count(*) - any_value(r.distinct_rows) AS exact_copies,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT text) > 1 AS text_changed
FROM posts p JOIN rows_per r USING (post_id)
GROUP BY p.post_id HAVING count(*) >= 2
"""


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(posts_table(spark, data_dir))


LATE_ARRIVALS_SQL = """
WITH l AS (
  SELECT date_trunc('hour', created_at) AS hour,
         CAST(floor((epoch_us(arrived_at) - epoch_us(created_at)) / 1000000.0) AS BIGINT) AS lateness
  FROM posts)
SELECT hour, count(*) AS n,
       count(*) FILTER (WHERE lateness > 600) AS late_10m,
       count(*) FILTER (WHERE lateness > 3600) AS late_1h,
       count(*) FILTER (WHERE lateness > 86400) AS late_1d,
       max(lateness) AS max_lateness_s,
       CAST(quantile_disc(lateness, 0.99) AS BIGINT) AS p99_lateness_s
FROM l GROUP BY hour
"""


def approx_distinct_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_posts(posts_table(spark, data_dir))


def author_post_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_post_counts(latest_posts(spark, data_dir),
                              read_table(spark, data_dir, "accounts"))


AUTHOR_POST_COUNTS_SQL = f"""
WITH v AS ({LATEST_POSTS_SQL}),
per AS (SELECT user_id, count(*) AS posts, count(repost_of_post_id) AS reposts,
               min(created_at) AS first_post_at, max(created_at) AS last_post_at
        FROM v WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT per.user_id, a.handle, a.followers, posts, reposts, first_post_at, last_post_at,
       CAST(rank() OVER (ORDER BY posts DESC) AS INTEGER) AS rank
FROM per LEFT JOIN accounts a USING (user_id)
"""


def post_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_enrichment(latest_posts(spark, data_dir), read_table(spark, data_dir, "accounts"))


POST_ENRICHMENT_SQL = f"""
WITH v AS ({LATEST_POSTS_SQL})
SELECT v.post_id, v.created_at, v.text, v.user_id, a.handle, a.display_name, a.followers,
       a.verified, lower(trim(a.lang)) AS account_lang
FROM v LEFT JOIN accounts a USING (user_id)
"""


def hashtag_trends(versions: DataFrame) -> DataFrame:
    """(hour, hashtag, posts, authors): posts per hour of creation and lower-cased hashtag.

    Uses the feed's own hashtag arrays, each tag counted once per post, with the
    distinct authors using it; set beside keyword_counts it shows which topics the
    feed tags without anyone tracking them. Both counts aggregate partially per
    (hour, hashtag) before the shuffle, so a tag a spam account repeats costs one
    row per task.
    """
    tags = versions.select(
        "post_id", "user_id", F.date_trunc("hour", "created_at").alias("hour"),
        F.explode(F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))).alias("hashtag"))
    return (tags.filter(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
            .groupBy("hour", "hashtag")
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors")))


def hashtag_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_trends(latest_posts(spark, data_dir))


HASHTAG_TRENDS_SQL = f"""
WITH v AS ({LATEST_POSTS_SQL}),
t AS (SELECT post_id, user_id, date_trunc('hour', created_at) AS hour,
             unnest(list_distinct(list_transform(hashtags, lambda x: lower(x)))) AS hashtag FROM v)
SELECT hour, hashtag, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM t WHERE hashtag IS NOT NULL AND hashtag <> '' GROUP BY hour, hashtag
"""
