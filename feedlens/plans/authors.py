"""Jobs about how authors post and talk to each other: conversations, influence, and spam by near-identical posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.common import latest_versions
from feedlens.operators.influence import author_links, author_weights
from feedlens.operators.text import text_tokens
from feedlens.operators.threads import threads
from feedlens.plans.archive import LATEST_POSTS_SQL, latest_texts, posts_table
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table


def latest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each post with author, time and the posts it answers and repeats.

    Whole rows are compared, as rows of one batch and arrival may differ in any column."""
    return latest_versions(posts_table(spark, data_dir)).select(
        "post_id", "created_at", "user_id", "reply_to_post_id", "repost_of_post_id")


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, authors, depth and time span of every conversation in the archive."""
    root = new_work_dir(spark, "conversation_threads")
    latest_links(spark, data_dir).write.parquet(f"{root}/posts")
    return threads(spark.read.parquet(f"{root}/posts"), root)


CONVERSATION_THREADS_SQL = f"""
WITH RECURSIVE v AS ({LATEST_POSTS_SQL}),
up AS (SELECT post_id, reply_to_post_id AS top, 1 AS steps, [post_id] AS seen FROM v WHERE reply_to_post_id IS NOT NULL
       UNION ALL
       SELECT up.post_id, v.reply_to_post_id, steps + 1, list_append(seen, top)
       FROM up JOIN v ON v.post_id = up.top
       WHERE v.reply_to_post_id IS NOT NULL AND NOT list_contains(seen, top)),
e AS (SELECT post_id, arg_max(top, steps) AS top, max(steps) AS steps, arg_max(seen, steps) AS seen FROM up GROUP BY post_id),
r AS (SELECT post_id, CASE WHEN list_contains(seen, top) THEN list_min(seen[list_position(seen, top):]) ELSE top END AS root_id,
             CASE WHEN list_contains(seen, top) THEN NULL ELSE steps END AS steps, seen FROM e),
m AS (SELECT post_id, root_id, coalesce(steps, list_position(seen, root_id) - 1) AS depth FROM r WHERE post_id <> root_id),
a AS (SELECT * FROM m UNION ALL SELECT DISTINCT root_id, root_id, 0 FROM m)
SELECT root_id, count(*) AS posts, count(DISTINCT user_id) AS authors, CAST(max(depth) AS INTEGER) AS depth,
       min(created_at) AS started_at, max(created_at) AS last_at
FROM a JOIN v USING (post_id) GROUP BY root_id
"""

def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, handle, links_in, score): how much attention each author gets, by who gives it. Scores sum to 1."""
    root = new_work_dir(spark, "author_influence")
    latest_links(spark, data_dir).drop("created_at").write.parquet(f"{root}/posts")
    posts = spark.read.parquet(f"{root}/posts")
    author_links(posts).write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    weights = author_weights(posts.where("user_id IS NOT NULL").select("user_id").distinct(), links, root)
    total = weights.agg(F.sum("weight")).first()[0]
    received = links.groupBy(F.col("target").alias("user_id")).agg(F.sum("links").alias("links_in"))
    handles = read_table(spark, data_dir, "accounts").select("user_id", "handle")
    return (weights.join(received, "user_id", "left").join(handles, "user_id", "left")
            .select("user_id", "handle", F.coalesce("links_in", F.lit(0)).cast("long").alias("links_in"),
                    (F.col("weight") / F.lit(total)).alias("score")))


# Words that change from copy to copy: those with a digit, and links.
VARYING_WORD = r"[^ \t\r\n]*(?:\p{N}|://)[^ \t\r\n]*"


def spam_authors(versions: DataFrame) -> DataFrame:
    """(user_id) of authors at least half of whose posts are near-identical to another post of theirs.

    Two posts are near-identical if the same words are left when links and words with digits are
    dropped. Posts are counted by a digest of these words, so a prolific author's posts are added up before
    they meet, and their texts never do."""
    bare = versions.where("user_id IS NOT NULL").withColumn("text", F.regexp_replace("text", VARYING_WORD, " "))
    words = F.col("tokens")
    core = F.when(F.size(words) > 0, F.sha2(F.array_join(words, " "), 256))
    alike = text_tokens(bare).groupBy("user_id", core.alias("core")).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.when(F.col("core").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)
    return (alike.groupBy("user_id").agg(F.sum("n").alias("posts"), F.sum(repeated).alias("repeated"))
            .where("2 * repeated >= posts").select("user_id"))


def spam_author_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, rows, spam_rows, spam_share): the share of each hour's rows that spam authors wrote."""
    spam = spam_authors(latest_texts(spark, data_dir)).withColumn("spam", F.lit(True))
    # Rows are added up by hour and author first, so one busy author is a row an hour.
    rows = posts_table(spark, data_dir).groupBy(F.date_trunc("hour", "created_at").alias("hour"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (rows.join(spam, "user_id", "left").groupBy("hour")
            .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("spam"), F.col("n")).otherwise(0)).alias("spam_rows"))
            .withColumn("spam_share", F.col("spam_rows") / F.col("rows")))


SPAM_AUTHOR_SHARE_SQL = f"""
WITH c AS (SELECT user_id, regexp_extract_all(lower(nfc_normalize(
                    regexp_replace(text, '[^ \\t\\r\\n]*(?:\\p{{N}}|://)[^ \\t\\r\\n]*', ' ', 'g'))), '[\\p{{L}}\\p{{N}}_]+') AS core
           FROM ({LATEST_POSTS_SQL}) WHERE user_id IS NOT NULL),
g AS (SELECT user_id, core, count(*) AS n FROM c GROUP BY 1, 2),
s AS (SELECT user_id FROM g GROUP BY user_id
      HAVING 2 * coalesce(sum(n) FILTER (WHERE len(core) > 0 AND n > 1), 0) >= sum(n))
SELECT date_trunc('hour', created_at) AS hour, count(*) AS rows, count(s.user_id) AS spam_rows,
       count(s.user_id) / count(*) AS spam_share
FROM posts LEFT JOIN s USING (user_id) GROUP BY 1
"""
