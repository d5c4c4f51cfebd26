"""Nightly jobs on lasting tables: each run continues from what earlier runs stored.

With the same ``root``, a later run touches only what is new, and repeating a run, also one that
was cut short, changes nothing. Without a ``root`` a job starts tables of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.common import latest_versions
from feedlens.operators.language import detect_language, language_filter
from feedlens.operators.merge import ARCHIVE_COLUMNS, archive_from_versions, merge_versions
from feedlens.plans.archive import LATEST_POSTS_SQL, latest_texts, posts_table, with_payload
from feedlens.plans.feed import ARCHIVE_UPSERT_SQL, raw_feed
from feedlens.plans.language import LANGUAGE_FILTER_SQL, imported_profiles
from feedlens.plans.sentiment import WEIGHTED_SENTIMENT_SQL, lexicon, rate_posts
from feedlens.session import new_work_dir
from feedlens.sources import feed, store
from feedlens.sources.changes import ChangeTable
from feedlens.streaming.feed_archive import ARCHIVE_SCHEMA, QUARANTINE_SCHEMA

RATING_SCHEMA = "post_id BIGINT, updated_at TIMESTAMP, origin STRING, rated BOOLEAN, sentiment INT, label STRING"


def merge_feed(lines: DataFrame, archive: ChangeTable, quarantine: str) -> None:
    """Merge raw feed lines into the archive as one run that holds only the posts they change.

    Deletions stay as rows of their own, so older statuses that come later stay out. Bad lines are
    kept apart, each once."""
    spark, run = archive.spark, archive.runs()[-1] + 1
    classified = feed.classify_lines(lines).persist()
    held = changed = None
    try:
        known = store.read_epochs(spark, quarantine, QUARANTINE_SCHEMA, below=run)
        bad = feed.quarantine(classified).join(known, ["file_name", "line_no"], "left_anti")
        store.write_epoch(bad.select(known.columns), quarantine, run)
        statuses, deletions = feed.statuses(classified), feed.deletions(classified)
        named = statuses.select("post_id").union(deletions.select("post_id"))
        held = archive.current(among=named).select(ARCHIVE_COLUMNS).persist()
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
                for c in ("post_id", "updated_at", "origin", "file_name", "line_no")]
        changed = (merge_versions(held, statuses, deletions).alias("new")
                   .join(held.alias("old"), same, "left_anti").persist())
        if not changed.isEmpty():
            archive.add(changed, run)
    finally:
        for df in (classified, held, changed):
            if df is not None:
                df.unpersist()


def follow_archive(archive: ChangeTable, ratings: ChangeTable, profiles: DataFrame, lex: DataFrame,
                   lang: str = "en") -> None:
    """Rate the posts of every archive run that the ratings lack.

    A post that was deleted or is no longer in ``lang`` gets a row without a rating, which takes the
    place of its old one."""
    for run in sorted(set(archive.runs()) - set(ratings.runs())):
        changes = archive.changes(run)
        alive = changes.where("origin != 'delete'").select("post_id", "text")
        chosen = language_filter(alive, detect_language(alive, profiles), lang)
        rated = rate_posts(chosen, lex).withColumn("rated", F.lit(True))
        ratings.add(changes.select("post_id", "updated_at", "origin").join(rated, "post_id", "left").select(
            "post_id", "updated_at", "origin", F.coalesce("rated", F.lit(False)).alias("rated"), "sentiment", "label"), run)


def feed_sentiment_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the raw feed into the archive and bring the ratings of its English posts up to date.

    The first run on a ``root`` fills the archive from the landed posts and rates all of it."""
    root = root or new_work_dir(spark, "feed_sentiment_refresh")
    archive = ChangeTable(spark, f"{root}/archive", ARCHIVE_SCHEMA)
    ratings = ChangeTable(spark, f"{root}/ratings", RATING_SCHEMA)
    models = imported_profiles(spark, data_dir), lexicon(spark, data_dir)
    if not archive.runs():
        archive.add(archive_from_versions(latest_texts(spark, data_dir)), 0)
    merge_feed(raw_feed(spark, data_dir), archive, f"{root}/quarantine")
    follow_archive(archive, ratings, *models)
    return ratings.current().where("rated").select("post_id", "updated_at", "origin", "sentiment", "label")


# The merged archive, rated from scratch.
FEED_SENTIMENT_REFRESH_SQL = f"""
WITH m AS ({ARCHIVE_UPSERT_SQL}),
en AS ({LANGUAGE_FILTER_SQL.replace(LATEST_POSTS_SQL, 'SELECT post_id, text FROM m')}),
w AS ({WEIGHTED_SENTIMENT_SQL.replace(LATEST_POSTS_SQL, 'SELECT post_id, text FROM m')})
SELECT m.post_id, m.updated_at, m.origin, w.sentiment, w.label
FROM m JOIN en USING (post_id) JOIN w USING (post_id)
"""

DELIVERY_SCHEMA = ("post_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, like_count BIGINT, payload STRING, "
                   "added BOOLEAN")
REPORT_SCHEMA = "day DATE, rows BIGINT, new_posts BIGINT, updated_posts BIGINT, archive_posts BIGINT"
_EPOCH_DAY = dt.date(1970, 1, 1)


def archive_day(posts: DataFrame, day: dt.date, root: str) -> None:
    """Archive the posts that landed on a UTC day: payloads, then keys, then the day's line in the report.

    The line is the commit mark. The run reads only what earlier days stored, so running a day
    again writes the same."""
    spark, run = posts.sparkSession, (day - _EPOCH_DAY).days
    archive = ChangeTable(spark, f"{root}/archive", DELIVERY_SCHEMA)
    start = F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc)).cast("timestamp")
    landed = posts.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < start + F.expr("INTERVAL 1 DAY")))
    newest = with_payload(latest_versions(landed)).select("post_id", "batch_id", "arrived_at", "like_count", "payload")
    held = archive.current(run, among=landed, columns=["batch_id", "arrived_at"]).select("post_id", F.struct("batch_id", "arrived_at").alias("held"))
    changed = (newest.join(held, "post_id", "left")
               .where(F.col("held").isNull() | (F.struct("batch_id", "arrived_at") > F.col("held")))
               .withColumn("added", F.col("held").isNull()).drop("held"))
    archive.add(changed, run)
    stored = archive.changes(run)
    store.write_epoch(stored.where("added").select(F.col("post_id").cast("string").alias("key")), f"{root}/keys", run)
    before = store.read_epochs(spark, f"{root}/report", REPORT_SCHEMA, below=run).agg(
        F.coalesce(F.sum("new_posts"), F.lit(0))).first()[0]
    new, updated = stored.agg(F.count_if("added"), F.count_if(~F.col("added"))).first()
    line = [(day, landed.count(), new, updated, before + new)]
    store.write_epoch(spark.createDataFrame(line, REPORT_SCHEMA).coalesce(1), f"{root}/report", run)


def daily_archive_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run ``archive_day`` for each day that has landed since the last run, and return the report.

    The last reported day is run again, as rows may have landed since."""
    root = root or new_work_dir(spark, "daily_archive_runs")
    posts = posts_table(spark, data_dir)
    done = store.list_epochs(spark, f"{root}/report")
    days = posts.select(F.to_date("arrived_at").alias("day")).distinct().orderBy("day").collect()
    for day in (r["day"] for r in days):  # one row a day of feed
        if not done or (day - _EPOCH_DAY).days >= done[-1]:
            archive_day(posts, day, root)
    return store.read_epochs(spark, f"{root}/report", REPORT_SCHEMA)


def daily_archive(spark: SparkSession, root: str) -> DataFrame:
    """(post_id, batch_id, arrived_at, like_count, payload) of every post that ``daily_archive_runs`` holds."""
    return ChangeTable(spark, f"{root}/archive", DELIVERY_SCHEMA).current().drop("added", "run")


DAILY_ARCHIVE_RUNS_SQL = """
WITH d AS (SELECT post_id, CAST(arrived_at AS DATE) AS day, max((batch_id, arrived_at)) AS v, count(*) AS n
           FROM posts GROUP BY 1, 2),
h AS (SELECT *, max(v) OVER (PARTITION BY post_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
      FROM d),
r AS (SELECT day, CAST(sum(n) AS BIGINT) AS rows, count(*) FILTER (WHERE held IS NULL) AS new_posts,
             count(*) FILTER (WHERE v > held) AS updated_posts FROM h GROUP BY day)
SELECT *, CAST(sum(new_posts) OVER (ORDER BY day) AS BIGINT) AS archive_posts FROM r
"""
