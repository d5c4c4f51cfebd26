"""Nightly jobs: results of whole runs, of repeated ones, and of runs that go on from stored tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlens.plans import archive, nightly, sentiment
from feedlens.sources.changes import ChangeTable
from tests.helpers import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("job,sql", [(nightly.feed_sentiment_refresh, nightly.FEED_SENTIMENT_REFRESH_SQL),
                                     (nightly.daily_archive_runs, nightly.DAILY_ARCHIVE_RUNS_SQL)])
def test_first_and_second_run_match_the_statement(spark, sf_dir, duck, work_dir, job, sql):
    for _ in range(2):
        assert_same_rows(job(spark, sf_dir, root=work_dir), duck, sql)


def test_daily_runs_leave_the_archive_of_all_deliveries(spark, odd_dir, work_dir):
    report = nightly.daily_archive_runs(spark, odd_dir, root=work_dir).collect()
    stored = nightly.daily_archive(spark, work_dir)
    plain = archive.latest_posts(spark, odd_dir)
    versions = ["post_id", "batch_id", "arrived_at"]  # rows equal in these may be any one of them
    assert rows_of_spark(stored.select(versions)) == rows_of_spark(plain.select(versions))
    assert max(r.archive_posts for r in report) == stored.count()


def _tables(spark, folder, posts, lines=()):
    """A folder of small tables; posts and feed lines are made up for the test."""
    at = lambda day: dt.datetime(2026, 3, day, 12)
    rows = [(k, at(day), at(day), day, text) for k, day, text in posts]
    spark.createDataFrame(rows, "post_id BIGINT, created_at TIMESTAMP, arrived_at TIMESTAMP, batch_id BIGINT, text STRING"
                          ).write.parquet(f"{folder}/posts.parquet")
    spark.createDataFrame([("f", n, at(9), line) for n, line in enumerate(lines, 1)],
                          "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, line STRING"
                          ).write.parquet(f"{folder}/raw_feed.parquet")
    grams = {"en": "the good bad day", "de": "der gute böse Tag"}
    profiles = [(lang, [100, 100, 100], {g: 10 for w in words.split() for g in {w, w[:2], w[:1], f" {w[:1]}"} if len(g) < 4})
                for lang, words in grams.items()]
    spark.createDataFrame(profiles, "name STRING, n_words ARRAY<BIGINT>, freq MAP<STRING, BIGINT>"
                          ).write.parquet(f"{folder}/lang_profiles.parquet")
    spark.createDataFrame([("good", 1), ("bad", -1)], "token STRING, weight INT").write.parquet(f"{folder}/lexicon.parquet")
    return folder


def _status(post, text):
    return json.dumps({"id": post, "created_at": "Mon Mar 09 00:00:10 +0000 2026", "text": text})


def test_ratings_follow_edits_deletions_and_changes_of_language(spark, work_dir):
    posts = [(1, 2, "the good day"), (2, 2, "the good day"), (3, 2, "der gute Tag"), (4, 2, "the bad day"), (5, 2, "the day")]
    lines = [_status(1, "the bad day"), _status(2, "der böse Tag"), _status(3, "the good day"),
             json.dumps({"delete": {"status": {"id": 4}}}), _status(6, "the good good day"), "{broken"]
    one, two = _tables(spark, f"{work_dir}/one", posts), _tables(spark, f"{work_dir}/two", [], lines)
    rated = lambda folder: {r.post_id: (r.sentiment, r.origin) for r in nightly.feed_sentiment_refresh(
        spark, folder, root=f"{work_dir}/kept").collect()}
    assert rated(one) == {1: (3, "archive"), 2: (3, "archive"), 4: (1, "archive"), 5: (2, "archive")}
    expected = {1: (1, "feed"), 3: (3, "feed"), 5: (2, "archive"), 6: (4, "feed")}
    assert rated(two) == expected
    kept = ChangeTable(spark, f"{work_dir}/kept/ratings", nightly.RATING_SCHEMA)
    assert kept.runs() == [0, 1] and {r.post_id for r in kept.changes(1).collect()} == {1, 2, 3, 4, 6}
    assert rated(two) == expected and kept.runs() == [0, 1]


def test_a_run_cut_short_before_rating_is_made_up_for(spark, work_dir, monkeypatch):
    one = _tables(spark, f"{work_dir}/one", [(1, 2, "the good day")], [_status(1, "the bad day")])

    def fail(*_):
        raise RuntimeError("cut short")

    with monkeypatch.context() as patch:
        patch.setattr(nightly, "follow_archive", fail)
        with pytest.raises(RuntimeError):
            nightly.feed_sentiment_refresh(spark, one, root=f"{work_dir}/kept")
    row, = nightly.feed_sentiment_refresh(spark, one, root=f"{work_dir}/kept").collect()
    assert (row.sentiment, row.origin) == (1, "feed")


def test_backfill_drops_ratings_that_no_longer_hold(spark, work_dir):
    before = [(1, 2, "the good day"), (2, 3, "the bad day"), (3, 4, "the day")]
    after = [(1, 2, "der gute Tag"), (2, 5, "the bad day"), (3, 4, "the day")]
    for name, posts in (("one", before), ("two", after), ("two-again", after)):
        folder = _tables(spark, f"{work_dir}/{name}", posts)
        kept = rows_of_spark(sentiment.sentiment_backfill(spark, folder, root=f"{work_dir}/kept"))
        assert kept == rows_of_spark(sentiment.sentiment_backfill(spark, folder))
    assert [r[0] for r in kept] == [2, 3]


def test_changes_are_merged_from_time_to_time(spark, work_dir, monkeypatch):
    monkeypatch.setattr("feedlens.sources.changes.MERGE_EVERY", 2)
    table = ChangeTable(spark, work_dir, "post_id BIGINT, n BIGINT")
    for run, rows in enumerate([[(1, 0), (2, 0)], [(2, 1)], [(3, 2), (1, 2)]]):
        table.add(spark.createDataFrame(rows, "post_id BIGINT, n BIGINT"), run)
    state = lambda **k: {r.post_id: r.n for r in table.current(**k).collect()}
    assert state() == {1: 2, 2: 1, 3: 2} and state(below=2) == {1: 0, 2: 1} and state(below=1) == {1: 0, 2: 0}
    assert state(among=spark.createDataFrame([(1,), (9,)], "post_id BIGINT")) == {1: 2}
