"""Jobs that keep tables across runs: a second run on the same folder loses and doubles nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlens.operators import sentiment_model
from feedlens.plans import archive, sentiment, streams
from feedlens.streaming.ingest import bounded_ingest, committed_archive
from feedlens.streaming.scoring import show_preview
from tests.test_streams import land, post_row, sizes_to_batches, stream_of


@pytest.mark.parametrize("job", [archive.keyed_archive_job, archive.key_index_job, archive.running_total_job,
                                 sentiment.sentiment_backfill, streams.cluster_stream_job])
def test_second_run_on_the_same_folder_changes_nothing(spark, small_dir, work_dir, job):
    first = sorted(map(str, job(spark, small_dir, root=work_dir).collect()))
    assert first and sorted(map(str, job(spark, small_dir, root=work_dir).collect())) == first


def test_later_posts_extend_the_stored_keys_and_ledger(spark, work_dir):
    def land(name, rows):
        spark.createDataFrame(rows, "batch_id BIGINT, post_id BIGINT").write.parquet(f"{work_dir}/{name}/posts.parquet")
        return f"{work_dir}/{name}"

    one, two = land("one", [(1, 10), (1, 11)]), land("two", [(2, 11), (2, 12), (2, 12)])
    for folder in (one, two, one):
        keys = archive.key_index_job(spark, folder, root=f"{work_dir}/kept")
        totals = archive.running_total_job(spark, folder, root=f"{work_dir}/kept")
    assert sorted(r.key for r in keys.collect()) == ["10", "11", "12"]
    assert sorted(map(tuple, totals.collect())) == [(1, 2, 2), (2, 3, 5)]


def test_preview_shows_rows_of_every_landing_batch(spark, capsys):
    rows = [(batch, post, f"text {post}") for batch in (1, 2, 3) for post in range(4)]
    show_preview(spark.createDataFrame(rows, "batch_id BIGINT, post_id BIGINT, text STRING"), n=2)
    shown = capsys.readouterr().out.split("\n")
    assert [line for line in shown if line] == [
        line for batch in (1, 2, 3) for line in (f"batch {batch}", "  0 | text 0", "  1 | text 1")]
    show_preview(spark.createDataFrame(rows, "batch_id BIGINT, post_id BIGINT, text STRING"), n=1, batches=2)
    assert capsys.readouterr().out.split("\n")[:-1] == ["batch 2", "  0 | text 0", "batch 3", "  0 | text 0"]


def test_archive_keeps_the_latest_version_and_replaces_a_batch_alone(spark, work_dir):
    at = lambda second: dt.datetime(2026, 3, 9, 0, 0, second)
    schema = "post_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, like_count BIGINT, text STRING"

    def store(*rows):
        archive.archive_deliveries(spark.createDataFrame(rows, schema), f"{work_dir}/archive")
        return {r.post_id: (r.batch_id, r.like_count, json.loads(r.payload).get("text"))
                for r in archive.archived_posts(spark, f"{work_dir}/archive").collect()}

    assert store((1, 1, at(1), 5, "old"), (1, 2, at(0), None, "new"), (2, 1, at(1), 7, "a"), (2, 1, at(2), 8, "b")) == {
        1: (2, None, "new"), 2: (1, 8, "b")}
    assert store((1, 2, at(3), 9, "again")) == {1: (2, 9, "again"), 2: (1, 8, "b")}


def test_saved_classifier_rates_sentences(spark, small_dir, work_dir):
    sentiment.sentiment_classifier_fit(spark, small_dir, root=work_dir)
    rated = sentiment.trained_sentence_sentiment(spark, small_dir, root=work_dir)
    expected = sentiment_model.predict(rated.select("post_id", "pos", "sentence"), f"{work_dir}/model", "sentence")
    assert rated.count() == sentiment.sentence_split_job(spark, small_dir).count() > 0
    assert rated.select("post_id", "pos", "sentiment").exceptAll(expected.select("post_id", "pos", "predicted")).count() == 0


def test_lexicon_evaluation_counts_hand_worked_ratings(spark, work_dir):
    # Samples and words are made up for the test.
    samples = [(1, "good day", 3), (1, "good day", 3), (2, "bad day", 3), (3, "plain day", None)]
    spark.createDataFrame(samples, "sample_id BIGINT, text STRING, sentiment INT").write.parquet(
        f"{work_dir}/labelled_posts.parquet")
    spark.createDataFrame([("good", 1), ("bad", -1)], "token STRING, weight INT").write.parquet(
        f"{work_dir}/lexicon.parquet")
    got = {(r.labelled, r.predicted): r.samples for r in sentiment.lexicon_sentiment_eval(spark, work_dir).collect()}
    assert got == {(3, 3): 1, (3, 1): 1}


def test_timed_ingest_takes_files_that_land_while_it_runs(spark, work_dir):
    landing, root = f"{work_dir}/landing", f"{work_dir}/kept"
    land(spark, landing, sizes_to_batches([2]))
    query = bounded_ingest(spark, stream_of(spark, landing), root, every="1 second")
    try:
        query.processAllAvailable()
        assert committed_archive(spark, root).count() == 2
        land(spark, landing, [[post_row(3, 1)]], start=1)
        query.processAllAvailable()
        assert sorted(r.post_id for r in committed_archive(spark, root).collect()) == [1, 2, 3]
        assert query.isActive
    finally:
        query.stop()
