"""Checks for jobs whose output no single statement fixes: estimates within their
error bounds, round trips, per-batch caps and held-out quality, each against an
exact computation on the same tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.plans import archive, clusters, language, sentiment, streams
from feedlens.sources.tables import read_table


@pytest.fixture(scope="module")
def posts_rows(spark, sf_dir):
    return read_table(spark, sf_dir, "posts").collect()


def _iso(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"


def test_keyed_json_round_trips_every_row(spark, small_dir):
    posts = read_table(spark, small_dir, "posts")
    rows = posts.collect()
    payloads = archive.keyed_json(posts).collect()
    assert len(payloads) == len(rows)
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.post_id].append(r)
    for p in payloads:
        doc = json.loads(p.payload)
        assert doc["post_id"] == p.post_id
        match = [r for r in by_id[p.post_id]
                 if doc.get("text") == r.text and doc["arrived_at"] == _iso(r.arrived_at)]
        assert match, doc
        r = match[0]
        for key, value in r.asDict().items():
            if value is None:
                assert key not in doc
            elif key == "geo":
                assert doc["geo"] == {k: v for k, v in value.asDict().items() if v is not None}
            elif isinstance(value, dt.datetime):
                assert doc[key] == _iso(value)
            else:
                assert doc[key] == value


def test_daily_distinct_estimates_within_five_percent(spark, sf_dir, posts_rows):
    exact_posts, exact_authors = defaultdict(set), defaultdict(set)
    for r in posts_rows:
        day = r.created_at.date()
        exact_posts[day].add(r.post_id)
        if r.user_id is not None:
            exact_authors[day].add(r.user_id)
    got = archive.approx_distinct_posts_job(spark, sf_dir).collect()
    assert {r.day for r in got} == set(exact_posts)
    for r in got:
        assert abs(r.posts_est - len(exact_posts[r.day])) <= 0.05 * len(exact_posts[r.day])
        assert abs(r.authors_est - len(exact_authors[r.day])) <= 0.05 * len(exact_authors[r.day])


def test_authors_per_language_within_five_percent(spark, sf_dir):
    versions, detected = language.detected_posts(spark, sf_dir)
    exact = (versions.join(detected, "post_id").groupBy("lang")
             .agg(F.countDistinct("user_id").alias("a"), F.count(F.lit(1)).alias("p")).collect())
    exact = {r.lang: (r.p, r.a) for r in exact}
    got = language.approx_distinct_authors_by_language_job(spark, sf_dir).collect()
    assert {r.lang for r in got} == set(exact)
    for r in got:
        posts, authors = exact[r.lang]
        assert r.posts == posts
        assert abs(r.authors_est - authors) <= 0.05 * max(authors, 1)


def test_heavy_tokens_within_bounds(spark, sf_dir):
    toks = sentiment.tokenize_job(spark, sf_dir).groupBy("token").count().collect()
    true = Counter({r.token: r["count"] for r in toks})
    total = sum(true.values())
    kth = sorted(true.values(), reverse=True)[19]
    got = sentiment.approx_top_tokens(spark, sf_dir).collect()
    assert len(got) <= 20
    listed = {r.token for r in got}
    for r in got:
        assert abs(r.count_est - true[r.token]) <= 0.001 * total
        assert true[r.token] >= kth - 0.002 * total
    for token, count in true.items():
        if count > kth + 0.002 * total:
            assert token in listed


def test_sentence_length_quantiles_within_rank_bounds(spark, sf_dir):
    lengths = sorted(len(r.sentence) for r in sentiment.sentence_split_job(spark, sf_dir).collect())
    n = len(lengths)
    for r in sentiment.sentence_length_quantiles(spark, sf_dir).collect():
        shorter = sum(1 for x in lengths if x < r.length_est)
        at_most = sum(1 for x in lengths if x <= r.length_est)
        assert r.length_est in set(lengths)
        assert shorter <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n


def test_dedup_on_the_table_matches_a_sequential_scan(spark, small_dir):
    rows = read_table(spark, small_dir, "posts").collect()
    last, expected = {}, set()
    for pid, arrived in sorted({(r.post_id, r.arrived_at) for r in rows}, key=lambda x: (x[1], x[0])):
        if pid not in last or arrived > last[pid] + dt.timedelta(hours=24):
            last[pid] = arrived
            expected.add((pid, arrived))
    got = streams.stream_dedup_job(spark, small_dir).collect()
    assert {(r.post_id, r.arrived_at) for r in got} == expected
    assert len(got) == len(expected)


def test_preview_caps_every_batch(spark, small_dir):
    rows = read_table(spark, small_dir, "posts").collect()
    per_batch = defaultdict(list)
    for r in rows:
        per_batch[r.batch_id].append(r.post_id)
    got = defaultdict(list)
    for r in streams.batch_preview_job(spark, small_dir).collect():
        got[r.batch_id].append(r.post_id)
    assert set(got) == set(per_batch)
    for b, ids in per_batch.items():
        assert sorted(got[b]) == sorted(ids)[:10]


def test_file_export_writes_each_row_once(spark, small_dir):
    rows = read_table(spark, small_dir, "posts")
    expected = Counter((r.batch_id, r.payload) for r in
                       archive.with_payload(rows).select("batch_id", "payload").collect())
    got = Counter((r.batch_id, r.line) for r in streams.file_export_job(spark, small_dir).collect())
    assert got == expected


def test_ingest_audit_is_clean(spark, small_dir):
    for r in streams.archive_index_audit_job(spark, small_dir, limit=500).collect():
        assert r.ok, r


def test_exported_profiles_read_back_as_fitted(spark, sf_dir):
    fitted = language.profile_fit_job(spark, sf_dir)
    exported = language.profile_export_job(spark, sf_dir)
    from feedlens.operators.language import profile_scan
    back = profile_scan(exported)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, fitted.collect()))


def test_held_out_language_accuracy(spark, sf_dir):
    rows = {r.lang: r for r in language.language_detect_eval_job(spark, sf_dir).collect()}
    assert rows["all"].samples == sum(r.samples for k, r in rows.items() if k != "all")
    assert rows["all"].accuracy >= 0.9


def test_classifier_beats_majority_baseline(spark, sf_dir):
    samples = (read_table(spark, sf_dir, "labelled_posts").distinct()
               .filter(F.col("sentiment").isNotNull()))
    train = samples.filter(F.pmod("sample_id", F.lit(5)) != 0)
    counts = Counter(r.sentiment for r in train.collect())
    majority = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    truth = {r.sample_id: r.sentiment for r in samples.filter(F.pmod("sample_id", F.lit(5)) == 0)
             .collect()}
    got = sentiment.sentiment_classifier_fit(spark, sf_dir).collect()
    assert {r.sample_id for r in got} == set(truth)
    acc = sum(r.predicted == truth[r.sample_id] for r in got) / len(got)
    base = sum(v == majority for v in truth.values()) / len(truth)
    assert acc >= base


def test_lexicon_eval_counts_every_rated_sample(spark, sf_dir):
    samples = (read_table(spark, sf_dir, "labelled_posts").distinct()
               .filter(F.col("sentiment").isNotNull()).count())
    got = sentiment.lexicon_sentiment_eval(spark, sf_dir).collect()
    assert sum(r.samples for r in got) == samples


def test_purity_is_top_share(spark, sf_dir):
    for r in clusters.cluster_language_purity_job(spark, sf_dir).collect():
        assert r.top_count <= r.samples and abs(r.purity - r.top_count / r.samples) < 1e-12
