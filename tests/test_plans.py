"""Jobs that score posts keep one row a post: none for each letter pair, gram or bucket that would be joined or aggregated."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.operators import clusters as operators
from feedlens.operators.clusters import kmeans_fit
from feedlens.operators.text import hashed_tf
from feedlens.plans import clusters, language, sentiment
from feedlens.plans.archive import latest_texts
from feedlens.sources.changes import ChangeTable


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


IN_PLACE = [
    clusters.cluster_assign_job,
    clusters.cluster_train_predict,
    clusters.cluster_filter_job,
    clusters.kmeans_cost_job,
    clusters.cluster_exemplars_job,
    clusters.cluster_daily_share_job,
    clusters.cluster_language_map_job,
    language.post_language_fitted_job,
    sentiment.english_posts,
]


@pytest.mark.parametrize("job", IN_PLACE, ids=lambda job: job.__name__)
def test_posts_are_scored_in_place(spark, small_dir, job):
    assert "Generate" not in plan(job(spark, small_dir))


def test_bucket_counts_need_no_aggregation(spark):
    posts = spark.createDataFrame([(1, "abab")], "post_id BIGINT, text STRING")
    assert "Aggregate" not in plan(hashed_tf(posts))


def test_training_ends_with_its_last_pass(spark):
    """Sizes and costs come from that pass, so reading the model scores no post again."""
    posts = spark.createDataFrame([(1, "abab"), (2, "xyz"), (3, "abab")], "post_id BIGINT, text STRING")
    model = kmeans_fit(posts, k=2)
    assert sorted((r["size"], r["cost"]) for r in model.collect()) == [(1, 0.0), (2, 0.0)]
    assert "Aggregate" not in plan(model) and "Join" not in plan(model)


def test_late_training_passes_read_vectors_near_a_border_only(spark, monkeypatch):
    """Texts of one letter lie on a line, where the borders between three clusters take many small steps."""
    passes, whole_pass = [], operators._lloyd_pass

    def counted(vectors, *rest):
        passes.append(vectors.count())
        return whole_pass(vectors, *rest)

    monkeypatch.setattr(operators, "_lloyd_pass", counted)
    posts = spark.createDataFrame([(n, "a" * (n + 2)) for n in range(300)], "post_id BIGINT, text STRING")
    model = kmeans_fit(posts, k=3).collect()
    assert passes[0] == passes[-1] == 300 and min(passes) < 100
    centers = np.array([max(r["center"]) for r in model])
    x = np.arange(1, 301)
    nearest = np.abs(x[:, None] - centers).argmin(axis=1)
    assert [r["size"] for r in model] == np.bincount(nearest).tolist()
    assert np.allclose(centers, [x[nearest == c].mean() for c in range(3)])
    assert np.allclose([r["cost"] for r in model], [((x[nearest == c] - centers[c]) ** 2).sum() for c in range(3)])


def test_early_training_passes_read_portions_only(spark, monkeypatch):
    passes, whole_pass = [], operators._lloyd_pass

    def counted(vectors, *rest):
        passes.append(vectors.count())
        return whole_pass(vectors, *rest)

    monkeypatch.setattr(operators, "_lloyd_pass", counted)
    monkeypatch.setattr(operators, "LEAST_PORTION", 250, raising=False)
    x = np.arange(2400) % 300 + 1
    posts = spark.createDataFrame([(n, "a" * (int(v) + 1)) for n, v in enumerate(x)], "post_id BIGINT, text STRING")
    model = kmeans_fit(posts, k=3).collect()
    assert passes[0] < 600 and passes[-1] == 2400 and passes.count(2400) <= 6
    centers = np.array([max(r["center"]) for r in model])
    nearest = np.abs(x[:, None] - centers).argmin(axis=1)
    assert [r["size"] for r in model] == np.bincount(nearest).tolist()
    assert np.allclose(centers, [x[nearest == c].mean() for c in range(3)])


def test_frequent_tokens_need_no_join(spark, small_dir):
    assert "Join" not in plan(sentiment.top_tokens_by_language(spark, small_dir))


@pytest.mark.parametrize("job", [sentiment.keyword_sentiment, sentiment.lexicon_coverage, sentiment.author_sentiment],
                         ids=lambda job: job.__name__)
def test_english_posts_are_detected_once(spark, small_dir, job):
    """What follows reads the stored English posts, not all posts again."""
    assert not any(f.endswith("/posts.parquet") for f in job(spark, small_dir).inputFiles())


def test_coverage_reads_english_posts_once(spark, small_dir):
    assert plan(sentiment.lexicon_coverage(spark, small_dir)).count("Relation [") == 1


def test_rated_posts_are_aggregated_once(spark, small_dir):
    posts = latest_texts(spark, small_dir).limit(5).localCheckpoint()
    rated = sentiment.rate_posts(posts, sentiment.lexicon(spark, small_dir))
    assert plan(rated).count("Aggregate") == 1


def test_current_rows_leave_other_columns_unread(spark, work_dir):
    table = ChangeTable(spark, work_dir, "post_id BIGINT, likes BIGINT, payload STRING")
    for run, likes in enumerate((5, 7)):
        table.add(spark.createDataFrame([(1, likes, "long")], "post_id BIGINT, likes BIGINT, payload STRING"), run)
    current = table.current(columns=["likes"])
    assert [tuple(r) for r in current.collect()] == [(1, 7, 1)]
    assert "payload:" not in current._jdf.queryExecution().executedPlan().toString()  # the columns that files are read with
