"""Jobs that train a model, save it and apply it to every post."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel

from feedlens.operators import sentiment_model
from feedlens.operators.clusters import post_vectors
from feedlens.operators.text import sentence_split
from feedlens.plans import clusters, sentiment
from feedlens.plans.archive import latest_texts


def test_trained_ratings_tell_good_posts_from_bad(spark, sf_dir, work_dir):
    first = {r["post_id"]: r for r in sentiment.trained_post_sentiment(spark, sf_dir, work_dir).collect()}
    again = {r["post_id"]: r for r in sentiment.trained_post_sentiment(spark, sf_dir, work_dir).collect()}
    assert first == again  # the second run loads the saved model
    assert first.keys() == {r["post_id"] for r in sentiment.post_sentiment(spark, sf_dir).collect()}
    mean = lambda classes: np.mean([r["sentiment"] for r in first.values() if r["lexicon_sentiment"] in classes])
    assert mean((3, 4)) - mean((0, 1)) >= 1
    sentences = {}
    for s in sentence_split(latest_texts(spark, sf_dir)).collect():
        sentences.setdefault(s["post_id"], {})[s["pos"]] = s["sentence"]
    rating_of = {}
    for post, r in first.items():
        own = [text for _, text in sorted(sentences.get(post, {}).items())]
        assert len(own) == len(r["ratings"])
        for text, rating in zip(own, r["ratings"]):
            assert rating_of.setdefault(text, rating) == rating
        if own:
            weight = sum(map(len, own))
            assert r["sentiment"] == (2 * sum(len(t) * x for t, x in zip(own, r["ratings"])) + weight) // (2 * weight)


def test_trained_clusters_are_a_fixed_point(spark, small_dir, work_dir):
    rows = clusters.cluster_train_predict(spark, small_dir, root=work_dir).collect()
    assert {r["cluster"] for r in rows} == set(range(10))
    assert rows and all(len({r["lang"] for r in rows if r["cluster"] == c}) == 1 for c in range(10))
    at = {r["post_id"]: k for k, r in enumerate(rows)}
    vectors = np.zeros((len(rows), 1000))
    for v in post_vectors(latest_texts(spark, small_dir)).where("bucket >= 0").collect():
        vectors[at[v["post_id"]], v["bucket"]] = v["x"]
    own = np.array([r["cluster"] for r in rows])
    centers = np.array([vectors[own == c].mean(axis=0) for c in range(10)])
    distances = ((vectors[:, None] - centers) ** 2).sum(axis=2)
    assert (distances[np.arange(len(rows)), own] <= distances.min(axis=1) * (1 + 1e-6) + 1e-6).all()


def test_classifier_holds_weights_of_training_words_only(spark, work_dir):
    """The hash width does not set the size of its gradients; a word that training lacks changes no rating."""
    rows = [(n, f"{word} day", rating) for n, (word, rating) in enumerate([("good", 4), ("bad", 0)] * 20)]
    train = spark.createDataFrame(rows, "sample_id BIGINT, text STRING, sentiment INT")
    assert sentiment_model.fit_classifier(train, work_dir)["use_model"]
    assert PipelineModel.load(f"{work_dir}/pipeline").stages[-1].numFeatures == 3
    texts = spark.createDataFrame([("good",), ("bad unheard",), ("good unheard day",)], "text STRING")
    assert [r["predicted"] for r in sentiment_model.predict(texts, work_dir).collect()] == [4, 0, 4]
