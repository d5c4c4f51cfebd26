"""The language model against plain counts, and the quality classifier on held-out labels."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm import language_model, quality_classifier
from feedlens.llm.restaurants import Level, draw_tables
from tests.llm.texts import documents, odd_texts


def test_language_scores(spark):
    texts = odd_texts()
    got = {r["id"]: r for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 1).collect()}
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for k, own in enumerate(words) if k % 3 != 1 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for k, own in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (
            len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(got[k]["base_score"], base, rel_tol=1e-9)
        assert got[k]["score"] < 0
    natural, shuffled = language_model.fit_spelling(documents(spark)), "rewtni gninrom nedrag"
    assert _spelling(natural, "winter morning garden") > _spelling(natural, shuffled)


def test_hashes_that_differ_in_low_bits_only_are_told_apart():
    hashes = np.array([7 << 40, 5, (7 << 40) - 1, 4, 5, 2**64 - 1, 6, 4], np.uint64)
    distinct, one, number = language_model._numbered(hashes)
    assert distinct.tolist() == sorted(set(hashes.tolist()))
    assert (hashes[one] == distinct).all() and (distinct[number] == hashes).all()


def _spelling(model, text):
    from feedlens.llm.perplexity import trigram_codes
    data = np.frombuffer(text.encode(), np.uint8)
    return np.log10(model.probabilities(trigram_codes(data, np.array([0, len(data)])))).sum()


def test_words_in_their_usual_order_score_higher(spark):
    usual = "quiet river winter morning yellow paper garden letter"
    texts = [usual] * 20 + [" ".join(reversed(usual.split())), usual]
    got = {r["id"]: r for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") < 20).collect()}
    assert math.isclose(got[20]["base_score"], got[21]["base_score"])
    assert got[21]["score"] > got[20]["score"] + 5
    assert math.isclose(got[21]["score"], got[0]["score"])


def test_table_counts_follow_their_distribution_whatever_the_customers():
    customers, discount, random = 1000, 0.7, np.random.default_rng(3)
    tables, logs = np.arange(1, customers + 1), np.full(customers, -np.inf)
    logs[0] = 0
    for n in range(1, customers):
        stay = logs + np.log(np.maximum(n - tables * discount, 1e-300))
        logs = np.logaddexp(np.append(-np.inf, logs[:-1]), stay)
    for weight in (0.01, 1.0, 10.0, 100.0):
        p = np.exp(logs + tables * np.log(weight) - (logs + tables * np.log(weight)).max())
        mean = (p * tables).sum() / p.sum()
        drawn = draw_tables(np.full(20000, customers), np.full(20000, weight), discount, random.random((2, 20000)))
        assert math.isclose(drawn.mean(), mean, rel_tol=0.03)
    level = Level(np.array([1, 2]), np.array([10**6, 10**6]))
    level.tables = np.array([10**5, 10**5])  # far from likely, and forgotten after a few sweeps
    for _ in range(20):
        level.redraw(np.full(2, 0.01), random)
    assert level.tables.max() < 100


def test_language_model_without_texts(spark):
    assert language_model.score_texts(documents(spark, []), F.lit(True)).count() == 0
    untrained = language_model.score_texts(documents(spark, ["a b", None]), F.lit(None).cast("boolean")).collect()
    assert all(r["n_known"] == 0 and r["train_tokens"] == 0 and math.isfinite(r["score"]) for r in untrained)


def test_quality_classifier_on_held_out_documents(spark, sf_dir):
    scores = quality_classifier.document_quality_scores(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = scores.where("held_out").join(labels, "doc_id")
    right = held_out.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_classifier_with_one_class_or_none(spark):
    docs = documents(spark)
    for rows in ([], [(1, 1), (5, 1), (None, 0), (7, None)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        model = quality_classifier.fit_quality_classifier(docs, labels)
        assert quality_classifier.quality_scores(docs, model).where("score between 0 and 1").count() == len(odd_texts())
