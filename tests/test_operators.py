"""Hand-worked cases for the per-post operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import clusters as C
from feedlens.operators import keywords as K
from feedlens.operators import language as L
from feedlens.operators import sentiment as S
from feedlens.operators.common import latest_versions
from feedlens.operators.text import char_ngrams, hashed_tf, sentence_split, tokenize
from feedlens.plans.archive import competition_rank

TEXTS = [(1, "abab"), (2, "Ab"), (3, "a"), (4, ""), (5, None), (6, "é中"), (7, "a😀")]


@pytest.fixture()
def texts(spark):
    return spark.createDataFrame(TEXTS, "post_id BIGINT, text STRING")


def test_bigram_buckets(texts):
    got = {(r.post_id, r.bucket): r.tf for r in hashed_tf(texts).collect()}
    assert got == {(1, 105): 2, (1, 135): 1, (2, 113): 1, (3, 97): 1, (6, 236): 1, (7, 519): 1}


def test_bigram_windows_count_code_points(texts):
    got = sorted((r.post_id, r.pos, r.gram) for r in char_ngrams(texts).collect())
    assert got == [(1, 0, "ab"), (1, 1, "ba"), (1, 2, "ab"), (2, 0, "Ab"), (3, 0, "a"),
                   (6, 0, "é中"), (7, 0, "a😀")]


def test_nearest_centroid_with_ties(spark, texts):
    dense = [[0.0] * 1000 for _ in range(3)]
    dense[0][105], dense[0][135], dense[1][97], dense[2][113] = 2.0, 1.0, 1.0, 1.0
    centers = spark.createDataFrame(list(enumerate(dense)), "cluster INT, center ARRAY<DOUBLE>")
    got = {r.post_id: (r.cluster, r.distance) for r in C.cluster_assign(texts, centers).collect()}
    assert got[1] == (0, 0.0)
    assert got[2] == (2, 0.0)
    assert got[4] == (1, 1.0)
    assert got[5] == (None, None)


def test_kmeans_reaches_fixed_point(spark):
    rows = [(i, t) for i, t in enumerate(
        ["aaaa", "aaab", "abab", "bbbb", "bbba", "xyz", "xyzx", "zzzz", "", "a"] * 3)]
    posts = spark.createDataFrame(rows, "post_id BIGINT, text STRING")
    model = C.kmeans_fit(posts, k=3, seed=7)
    out = model.collect()
    assert sum(r["size"] for r in out) == len(rows)
    assigned = C.cluster_assign(posts, model.select("cluster", "center"))
    tf = hashed_tf(posts)
    sizes = {r.cluster: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    means = {(r.cluster, r.bucket): r.s / sizes[r.cluster] for r in
             tf.join(assigned, "post_id").groupBy("cluster", "bucket")
             .agg(F.sum("tf").alias("s")).collect()}
    for r in out:
        for b, c in enumerate(r["center"]):
            assert abs(c - means.get((r["cluster"], b), 0.0)) <= 1e-6 * max(1.0, abs(c))


@pytest.fixture()
def toy_profiles(spark):
    files = spark.createDataFrame(
        [("xx", [4, 0, 0], {"a": 3, "b": 1}), ("yy", [4, 0, 0], {"a": 1, "b": 3})],
        "name STRING, n_words ARRAY<BIGINT>, freq MAP<STRING, BIGINT>")
    return L.profile_scan(files)


def test_language_detection_and_ties(spark, toy_profiles):
    posts = spark.createDataFrame([(1, "aab"), (2, "abb"), (3, "ab"), (4, "123"), (5, "zzz"),
                                   (6, ""), (7, None)], "post_id BIGINT, text STRING")
    got = {r.post_id: r.lang for r in L.detect_language(posts, toy_profiles).collect()}
    assert got == {1: "xx", 2: "yy", 3: "xx", 4: None, 5: None, 6: None, 7: None}
    det = L.detect_language(posts, toy_profiles)
    for param in ("XX", "xx", " xx "):
        kept = sorted(r.post_id for r in L.language_filter(posts, det, param).collect())
        assert kept == [1, 3]


def test_profile_fit_counts_padded_grams(spark):
    labelled = spark.createDataFrame(
        [(1, "Ab ab", " EN "), (1, "Ab ab", " EN "), (2, "x", "und"), (3, "y", None)],
        "sample_id BIGINT, text STRING, lang STRING")
    rows = {(r.lang, r.gram): (r.n, r.freq, r.total) for r in L.profile_fit(labelled).collect()}
    assert rows[("en", "a")] == (1, 2, 4)
    assert rows[("en", " a")] == (2, 2, 6)
    assert rows[("en", " ab")] == (3, 2, 4)
    assert all(lang == "en" for lang, _ in rows)


def test_sentence_split_examples(spark):
    posts = spark.createDataFrame(
        [(1, "Good day!  Bad, bad night.\nOk "), (2, "Ça va ? Oui"), (3, "?!"), (4, ""),
         (5, "Dr. No paid 3.5"), (6, None)], "post_id BIGINT, text STRING")
    got = {}
    for r in sentence_split(posts).orderBy("post_id", "pos").collect():
        got.setdefault(r.post_id, []).append(r.sentence)
    assert got == {1: ["Good day!", "Bad, bad night.", "Ok"], 2: ["Ça va ?", "Oui"],
                   5: ["Dr.", "No paid 3.", "5"]}


def test_tokens_ignore_case_and_composition(spark):
    sents = spark.createDataFrame(
        [(1, 0, "CAFÉ #GameNight @Ann_1"), (2, 0, "café gamenight ann_1"), (3, 0, "?!")],
        "post_id BIGINT, pos INT, sentence STRING")
    got = {}
    for r in tokenize(sents).orderBy("post_id", "token_pos").collect():
        got.setdefault(r.post_id, []).append(r.token)
    assert got[1] == got[2] == ["café", "gamenight", "ann_1"]
    assert 3 not in got


def test_weighted_sentiment_rounding(spark):
    rated = spark.createDataFrame(
        [(1, "x" * 30, 4), (1, "x" * 10, 0), (2, "x" * 10, 2), (2, "x" * 10, 3),
         (3, "x" * 10, 0), (3, "x" * 10, 1), (4, "x" * 10, 4), (4, "x" * 90, None),
         (5, "x" * 10, None)], "post_id BIGINT, sentence STRING, sentiment INT")
    posts = spark.createDataFrame([(i,) for i in range(1, 7)], "post_id BIGINT")
    got = {r.post_id: (r.sentiment, r.label) for r in S.weighted_sentiment(rated, posts).collect()}
    assert got == {1: (3, "WEAK_POSITIVE"), 2: (3, "WEAK_POSITIVE"), 3: (1, "WEAK_NEGATIVE"),
                   4: (4, "STRONG_POSITIVE"), 5: (None, None), 6: (None, None)}


def test_lexicon_load_normalizes_and_flags_conflicts(spark):
    lex = spark.createDataFrame([("Love", 2), ("love ", 2), (" LOVE", 1), ("café", 1),
                                 ("  ", 1), ("hate", -2), ("hate", -2)],
                                "token STRING, weight INT")
    got = {r.token: (r.weight, r.raw_rows, r.conflict) for r in S.lexicon_load(lex).collect()}
    assert got == {"love": (2, 3, True), "café": (1, 1, False), "hate": (-2, 2, False)}


def test_sentence_rating_clamps(spark):
    lex = S.lexicon_load(spark.createDataFrame([("good", 2), ("bad", -2)], "token STRING, weight INT"))
    sents = spark.createDataFrame([(1, 0, "good good good"), (1, 1, "bad bad bad"), (1, 2, "meh")],
                                  "post_id BIGINT, pos INT, sentence STRING")
    got = {r.pos: r.sentiment for r in S.sentence_sentiment(sents, lex).collect()}
    assert got == {0: 4, 1: 0, 2: 2}


def _phrases(spark, items):
    at = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, p, "t", a, at) for i, p, a in items],
                                 "phrase_id INT, phrase STRING, topic STRING, active BOOLEAN, "
                                 "added_at TIMESTAMP")


def test_keyword_track_matches_in_any_order(spark):
    posts = spark.createDataFrame([(1, "The FOX is red"), (2, "#owl"), (3, "red fox owl"),
                                   (4, "red hen"), (5, "owls"), (6, None)],
                                  "post_id BIGINT, text STRING")
    phrases = _phrases(spark, [(1, "red fox", True), (2, "owl", True), (3, "!!!", True)])
    got = {r.post_id: r.phrase_ids for r in K.keyword_track(posts, phrases).collect()}
    assert got == {1: [1], 2: [2], 3: [1, 2]}


def test_keyword_track_without_usable_phrases_keeps_all(spark):
    posts = spark.createDataFrame([(1, "a"), (2, None)], "post_id BIGINT, text STRING")
    phrases = _phrases(spark, [(1, "!!!", True), (2, "fox", False)])
    got = {r.post_id: r.phrase_ids for r in K.keyword_track(posts, phrases).collect()}
    assert got == {1: [], 2: []}


def test_phrase_duplicates_point_to_the_earlier_usable_phrase(spark):
    phrases = _phrases(spark, [(1, "Free Phone", True), (2, "free  phone", True),
                               (3, "phone free", False), (4, "!!!", True)])
    got = {r.phrase_id: (r.tokens, r.usable, r.duplicate_of)
           for r in K.phrase_load(phrases).collect()}
    assert got == {1: (["free", "phone"], True, None), 2: (["free", "phone"], True, 1),
                   3: (["phone", "free"], False, None), 4: ([], False, None)}


def test_latest_version_wins_and_ids_stay_exact(spark):
    big = 9007199254740993
    rows = [(1, 0, dt.datetime(2026, 3, 2, 0, 0, 1), "A"), (2, 0, dt.datetime(2026, 3, 2, 0, 0, 2), "B"),
            (2, 1, dt.datetime(2026, 3, 2, 0, 0, 3), "C"), (big, 1, dt.datetime(2026, 3, 2, 0, 0, 4), "D"),
            (big, 1, dt.datetime(2026, 3, 2, 0, 0, 4), "D")]
    posts = spark.createDataFrame(rows, "post_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, "
                                        "text STRING")
    got = {r.post_id: r.text for r in latest_versions(posts).collect()}
    assert got == {1: "A", 2: "C", big: "D"}


def test_competition_rank_skips_after_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 2), (4, 1)], "user_id INT, posts INT")
    got = {r.user_id: r.rank for r in competition_rank(df, "posts").collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def test_validation_findings(spark):
    lex = spark.createDataFrame([("Love", 2), (" love", 1), ("  ", 1), ("ok", 1)],
                                "token STRING, weight INT")
    found = {(r.finding, r.token): r.rows for r in
             S.lexicon_findings(S.lexicon_load(lex), lex).collect()}
    assert found == {("conflict", "love"): 2, ("empty_token", ""): 1}
    phrases = _phrases(spark, [(1, "owl", True), (2, "OWL", True), (3, "!!!", True)])
    got = {r.phrase_id: (r.finding, r.duplicate_of)
           for r in K.phrase_findings(K.phrase_load(phrases)).collect()}
    assert got == {2: ("duplicate", 1), 3: ("no_tokens", None)}


def test_a_cluster_without_posts_starts_again_elsewhere(spark, monkeypatch):
    import numpy as np
    from feedlens.operators import clusters
    texts = ["aaaa", "aaab", "bbbb", "bbbc", "cdcd", "xyz"]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id BIGINT, text STRING")
    start = np.zeros((4, 1000))
    start[0, 0], start[1:] = 1.0, 50.0  # three centers far away from every post
    monkeypatch.setattr(clusters, "_initial_centers", lambda *_: start.copy())
    model = clusters.kmeans_fit(posts, k=4).collect()
    assert sum(r["size"] for r in model) == len(texts) and min(r["size"] for r in model) > 0
    # Two distinct vectors fill two clusters.
    few = clusters.kmeans_fit(posts.where("post_id < 2"), k=4).collect()
    assert sorted(r["size"] for r in few) == [0, 0, 1, 1]
