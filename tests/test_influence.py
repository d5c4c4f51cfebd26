"""Influence of authors against a direct solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedlens.operators.common import latest_versions
from feedlens.plans import authors
from feedlens.sources.tables import read_table


def solved(posts):
    """{author: (links in, score)} from the linear equations; ``posts``: (post, author, reply to, repost of)."""
    by = {p: a for p, a, *_ in posts}
    ids = sorted({a for a in by.values() if a is not None})
    at = {a: k for k, a in enumerate(ids)}
    links = np.zeros((len(ids), len(ids)))
    for _, a, *targets in posts:
        for b in (by.get(t) for t in targets if t is not None):
            if a is not None and b is not None and a != b:
                links[at[b], at[a]] += 1
    out = links.sum(axis=0)
    passed = np.where(out > 0, links / np.maximum(out, 1), 1 / len(ids))
    scores = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15 / len(ids)))
    return {a: (links[k].sum(), scores[k]) for a, k in at.items()}


def check(spark, folder):
    posts = latest_versions(read_table(spark, folder, "posts")).select(
        "post_id", "user_id", "reply_to_post_id", "repost_of_post_id").collect()
    want, got = solved(posts), authors.author_influence(spark, folder).collect()
    assert len(got) == len(want) and sum(r["score"] for r in got) == pytest.approx(1)
    for r in got:
        assert (r["links_in"], r["score"]) == (want[r["user_id"]][0], pytest.approx(want[r["user_id"]][1], rel=1e-3))


def test_scores_on_odd_rows(spark, odd_dir):
    check(spark, odd_dir)


def test_scores_of_loops_and_of_authors_without_links(spark, work_dir):
    r = random.Random(3)
    # Posts are made up for the test: a closed pair of authors, a hub that never answers, and posts that answer themselves.
    posts = [(k, k % 40 if k % 11 else None, r.choice([None, k, r.randrange(200), 0]), r.choice([None, 999, 0])) for k in range(200)]
    posts = [p for p in posts if p[1] not in (0, 38, 39)] + [(0, 0, None, None), (300, 38, 301, None), (301, 39, 300, 300)]
    spark.createDataFrame([(p, a, b, c, 1) for p, a, b, c in posts],
                          "post_id BIGINT, user_id BIGINT, reply_to_post_id BIGINT, repost_of_post_id BIGINT, batch_id BIGINT"
                          ).write.parquet(f"{work_dir}/posts.parquet")
    spark.createDataFrame([(0, "hub")], "user_id BIGINT, handle STRING").write.parquet(f"{work_dir}/accounts.parquet")
    check(spark, work_dir)
