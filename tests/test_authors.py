"""Conversations against plain walks, and spam authors on hand-worked posts."""

from __future__ import annotations

import datetime as dt
import random

from feedlens.operators.threads import thread_roots
from feedlens.plans import authors

def plain_root(post, parent):
    """Root and depth by walking up; the root of a loop is its smallest post."""
    path = [post]
    while parent.get(path[-1]) is not None and parent[path[-1]] not in path[-1:] and len(path) <= len(parent):
        path.append(parent[path[-1]])
    last = path[-1]
    if parent.get(last) is None:
        return last, len(path) - 1
    loop, at = [last], parent[last]
    while at != last:
        loop.append(at)
        at = parent[at]
    return min(loop), path.index(min(loop)) if min(loop) in path else None


def test_long_chains_and_loops(spark, work_dir):
    r = random.Random(2)
    ids = r.sample(range(10**9), 12_000)
    parent = dict(zip(ids, ids[1:10_001]))  # a chain of 10,000 replies
    for start, size in ((10_001, 1), (10_002, 2), (10_010, 37), (10_100, 300)):  # loops, with posts that answer into them
        loop = ids[start : start + size]
        parent |= dict(zip(loop, loop[1:] + loop[:1]))
        parent |= {post: r.choice(loop) for post in ids[11_000 + start % 97 * 5 :][:5]}
    rows = spark.createDataFrame(list(parent.items()), "post_id BIGINT, reply_to_post_id BIGINT")
    got = {x.post_id: (x.root_id, x.depth) for x in thread_roots(rows, work_dir).collect()}
    chain = {post: (ids[10_000], 10_000 - k) for k, post in enumerate(ids[:10_000])}
    assert got == chain | {post: plain_root(post, parent) for post in parent if post not in chain}


def test_redeliveries_make_no_spammer_but_changed_links_and_numbers_do(spark, work_dir):
    at = dt.datetime(2026, 3, 2, 10)
    # Posts are made up for the test: (post, batch, author, text).
    posts = [(1, 1, 1, "hello there"), (1, 2, 1, "hello there"), (2, 1, 2, "WIN 100 now http://a.b/c"), (3, 1, 2, "win now"),
             (4, 1, 2, "win 7th now x://y"), (5, 1, 3, "12 34"), (6, 1, 3, "56"), (7, 1, None, "win now"), (8, 1, None, "win now")]
    spark.createDataFrame([(p, at, at, b, u, t) for p, b, u, t in posts],
                          "post_id BIGINT, created_at TIMESTAMP, arrived_at TIMESTAMP, batch_id BIGINT, user_id BIGINT, text STRING"
                          ).write.parquet(f"{work_dir}/posts.parquet")
    row, = authors.spam_author_share(spark, work_dir).collect()
    assert (row.rows, row.spam_rows) == (9, 3)
