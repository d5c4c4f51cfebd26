"""Rising words kept up to date over many files equal those of one pass over all posts."""

from __future__ import annotations

import datetime as dt
import random
import time

from feedlens.streaming import trends
from tests.test_streams import BASE, land, post_row, stream_of


def plain_trends(rows, k):
    """{(hour, rank): (token, posts, posts before)} over the newest version of each post."""
    newest = {r[0]: r for r in sorted(rows, key=lambda r: r[3])}.values()
    counts, hours = {}, {r[1].replace(minute=0, second=0) for r in newest}
    for r in newest:
        for token in set((r[5] or "").split()):
            hour = r[1].replace(minute=0, second=0)
            counts[token, hour] = counts.get((token, hour), 0) + 1
    found = {}
    for hour in hours:
        if hour >= min(hours) + dt.timedelta(hours=24):
            before = lambda t: sum(counts.get((t, hour - dt.timedelta(hours=h)), 0) for h in range(1, 25))
            rising = [(-(24 * n - before(t)) ** 2 / (before(t) + 24), t, n, before(t)) for (t, h), n in counts.items()
                      if h == hour and 24 * n > before(t)]
            found |= {(hour, rank): x[1:] for rank, x in enumerate(sorted(rising)[:k], 1)}
    return found


def test_trends_follow_late_rows_and_new_versions(spark, work_dir):
    r, words = random.Random(4), "ab cd ef gh ij kl".split()
    files = []
    for batch in range(6):  # texts are made up for the test; later files change and add to hours of earlier ones
        rows = [post_row(r.randrange(150), 100 * batch + k, r.choice([None, "", " ".join(r.choices(words, k=3))]),
                         BASE + dt.timedelta(minutes=r.randrange(300 * batch, 900 + 400 * batch))) for k in range(50)]
        files.append(rows)
    files.append([post_row(999, 9999, "ab", BASE - dt.timedelta(hours=3))])  # a new first hour
    landing, root = f"{work_dir}/landing", f"{work_dir}/trends"
    land(spark, landing, files[:3])
    trends.trending_terms(spark, stream_of(spark, landing), root, k=3)
    query = trends.trending_terms(spark, stream_of(spark, landing), root, k=3, every="1 second")
    land(spark, landing, files[3:], start=3)  # while the job runs
    want = plain_trends([row for rows in files for row in rows], 3)
    read = lambda: {(x.hour, x.rank): (x.token, x.posts, x.prev_posts) for x in trends.current_trends(spark, root).collect()}
    deadline = time.monotonic() + 90
    while read() != want and time.monotonic() < deadline:
        time.sleep(1)
    query.stop()
    assert read() == want and want
