"""Stream jobs over landed files: equal to the table rules, stoppable and restartable."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators.common import latest_versions
from feedlens.schemas import POST_SCHEMA, RAW_FEED_SCHEMA
from feedlens.sources import store
from feedlens.sources.tables import post_source
from feedlens.streaming import aggregates as A
from feedlens.streaming import dedup as D
from feedlens.streaming import ingest as I
from feedlens.streaming import windows as W

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def post_row(post_id, batch_id, text="hello there", created=None, arrived=None, user=1,
             hint="en"):
    created = created or BASE + dt.timedelta(seconds=10 * batch_id)
    arrived = arrived or created + dt.timedelta(seconds=1)
    return (post_id, created, arrived, batch_id, user, text, hint, None, None, None,
            None if text is None else [], 0, None)


def land(spark, folder, batches, start=0):
    """Write each list of rows as its own parquet file, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start):
        target = f"{folder}_staging/part-{i:04d}"
        spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                os.rename(f"{target}/{name}", f"{folder}/file-{i:04d}.parquet")
                os.utime(f"{folder}/file-{i:04d}.parquet", (1_000_000 + i, 1_000_000 + i))


def stream_of(spark, folder):
    return post_source(spark, folder, streaming=True, max_files_per_trigger=1,
                       path_glob="*.parquet")


def sizes_to_batches(sizes):
    batches, pid = [], 1
    for b, size in enumerate(sizes):
        rows = []
        for _ in range(size):
            rows.append(post_row(pid, b))
            pid += 1
        batches.append(rows)
    return batches


@pytest.mark.parametrize("sizes,kept,total", [([5, 5, 5, 5], [0, 1, 2], 15),
                                               ([11, 5], [0], 11),
                                               ([4, 0, 4], [0, 2], 8)])
def test_ingest_stops_after_the_crossing_batch(spark, work_dir, sizes, kept, total):
    landing = f"{work_dir}/landing"
    land(spark, landing, sizes_to_batches(sizes))
    I.bounded_ingest(spark, stream_of(spark, landing), f"{work_dir}/ingest", limit=10)
    led = I.ledger(spark, f"{work_dir}/ingest").collect()
    assert sorted(r.batch_id for r in led) == kept
    assert sum(r.n for r in led) == total


def test_ingest_resumes_with_a_higher_limit(spark, work_dir):
    landing, root = f"{work_dir}/landing", f"{work_dir}/ingest"
    land(spark, landing, sizes_to_batches([5, 5, 5, 5]))
    assert I.bounded_ingest(spark, stream_of(spark, landing), root, limit=10)
    assert not I.bounded_ingest(spark, stream_of(spark, landing), root, limit=100)
    led = I.ledger(spark, root).collect()
    assert sorted(r.batch_id for r in led) == [0, 1, 2, 3]
    assert I.committed_archive(spark, root).count() == 20
    assert I.key_index(spark, root).count() == 20


def test_ingest_keeps_latest_version_and_exact_ids(spark, work_dir):
    big = 9007199254740993
    landing, root = f"{work_dir}/landing", f"{work_dir}/ingest"
    land(spark, landing, [[post_row(1, 0, "A"), post_row(2, 0, "B")],
                          [post_row(2, 1, "C"), post_row(big, 1, "D")]])
    I.bounded_ingest(spark, stream_of(spark, landing), root, limit=100)
    got = {r.post_id: json.loads(r.payload)["text"] for r in I.committed_archive(spark, root).collect()}
    assert got == {1: "A", 2: "C", big: "D"}
    assert sorted(r.key for r in I.key_index(spark, root).collect()) == sorted(["1", "2", str(big)])
    assert json.loads(I.committed_archive(spark, root).filter(F.col("post_id") == big)
                      .first().payload)["post_id"] == big
    assert sum(r.n for r in I.ledger(spark, root).collect()) == 4


def test_committed_read_ignores_an_uncommitted_batch(spark, work_dir):
    landing, root = f"{work_dir}/landing", f"{work_dir}/ingest"
    land(spark, landing, sizes_to_batches([3, 3]))
    I.bounded_ingest(spark, stream_of(spark, landing), root, limit=100)
    before = sorted(r.post_id for r in I.committed_archive(spark, root).collect())
    # A folder as a crash would leave it: archive written, ledger row never written.
    crashed = spark.createDataFrame([(999, "{}", 7, BASE)], I.ARCHIVE_SCHEMA)
    store.write_epoch(crashed, I.paths(root)["archive"], 9)
    after = sorted(r.post_id for r in I.committed_archive(spark, root).collect())
    assert before == after and 999 not in after


def random_posts(seed, n=120):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        pid = rng.randint(1, 40)
        batch = i // 10
        created = BASE + dt.timedelta(minutes=rng.randint(0, 180))
        arrived = created + dt.timedelta(minutes=rng.choice([0, 1, 5, 50, 300, 2000]))
        hint = rng.choice(["en", "EN", None, "fr"])
        text = rng.choice(["red fox runs", "owl at night", "nothing here", None, ""])
        rows.append(post_row(pid, batch, text, created, arrived, hint=hint))
    return rows


def test_posts_per_hour_stream_equals_table_and_survives_restart(spark, work_dir):
    rows = random_posts(1)
    landing, root = f"{work_dir}/landing", f"{work_dir}/pph"
    land(spark, landing, [rows[:40], rows[40:80]])
    A.posts_per_hour(spark, stream_of(spark, landing), root)
    land(spark, landing, [rows[80:]], start=2)
    got = A.posts_per_hour(spark, stream_of(spark, landing), root)
    table = A.posts_per_hour_table(spark.createDataFrame(rows, POST_SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def brute_force_windows(rows, delay):
    """Python statement of the per-batch watermark rule over (batch, created, post, key)."""
    by_batch = {}
    for b, c, p, k in rows:
        by_batch.setdefault(b, []).append((c, p, k))
    out, best = {}, None
    for b in sorted(by_batch):
        mark = best - dt.timedelta(seconds=delay) if best is not None else None
        for c, p, k in by_batch[b]:
            start = c.replace(minute=c.minute - c.minute % 10, second=0, microsecond=0)
            end = start + dt.timedelta(minutes=10)
            if mark is None or end > mark:
                d, s = out.get((start, k), (0, set()))
                s.add(p)
                out[(start, k)] = (d + 1, s)
        top = max(c for c, _, _ in by_batch[b])
        best = top if best is None else max(best, top)
    return sorted(((s, str(k), d, len(ps)) for (s, k), (d, ps) in out.items()))


def test_window_stream_matches_the_watermark_rule(spark, work_dir):
    rows = random_posts(2)
    keyed = [(r[3], r[1], r[0], r[6]) for r in rows]
    landing, root = f"{work_dir}/landing", f"{work_dir}/win"
    land(spark, landing, [rows[:30], rows[30:70], rows[70:]])

    def keyer(df, cached=None):
        return df.select("batch_id", "created_at", "post_id", F.col("lang_hint").alias("key"))

    got = W.window_counts_stream(spark, stream_of(spark, landing), root, keyer, 1800)
    exp = brute_force_windows(keyed, 1800)
    got_rows = sorted((r.window_start, str(r.key), r.deliveries, r.posts) for r in got.collect())
    assert got_rows == exp
    table_rows = spark.createDataFrame(rows, POST_SCHEMA)
    table = W.window_counts_table(table_rows, keyer(table_rows), 1800)
    assert sorted((r.window_start, str(r.key), r.deliveries, r.posts) for r in table.collect()) == exp


def brute_force_dedup(rows, horizon):
    last, out = {}, set()
    for pid, arrived in sorted({(r[0], r[2]) for r in rows}, key=lambda x: (x[1], x[0])):
        if pid not in last or arrived > last[pid] + dt.timedelta(seconds=horizon):
            last[pid] = arrived
            out.add((pid, arrived))
    return sorted(out)


def test_dedup_stream_and_table_match_brute_force(spark, work_dir):
    rows = sorted(random_posts(3), key=lambda r: r[2])
    landing, root = f"{work_dir}/landing", f"{work_dir}/dedup"
    land(spark, landing, [rows[:50], rows[50:]])
    exp = brute_force_dedup(rows, 3600)
    got = D.stream_dedup(spark, stream_of(spark, landing), root, 3600)
    assert sorted((r.post_id, r.arrived_at) for r in got.collect()) == exp
    table = D.stream_dedup_table(spark.createDataFrame(rows, POST_SCHEMA), 3600)
    assert sorted((r.post_id, r.arrived_at) for r in table.collect()) == exp


def test_sentiment_trend_stream_equals_table(spark, work_dir):
    profiles = spark.createDataFrame(
        [("en", "e", 1, 5, 10), ("en", "o", 1, 5, 10), ("fr", "x", 1, 5, 5)],
        "lang STRING, gram STRING, n INT, freq BIGINT, total BIGINT")
    lex = spark.createDataFrame([("red", 1, 1, False), ("night", -2, 1, False)],
                                "token STRING, weight INT, raw_rows BIGINT, conflict BOOLEAN")
    rows = random_posts(4)
    landing, root = f"{work_dir}/landing", f"{work_dir}/trend"
    land(spark, landing, [rows[:60], rows[60:]])
    got = A.sentiment_trend(spark, stream_of(spark, landing), profiles, lex, root)
    versions = latest_versions(spark.createDataFrame(rows, POST_SCHEMA))
    exp = A.sentiment_trend_table(versions, profiles, lex)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, exp.collect()), key=repr)


# Made-up feed lines for the test: a status, a redelivery, a deletion, notices and junk.
FEED_LINES = [
    ("f1", 1, '{"id": 10, "created_at": "Mon Mar 09 00:00:10 +0000 2026", "text": "new", '
              '"user": {"id": 5, "screen_name": "a"}, "entities": {"hashtags": [{"text": "x"}]}}'),
    ("f1", 2, '{"delete": {"status": {"id": 1, "user_id": 1}}}'),
    ("f1", 3, '{"limit": {"track": 3}}'),
    ("f1", 4, "   "),
    ("f1", 5, "<html>error</html>"),
    ("f1", 6, '{"created_at": "Mon Mar 09 00:00:10 +0000 2026"}'),
    ("f1", 7, '{"id": "11", "created_at": "Mon Mar 09 00:00:10 +0000 2026"}'),
    ("f2", 1, '{"id": 12, "created_at": "Mon Feb 30 00:00:10 +0000 2026"}'),
    ("f2", 2, '  {"id": 2, "created_at": "Mon Mar 09 00:00:11 +0000 2026", "text": "edit"}\r'),
    ("f2", 2, '  {"id": 2, "created_at": "Mon Mar 09 00:00:11 +0000 2026", "text": "edit"}\r'),
]


def feed_frame(spark, lines):
    landed = BASE + dt.timedelta(days=7)
    return spark.createDataFrame([(f, n, landed + dt.timedelta(seconds=n), l) for f, n, l in lines],
                                 RAW_FEED_SCHEMA)


def test_window_watermark_counts_rows_without_a_key(spark, work_dir):
    """Only some rows carry a key, but every row of a batch moves the watermark."""
    rows = random_posts(5)
    landing, root = f"{work_dir}/landing", f"{work_dir}/win"
    land(spark, landing, [rows[:50], rows[50:]])

    def keyer(df, cached=None):
        return (df.filter(F.col("text").contains("fox"))
                .select("batch_id", "created_at", "post_id", F.lit("fox").alias("key")))

    all_keyed = [(r[3], r[1], r[0], "fox" if r[5] and "fox" in r[5] else None) for r in rows]
    exp = [e for e in brute_force_windows(all_keyed, 1800) if e[1] == "fox"]
    got = W.window_counts_stream(spark, stream_of(spark, landing), root, keyer, 1800)
    assert sorted((r.window_start, r.key, r.deliveries, r.posts) for r in got.collect()) == exp
