"""Redelivery filter: keep the first delivery of each post id within a time horizon.

Rows are taken in order of arrived_at. A row is emitted unless an already emitted
row with the same post_id arrived at most ``horizon`` before it; rows equal in
post_id and arrived_at are one arrival. The emitted arrivals of a post form a
chain: the first arrival, then the first one more than ``horizon`` after it, and
so on. The chain is found with one keyed aggregation per link, so the number of
passes is bounded by span / horizon + 1 and never by the rows of a post, and a
post delivered millions of times is still pre-aggregated in every map task.

The live job keeps, per post, the last emitted arrival as state and drops state
older than the horizon behind the newest arrival, so state does not grow forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources import store
from feedlens.streaming.runner import run_stream

STATE_SCHEMA = "post_id BIGINT, last_emitted TIMESTAMP"
OUT_SCHEMA = "post_id BIGINT, arrived_at TIMESTAMP, batch_id BIGINT, text STRING"


def emitted_arrivals(rows: DataFrame, horizon_seconds: int,
                     state: DataFrame | None = None) -> DataFrame:
    """(post_id, arrived_at) of the arrivals to emit; ``state`` holds earlier emissions."""
    arrivals = rows.select("post_id", "arrived_at").distinct().persist()
    gap = F.expr(f"INTERVAL {horizon_seconds} SECONDS")
    if state is not None:
        last = state.select("post_id", F.col("last_emitted").alias("_last"))
    else:
        last = None
    links = []
    frontier = None
    while True:
        if frontier is None:
            cand = arrivals
            if last is not None:
                cand = (cand.join(last, "post_id", "left")
                        .filter(F.col("_last").isNull() | (F.col("arrived_at") > F.col("_last") + gap))
                        .drop("_last"))
        else:
            cand = (arrivals.join(frontier.select("post_id", F.col("arrived_at").alias("_prev")),
                                  "post_id")
                    .filter(F.col("arrived_at") > F.col("_prev") + gap).drop("_prev"))
        nxt = cand.groupBy("post_id").agg(F.min("arrived_at").alias("arrived_at")).persist()
        if nxt.limit(1).count() == 0:
            nxt.unpersist()
            break
        links.append(nxt)
        frontier = nxt
    result = links[0] if links else arrivals.limit(0)
    for extra in links[1:]:
        result = result.unionByName(extra)
    return result


def stream_dedup_table(posts: DataFrame, horizon_seconds: int = 86400) -> DataFrame:
    """The table form: emitted rows (post_id, arrived_at, batch_id, text)."""
    emitted = emitted_arrivals(posts, horizon_seconds)
    return pick_rows(posts, emitted)


def pick_rows(rows: DataFrame, emitted: DataFrame) -> DataFrame:
    """One row per emitted (post_id, arrived_at), chosen deterministically."""
    joined = rows.join(emitted, ["post_id", "arrived_at"], "left_semi")
    return (joined.groupBy("post_id", "arrived_at")
            .agg(F.min(F.struct("batch_id", "text")).alias("r"))
            .select("post_id", "arrived_at", "r.batch_id", "r.text"))


def stream_dedup(spark: SparkSession, stream: DataFrame, root: str,
                 horizon_seconds: int = 86400) -> DataFrame:
    """Run the redelivery filter over everything landed; return the emitted rows."""
    state_root, out_root = f"{root}/state", f"{root}/emitted"

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("post_id", "arrived_at", "batch_id", "text").persist()
        try:
            newest = rows.agg(F.max("arrived_at")).first()[0]
            if newest is None:
                return
            before = store.latest_before(spark, state_root, epoch)
            state = (store.read_epochs(spark, state_root, STATE_SCHEMA, only=[before])
                     if before is not None else None)
            emitted = emitted_arrivals(rows, horizon_seconds, state)
            out = pick_rows(rows, emitted)
            store.write_epoch(out, out_root, epoch)
            written = store.read_epochs(spark, out_root, OUT_SCHEMA, only=[epoch])
            last_new = written.groupBy("post_id").agg(F.max("arrived_at").alias("last_emitted"))
            merged = (last_new if state is None else state.unionByName(last_new)) \
                .groupBy("post_id").agg(F.max("last_emitted").alias("last_emitted"))
            horizon_start = (F.lit(newest).cast("timestamp")
                             - F.expr(f"INTERVAL {horizon_seconds} SECONDS"))
            store.write_epoch(merged.filter(F.col("last_emitted") >= horizon_start),
                              state_root, epoch)
        finally:
            rows.unpersist()

    run_stream(stream, handle, f"{root}/_checkpoint")
    return store.read_epochs(spark, out_root, OUT_SCHEMA)
