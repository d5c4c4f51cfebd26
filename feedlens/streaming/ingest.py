"""Bounded, restartable ingest of the post feed into an archive, a key index and a ledger.

Per micro-batch, in ascending batch_id order, a landing batch is kept if and only if
the rows of earlier kept batches number at most ``limit``; so a total equal to the
limit does not stop the job, and the batch that crosses it is kept whole and is
the last. For the kept rows the job writes, each into the folder of the current
micro-batch (overwritten on replay):

1. the archive: one row per post id with its JSON payload (latest version wins);
2. the key index: ids as decimal strings not already in earlier folders;
3. the ledger: (batch_id, n) per kept batch -- written last, as the commit mark.

Readers only trust folders that have a ledger folder. When the limit is crossed
the handler raises ``StopStream`` so the micro-batch is not committed in the
query checkpoint: a restart with a higher limit replays it and goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.plans.archive import with_payload
from feedlens.sources import store
from feedlens.streaming.runner import StopStream, run_stream

ARCHIVE_SCHEMA = "post_id BIGINT, payload STRING, batch_id BIGINT, arrived_at TIMESTAMP"
INDEX_SCHEMA = "key STRING"
LEDGER_SCHEMA = "batch_id BIGINT, n BIGINT"


def paths(root: str) -> dict[str, str]:
    return {"archive": f"{root}/archive", "index": f"{root}/key_index",
            "ledger": f"{root}/ledger", "checkpoint": f"{root}/_checkpoint"}


def kept_batches(counts: DataFrame, total_before: int, limit: int) -> DataFrame:
    """(batch_id, n, total, kept) for the batches of one micro-batch, in batch_id order.

    One row per landing batch, so the ordered window runs over a table whose size
    is set by feed time (a few rows per minute), not by post volume.
    """
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_total = counts.withColumn("total", F.sum("n").over(upto) + F.lit(total_before))
    return with_total.withColumn("kept", (F.col("total") - F.col("n")) <= F.lit(limit))


def make_handler(spark: SparkSession, root: str, limit: int):
    p = paths(root)

    def handle(batch: DataFrame, epoch: int) -> None:
        ledger = store.read_epochs(spark, p["ledger"], LEDGER_SCHEMA, below=epoch)
        total_before = ledger.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        if total_before > limit:
            raise StopStream(f"total {total_before} already above {limit}")
        rows = batch.persist()
        try:
            counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
            decided = kept_batches(counts, total_before, limit).persist()
            summary = decided.agg(F.count(F.lit(1)).alias("batches"),
                                  F.count(F.when(~F.col("kept"), 1)).alias("dropped"),
                                  F.max(F.when(F.col("kept"), F.col("total"))).alias("last_total")
                                  ).first()
            if summary["batches"] == 0:
                decided.unpersist()
                return
            keep = decided.filter("kept").select("batch_id", "n")
            kept_rows = rows.join(F.broadcast(keep.select("batch_id")), "batch_id")
            if summary["last_total"] is not None:
                archived = (with_payload(kept_rows)
                            .groupBy("post_id")
                            .agg(F.max(F.struct("batch_id", "arrived_at", "payload")).alias("v"))
                            .select("post_id", "v.payload", "v.batch_id", "v.arrived_at"))
                store.write_epoch(archived, p["archive"], epoch)
                earlier = store.read_epochs(spark, p["index"], INDEX_SCHEMA, below=epoch)
                keys = (kept_rows.select(F.col("post_id").cast("string").alias("key")).distinct()
                        .join(earlier, "key", "left_anti"))
                store.write_epoch(keys, p["index"], epoch)
                store.write_epoch(keep, p["ledger"], epoch)
            stop = summary["dropped"] > 0 or (summary["last_total"] or 0) > limit
            decided.unpersist()
            if stop:
                raise StopStream(f"limit {limit} reached")
        finally:
            rows.unpersist()

    return handle


def bounded_ingest(spark: SparkSession, stream: DataFrame, root: str, limit: int = 10000,
                   every: str | None = None) -> bool | StreamingQuery:
    """Run the ingest over everything landed; True when it stopped at the limit.

    With ``every`` the job keeps running and its query is returned."""
    return run_stream(stream, make_handler(spark, root, limit), paths(root)["checkpoint"], every)


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    p = paths(root)
    ledgered = set(store.list_epochs(spark, p["ledger"]))
    return [e for e in store.list_epochs(spark, p["archive"]) if e in ledgered]


def committed_archive(spark: SparkSession, root: str) -> DataFrame:
    """(post_id, payload, batch_id): one version per post from committed micro-batches only.

    Folders of a micro-batch that crashed before its ledger row are ignored.
    """
    parts = store.read_epochs(spark, paths(root)["archive"], ARCHIVE_SCHEMA,
                              only=committed_epochs(spark, root))
    return (parts.groupBy("post_id")
            .agg(F.max(F.struct("batch_id", "arrived_at", "payload")).alias("v"))
            .select("post_id", "v.payload", "v.batch_id"))


def key_index(spark: SparkSession, root: str) -> DataFrame:
    """The archived ids as decimal strings, from committed micro-batches."""
    return store.read_epochs(spark, paths(root)["index"], INDEX_SCHEMA,
                             only=store.list_epochs(spark, paths(root)["ledger"])).distinct()


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return store.read_epochs(spark, paths(root)["ledger"], LEDGER_SCHEMA)


def expected_kept(posts: DataFrame, limit: int) -> DataFrame:
    """Rows of the batches the ingest rule keeps, computed on the table in one pass."""
    counts = posts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    keep = kept_batches(counts, 0, limit).filter("kept").select("batch_id", "n")
    return posts.join(F.broadcast(keep.select("batch_id")), "batch_id"), keep


def audit(spark: SparkSession, posts: DataFrame, root: str, limit: int) -> DataFrame:
    """(name, expected, actual, ok): the written tables against the ingest rule on ``posts``."""
    rows, keep = expected_kept(posts, limit)
    exp_ids = rows.select("post_id").distinct()
    exp = {"archive_rows": exp_ids.count(), "ledger_batches": keep.count(),
           "ledger_total": keep.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]}
    exp["index_keys"] = exp["archive_rows"]
    exp["index_mismatch"] = 0
    exp["over_limit"] = 1 if exp["ledger_total"] > limit else 0
    arch = committed_archive(spark, root).select(F.col("post_id").cast("string").alias("key"))
    keys = key_index(spark, root)
    led = ledger(spark, root)
    act = {"archive_rows": arch.count(), "index_keys": keys.count(),
           "index_mismatch": keys.join(arch, "key", "left_anti").count()
           + arch.join(keys, "key", "left_anti").count(),
           "ledger_batches": led.select("batch_id").distinct().count(),
           "ledger_total": led.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]}
    act["over_limit"] = 1 if act["ledger_total"] > limit else 0
    names = ["archive_rows", "index_keys", "index_mismatch", "ledger_batches", "ledger_total",
             "over_limit"]
    return spark.createDataFrame(
        [(n, int(exp[n]), int(act[n]), int(exp[n]) == int(act[n])) for n in names],
        "name STRING, expected BIGINT, actual BIGINT, ok BOOLEAN")
