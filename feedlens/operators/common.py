"""Helpers shared by the operators: checked broadcasts and the latest post version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Model tables (profiles, centroids, lexicons, phrases) are broadcast only when their
# row count is at most this bound; beyond it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      keep: list | None = None) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``max_rows`` rows, else leave it to a shuffle join.

    The count runs on the (small) side only, never on the posts. When ``keep`` is
    given, ``df`` is derived data: it is persisted before the count so the join
    reuses it instead of recomputing it, and appended to ``keep`` for the caller
    to release.
    """
    if keep is not None:
        df = df.persist()
        keep.append(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def latest_versions(posts: DataFrame) -> DataFrame:
    """One version per post_id: the row with the greatest batch_id, then latest arrived_at.

    A redelivery thus replaces an earlier version. The whole row is compared after
    those two keys, so equal candidates resolve the same way on every read. The max
    over a struct aggregates partially before the shuffle, so a post delivered many
    times costs one row per map task, and the output is hash-partitioned by post_id,
    which later per-post aggregations reuse without another shuffle.
    """
    rest = [c for c in posts.columns if c not in ("post_id", "batch_id", "arrived_at")]
    return (posts.groupBy("post_id")
            .agg(F.max(F.struct("batch_id", "arrived_at", *rest)).alias("_v"))
            .select("post_id", *[F.col(f"_v.{c}").alias(c)
                                 for c in ["batch_id", "arrived_at", *rest]]))
