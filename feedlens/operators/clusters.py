"""Nearest-centroid scoring over hashed character bigrams, and k-means training.

A post's vector x has one entry per hash bucket (its hashed_tf counts). Each post is
compared with every centroid where its text is, by ||x||^2 - 2 x.c + ||c||^2, so scoring
adds two columns and no shuffle. The nearest centroid is the least (distance, cluster):
lowest id on ties.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.blocks import bigram_counts, by_blocks, squared_distances, unit_scaled
from feedlens.operators.text import bucket_counts

SENTINEL_BUCKET = -1

ROUNDING = 0.003  # what rounded squared distances can hide of the difference between two distances
FEW = 1 / 3       # training looks at vectors near a border only, once they are less than this share
PORTION = 8              # training goes from each portion of the vectors to one so many times larger
LEAST_PORTION = 1 << 13  # vectors that the first portion holds at least
SETTLED = 0.1            # standard errors of a center that it may still move by in a pass


def post_vectors(posts: DataFrame, num_features: int = 1000, normalize: bool = False,
                 id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """(post_id, bucket, x): bucket counts (optionally unit-scaled) plus a zero in the sentinel bucket.

    NULL text gets no rows; empty text gets only the sentinel.
    """
    counted = (posts.filter(F.col(text_col).isNotNull())
               .select(F.col(id_col).alias("post_id"), bucket_counts(F.col(text_col), num_features).alias("_c")))
    length = F.sqrt(F.aggregate("_c", F.lit(0.0), lambda acc, e: acc + e["tf"] * e["tf"])) if normalize else F.lit(1.0)
    entries = F.transform("_c", lambda e: F.struct(e["bucket"].alias("bucket"), (e["tf"] / F.col("_l")).alias("x")))
    sentinel = F.array(F.struct(F.lit(SENTINEL_BUCKET).alias("bucket"), F.lit(0.0).alias("x")))
    return counted.withColumn("_l", length).select("post_id", F.inline(F.concat(entries, sentinel)))


def nearest_center(text: Column, centroids: DataFrame, num_features: int = 1000, normalize: bool = False) -> Column:
    """Struct (cluster, distance) of the centroid nearest to ``text``; both NULL for NULL text."""
    model = {int(r["cluster"]): r["center"] for r in centroids.select("cluster", "center").collect()}
    ids = np.array(sorted(model), np.int32)
    centers = np.array([model[k] for k in ids.tolist()], np.float64)

    def block(texts: pa.Array) -> pa.Array:
        row, bucket, x = bigram_counts(texts, num_features)
        x = unit_scaled(row, x.astype(np.float64), len(texts)) if normalize else x.astype(np.float64)
        distances = squared_distances(row, bucket, x, len(texts), centers)
        best, null = distances.argmin(axis=1), texts.is_null().to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(ids[best], mask=null), pa.array(distances.min(axis=1), mask=null)],
                                          ["cluster", "distance"])

    @F.arrow_udf("struct<cluster:int,distance:double>")
    def nearest(texts: pa.Array) -> pa.Array:
        return by_blocks(block, texts)

    if not len(ids):
        return F.lit(None).cast("struct<cluster:int,distance:double>")
    return nearest.asNondeterministic()(text)  # so that a filter on the result does not score every post again


def cluster_assign(posts: DataFrame, centroids: DataFrame, num_features: int = 1000,
                   normalize: bool = False, id_col: str = "post_id",
                   text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """(post_id, cluster, distance) for every post, NULL for NULL text, and the columns named by ``keep``."""
    nearest = nearest_center(F.col(text_col), centroids, num_features, normalize)
    return (posts.select(F.col(id_col).alias("post_id"), *keep, nearest.alias("_n"))
            .select("post_id", "_n.cluster", "_n.distance", *keep))


def cluster_filter(posts: DataFrame, centroids: DataFrame, cluster: int = 8,
                   num_features: int = 1000, normalize: bool = False) -> DataFrame:
    """Posts whose nearest centroid is ``cluster``."""
    others = [c for c in posts.columns if c != "post_id"]
    assigned = cluster_assign(posts, centroids, num_features, normalize, keep=others)
    return assigned.filter(F.col("cluster") == cluster).select(posts.columns)


def kmeans_cost(assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """(cluster, size, cost, mean_distance) for every centroid, empty clusters included."""
    per = (assigned.filter(F.col("cluster").isNotNull())
           .groupBy("cluster")
           .agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("cost")))
    return (centroids.select("cluster").join(per, "cluster", "left")
            .select("cluster", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost"),
                    F.when(F.col("size") > 0, F.col("cost") / F.col("size")).alias("mean_distance")))


def _entries(rows: pa.RecordBatch, normalize: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, x) of a batch of stored vectors."""
    idx, tf = (rows.column(rows.schema.get_field_index(c)) for c in ("idx", "tf"))
    row = np.repeat(np.arange(rows.num_rows), pc.list_value_length(idx).to_numpy())
    x = tf.flatten().to_numpy().astype(np.float64)
    return row, idx.flatten().to_numpy(), unit_scaled(row, x, rows.num_rows) if normalize else x


def _initial_centers(vectors: DataFrame, k: int, seed: int, num_features: int, normalize: bool) -> np.ndarray:
    """k distinct non-empty vectors, taken in order of a seeded hash of the post id.

    Equal vectors are one candidate, known by 128 bits of hash and by their smallest hashed id,
    so exactly k rows come back to the driver, or fewer if the posts hold fewer distinct vectors.
    """
    same = [F.xxhash64(F.lit(part), "idx", "tf").alias(f"_v{part}") for part in (0, 1)]
    ranked = vectors.filter(F.size("idx") > 0).groupBy(*same).agg(
        F.min(F.struct(F.xxhash64("post_id", F.lit(seed)), "post_id")).alias("_h"))
    picked = [r["_h"]["post_id"] for r in ranked.orderBy("_h").limit(k).collect()]
    found = {r["post_id"]: r for r in vectors.filter(F.col("post_id").isin(picked)).collect()}
    centers = np.zeros((k, num_features))
    for cluster, post_id in enumerate(picked):
        x = np.array(found[post_id]["tf"], np.float64)
        centers[cluster, found[post_id]["idx"]] = x / np.sqrt((x * x).sum()) if normalize else x
    return centers


def _settled_centers(vectors: DataFrame, centers: np.ndarray, normalize: bool) -> np.ndarray:
    """Centers moved close to where they will end, by passes over growing portions of the vectors.

    A portion is left once its centers move by less than a fraction of what its size leaves uncertain."""
    share, count, anywhere = 1, vectors.count(), np.full(len(centers), np.inf)
    while count // (share * PORTION) >= LEAST_PORTION:
        share *= PORTION
    while share > 1:
        portion = vectors.where(F.xxhash64("post_id", F.lit("portion")) % share == 0).cache()
        moving = True
        while moving:
            sizes, costs, sums, _ = _lloyd_pass(portion, centers, normalize, anywhere)
            means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
            moves, centers = np.linalg.norm(means - centers, axis=1), means
            moving = ((moves > 1e-9) & (moves * sizes > SETTLED * np.sqrt(costs))).any()
        portion.unpersist()
        share //= PORTION
    return centers


def _gaps(squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest center of each vector, and how much farther every other center is; infinite for itself."""
    own = squared.argmin(axis=1)[:, None]
    distances = np.sqrt(squared)
    gaps = distances - np.take_along_axis(distances, own, axis=1)
    np.put_along_axis(gaps, own, np.inf, axis=1)
    return own[:, 0], gaps


def _near_border(own: np.ndarray, gaps: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Which vectors may change their cluster if each center moves by its ``reach`` at most."""
    return (gaps < reach[own][:, None] + reach + ROUNDING).any(axis=1)


def _lloyd_pass(vectors: DataFrame, centers: np.ndarray, normalize: bool,
                reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By cluster: how many vectors are nearest to its center, their distances, their sum, and how many are near a border.

    Vectors that come with their ``own`` cluster are taken from it, so size and sum are changes then.
    Each task adds up its vectors, so only k * num_features numbers a task are shuffled."""
    k, width = centers.shape

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, cost, sums, near = np.zeros(k, np.int64), np.zeros(k), np.zeros(k * width), np.zeros(k, np.int64)
        for rows in batches:
            row, bucket, x = _entries(rows, normalize)
            squared = squared_distances(row, bucket, x, rows.num_rows, centers)
            best, gaps = _gaps(squared)
            n += np.bincount(best, minlength=k)
            cost += np.bincount(best, squared.min(axis=1), k)
            near += np.bincount(best[_near_border(best, gaps, reach)], minlength=k)
            if "own" in rows.schema.names:
                own = rows.column(rows.schema.get_field_index("own")).to_numpy()
                n -= np.bincount(own, minlength=k)
                changed = (own != best)[row]
                row, bucket, x = row[changed], bucket[changed], x[changed]
                sums -= np.bincount(own[row] * width + bucket, x, k * width)
            sums += np.bincount(best[row] * width + bucket, x, k * width)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(n), pa.array(cost),
                                          pa.array(list(sums.reshape(k, width))), pa.array(near)],
                                         ["cluster", "n", "cost", "sums", "near"])

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cluster": parts["cluster"][:1], "n": parts["n"].sum(), "cost": parts["cost"].sum(),
                             "sums": [np.sum(np.stack(parts["sums"]), axis=0)], "near": parts["near"].sum()})

    schema = "cluster int, n long, cost double, sums array<double>, near long"
    n, cost, sums, near = np.zeros(k, np.int64), np.zeros(k), np.zeros((k, width)), np.zeros(k, np.int64)
    for r in vectors.mapInArrow(step, schema).groupBy("cluster").applyInPandas(total, schema).collect():  # k rows
        at = r["cluster"]
        n[at], cost[at], sums[at], near[at] = r["n"], r["cost"], r["sums"], r["near"]
    return n, cost, sums, near


def _border_vectors(vectors: DataFrame, centers: np.ndarray, normalize: bool, reach: np.ndarray) -> DataFrame:
    """The vectors near a border, cached with their ``own`` cluster and the ``gaps`` to other centers."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            row, bucket, x = _entries(rows, normalize)
            own, gaps = _gaps(squared_distances(row, bucket, x, rows.num_rows, centers))
            placed = [*rows.columns, pa.array(own, pa.int32()), pa.array(list(gaps), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(placed, [*rows.schema.names, "own", "gaps"]).filter(
                pa.array(_near_border(own, gaps, reach)))

    placed = vectors.select("*", F.lit(0).alias("own"), F.array(F.lit(0.0)).alias("gaps")).schema
    return vectors.mapInArrow(place, placed).cache()


def _within(moves: np.ndarray) -> Column:
    """``_near_border`` of stored border vectors, for centers that moved by ``moves``."""
    own = F.get(F.array(*[F.lit(float(m) + ROUNDING) for m in moves]), F.col("own"))
    return F.array_min(F.array(*[F.get("gaps", F.lit(j)) - float(m) for j, m in enumerate(moves)])) < own


def _farthest(vectors: DataFrame, centers: np.ndarray, normalize: bool) -> np.ndarray | None:
    """The vector that is farthest from its nearest center, or None if each stands on one."""

    def farthest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            row, bucket, x = _entries(rows, normalize)
            distances = squared_distances(row, bucket, x, rows.num_rows, centers).min(axis=1)
            ids = rows.column(rows.schema.get_field_index("post_id"))
            at = np.lexsort((ids.to_numpy(), -distances))[:1]
            own = np.isin(row, at)
            dense = np.bincount(bucket[own], x[own], centers.shape[1])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), pa.array(distances[at]), pa.array([dense] * len(at))],
                                             ["post_id", "distance", "vector"])

    schema = f"post_id {vectors.schema['post_id'].dataType.simpleString()}, distance double, vector array<double>"
    far = vectors.mapInArrow(farthest, schema).where("distance > 0").orderBy(F.desc("distance"), "post_id").first()
    return far and np.array(far["vector"])


def kmeans_fit(posts: DataFrame, k: int = 10, seed: int = 42, normalize: bool = False,
               num_features: int = 1000,
               id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """Lloyd's k-means on sparse bigram vectors until no center moves.

    Vectors are cached once as one row per post (bucket and count arrays). Many of them
    start from centers that settled on growing portions, so few passes over all are left;
    these alone decide where training ends. Each
    iteration is a single pass: every task finds the nearest center of its vectors
    with NumPy and emits k partial sums, which Spark adds per cluster. Only the
    centers, k * num_features doubles, go back to the driver between iterations.

    A vector keeps its cluster while every other center is farther by more than the two
    have moved. So once few vectors are near a border, passes read only these and correct
    the sums of the last whole pass: the centers are those that whole passes would give.
    The last pass is a whole one. A
    cluster that loses its last vector starts again at the vector farthest from all
    centers, so none stays empty while there are enough distinct vectors. Output
    (cluster, center, size, cost) is a fixed point: each center is the mean of the
    vectors nearest to it (lowest id on ties).
    """
    counted = posts.filter(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("post_id"), bucket_counts(F.col(text_col), num_features).alias("_c"))
    vectors = counted.select("post_id", F.col("_c.bucket").alias("idx"), F.col("_c.tf").cast("array<int>").alias("tf")).cache()
    centers = _settled_centers(vectors, _initial_centers(vectors, k, seed, num_features, normalize), normalize)
    border, reach = None, np.full(k, np.inf)
    while True:
        if border is None:
            start, (sizes, costs, sums, near) = centers, _lloyd_pass(vectors, centers, normalize, reach)
            whole = sizes, sums
        else:
            changes = _lloyd_pass(border.where(_within(moves)), centers, normalize, reach)
            sizes, sums = whole[0] + changes[0], whole[1] + changes[2]
        filled = sizes > 0
        means = centers.copy()
        means[filled] = sums[filled] / sizes[filled][:, None]
        moved = np.abs(means - centers).max(initial=0.0) > 1e-9
        if not moved and border is None:
            # One at a time, once the others stand still: each refill lowers the total distance.
            vector = None if filled.all() else _farthest(vectors, centers, normalize)
            if vector is None:
                break
            means[np.flatnonzero(~filled)[0]] = vector
        centers, moves = means, np.linalg.norm(means - start, axis=1)
        if border is not None and (not moved or (moves > reach).any()):
            border = border.unpersist() and None
        elif border is None and near.sum() < FEW * sizes.sum() and (moves <= reach).all():
            border = _border_vectors(vectors, start, normalize, reach)
        elif border is None:  # room for some more moves like the last, and for small ones
            reach = 8 * moves + np.sqrt(costs / np.maximum(sizes, 1)) / 64
    vectors.unpersist()
    return posts.sparkSession.createDataFrame(
        [(c, centers[c].tolist(), int(sizes[c]), float(costs[c])) for c in range(k)],
        "cluster int, center array<double>, size long, cost double")
