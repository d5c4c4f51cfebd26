"""Cluster jobs: bigram features, nearest-centroid scoring, model quality and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import clusters as C
from feedlens.operators.language import detect_language, normalize_label, profile_scan
from feedlens.operators.text import char_ngrams, hashed_tf
from feedlens.plans.archive import LATEST_POSTS_SQL, latest_texts
from feedlens.plans.language import LANGUAGE_DETECT_SQL
from feedlens.session import new_work_dir
from feedlens.sources.models import load_centroids, save_centroids
from feedlens.sources.tables import read_table

NUM_FEATURES = 1000


def _centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_centers")


def _assigned(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """(post_id, cluster, distance) of every archived post, and further columns of it."""
    return C.cluster_assign(latest_texts(spark, data_dir), _centroids(spark, data_dir), NUM_FEATURES, keep=keep)


def char_ngrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return char_ngrams(latest_texts(spark, data_dir))


# Positions 0..L-2 of each text (position 0 alone for one-character text).
_POSITIONS_SQL = f"""
SELECT post_id, text, unnest(range(0, CASE WHEN length(text) >= 2 THEN length(text) - 1
                                        WHEN length(text) = 1 THEN 1 ELSE 0 END)) AS pos
FROM ({LATEST_POSTS_SQL})
"""

CHAR_NGRAMS_SQL = f"""
SELECT post_id, CAST(pos AS INTEGER) AS pos, substring(text, pos + 1, 2) AS gram
FROM ({_POSITIONS_SQL})
"""


def hashed_tf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashed_tf(latest_texts(spark, data_dir), NUM_FEATURES)


HASHED_TF_SQL = f"""
SELECT post_id, CAST(bucket AS INTEGER) AS bucket, count(*) AS tf FROM (
  SELECT post_id,
         CASE WHEN length(text) = 1 THEN unicode(text) % 1000
              ELSE (31 * unicode(substring(text, pos + 1, 1)) + unicode(substring(text, pos + 2, 1))) % 1000
         END AS bucket
  FROM ({_POSITIONS_SQL}))
GROUP BY post_id, bucket
"""

# Squared distance of every post with text to every centroid.
_DISTANCES_SQL = f"""
WITH v AS ({LATEST_POSTS_SQL}),
tf AS ({HASHED_TF_SQL}),
c AS (SELECT cluster, unnest(center) AS c, unnest(range(0, len(center))) AS bucket FROM cluster_centers),
cc AS (SELECT cluster, sum(c * c) AS cc FROM c GROUP BY cluster),
pc AS (SELECT v.post_id, cc.cluster, cc.cc FROM v, cc WHERE v.text IS NOT NULL)
SELECT pc.post_id, pc.cluster,
       pc.cc + coalesce(sum((tf.tf - c.c) * (tf.tf - c.c) - c.c * c.c), 0) AS distance
FROM pc LEFT JOIN tf ON tf.post_id = pc.post_id
        LEFT JOIN c ON c.cluster = pc.cluster AND c.bucket = tf.bucket
GROUP BY pc.post_id, pc.cluster, pc.cc
"""

NEAREST_SQL = f"""
SELECT post_id, CAST(arg_min(cluster, (round(distance, 6), cluster)) AS INTEGER) AS cluster,
       min(round(distance, 6)) AS distance
FROM ({_DISTANCES_SQL}) GROUP BY post_id
"""

CLUSTER_ASSIGN_SQL = f"""
SELECT v.post_id, n.cluster, n.distance
FROM ({LATEST_POSTS_SQL}) v LEFT JOIN ({NEAREST_SQL}) n USING (post_id)
"""


def cluster_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assigned(spark, data_dir)


def cluster_filter_job(spark: SparkSession, data_dir: str, cluster: int = 8) -> DataFrame:
    posts = latest_texts(spark, data_dir).select("post_id", "text")
    return C.cluster_filter(posts, _centroids(spark, data_dir), cluster, NUM_FEATURES)


CLUSTER_FILTER_SQL = f"""
SELECT v.post_id, v.text FROM ({LATEST_POSTS_SQL}) v JOIN ({NEAREST_SQL}) n USING (post_id)
WHERE n.cluster = 8
"""


def kmeans_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.kmeans_cost(_assigned(spark, data_dir), _centroids(spark, data_dir))


KMEANS_COST_SQL = f"""
WITH n AS ({NEAREST_SQL}),
per AS (SELECT cluster, count(*) AS size, sum(distance) AS cost FROM n GROUP BY cluster)
SELECT c.cluster, coalesce(per.size, 0) AS size, coalesce(per.cost, 0.0) AS cost,
       per.cost / per.size AS mean_distance
FROM cluster_centers c LEFT JOIN per USING (cluster)
"""


def cluster_exemplars(assigned: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` posts nearest to each centroid, from posts with their text and cluster.

    ``row_number() <= n`` lets Spark keep only the top rows of each cluster inside
    every map task before the shuffle, so a large cluster never lands whole in one task.
    """
    order = Window.partitionBy("cluster").orderBy("distance", "post_id")
    return (assigned.filter(F.col("cluster").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n)
            .select("cluster", F.col("rank").cast("int"), "post_id", "distance", "text"))


def cluster_exemplars_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return cluster_exemplars(_assigned(spark, data_dir, "text"), n)


CLUSTER_EXEMPLARS_SQL = f"""
SELECT * FROM (
  SELECT n.cluster,
         CAST(row_number() OVER (PARTITION BY n.cluster ORDER BY n.distance, n.post_id) AS INTEGER) AS rank,
         n.post_id, n.distance, v.text
  FROM ({NEAREST_SQL}) n JOIN ({LATEST_POSTS_SQL}) v USING (post_id))
WHERE rank <= 10
"""


def cluster_daily_share(assigned: DataFrame) -> DataFrame:
    """(day, cluster, posts, share): each day's mix of clusters."""
    per = (assigned.filter(F.col("cluster").isNotNull())
           .groupBy(F.to_date("created_at").alias("day"), "cluster")
           .agg(F.count(F.lit(1)).alias("posts")))
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return per.select("day", "cluster", "posts", (F.col("posts") / day_total).alias("share"))


def cluster_daily_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_daily_share(_assigned(spark, data_dir, "created_at"))


CLUSTER_DAILY_SHARE_SQL = f"""
SELECT CAST(v.created_at AS DATE) AS day, n.cluster, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(v.created_at AS DATE)) AS share
FROM ({NEAREST_SQL}) n JOIN ({LATEST_POSTS_SQL}) v USING (post_id)
GROUP BY 1, 2
"""


def cluster_language_map(assigned: DataFrame, detected: DataFrame) -> DataFrame:
    """(cluster, lang, posts, share): detected languages inside each cluster."""
    per = (assigned.filter(F.col("cluster").isNotNull())
           .join(detected.select("post_id", "lang"), "post_id")
           .groupBy("cluster", "lang").agg(F.count(F.lit(1)).alias("posts")))
    total = F.sum("posts").over(Window.partitionBy("cluster"))
    return per.select("cluster", "lang", "posts", (F.col("posts") / total).alias("share"))


def cluster_language_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = _assigned(spark, data_dir)
    profiles = profile_scan(read_table(spark, data_dir, "lang_profiles"))
    detected = detect_language(latest_texts(spark, data_dir).filter(F.col("text").isNotNull()), profiles)
    return cluster_language_map(assigned, detected)


CLUSTER_LANGUAGE_MAP_SQL = f"""
WITH n AS ({NEAREST_SQL}), d AS ({LANGUAGE_DETECT_SQL})
SELECT n.cluster, d.lang, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY n.cluster) AS share
FROM n JOIN d USING (post_id) GROUP BY n.cluster, d.lang
"""


def cluster_language_purity(labelled: DataFrame, centroids: DataFrame) -> DataFrame:
    """(cluster, samples, top_lang, top_count, purity) for labelled samples."""
    samples = (labelled.distinct()
               .select("sample_id", "text", normalize_label(F.col("lang")).alias("label"))
               .filter(F.col("label").isNotNull()))
    assigned = C.cluster_assign(samples, centroids, NUM_FEATURES, id_col="sample_id")
    per = (assigned.filter(F.col("cluster").isNotNull())
           .join(samples.select(F.col("sample_id").alias("post_id"), "label"), "post_id")
           .groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("c")))
    return (per.groupBy("cluster")
            .agg(F.sum("c").alias("samples"),
                 F.min(F.struct((-F.col("c")).alias("neg"), "label")).alias("_top"))
            .select("cluster", "samples", F.col("_top.label").alias("top_lang"),
                    (-F.col("_top.neg")).alias("top_count"),
                    ((-F.col("_top.neg")) / F.col("samples")).alias("purity")))


def cluster_language_purity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_language_purity(read_table(spark, data_dir, "labelled_posts"),
                                   _centroids(spark, data_dir))


def centroid_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cluster model with its settings under the work folder and load it back."""
    path = f"{new_work_dir(spark, 'centroid_store')}/model"
    save_centroids(_centroids(spark, data_dir), path, normalized=False)
    return load_centroids(spark, path)


CENTROID_STORE_SQL = """
SELECT cluster, center, CAST(len(center) AS INTEGER) AS num_features, false AS normalized
FROM cluster_centers
"""


def kmeans_fit_job(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42,
                   normalize: bool = False) -> DataFrame:
    """Train k centers on the archived posts and save them as a model table."""
    versions = latest_texts(spark, data_dir).select("post_id", "text")
    model = C.kmeans_fit(versions, k=k, seed=seed, normalize=normalize,
                         num_features=NUM_FEATURES)
    path = f"{new_work_dir(spark, 'kmeans_fit')}/model"
    model.write.mode("overwrite").parquet(path + "_fit")
    fitted = spark.read.parquet(path + "_fit")
    save_centroids(fitted.select("cluster", "center"), path, normalized=normalize)
    return fitted


def cluster_train_predict(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42,
                          root: str | None = None) -> DataFrame:
    """(post_id, cluster, lang): train clusters on all posts, save the model, load it and tag every post.

    ``lang`` is the most frequent language of the labelled samples nearest to the cluster's center. The
    model stays as ``<root>/model``, where scoring jobs can load it."""
    path = f"{root or new_work_dir(spark, 'cluster_train_predict')}/model"
    posts = latest_texts(spark, data_dir).where("text IS NOT NULL").select("post_id", "text")
    save_centroids(C.kmeans_fit(posts, k=k, seed=seed, num_features=NUM_FEATURES), path)
    model = load_centroids(spark, path)
    langs = cluster_language_purity(read_table(spark, data_dir, "labelled_posts"), model).select(
        "cluster", F.col("top_lang").alias("lang"))
    return (C.cluster_assign(posts, model, NUM_FEATURES).join(langs, "cluster", "left")
            .select("post_id", "cluster", "lang"))
