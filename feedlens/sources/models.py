"""Model tables: cluster centroids with their feature settings, and language profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.schemas import PROFILE_FILE_SCHEMA


def save_centroids(centroids: DataFrame, path: str, normalized: bool = False) -> None:
    """Write (cluster, center) with num_features and the normalization flag beside each row."""
    (centroids.select(F.col("cluster").cast("int"), "center",
                      F.size("center").cast("int").alias("num_features"),
                      F.lit(bool(normalized)).alias("normalized"))
     .write.mode("overwrite").parquet(path))


def load_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model back: cluster ids as stored, centers bit for bit."""
    return spark.read.schema(
        "cluster INT, center ARRAY<DOUBLE>, num_features INT, normalized BOOLEAN").parquet(path)


def save_profiles(profiles: DataFrame, path: str, lower_cased: bool = True) -> None:
    """Write flat profiles (lang, gram, n, freq, total) with the case flag detection needs."""
    (profiles.withColumn("lower_cased", F.lit(bool(lower_cased)))
     .write.mode("overwrite").parquet(path))


def load_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "lang STRING, gram STRING, n INT, freq BIGINT, total BIGINT, lower_cased BOOLEAN"
    ).parquet(path)


def write_profile_files(profile_rows: DataFrame, path: str, lower_cased: bool = True) -> None:
    """Write one JSON profile file per language ({name, n_words, freq}), marked as lower-cased.

    Rows are clustered by language first, so each language folder gets one file.
    """
    (profile_rows.withColumn("lower_cased", F.lit(bool(lower_cased)))
     .withColumn("language", F.col("name"))
     .repartition("language")
     .write.mode("overwrite").partitionBy("language").json(path))


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Read profile files back as (name, n_words, freq, lower_cased)."""
    schema = (StructType(list(PROFILE_FILE_SCHEMA.fields))
              .add("lower_cased", "boolean").add("language", "string"))
    return spark.read.schema(schema).json(path).select("name", "n_words", "freq", "lower_cased")
