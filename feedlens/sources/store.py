"""Folder conventions for tables that jobs rewrite batch by batch.

Each micro-batch of a stream writes its own folder ``<root>/epoch=<n>`` with
overwrite, so replaying a batch after a crash rewrites that folder instead of
adding to it. Tables that are merged per batch keep one complete version per
epoch; readers take the newest finished one. Folders are listed through the
Hadoop file system of the session, so the same code runs on local disk, HDFS or
an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epoch numbers of the finished folders under ``root`` (those holding _SUCCESS)."""
    fs, hpath = _fs_and_path(spark, root)
    if not fs.exists(hpath):
        return []
    epochs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                epochs.append(int(name.split("=", 1)[1]))
    return sorted(epochs)


def epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write (or rewrite) the folder of one epoch."""
    df.write.mode("overwrite").parquet(epoch_path(root, epoch))


def latest_before(spark: SparkSession, root: str, epoch: int) -> int | None:
    """The newest finished epoch strictly below ``epoch``."""
    older = [e for e in list_epochs(spark, root) if e < epoch]
    return older[-1] if older else None


def read_epochs(spark: SparkSession, root: str, schema: str, below: int | None = None,
                only: list[int] | None = None) -> DataFrame:
    """Union of finished epoch folders (all, those below ``below``, or those in ``only``)."""
    epochs = list_epochs(spark, root)
    if below is not None:
        epochs = [e for e in epochs if e < below]
    if only is not None:
        epochs = [e for e in epochs if e in set(only)]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[epoch_path(root, e) for e in epochs])


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest finished epoch of a table kept as one complete version per epoch."""
    epochs = list_epochs(spark, root)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epoch_path(root, epochs[-1]))


def write_batches(rows: DataFrame, path: str) -> None:
    """Write rows into a folder for each batch_id, replacing the folders of these batches only."""
    # An explicit task count: small batches would else be merged until one task makes every folder.
    writers = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(writers, "batch_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, source: str = "parquet",
                 listing_tasks: int = 64) -> DataFrame:
    """Read a table that has a folder for each batch.

    A feed has a folder per ten seconds, so the listing runs as one Spark job with
    at most ``listing_tasks`` tasks, each listing many folders, instead of one task
    per folder.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(listing_tasks))
    try:
        back = spark.read.format(source).schema(schema).load(path)
        back.inputFiles()
    finally:
        spark.conf.set(key, before)
    return back


def append_absent(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append to the table at ``path`` the rows whose key it does not hold yet; return the table.

    Adding the same rows again, in another run or after a failure, changes nothing.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("append").parquet(path)  # a first run finds an empty table
    stored = spark.read.schema(rows.schema).parquet(path)
    rows.join(stored.select(key), key, "left_anti").select(rows.columns).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
