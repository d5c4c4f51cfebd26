"""Readers for the landed tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.schemas import POST_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def post_source(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: StructType = POST_SCHEMA, streaming: bool = False,
                max_files_per_trigger: int | None = None,
                path_glob: str | None = None) -> DataFrame:
    """Landed post files as a table or a stream, with the declared post schema.

    Columns outside the schema are dropped and missing ones read as NULL. As a
    stream, each file is read once; the checkpoint of the consuming query records
    which files are done, so a restart does not reread them.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).format(fmt)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(*[f.name for f in schema.fields])
