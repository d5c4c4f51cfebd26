"""Live jobs over a table that is a folder of part files, with batches mixed over the files."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from feedlens.plans import language, streams
from feedlens.sources.tables import read_table
from tests.helpers import rows_of_spark

JOBS = [streams.post_source_job, streams.batch_preview_job, streams.bounded_ingest_job, streams.posts_per_hour_job,
        streams.stream_dedup_job, streams.keyword_window_stream_job, streams.feed_stream_archive_job]


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir):
    """The smallest tables, with posts and raw_feed as folders of three files each."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(small_dir):
        if name in ("posts.parquet", "raw_feed.parquet"):
            table = read_table(spark, small_dir, name.removesuffix(".parquet"))
            table.repartition(3, F.xxhash64(*table.columns[:3])).write.parquet(f"{target}/{name}")
        else:
            shutil.copy(f"{small_dir}/{name}", target)
    return target


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_folder_and_file_give_the_same_rows(spark, small_dir, folder_dir, job):
    assert rows_of_spark(job(spark, folder_dir)) == rows_of_spark(job(spark, small_dir))


@pytest.mark.parametrize("partitions", [1, 4])
def test_export_writes_the_asked_number_of_files(spark, work_dir, partitions):
    posts = spark.range(200).selectExpr("id AS post_id", "id % 2 AS batch_id", "concat('text ', id) AS text")
    for _ in range(2):  # the second run replaces the first
        streams.file_export(posts, f"{work_dir}/out", partitions)
        for batch in (0, 1):
            files = [f for f in os.listdir(f"{work_dir}/out/batch_id={batch}") if f.startswith("part-")]
            assert len(files) == partitions
    assert streams.read_exported(spark, f"{work_dir}/out").count() == 200


def test_profile_export_can_be_repeated(spark, small_dir):
    first, second = (language.profile_export_job(spark, small_dir).count() for _ in range(2))
    assert first == second > 0
    assert language.language_detect_job(spark, small_dir).count() > 0
