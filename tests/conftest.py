"""Shared fixtures: one local Spark session, the table folders, and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from feedlens.session import build_session, ensure_checkpoint_dir

TABLES = ["posts", "raw_feed", "accounts", "labelled_posts", "lexicon", "lang_profiles",
          "cluster_centers", "tracked_phrases"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("feedlens-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("OFF")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{_data_root()}/odd"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    yield con
    con.close()


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
