"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="rdfsplit-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rdfsplit-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("nt_lines", "edge_rows", "root_rows", "nq_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_tables}/{t}.parquet'")
    return con


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="rdfsplit-test-", dir="/tmp")
