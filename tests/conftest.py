"""Shared fixtures: one local Spark session, and DuckDB over the raw tables.

The folder holding the sf0.001, sf0.01 and sf0.1 raw zones comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from carelake.sources.schemas import RAW_TABLES


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carelake-test-")
    # Two attempts per task, so tests can check that a retried task changes nothing.
    session = (SparkSession.builder.master("local[4,2]")
               .appName("carelake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def raw_dir():
    return data_dir("sf0.01")


def duck_over(folder: str):
    con = duckdb.connect()
    for name in RAW_TABLES + ("documents",):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(raw_dir):
    con = duck_over(raw_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the raw tables with NULLs, repeated rows and repeated keys."""
    return data_dir("odd")


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = duck_over(odd_dir)
    yield con
    con.close()
