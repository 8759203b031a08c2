"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views of the tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from membership_analytics.schemas import TABLE_NAMES
from membership_analytics.sources import read_parquet_tables


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("membership-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="ma-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for outputs written by one test."""
    return str(tmp_path)


def table_folder(name: str) -> str:
    folder = data_root() / name
    if not (folder / "members.parquet").exists():
        pytest.skip(f"no membership tables in {folder}")
    return str(folder)


@pytest.fixture(scope="session")
def sf0001():
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return table_folder("odd")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def tables_sf0001(spark, sf0001):
    return read_parquet_tables(spark, sf0001)


@pytest.fixture(scope="session")
def tables_odd(spark, odd):
    return read_parquet_tables(spark, odd)
