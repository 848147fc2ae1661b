"""Shared fixtures: one local Spark session per test run, the test table
folders, and a DuckDB connection with the tables registered as views."""

from __future__ import annotations

import os

import duckdb
import pytest

from rentlens.session import local_session

TABLES = ["listings", "scoring_listings", "cities", "lexicon", "stop_words"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="rentlens-tests")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
