"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from marketsignals.operators import skew
from marketsignals.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import data_dir, connect_duckdb


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Plan queries as if every table were too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def tables(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return the directory of the provided tables, or of small generated ones for ``with_edge_case_tables`` tests."""
    if getattr(request, "param", "given") == "given":
        return data_dir("sf0.01")
    tables_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, tables_dir)
    return tables_dir


@pytest.fixture(scope="module")
def database(tables: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(tables)
