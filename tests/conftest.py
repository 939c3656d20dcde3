"""Shared fixtures for Spark sessions and input data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from ratevault.session import build_session
from ratevault.sources.tables import InputFolder, Table
from ratevault.vault.warehouse import Warehouse
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import add_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs that finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with a non-UTC time zone and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex[:8]}")


@pytest.fixture
def frame(spark: SparkSession, tmp_path) -> Callable[[Table, list[tuple]], DataFrame]:
    """Return a helper that writes rows to a table and reads it back as a DataFrame."""

    def write_and_read(table: Table, rows: list[tuple]) -> DataFrame:
        add_rows(tmp_path, table, rows)
        return InputFolder(spark, str(tmp_path)).read(table)

    return write_and_read


@pytest.fixture
def stage(warehouse, tmp_path):
    """Return a helper that appends rows to a staging table in the warehouse."""

    def append(table: Table, *rows: tuple) -> None:
        add_rows(tmp_path / "input", table, rows)
        warehouse.adopt(InputFolder(warehouse.spark, str(tmp_path / "input")), [table])

    return append
