"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from recordflow.session import build_session
from recordflow.workspace import scratch_scope
from tests.awkward_tables import write_edge_case_tables
from tests.sample_extracts import CUSTOMERS, LOANS


@pytest.fixture(scope="session")
def spark_session(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
    java_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m "
        f"-Dderby.stream.error.file={base_dir}/derby.log"
    )
    session = build_session(
        "recordflow-tests",
        master="local[4]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def spark(spark_session):
    with scratch_scope(spark_session):
        yield spark_session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def extracts(tmp_path) -> tuple[str, str]:
    (tmp_path / "loans.csv").write_text(LOANS)
    (tmp_path / "all customers.csv").write_text(CUSTOMERS)
    return str(tmp_path / "loans.csv"), str(tmp_path / "all customers.csv")
