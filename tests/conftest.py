"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import duckdb
import pytest

from gaugeflow import build_session
from gaugeflow.sources.tables import TABLE_SCHEMAS
from tests.brute.network import Network
from tests.helpers import setting
from tests.hostile_network import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare all jobs on this folder of TEST_DATA_DIR, or on a hostile network if a seed",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            # This zone has historical DST gaps at midnight, which expose time zone dependence.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so joins are planned as if both sides were large."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    """Return a function that locates or generates the ``--tables`` dataset, or a given default."""

    def resolve_data_dir(default):
        name = request.config.getoption("--tables") or default
        if not name.isdigit():
            return str(Path(os.environ["TEST_DATA_DIR"]) / name)
        folder = tmp_path_factory.mktemp("hostile")
        write_tables(folder, seed=int(name))
        return str(folder)

    return resolve_data_dir


@pytest.fixture(scope="session")
def data_dir(tables):
    return tables("sf0.01")


@pytest.fixture(scope="session")
def hostile(tables):
    return Network(tables("1"))


@pytest.fixture(scope="session")
def duck(data_dir, tmp_path_factory):
    spill_dir = str(tmp_path_factory.mktemp("duckdb"))
    with duckdb.connect(config={"temp_directory": spill_dir}) as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def network(data_dir):
    return Network(data_dir)
