"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchlake.session import build_session
from matchlake.sources.store import Store
from tests.support.made_up import generate_dirty_tables, write_tables

SYNTHETIC = "made-up"
EMPTY = "empty"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help=f"compare the queries on these tables: {SYNTHETIC} (the default), {EMPTY}, or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables", None) or [SYNTHETIC],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone far from UTC, to catch results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides Spark settings, restoring the original values after the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing sample tables of several sizes."""
    return Path(
        os.environ.get("TEST_DATA_DIR")
        or pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    )


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the directory of tables used to compare queries with their reference implementations."""
    if request.param in (SYNTHETIC, EMPTY):
        return write_tables(
            tmp_path_factory.mktemp("tables"),
            **(generate_dirty_tables() if request.param == SYNTHETIC else {}),
        )
    return str(request.getfixturevalue("samples") / request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))
