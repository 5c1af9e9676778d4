"""Fixtures for the shared Spark session, sample data, and temporary folders and databases."""

import os
from pathlib import Path

import pytest

from tillbook.operators.joins import BROADCAST_LIMIT_SETTING
from tillbook.session import build_session, default_settings
from tillbook.sources.catalog import create_scratch_database

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillbook tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a path that doesn't exist yet. It contains a space to catch URL-encoding bugs."""
    return str(tmp_path / "processed zone")


@pytest.fixture
def database(spark) -> str:
    return create_scratch_database(spark)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request, spark):
    """Run a test once with the default settings and once with broadcasting of lookup tables disabled."""
    with default_settings(
        spark, {BROADCAST_LIMIT_SETTING: "-1"} if request.param == "shuffle" else {}
    ):
        yield request.param
