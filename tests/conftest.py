"""Shared Spark session and catalog fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import write_catalog
from tests.helpers import LARGE_SCALE_CONF, FINANCE_SCHEMA, table
from whalewatch.session import build_session
from whalewatch.storage import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def finance(spark):
    """Seven finance rows for tests with hand-computed expected results."""
    return table(
        spark,
        FINANCE_SCHEMA,
        (1, "2021-01-01 00:00", 100, None),
        (1, "2021-01-07 22:00", None, 30),
        (1, "2021-01-08 00:00", 50, 10),
        (2, "2021-01-02 00:00", None, 5),
        (3, "2021-01-03 00:00", 10, None),
        (3, "2021-01-03 00:00", 20, None),
        (3, "2021-01-31 00:00", 970, None),
    )
