"""Shared fixtures for Spark sessions, temporary directories and sample data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matinee.session import build_session
from matinee.sources.landing import LandingZone
from matinee.sources.warehouse import Warehouse
from tests.builders import write_extracts
from tests.messy import generate_messy_feeds

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Spark session with task retries and a non-UTC time zone, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def salting_spark(spark) -> SparkSession:
    """Spark session with a hot key threshold of 25 rows, so that small tables exercise the skew handling."""
    session = spark.newSession()
    session.conf.set("spark.matinee.hotKeyRows", "25")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of extracts with about 13,000 booking records."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of extracts with about 130,000 booking records, enough to evaluate models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Directory of extracts built from ``generate_messy_feeds``."""
    return write_extracts(tmp_path_factory.mktemp("messy"), **generate_messy_feeds())


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing zone"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "stored tables"))
