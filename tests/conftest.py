"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tables_root import data_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from clickflow.session import build_session
    work = str(tmp_path_factory.mktemp("work"))
    session = build_session("local[8]", shuffle_partitions=8, app_name="clickflow-tests",
                            extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": work})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
