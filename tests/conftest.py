"""Shared fixtures: one local Spark session and the folders of the test loads.

The folder holding the loads ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` is read from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("claimlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_load() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def oracle_load() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_load() -> str:
    return f"{data_dir()}/odd"
