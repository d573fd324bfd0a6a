"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ.setdefault("TZ", "UTC")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="sitegrid-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sitegrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new, empty folder for one test's written output."""
    return tempfile.mkdtemp(prefix="sitegrid-out-")


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)
