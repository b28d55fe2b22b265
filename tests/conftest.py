"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale's tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if not SparkConf().get("spark.checkpoint.dir") and not SparkSession.getActiveSession():
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="skylane-ckpt-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
