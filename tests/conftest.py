"""Shared Spark session for the tests: local mode, UTC, small shuffles."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storewright-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("storewright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir(spark):
    """A fresh folder below the session's checkpoint folder for one test."""
    base = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="case-", dir=base)
