"""Shared fixtures: one local Spark session and the folders of the input tables.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets, and the small
``odd`` set with nulls and repeated keys, is named by TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="skyfold-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("skyfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()
