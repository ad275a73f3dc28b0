"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from hedonic.session import build_session
from sale_data import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "hedonic-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="hedonic-ckpt-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def scratch():
    """A fresh folder for outputs a test writes."""
    return tempfile.mkdtemp(prefix="hedonic-test-")
