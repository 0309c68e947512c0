"""Shared fixtures: one local Spark session, the test-data folder and small built tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[*]")
               .appName("vidpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vidpulse-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="vidpulse-test-")


def log_rows(spark, rows):
    """Stored-layout log rows from tuples
    (id, video_id, views, likes, comments, engagement, keyword, estrazione);
    the other columns get fixed filler values."""
    from vidpulse.schema import LOG_SCHEMA

    full = [(i, vid, f"title {vid}", "chan", "2024-12-01T00:00:00Z", v, lk, cm, er, "US", kw, ts)
            for (i, vid, v, lk, cm, er, kw, ts) in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)
