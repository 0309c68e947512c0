"""Session helpers: UTC time handling and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day buckets and time texts are UTC by definition."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables, checkpoints and reports.

    This is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without that
    setting (a laptop or a test) gets a fresh temporary folder, which is then recorded in the
    session so that later calls agree.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{WORK_DIR_CONF} is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="vidpulse-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
