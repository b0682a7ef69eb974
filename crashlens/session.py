"""Where jobs keep their checkpoints and written tables: the session's ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, from ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach. Only a local-mode
    session without the setting gets a fresh private folder, so that tests and notebooks run as is.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of the job ``name``."""
    return f"{work_dir(spark)}/crashlens/{name}/run-{uuid.uuid4().hex[:12]}"
