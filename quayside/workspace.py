"""Shared storage for intermediate results that survives executor loss.

Results are written under the directory set by ``spark.checkpoint.dir``. Only local-mode sessions
may fall back to a temporary directory.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset."""
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or _create_temp_dir(sc.master)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{ensure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so all consumers read the same rows."""
    ensure_shared_dir(df.sparkSession)
    # A checkpoint retains its plan's constraints, which can make Spark 4.1 fail when it is used
    # twice in a union. Checkpointing under temporary column names adds a projection to avoid this.
    temp_names = (f"_{i}" for i in range(len(df.columns)))
    return df.toDF(*temp_names).checkpoint().toDF(*df.columns)


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="quayside-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
