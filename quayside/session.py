"""Build the Spark session for CLI jobs, and configure sessions created elsewhere."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance and housekeeping settings only; results never depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # One terminal, file or call can skew a join, so split skewed partitions even if that
    # requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, and wide text projections easily generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Date-partitioned tables have many small files, so pack more of them into each task.
    "spark.sql.files.openCostInBytes": "1m",
    # Each shuffled call explodes into dozens of hourly rows, so keep even small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each task writes few date partitions; one open writer per partition avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A run or micro-batch generates several hundred classes, which the next one reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds custom classes, so the compiler can skip session-level class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregation zeroes a full memory page (up to 64 MB by default) on first use.
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes, but hourly snapshots are highly repetitive and expand 20x
# in a sort. The default 128 MB split would grow to gigabytes.
MAX_TASK_BYTES_SETTING = "spark.quayside.maxTaskBytes"
DEFAULT_MAX_TASK_BYTES = "16m"
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Settings needed for large tables, applied to any session that has not set them explicitly.
_REQUIRED_SETTINGS = (
    "spark.sql.maxConcurrentOutputFileWriters",
    "spark.sql.codegen.hugeMethodLimit",
)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master, memory and partition counts come from ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("quayside").config(map=settings).getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Cap partition sizes and apply the required defaults to any session.

    Larger tables then produce more tasks rather than larger ones. Spark reads these settings at
    execution time, so they are left set on the session.
    """
    max_bytes = _parse_byte_size(
        spark.conf.get(MAX_TASK_BYTES_SETTING, DEFAULT_MAX_TASK_BYTES)
    )
    for name in _TASK_SIZE_SETTINGS:
        if _parse_byte_size(spark.conf.get(name)) > max_bytes:
            spark.conf.set(name, max_bytes)
    for name in _REQUIRED_SETTINGS:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, SETTINGS[name])


def _parse_byte_size(size: str) -> int:
    match = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())
    if match is None:
        raise ValueError(f"{size!r} is not a size such as 16m.")
    return int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b")
