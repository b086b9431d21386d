"""Shared fixtures for Spark sessions and input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from quayside.operators.slices import MIN_SLICE_ROWS_SETTING
from quayside.queries.catalogue import QUERIES
from quayside.session import build_session
from quayside.workspace import CHECKPOINT_SETTING
from tests import awkward_tables

# Reduce compilation, task startup and file creation overhead, which dominates on small datasets.
SMALL_DATA_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.explainMode": "simple",
    "spark.default.parallelism": "2",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            **SMALL_DATA_CONFIG,
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Schedule timestamps are timezone-naive, so this zone's DST must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session with a low slice threshold, so a few dozen rows trigger skew handling."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "20")
    return session


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_tables(data_dir, awkward_tables.make_tables())
    return str(data_dir)


@pytest.fixture(scope="session", autouse=True)
def running_queries(request) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Submit the selected tests' queries and yield futures keyed by ``(query_name, tables)``.

    A small query uses few cores, so queries run concurrently with each other and with other tests.
    """

    def run_query(name: str, session: SparkSession, data_dir: str) -> pa.Table:
        return QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=3)
    futures = {}
    for item in request.session.items:
        if "query_name" in item.fixturenames:
            name, dataset = (
                item.callspec.params[key] for key in ("query_name", "tables")
            )
            session = request.getfixturevalue(
                "crowded" if dataset == "awkward" else "spark"
            )
            data_dir = request.getfixturevalue(f"{dataset}_dir")
            futures[name, dataset] = pool.submit(run_query, name, session, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)
