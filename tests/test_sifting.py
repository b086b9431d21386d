"""Tests for finding each call's latest row without a full sort, regardless of file splits."""

from __future__ import annotations

from datetime import datetime, timedelta

import duckdb
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import functions as F

from quayside.operators.ordered import last_per_key
from quayside.operators.sieve import bloom_prefilter
from quayside.schedule import changes, integrated
from quayside.sources.inputs import SCHEMAS
from tests.compare import collect_sorted

NUM_CALLS = 20

EDGE_CASE_SCHEMA = "a string, b string, time int, tie string"
EDGE_CASE_LATEST_ROWS = [
    ("x", None, 9, "a"),
    (None, "x", 1, "b"),
    (None, None, None, "b"),
    ("x", "x", 2, "b"),
]
EDGE_CASE_ROWS = [
    *EDGE_CASE_LATEST_ROWS * 2,
    ("x", None, 1, "z"),
    (None, "x", None, "z"),
    (None, None, None, None),
    ("x", "x", 2, "a"),
]


def make_call_snapshot(call_id: int, hour: int) -> dict:
    """Build a snapshot row for a vessel call whose berth changes every ten hours."""
    snapshot_time = datetime(2026, 6, 28) + timedelta(hours=hour)
    eta = datetime(2026, 7, 1) + timedelta(hours=3 * call_id)
    return {
        "bronze_row_id": f"{hour:03d}_{call_id}",
        "terminal_id": "terminal_1",
        "snapshot_id": f"{hour:03d}",
        "snapshot_time": snapshot_time,
        "row_hash": f"{call_id}_{hour // 10}",
        "parsed_at": snapshot_time,
        "berth": f"B{hour // 10}",
        "mother_vessel": f"V{call_id}",
        "eta": eta,
        "etd": eta + timedelta(hours=12),
        "discharge": 100 + hour // 10,
    }


@pytest.fixture(scope="module")
def snapshots_dir(spark, tmp_path_factory) -> str:
    """Directory with a silver table and a batch, each written as a single Parquet row group."""
    data_dir = tmp_path_factory.mktemp("snapshots")
    for name, hours in {
        "silver_schedule": range(120),
        "silver_batch": range(90, 110),
    }.items():
        rows = [
            make_call_snapshot(call_id, hour)
            for hour in hours
            for call_id in range(min(NUM_CALLS, 120 - hour))
        ]
        table = spark.createDataFrame(rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def max_sort_input_rows(node: JavaObject, feeds_sort: bool = False) -> int:
    """Return the largest input row count of any Sort node in an executed physical plan."""
    row_metric = node.metrics().get("numOutputRows")
    row_count = row_metric.get().value() if feeds_sort and row_metric.isDefined() else 0
    feeds_sort = node.nodeName() == "Sort" or (feeds_sort and row_metric.isEmpty())
    children = map(node.children().apply, range(node.children().size()))
    return max(
        [row_count, *(max_sort_input_rows(child, feeds_sort) for child in children)]
    )


@pytest.fixture
def session(spark):
    """Session with AQE disabled, so plans do not change during execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def rows_sorted(session, monkeypatch) -> list[int]:
    """Record the largest sort input row count of each ``last_per_key`` call in ``session``."""
    row_counts = []

    def last_per_key_spy(df, *args, **kwargs):
        latest_df = last_per_key(df, *args, **kwargs)
        if df.sparkSession is session:
            latest_df.collect()
            row_counts.append(
                max_sort_input_rows(latest_df._jdf.queryExecution().executedPlan())
            )
        return latest_df

    for module in (changes, integrated):
        monkeypatch.setattr(module, "last_per_key", last_per_key_spy)
    return row_counts


def test_prefilter_keeps_latest_row_with_nulls_ties_and_duplicates(spark):
    df = spark.createDataFrame(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)
    assert collect_sorted(
        last_per_key(df, ["a", "b"], ["time", "tie"], sift=True)
    ) == collect_sorted(EDGE_CASE_LATEST_ROWS)
    assert (
        collect_sorted(
            last_per_key(df.filter("time > 9"), ["a", "b"], ["time"], sift=True)
        )
        == []
    )


def test_aggregates_include_rows_dropped_by_prefilter(spark):
    df = spark.createDataFrame(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)
    aggregates = F.count("*").alias("rows"), F.min("time").alias("first")
    latest_df = last_per_key(df, ["a", "b"], ["time", "tie"], *aggregates, sift=True)
    assert latest_df.columns == [*df.columns, "rows", "first"]
    assert collect_sorted(latest_df) == collect_sorted(
        (*row, 3, min_time)
        for row, min_time in zip(EDGE_CASE_LATEST_ROWS, (1, 1, None, 2))
    )


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS key", "id")
    target_df = df.filter("id >= 2000")
    assert collect_sorted(bloom_prefilter(df, target_df)) == collect_sorted(target_df)
    assert (
        set(collect_sorted(target_df))
        < set(collect_sorted(bloom_prefilter(df, target_df, words=32)))
        < set(collect_sorted(df))
    )
