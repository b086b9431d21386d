"""Tests for physical plan properties that determine performance on large tables."""

from __future__ import annotations

import dataclasses
import re
from datetime import date

from quayside.functions.times import timestamp_ntz_literal
from quayside.operators import ordered, slices
from quayside.operators.slices import (
    MAX_SLICES,
    MIN_SLICE_ROWS_SETTING,
    SliceBoundaries,
    find_cuts,
)
from quayside.plans.gold import publish_integrated
from quayside.plans.layers import Gold
from quayside.queries import changes, dashboard, quality, silver
from quayside.queries.defaults import STAGED_RUN_TIME, load_integrated_schedule
from quayside.schedule.changes import build_change_history
from quayside.schedule.integrated import get_day_schedule
from quayside.schedule.lineage import LINEAGE_COLUMNS
from quayside.schedule.mapping import map_bronze_rows
from quayside.schedule.standard import silver_rows
from quayside.sources.inputs import read_input, read_inputs
from tests.compare import get_physical_plan


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_change_history_uses_one_shuffle_and_one_window(spark, small_dir):
    plan = get_physical_plan(
        build_change_history(load_integrated_schedule(spark, small_dir))
    )
    assert [count(name, plan) for name in ("Scan parquet", "Exchange", "Window")] == [
        1,
        1,
        1,
    ]


def test_plan_with_max_slices_stays_small_and_within_jit_limit(
    spark, awkward_dir, monkeypatch, capsys
):
    def find_cuts_with_max_count(*args) -> SliceBoundaries:
        return dataclasses.replace(find_cuts(*args), count=MAX_SLICES)

    monkeypatch.setattr(ordered, "find_cuts", find_cuts_with_max_count)
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "20")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    history_df = build_change_history(load_integrated_schedule(session, awkward_dir))

    assert MAX_SLICES.bit_length() < get_physical_plan(history_df).count("_cuts") < 200
    history_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_bronze_to_silver_avoids_row_shuffle_and_python_udfs(spark, small_dir):
    bronze_df = spark.range(10**12).selectExpr(
        *(f"string(id) AS {name}" for name in LINEAGE_COLUMNS)
    )
    config_dfs = read_inputs(spark, small_dir, "terminals", "column_maps")
    deliveries_df = spark.sql(
        "VALUES ('1', '1', 'terminal_1', array('col_1'))"
        " AS one(snapshot_id, file_hash, terminal_id, column_names)"
    )
    mapped_df = map_bronze_rows(deliveries_df, bronze_df, *config_dfs)
    plan = get_physical_plan(
        silver_rows(mapped_df, timestamp_ntz_literal(STAGED_RUN_TIME))
    )
    assert count("BroadcastHashJoin", plan) == count(r"\w*Join", plan) == 1
    assert count("Exchange", plan) == plan.count(
        "hashpartitioning(layout_id"
    ), "only the maps move"
    post_join_plan = plan.rpartition(") BroadcastHashJoin")[2]
    assert (
        "column_names" not in post_join_plan
    ), "headings are matched once per delivery"
    assert "Python" not in plan and "Arrow" not in plan


def test_staged_rows_join_small_manifest_without_sort_merge_join(spark, small_dir):
    assert (
        count(
            "SortMergeJoin",
            get_physical_plan(silver.silver_validation(spark, small_dir)),
        )
        == 0
    )


def test_day_filter_is_pushed_down_to_silver_as_eta_range(spark, small_dir):
    plan = get_physical_plan(dashboard.top_vessels_by_workload(spark, small_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: .*\(eta.*", plan)
    assert "GreaterThanOrEqual(eta,2026-07-01T06:00)" in pushed_filters
    assert "LessThan(eta,2026-07-02T06:00)" in pushed_filters


def test_dashboard_counts_do_not_rescan_silver(spark, small_dir):
    assert (
        count(
            "Scan parquet",
            get_physical_plan(dashboard.dashboard_counts(spark, small_dir)),
        )
        == 0
    )


def test_day_schedule_uses_partition_pruning(spark, small_dir, tmp_path):
    silver_df = read_input(spark, small_dir, "silver_schedule")
    published_df = publish_integrated(silver_df, Gold(spark, str(tmp_path)))
    plan = get_physical_plan(get_day_schedule(published_df, date(2026, 7, 1)))
    assert re.search("PartitionFilters: .*2026-07-01", plan)


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    expected_filters = {
        quality.missing_identity_by_terminal: "EqualTo(error_msg,no_berth_or_vessel)",
        changes.schedule_as_of: "LessThanOrEqual(snapshot_time,",
        silver.error_records: "EqualTo(is_valid,",
    }
    for query, predicate in expected_filters.items():
        assert predicate in get_physical_plan(query(spark, small_dir))


def test_with_previous_scales_partitions_with_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    df = session.range(1_000_000).selectExpr("id % 1000 AS key", "id")
    lagged_df = ordered.with_previous(df, ["key"], ["id"], ["id"])
    correct_df = lagged_df.filter("if(is_first, id < 1000, prev_id = id - 1000)")
    partition_counts_df = (
        correct_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = dict(partition_counts_df.collect()).values()
    assert sum(sizes) == 1_000_000 and max(sizes) <= slices.ROWS_PER_SORT
