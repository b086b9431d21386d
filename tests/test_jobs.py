"""Batch job tests: idempotency, crash recovery, and incremental updates versus full rebuilds."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans import incremental
from quayside.plans.bronze import load_bronze, write_wide_table
from quayside.plans.gold import publish_hourly, publish_today, rebuild_gold
from quayside.plans.layers import LOAD_SCHEMA, Bronze, Gold, Silver
from quayside.plans.silver import import_silver, load_audit, load_silver, merge_batch
from quayside.schedule.integrated import integrate
from quayside.sources.inputs import SCHEMAS, read_inputs
from quayside.sources.tables import Table
from tests.compare import assert_same_rows, collect_sorted, collect_tuples

RUN_TIME = datetime(2026, 7, 2, 9, 30)
DAY = date(2026, 7, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_) -> None:
    raise SimulatedCrash


def table(spark, name: str, *rows: dict | tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def staged(
    spark, file_id: int, hour: str, column_names: list[str], *rows: list
) -> list[DataFrame]:
    file_entry = (
        file_id,
        f"terminal_1_x_20260702_{hour}.xls",
        "terminal_1",
        None,
        column_names,
    )
    numbered_rows = (
        (file_id, row_no, cells) for row_no, cells in enumerate(rows, start=1)
    )
    return [
        table(spark, "staged_files", file_entry),
        table(spark, "staged_rows", *numbered_rows),
    ]


def test_bronze_load_merges_schemas_and_is_idempotent(spark, tmp_path):
    bronze = Bronze(spark, str(tmp_path))
    first = staged(spark, 1, "10", ["ship (name)", "eta"], ["A", "noon"])
    second = staged(
        spark, 2, "11", ["ETA", "ship__name_", "row_hash"], ["dawn", "B", "#"]
    )
    invalid_hour = staged(spark, 3, "24", ["eta"], ["never"])
    for staged_dfs in (first, second, invalid_hour, first, invalid_hour):
        load_bronze(*staged_dfs, bronze, RUN_TIME)

    bronze_df = bronze.rows.read()
    suffixed_columns = sorted(
        name for name in bronze_df.columns if name.startswith(("ETA__", "row_hash__"))
    )
    assert collect_sorted(
        bronze_df.select(
            "ship__name_", "eta", *suffixed_columns, "data_row_number", "ingested_at"
        )
    ) == [
        ("A", "noon", None, None, "1", "2026-07-02 09:30:00"),
        ("B", None, "dawn", "#", "1", "2026-07-02 09:30:00"),
    ]
    assert {dtype for _, dtype in bronze_df.dtypes} == {"string"}
    assert collect_tuples(bronze.rejected.read().select("file_id", "reason")) == [
        ("3", "bad_stamp")
    ]


def test_wide_schemas_keep_one_column_per_header(spark, tmp_path):
    names = [f"h{index}" for index in range(2100)]
    bronze = Bronze(spark, str(tmp_path))
    wide_table = Table(spark, str(tmp_path / "wide"))
    for file_id, headers in enumerate((names[:2050], names[2040:])):
        load_bronze(
            *staged(spark, file_id, f"1{file_id}", headers, headers), bronze, RUN_TIME
        )
    write_wide_table(*staged(spark, 1, "10", names, names), wide_table)

    rows = sorted(
        bronze.rows.read().toArrow().to_pylist(), key=lambda row: row["file_id"]
    )
    assert [[row[name] for name in names] for row in rows] == [
        [*names[:2050], *[None] * 50],
        [*[None] * 2040, *names[2040:]],
    ]
    assert wide_table.read().toArrow().select(names).to_pylist() == [
        dict(zip(names, names))
    ]


def test_bronze_load_completes_partially_committed_append(spark, tmp_path):
    staged_dfs = staged(spark, 1, "10", ["a"], ["x"], ["y"], ["z"])
    complete = Bronze(spark, str(tmp_path / "whole"))
    partial = Bronze(spark, str(tmp_path / "half"))
    load_bronze(*staged_dfs, complete, RUN_TIME)
    partial.rows.append(complete.rows.read().filter("a = 'y'"))
    load_bronze(*staged_dfs, partial, RUN_TIME)
    assert_same_rows(partial.rows.read(), complete.rows.read())


def test_silver_load_is_idempotent_after_crash_between_writes(
    spark, tmp_path, monkeypatch
):
    bronze = Bronze(spark, str(tmp_path))
    silver = Silver(spark, str(tmp_path))
    config_dfs = (
        table(spark, "terminals", {"terminal_id": "terminal_1", "layout_id": "one"}),
        table(spark, "column_maps", ("one", "a", "berth"), ("one", "b", "eta")),
    )
    staged_dfs = staged(
        spark, 1, "10", ["a", "b"], ["B1", "2026-07-03 10:00"], ["B2", "soon"]
    )
    load_bronze(*staged_dfs, bronze, RUN_TIME)

    for failing_table in (silver.error_log, silver.loads):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(failing_table, "append", stop)
            load_silver(bronze, *config_dfs, silver, RUN_TIME)
    for run_time in (RUN_TIME, datetime(2026, 7, 2, 10, 30)):
        load_silver(bronze, *config_dfs, silver, run_time)

    assert collect_tuples(load_audit(bronze, silver)) == [
        ("1_20260702_10", "terminal_1", 1, 2, 2, 1)
    ]
    errors_df = silver.error_log.read().select(
        "bronze_row_id", "error_msg", "parsed_at"
    )
    assert collect_tuples(errors_df) == [
        ("brz_01_20260702_10_0002", "eta_format", RUN_TIME)
    ]


def test_merge_batch_creates_silver_and_empty_or_invalid_batch_leaves_it_unchanged(
    spark, tmp_path
):
    silver = Silver(spark, str(tmp_path))
    batch_df = table(
        spark, "silver_batch", {"snapshot_id": "1_20260701_09"}, {"snapshot_id": "odd"}
    )
    for incoming_df in (batch_df, batch_df, batch_df.limit(0)):
        merge_batch(incoming_df, silver)
    with pytest.raises(ValueError, match="snapshot_id"):
        merge_batch(
            batch_df.union(table(spark, "silver_batch", {"berth": "B1"})), silver
        )
    assert_same_rows(silver.rows.read().select(batch_df.columns), batch_df)


def test_publish_today_defaults_to_current_date(spark, tmp_path):
    calls_df = table(spark, "silver_schedule", {"route": "today"}, {"route": "later"})
    eta_date = F.expr("current_date() + if(route = 'today', 0, 2)")
    noon_eta = eta_date.cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    gold = Gold(spark, str(tmp_path))
    (published_row,) = publish_today(
        integrate(calls_df.withColumn("eta", noon_eta)), gold
    ).collect()
    assert published_row.gold_key.startswith("RT_today_")
    assert gold.today.read().first().created_at is not None


def test_interrupted_rebuild_is_not_resumed_incrementally(spark, tmp_path, monkeypatch):
    silver = Silver(spark, str(tmp_path))
    gold = Gold(spark, str(tmp_path))
    import_silver(
        table(spark, "silver_schedule", {"snapshot_id": "1_20260702_10"}), silver
    )
    silver.loads.append(
        spark.createDataFrame([("1_20260702_10", 1, RUN_TIME)], LOAD_SCHEMA)
    )
    gold.loads.append(silver.loads.read())
    monkeypatch.setattr(incremental, "rebuild_gold", stop)
    for full_refresh in (True, False):
        with pytest.raises(SimulatedCrash):
            incremental.refresh_gold(silver, gold, DAY, full_refresh)


@pytest.mark.parametrize("kind", ["corrections", "next hours"])
def test_gold_matches_full_rebuild_after_retrying_interrupted_batch(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    initial_df, batch_df = read_inputs(
        spark, awkward_dir, "silver_schedule", "silver_batch"
    )
    if kind == "next hours":
        new_snapshots_df = batch_df.join(initial_df, "snapshot_id", "left_anti")
        batch_df = new_snapshots_df.withColumn(
            "parsed_at", F.expr("parsed_at + INTERVAL 3 DAYS")
        )
    silver = Silver(spark, str(tmp_path))
    updated, rebuilt = (
        Gold(spark, str(tmp_path / name)) for name in ("updated", "rebuilt")
    )
    import_silver(initial_df, silver)
    rebuild_gold(silver.rows.read(), updated, DAY)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(updated.calls, "replace_keys", stop)
        incremental.apply_batch(batch_df, silver, updated, DAY)
    incremental.apply_batch(batch_df, silver, updated, DAY)

    orphan_file = Path(
        rebuilt.history.path, "eta_work_date=1999-01-01", "part-0.parquet"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_text("half a file")
    rebuild_gold(silver.rows.read(), rebuilt, DAY)
    for name, expected_table in rebuilt.published().items():
        actual_df = updated.published()[name].read()
        assert "created_at" in actual_df.columns
        columns = expected_table.read().drop("created_at").columns
        assert_same_rows(
            actual_df.select(columns), expected_table.read().select(columns)
        )
