"""Tests that streaming jobs reach the same final state regardless of row order or crashes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.queries import streams_sql
from quayside.sources.inputs import read_input, read_inputs
from quayside.streaming.ingest import LandingIngest, LandingToAlerts, StagedValidation
from quayside.streaming.job import StreamJob
from quayside.streaming.monitors import (
    ChangeAlerts,
    LiveSchedule,
    LiveWorkload,
    SnapshotQuality,
)
from tests.compare import assert_same_rows, connect_duckdb, collect_tuples


def run_with_crash_recovery(
    job: StreamJob, first_batch_df: DataFrame, second_batch_df: DataFrame
) -> DataFrame:
    """Run two batches, crash between the second's write and checkpoint commit, then restart."""
    input_dir = f"{job.folder}/inbox"
    original_process = job.process

    def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        original_process(batch_df, batch_id)
        raise RuntimeError("killed")

    first_batch_df.write.parquet(input_dir)
    job.start(input_dir).awaitTermination()
    second_batch_df.write.parquet(input_dir, mode="append")
    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="killed"):
        job.start(input_dir).awaitTermination()
    job.process = original_process
    job.start(input_dir).awaitTermination()
    return job.result()


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "kind, statement",
    [
        pytest.param(LiveSchedule, streams_sql.STREAM_LATEST_SCHEDULE, id="schedule"),
        pytest.param(LiveWorkload, streams_sql.STREAM_HOURLY_WORKLOAD, id="workload"),
        pytest.param(
            SnapshotQuality, streams_sql.STREAM_SNAPSHOT_QUALITY, id="quality"
        ),
    ],
)
def test_streams_handle_out_of_order_and_duplicate_rows(
    spark, awkward_dir, tmp_path, kind, statement
):
    df = read_input(spark, awkward_dir, "silver_schedule")
    bucket = F.pmod(F.hash("bronze_row_id", "row_hash"), 3)
    job = kind(spark, str(tmp_path))
    assert_matches_sql(
        run_with_crash_recovery(job, df[bucket < 2], df[bucket > 0]),
        awkward_dir,
        statement,
    )


def test_change_alerts_are_emitted_exactly_once(spark, awkward_dir, tmp_path):
    df = read_input(spark, awkward_dir, "silver_schedule")
    before_cutoff = F.expr("parsed_at < TIMESTAMP_NTZ '2026-06-30 00:00:00'")
    alerts_df = run_with_crash_recovery(
        ChangeAlerts(spark, str(tmp_path)), df[before_cutoff], df[~before_cutoff]
    )
    assert_matches_sql(alerts_df, awkward_dir, streams_sql.STREAM_CHANGE_ALERTS)


@pytest.mark.parametrize("first", ["parsed_at >= '2026-06-30'", "snapshot_id > '2'"])
def test_change_alerts_reject_out_of_order_batch(spark, awkward_dir, tmp_path, first):
    df = read_input(spark, awkward_dir, "silver_schedule")
    if "parsed_at" not in first:
        df = df.withColumn("parsed_at", F.expr("TIMESTAMP_NTZ '2026-06-30 00:00:00'"))
    job = ChangeAlerts(spark, str(tmp_path))
    job.process(job.prepare(df.filter(first)), 0)
    alerts_before = job.result().toArrow()
    with pytest.raises(ValueError, match="out of order"):
        job.process(job.prepare(df.filter(f"NOT ({first})")), 1)
    assert_same_rows(job.result(), alerts_before)


def test_staged_rows_are_written_exactly_once(spark, small_dir, tmp_path):
    staged_df = read_input(spark, small_dir, "staged_rows")
    lookup_dfs = read_inputs(
        spark, small_dir, "staged_files", "terminals", "column_maps"
    )
    job = StagedValidation(spark, str(tmp_path), *lookup_dfs)
    totals_df = run_with_crash_recovery(
        job, staged_df.filter("row_no > 3"), staged_df.filter("row_no <= 3")
    )
    assert_matches_sql(totals_df, small_dir, streams_sql.STREAM_STAGED_VALIDATION)


def test_landing_files_are_ingested_exactly_once(spark, small_dir, tmp_path):
    files_df, terminals_df = read_inputs(spark, small_dir, "landing_files", "terminals")
    job = LandingIngest(spark, str(tmp_path), terminals_df)
    in_first_batch = F.hash("file_name") > 0
    ledger_df = run_with_crash_recovery(
        job, files_df[in_first_batch], files_df[~in_first_batch]
    )
    assert collect_tuples(
        ledger_df.agg(F.count("*"), F.count_distinct("file_name"), F.sum("row_count"))
    ) == [(files_df.count(), files_df.count(), job.rows.read().count())]


def test_chained_streams_match_end_to_end_job(spark, small_dir, tmp_path):
    files_df, *config_dfs = read_inputs(
        spark, small_dir, "landing_files", "terminals", "column_maps"
    )
    files_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    end_to_end_job = LandingToAlerts(spark, str(tmp_path / "at_once"), *config_dfs)
    end_to_end_job.start(input_dir).awaitTermination()

    staged_df = end_to_end_job.rows.read().select(
        "file_id", "file_name", "terminal_id", "column_names"
    )
    landed_files_df = files_df.withColumnRenamed("modified_at", "staged_at")
    manifest_df = staged_df.distinct().join(landed_files_df, "file_name")
    validation_job = StagedValidation(
        spark, str(tmp_path / "validation"), manifest_df, *config_dfs
    )
    validation_job.start(end_to_end_job.rows.path).awaitTermination()
    alerts_job = ChangeAlerts(spark, str(tmp_path / "alerts"))
    alerts_job.start(validation_job.typed.silver.path).awaitTermination()
    assert not alerts_job.result().isEmpty()
    assert_same_rows(alerts_job.result(), end_to_end_job.result())
