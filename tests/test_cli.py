"""CLI tests using synthetic files that arrive hourly."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.cli import main
from quayside.plans.hourly_run import Warehouse
from quayside.plans.layers import MONTH_SLOTS
from tests import awkward_tables, documents
from tests.compare import collect_sorted, collect_tuples

FIELDS = ("berth", "vessel_name", "eta", "etd", "_workload")
ALDER = ["B1", "ALDER", "2026-07-02 10:00", "2026-07-02 12:00", "100/100/0"]
BIRCH = ["B2", "BIRCH", "2026/07/02 20:00", "2026/07/02 21:00", "1,000/0/0"]
DELAYED_CALL_ROW = ["B1", "ALDER", "2026-07-02 15:00", "2026-07-02 16:00", "100/100/0"]


@pytest.fixture
def inputs(spark, tmp_path) -> Path:
    terminal = {
        "terminal_id": "terminal_1",
        "layout_id": "plain",
        "header_mode": "no_header",
    }
    column_maps = [
        {"layout_id": "plain", "raw_name": f"col_{position}", "std_name": field}
        for position, field in enumerate(FIELDS, start=1)
    ]
    awkward_tables.write_tables(
        tmp_path, {"terminals": [terminal], "column_maps": column_maps}
    )
    (tmp_path / "landing").mkdir()
    return tmp_path


def write_landing_file(input_dir: Path, hour: int, *calls: list[str]) -> None:
    file_name = f"terminal_1_schedule_20260702_{hour:02d}.xlsx"
    (input_dir / "landing" / file_name).write_bytes(documents.workbook(calls))


def test_hourly_runs_track_call_changes_and_match_full_rebuild(spark, inputs, capsys):
    common_args = [f"--warehouse={inputs}/warehouse", "--day=2026-07-02"]
    run_args = [
        "run",
        f"--landing={inputs}/landing",
        f"--inputs={inputs}",
        *common_args,
    ]
    gold = Warehouse(spark, f"{inputs}/warehouse").gold

    def collect_gold_tables() -> list[list[tuple]]:
        dfs = (table.read().drop("created_at") for table in gold.published().values())
        return [collect_sorted(df.select(sorted(df.columns))) for df in dfs]

    write_landing_file(inputs, 7, ALDER, BIRCH)
    main([*run_args, "--run-time=2026-07-02T07:30"])
    assert "new_schedule" in capsys.readouterr().out

    history_files = set(Path(gold.history.path).rglob("*.parquet"))
    write_landing_file(inputs, 8, DELAYED_CALL_ROW, BIRCH)
    main([*run_args, "--run-time=2026-07-02T08:30"])
    assert history_files < set(
        Path(gold.history.path).rglob("*.parquet")
    ), "only appended to"
    report = capsys.readouterr().out
    assert "ETA_change" in report and "new_schedule" not in report
    hourly_df = gold.hourly.read().select(
        "work_hour_of_day", "estimated_hourly_workload"
    )
    assert collect_sorted(hourly_df) == [
        (15, 200.0),
        (16, 200.0),
        (20, 1000.0),
        (21, 1000.0),
    ]

    main([*run_args, "--run-time=2026-07-02T08:30"])
    assert capsys.readouterr().out == report
    incremental_results = collect_gold_tables()
    main(["gold", *common_args])
    assert collect_gold_tables() == incremental_results


def test_hourly_run_reads_only_affected_partitions(spark, inputs):
    warehouse = inputs / "warehouse"
    run_args = [
        "run",
        f"--landing={inputs}/landing",
        f"--inputs={inputs}",
        f"--warehouse={warehouse}",
    ]
    may_call = [cell.replace("-07-", "-05-") for cell in ALDER]
    old_file = inputs / "landing" / "terminal_1_schedule_20260502_07.xlsx"
    old_file.write_bytes(documents.workbook([may_call]))
    write_landing_file(inputs, 7, ALDER, BIRCH)
    main([*run_args, "--run-time=2026-07-02T07:30", "--day=2026-07-02"])
    main(["catalog", f"--warehouse={warehouse}"])
    other_session = spark.newSession()
    assert other_session.table("gold.gold_schedule_change_history").count() == 3

    # Corrupt the May partitions so that the run fails if it reads any of them.
    month_slot = (2026 * 12 + 5) % MONTH_SLOTS
    partition_values = ("2026-05-02", month_slot)
    may_files = [
        file
        for value in partition_values
        for file in warehouse.glob(f"*/*/*={value}/*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in may_files}
    assert len({file.parent.parent for file in may_files}) == 7
    for file in may_files:
        file.write_text("no Parquet")
    write_landing_file(inputs, 8, DELAYED_CALL_ROW, BIRCH)
    redelivered_file = inputs / "landing" / "terminal_1_resent_20260702_07.xlsx"
    redelivered_file.write_bytes(documents.workbook([BIRCH]))
    main([*run_args, "--run-time=2026-07-02T08:30", "--day=2026-07-02"])

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert Warehouse(spark, str(warehouse)).staging.manifest().count() == 2
    change_counts_df = (
        other_session.table("gold.gold_schedule_change_history")
        .groupBy("change_detail")
        .count()
    )
    assert collect_sorted(change_counts_df) == [("ETA_change", 1), ("new_schedule", 3)]
    assert other_session.table("bronze.bronze_berth_schedule").count() == 6


def test_dashboard_uses_current_time_unless_overridden(spark, inputs):
    common_args = [f"--inputs={inputs}", f"--warehouse={inputs}/warehouse"]
    eta_and_etd = (
        f"{datetime.now() + timedelta(days=days):%Y-%m-%d %H:%M}" for days in (-2, 2)
    )
    write_landing_file(inputs, 7, ALDER, ["B3", "CEDAR", *eta_and_etd, "10/0/0"])
    main(["run", f"--landing={inputs}/landing", *common_args])

    as_of_args = ["--day=2026-07-02", "--now=2026-07-02T09"]
    for time_args, expected in (([], (0, 1, 0)), (as_of_args, (1, 0, 1))):
        main(["dashboard", *common_args, *time_args])
        counts_df = spark.read.parquet(f"{inputs}/warehouse/screens/dashboard_counts")
        assert collect_tuples(
            counts_df.select("due_today", "alongside_now", "due_within_2h")
        ) == [expected]


def test_reprocess_with_extra_timestamp_formats_updates_silver_and_error_log(
    spark, inputs
):
    common_args = [f"--inputs={inputs}", f"--warehouse={inputs}/warehouse"]
    write_landing_file(
        inputs,
        7,
        ["B1", "ALDER", "2026-07-02T10:00"],
        ["B2", "BIRCH", "2026-02-30T10:00"],
    )
    main(["stage", f"--landing={inputs}/landing", *common_args])
    main(["load", *common_args])
    silver = Warehouse(spark, f"{inputs}/warehouse").silver
    assert silver.error_log.read().count() == 2

    main(["reprocess", *common_args, "--time-forms", "dd.MM.yyyy", "yyyy-MM-ddTHH:mm"])
    actual = collect_sorted(silver.rows.read().select("berth", "eta"))
    assert actual == [("B1", datetime(2026, 7, 2, 10)), ("B2", None)]
    assert collect_tuples(silver.error_log.read().select("source_row_number")) == [
        ("2",)
    ]


def test_jobs_can_run_individually(spark, inputs, capsys):
    common_args = [f"--inputs={inputs}", f"--warehouse={inputs}/warehouse"]
    write_landing_file(inputs, 7, ALDER)
    (inputs / "landing" / "stray.xml").write_text("<a/>")
    main(["stage", f"--landing={inputs}/landing", *common_args])
    assert "no_terminal" in capsys.readouterr().out

    main(["load", *common_args])
    silver_table = Warehouse(spark, f"{inputs}/warehouse").silver.rows
    assert collect_tuples(
        silver_table.read().select("vessel_name", "total_workload")
    ) == [("ALDER", 200)]
    with pytest.raises(SystemExit, match="already exists"):
        main(["seed", f"--rows={inputs}/silver_schedule.parquet", common_args[1]])


def test_externally_staged_files_can_be_loaded_and_queried(inputs, capsys):
    tables = {
        "a+b 100%": pa.table(
            {"col_2": ["ALDER", None], "No.": [1, 2], "col_1": ["B1", "B2"]}
        ),
        "plain": pa.table({"col_1": ["B3"], "col_2": ["BIRCH"]}),
        "unlisted": pa.table({"col_1": ["B4"]}),
    }
    for name, table in tables.items():
        pq.write_table(table, inputs / "landing" / f"{name}.parquet")
    entries = [
        {
            "file": f"terminal_1_{name}_20260702_07.xls",
            "parquet_file": f"{name}.parquet",
            "terminal_no": 1,
            "columns": table.column_names,
        }
        for name, table in list(tables.items())[:2]
    ]
    (inputs / "landing" / "manifest.json").write_text(
        json.dumps({"entries": entries}, indent=2)
    )

    warehouse_arg = f"--warehouse={inputs}/warehouse"
    main(["load", f"--staged={inputs}/landing", f"--inputs={inputs}", warehouse_arg])
    statement = """
        SELECT concat(s.source_row_number, berth, raw_row_json)
        FROM silver_schedule s JOIN bronze_schedule USING (row_hash)
    """
    main(["sql", warehouse_arg, f"--statement={statement}"])
    assert sorted(re.findall(r"\dB.*}", capsys.readouterr().out)) == [
        '1B1{"col_2": "ALDER", "No.": "1", "col_1": "B1"}',
        '1B3{"col_1": "B3", "col_2": "BIRCH"}',
        '2B2{"col_2": null, "No.": "2", "col_1": "B2"}',
    ]


def test_landing_stream_ingests_each_file_once_across_restarts(inputs, capsys):
    common_args = [
        f"--inbox={inputs}/landing",
        f"--inputs={inputs}",
        f"--warehouse={inputs}/warehouse",
    ]
    for hour in (7, 8):
        write_landing_file(inputs, hour, ALDER)
        main(["stream", "--job=landing", *common_args])
        assert capsys.readouterr().out.count("|loaded|") == hour - 6


def test_live_stream_emits_alerts_and_records_empty_files_once(spark, inputs, capsys):
    common_args = [
        f"--inbox={inputs}/landing",
        f"--inputs={inputs}",
        f"--warehouse={inputs}/warehouse",
    ]
    (inputs / "landing" / "terminal_1_a+b_20260702_06.xls").touch()
    main(["stream", "--job=live", *common_args])
    write_landing_file(inputs, 7, ALDER)
    write_landing_file(inputs, 8, DELAYED_CALL_ROW)
    main(["stream", "--job=live", *common_args])
    assert capsys.readouterr().out.count("ETA_change") == 1
    ledger_df = spark.read.parquet(f"{inputs}/warehouse/streams/live/ledger")
    assert collect_sorted(ledger_df.select("batch_id", "status")) == [
        (0, "unreadable"),
        *[(1, "loaded")] * 2,
    ]


def test_publish_requires_jdbc_url(spark, tmp_path):
    with pytest.raises(SystemExit, match="jdbc.url"):
        main(["publish", f"--warehouse={tmp_path}"])


def test_query_writes_full_result_and_fails_if_output_exists(
    spark, small_dir, tmp_path
):
    output_path = f"{tmp_path}/out"
    command = [
        "query",
        "--name=validity_counts",
        f"--inputs={small_dir}",
        f"--output={output_path}",
    ]
    main(command)
    total, valid, invalid = spark.read.parquet(output_path).first()
    assert total == valid + invalid > 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)
