"""Tests for reports that have no reference SQL, and cases with hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest

from quayside.functions.times import parse_time_with_fallback
from quayside.queries import silver, silver_sql
from quayside.reports.snapshots import compute_freshness
from tests import awkward_tables
from tests.compare import assert_same_rows, collect_sorted, connect_duckdb


def test_freshness_ignores_loads_after_as_of_time(spark):
    def at_hour(hour: int) -> datetime:
        return datetime(2026, 7, 1, hour)

    load_hours = [("a", 6, 8), ("a", 9, 13), ("a", 14, 14), ("b", 13, 13)]
    loads = [
        (terminal, at_hour(published), at_hour(loaded))
        for terminal, published, loaded in load_hours
    ]
    schema = "terminal_id string, snapshot_time timestamp_ntz, parsed_at timestamp_ntz"
    df = spark.createDataFrame(loads, schema)
    assert collect_sorted(
        compute_freshness(df, df.select("terminal_id").distinct(), at_hour(12))
    ) == [
        ("a", at_hour(6), 6.0, 1, 1, 2.0, 2.0),
        ("b", None, None, 0, 0, None, None),
    ]


def test_validation_findings_include_source_file_header_and_raw_value(spark, tmp_path):
    column_map = {"Due (local)": "eta", "Off": "etd", "Off, revised": "etd"}
    staged_file = {
        "file_id": 1,
        "file_name": "a.xls",
        "terminal_id": "t",
        "column_names": list(column_map),
    }
    tables = {
        "terminals": [{"terminal_id": "t", "layout_id": "one"}],
        "column_maps": [
            {"layout_id": "one", "raw_name": raw, "std_name": std}
            for raw, std in column_map.items()
        ],
        "staged_files": [staged_file],
        "staged_rows": [{"file_id": 1, "row_no": 4, "cells": ["nan", " soon\t", ""]}],
    }
    awkward_tables.write_tables(tmp_path, tables)
    assert collect_sorted(silver.validation_findings(spark, str(tmp_path))) == [
        (1, 4, "t", "eta_missing", "eta", "nan", "a.xls", "Due (local)"),
        (1, 4, "t", "etd_format", "etd", " soon\t", "a.xls", "Off"),
        (1, 4, "t", "no_berth_or_vessel", "vessel_name", None, "a.xls", None),
    ]


def test_fallback_time_formats_require_full_match_and_valid_timestamp(spark):
    cases = {
        "(02.07.2026 09:05)": datetime(2026, 7, 2, 9, 5),
        "2026/07/02": datetime(2026, 7, 2),
        "2026-7-2 9:05": datetime(2026, 7, 2, 9, 5),
        **dict.fromkeys(
            ["(02x07.2026 09:05)", "(02.07.2026 24:00)", "2026/7/2", "2026/07/02\n"]
        ),
        **dict.fromkeys(["2026/02/30", "0000/01/01", None]),
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    parsed_col = parse_time_with_fallback("text", ["(dd.MM.yyyy HH:mm)", "yyyy/MM/dd"])
    assert dict(df.select("text", parsed_col).collect()) == cases
    with pytest.raises(ValueError, match="lacks"):
        parse_time_with_fallback("text", ["HH:mm"])


def test_reprocessing_matches_sql_with_fallback_time_formats(spark, medium_dir):
    date_regex = r"\d{4}-\d\d-\d\d"
    time_regex = r"([01]\d|2[0-3]):\d\d"
    slash_date_regex = date_regex.replace("-", "/")
    fallback_regex = rf"{date_regex}T{time_regex}|{slash_date_regex}|\({date_regex} {time_regex}(:\d\d)?\)|\({slash_date_regex} {time_regex}\)|"
    formats = (
        "'%Y-%m-%dT%H:%M', '%Y/%m/%d', '(%Y-%m-%d %H:%M)', '(%Y-%m-%d %H:%M:%S)', "
        "'(%Y/%m/%d %H:%M)', '%Y-%m-%d'"
    )
    extended_sql = silver_sql.BRONZE_TO_SILVER.replace("'%Y-%m-%d'", formats)
    extended_sql = extended_sql.replace(
        r"'\d{4}-", rf"'{fallback_regex}\d{{4}}-"
    ).replace("09:30:00", "12:00:00")
    timestamp_count_sql = "list_count([eta, etd, closing])"
    baseline_sql = f"""
        SELECT DISTINCT bronze_row_id, row_hash, error_msg AS prev_error_msg, {timestamp_count_sql} AS prev_times
        FROM ({silver_sql.BRONZE_TO_SILVER})"""
    joined = connect_duckdb(medium_dir).sql(
        f"SELECT *, {timestamp_count_sql} - prev_times AS times_recovered"
        f" FROM ({extended_sql}) NATURAL JOIN ({baseline_sql})"
    )
    actual = silver.silver_reprocessing(spark, medium_dir)
    expected = joined.select(*actual.columns).to_arrow_table()
    assert any(expected["times_recovered"].to_pylist())
    assert_same_rows(actual, expected)
