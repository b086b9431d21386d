"""Edge-case tests for column expressions. All test data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quayside.functions import counts, file_names, keys, raw_json, text, times
from quayside.schedule.integrated import integrate
from quayside.schedule.lineage import LINEAGE_COLUMNS, with_raw_cells
from quayside.schedule.standard import with_types
from quayside.sources.inputs import SCHEMAS
from tests.compare import collect_tuples


def assert_expression_results(
    spark: SparkSession, expression: Column, cases: dict, input_type: str = "string"
) -> None:
    """Check ``expression`` against ``cases``, a map of column ``x`` values to expected results."""
    df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
    assert dict(collect_tuples(df.select("x", expression))) == cases


def test_terminal_number_uses_first_match_in_file_name(spark):
    cases = {
        "terminal_007_x_terminal_8_.xls": 7,
        "old_terminal_0_a.xml": 0,
        "Terminal_1_a.xls": None,
        "terminal_١_a.xls": None,
        "terminal_12.xls": None,
        f"terminal_{2**63}_a.xls": None,
    }
    assert_expression_results(spark, file_names.terminal_no("x"), cases)


def test_snapshot_time_requires_valid_date_and_hour(spark):
    cases = {
        "terminal_1_schedule_20260626_10.xls": datetime(2026, 6, 26, 10),
        "t_20260308_02.XLSX": datetime(2026, 3, 8, 2),
        "t_20240229_00.xml": datetime(2024, 2, 29),
        "t_20260229_00.xml": None,
        "t_20260626_24.xls": None,
        "t_20260626_1.xls": None,
        "t_120260626_10.xls": None,
        "t_00000101_10.xls": None,
        "t_20260626_10 (1).xls": None,
    }
    assert_expression_results(spark, file_names.snapshot_time("x"), cases)


def test_snapshot_date_is_parsed_from_snapshot_id(spark):
    cases = {
        "3_20260702_10": date(2026, 7, 2),
        "3_20260231_10": None,
        "other": None,
        "": None,
    }
    assert_expression_results(spark, file_names.snapshot_date("x"), cases)


def test_schedule_extensions_are_case_insensitive(spark):
    cases = {
        "a.XLSX": True,
        "a.b.Xml": True,
        "xls": False,
        "a.xls.tmp": False,
        "a.xls\n": False,
    }
    assert_expression_results(spark, file_names.is_schedule_file("x"), cases)


def test_clean_cells_trims_whitespace_and_converts_null_tokens(spark):
    cases = {
        "　a  b\xa0\t": "a  b",
        " nan ": None,
        "NaN": "NaN",
        "<NA>": None,
        "\n": None,
    }
    assert_expression_results(spark, text.clean_cells(F.array("x"))[0], cases)


def test_headers_are_sanitized_to_valid_column_names(spark):
    assert_expression_results(
        spark,
        text.clean_name("x"),
        {"a (b)\n{c};=\t": "a__b___c____", "S/H.x": "S/H.x"},
    )


def test_zero_pad_does_not_truncate(spark):
    assert_expression_results(
        spark, text.zero_pad("x", 4), {7: "0007", 123456: "123456"}, "int"
    )


def test_parse_count_accepts_only_32_bit_integers(spark):
    cases = {
        "1,204": 1204,
        "+3": 3,
        "-5": -5,
        "12.0": None,
        "1 204": None,
        "2147483648": None,
    }
    assert_expression_results(spark, counts.parse_count("x"), cases)


def test_compound_workload_is_split_and_overrides_individual_counts(spark):
    cases = {
        "1,015 /960 / 12": (1015, 960, 12),
        "310//6": (310, 6, None),
        "-4/20/0": (None, 20, 0),
        "1／2｜3|4": (1, 2, 3),
        "/": (None, None, None),
        None: (9, 9, 9),
    }
    raw_df = spark.createDataFrame(
        [(cell,) for cell in cases], "cell string"
    ).withColumns(
        dict.fromkeys((*counts.COUNT_FIELDS, "eta", "etd", "closing"), F.lit("9"))
    )
    typed_df = with_types(raw_df.withColumn("workload", F.col("cell")))
    assert {
        row[0]: row[1:]
        for row in collect_tuples(typed_df.select("cell", *counts.COUNT_FIELDS))
    } == cases


def test_parse_time_accepts_only_supported_formats(spark):
    cases = {
        "2026-6-5 9:05": datetime(2026, 6, 5, 9, 5),
        "2026-06-05 09:05:59": datetime(2026, 6, 5, 9, 5, 59),
        "2026-06-05": datetime(2026, 6, 5),
        "2026/03/08 02:30": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            ("2026/06/05", "2026", "10:00", "2026-06-31", "2026-06-05 24:00")
        ),
        **dict.fromkeys(("0000-01-01", "2026-06-05T09:05", "2026-06-05 09:05\n")),
    }
    assert_expression_results(spark, times.parse_time("x"), cases)


def test_work_date_rolls_over_at_6am(spark):
    cases = {
        datetime(2026, 3, 8, 5, 59, 59): date(2026, 3, 7),
        datetime(2026, 3, 8, 6): date(2026, 3, 8),
        datetime(2026, 1, 1): date(2025, 12, 31),
        None: None,
    }
    assert_expression_results(spark, times.work_date("x"), cases, "timestamp_ntz")


def test_hour_number_ignores_dst_transitions(spark):
    hours = ((2026, 3, 8, 2), (2026, 11, 1, 1), (1969, 1, 1, 0))
    timestamps = [datetime(*hour, minute=30) for hour in hours]
    cases = {ts: ts.replace(minute=0) for ts in timestamps}
    assert_expression_results(
        spark, times.hour_start(times.hour_number("x")), cases, "timestamp_ntz"
    )


def test_durations_round_half_away_from_zero(spark):
    start = times.timestamp_ntz_literal(datetime(2026, 3, 8))
    duration = times.rounded_duration(
        start, start + F.make_dt_interval(secs="x"), times.SECONDS_PER_HOUR
    )
    assert_expression_results(
        spark,
        duration,
        {17: 0.0, 18: 0.01, -18: -0.01, 3618: 1.01, 86400: 24.0, None: None},
        "int",
    )


def test_json_serialization_matches_python_and_pandas(spark):
    rng = random.Random(1)
    fragments = [
        *map(chr, range(40)),
        *"\\/nv,:{}[]한😀\x7f",
        "\\u001F",
        '","v":',
        '},{"n":',
        "null",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    records = [{"v": "n", "n": None}, {}]
    records += (
        {
            f"{generate_text().replace(chr(0), '')}{index}": generate_text() or None
            for index in range(4)
        }
        for _ in range(500)
    )
    df = spark.createDataFrame(
        [(list(record), list(record.values())) for record in records],
        "names array<string>, cells array<string>",
    )
    spaced_json = raw_json.to_spaced_json("names", "cells")
    compact_json = raw_json.to_compact_json("names", "cells")
    assert collect_tuples(df.select(spaced_json, compact_json)) == [
        (
            json.dumps(record, ensure_ascii=False),
            pd.Series(record).to_json(force_ascii=False),
        )
        for record in records
    ]


def test_raw_json_round_trips_with_duplicate_headers(spark):
    names = ["b", "a", "b", ""]
    cells = ["1", None, '"\x1f', " "]
    df = spark.createDataFrame([(names, cells)], "n array<string>, c array<string>")
    serialized_df = df.withColumns(
        dict.fromkeys(LINEAGE_COLUMNS, raw_json.to_spaced_json("n", "c"))
    )
    assert collect_tuples(
        with_raw_cells(serialized_df).select("column_names", "cells")
    ) == [(names, cells)]


def test_keys_fall_back_in_priority_order(spark):
    eta = datetime(2026, 7, 3, 5)
    rows = [
        {"mother_vessel": " A-1 ", "vessel_name": "B", "sun_vessel": "C", "eta": eta},
        {"mother_vessel": "  ", "vessel_name": "\tB", "eta": eta},
        {"sun_vessel": "C", "route": "D"},
        {"route": "D", "carrier": "E"},
        {"carrier": "E", "loading": -2},
        {"discharge": 5},
    ]
    silver_df = spark.createDataFrame(
        [{"terminal_id": "t", **row} for row in rows], SCHEMAS["silver_schedule"]
    )
    columns = ("gold_key", "gold_key_type", "business_key", keys.display_name())
    assert collect_tuples(integrate(silver_df).select(*columns)) == [
        ("MV_A-1_2026-07-02", "mother_vessel", "t_ A-1 _C_2026-07-02", "B"),
        ("VN_\tB_2026-07-02", "vessel_name", "t_  _2026-07-02", "\tB"),
        ("SV_C_UNKNOWN_DATE", "sun_vessel", "t_C", "C"),
        ("RT_D_UNKNOWN_DATE", "route", "t", "미확인 선박(E)"),
        ("WEAK_E_0_-2_UNKNOWN_DATE", "weak_carrier_workload", "t", "미확인 선박(E)"),
        ("UNKNOWN_5_0_UNKNOWN_DATE", "unknown", "t", "미확인 선박(UNKNOWN)"),
    ]


def test_string_timestamps_are_parsed_or_set_to_null(spark):
    row = {"eta": "2026-07-01T08:00:00.5", "etd": "2026/07/01 20:00", "closing": "soon"}
    string_schema = SCHEMAS["silver_schedule"].replace("timestamp_ntz", "string")
    integrated_df = integrate(spark.createDataFrame([row], string_schema))
    assert collect_tuples(
        integrated_df.select("eta_work_date", "stay_hours", "closing")
    ) == [(date(2026, 7, 1), 12.0, None)]
