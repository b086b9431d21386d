"""Decoding and staging tests using synthetic files, some of them deliberately corrupted."""

from __future__ import annotations

import json
import random
import re
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from quayside.plans.staging import Staging, stage_files
from quayside.queries import landing, silver_sql, streams, streams_sql
from quayside.schedule.headers import extract_data_rows, validate_files
from quayside.sources import decoders
from quayside.sources.landing import decode_rows
from tests import awkward_tables, documents
from tests.compare import (
    assert_same_rows,
    collect_sorted,
    connect_duckdb,
    collect_tuples,
)
from tests.landing_by_hand import LandedFile, read_landing


@pytest.fixture(scope="module")
def landed(medium_dir) -> list[LandedFile]:
    return read_landing(medium_dir)


def enumerate_rows(rows: list | None) -> enumerate:
    return enumerate(rows or [], start=1)


def filled(grid: decoders.Grid) -> list[list]:
    height, width = grid.size()
    return [row + [None] * (width - len(row)) for row in map(grid.row, range(height))]


@pytest.mark.parametrize("seed", range(20))
def test_grid_round_trips_in_every_format(seed):
    rng = random.Random(seed)
    values = (None, "007", "1,204", "a & <b>", "선석 1", "\"'", "&amp;")
    grid = [rng.choices(values, k=4) for _ in range(rng.randrange(6))] + [["last"] * 4]
    assert filled(decoders.decode_page(documents.page(grid))) == grid
    assert filled(decoders.decode_page(documents.page(grid, "cp949"))) == grid
    assert filled(decoders.decode_workbook(documents.workbook(grid))) == grid
    dataset = decoders.decode_dataset(documents.make_xml_dataset("abcd", grid))
    assert (dataset.names, filled(dataset)) == (list("abcd"), grid)


def test_html_decoder_extracts_visible_text_from_first_table():
    html = b"""<!-- <table><tr><td>hidden --><script>"<table>"</script>
        <TABLE title="a > b"><tr><th>Heading<th>Heading
        <tr><td colspan=2> <b>one</b><BR/>two&nbsp;&#x33; </td><th>1 < 2</th><td>&nbsp;
        <tr></tr><tr><th>Total</th></tr></TABLE><table><tr><td>second</td></tr></table>"""
    assert filled(decoders.decode_page(html)) == [
        ["one two 3", "1 < 2", None],
        [None, None, None],
        ["Total", None, None],
    ]


def test_xlsx_decoder_preserves_gaps_and_raw_numeric_text():
    rows_xml = """<row r="2"><c r="B2"><v>1.50</v></c><c r="AB2" t="s"><v>0</v></c></row>
        <row r="3"><c r="A3" t="inlineStr"><is><t> a&#10;b</t></is></c></row>
        <row r="9"><c r="AZ9" s="1"/></row>"""
    rich_text = "<si><r><t>x</t></r><r><t>y</t></r><rPh><t>hint</t></rPh></si>"
    assert filled(decoders.decode_workbook(documents.archive(rows_xml, rich_text))) == [
        [None] * 28,
        [None, "1.50", *[None] * 25, "xy"],
        [" a\nb", *[None] * 27],
    ]


def test_xml_decoder_uses_first_column_info_as_schema():
    content = b"""<Root><Row><Col id="b">1</Col><Col id="b"> 02</Col><Col id="A">x</Col></Row>
        <ColumnInfo><Column id="a"/><Column id=""/><Column/><Column id="b"/></ColumnInfo>
        <ColumnInfo><Column id="c"/></ColumnInfo><Rows><Row/></Rows></Root>"""
    dataset = decoders.decode_dataset(content)
    assert (dataset.names, filled(dataset)) == (
        ["a", "b"],
        [[None, " 02"], [None, None]],
    )


@pytest.mark.parametrize("encoding", ["EUC-KR", "utf-8", "UTF-16"])
def test_xml_decoder_uses_declared_encoding(encoding):
    body = documents.make_xml_dataset(["선명"], [["부산호"]]).decode()
    content = f'<?xml version="1.0" encoding="{encoding}"?>{body}'.encode(encoding)
    assert decoders.decode_dataset(content) == decoders.Grid.of([["부산호"]], ["선명"])


def test_large_sheets_decode_fully_and_malformed_sheet_yields_no_rows(spark):
    def make_workbook(*addresses: str, trailing_xml: str = "") -> bytes:
        rows_xml = "".join(
            f'<row><c r="{address}"><v>{address}</v></c></row>' for address in addresses
        )
        return documents.archive(rows_xml + trailing_xml)

    cell_refs = [f"A{row_no}" for row_no in range(1, decoders.BLOCK_CELLS + 2)]
    contents = {
        "far": make_workbook("A1", "XFD9000"),
        "long": make_workbook(*cell_refs),
        "cut": make_workbook(*cell_refs, trailing_xml="<"),
    }
    files = [(f"terminal_1_{name}.xlsx", content) for name, content in contents.items()]
    files_df = spark.createDataFrame(files, "file_name string, content binary")
    rule_schema = "terminal_id string, header_mode string, header_row int"
    validated_df = validate_files(
        files_df,
        spark.createDataFrame([("terminal_1", "header_row", 9999)], rule_schema),
    )

    row_counts_df = (
        decode_rows(files_df, "xlsx")
        .groupBy("file_name")
        .agg(F.count("*"), F.max("row_no"))
    )
    assert collect_sorted(row_counts_df) == [
        (files[0][0], 9000, 9000),
        (files[1][0], len(cell_refs), len(cell_refs)),
    ]
    last_row_df = decode_rows(files_df.filter("file_name LIKE '%far%'"), "xlsx").filter(
        "row_no = 9000"
    )
    assert last_row_df.first().cells == [*[None] * 16383, "XFD9000"]
    assert validated_df.filter("file_name LIKE '%long%'").count() > 1, "in blocks"
    staged_df = extract_data_rows(validated_df).select(
        "row_no", "column_names", "cells"
    )
    assert collect_sorted(staged_df) == collect_sorted(
        (n, ["A10000"], [cell]) for n, cell in enumerate_rows(cell_refs[10_000:])
    )


def test_pickled_decoder_runs_without_package_installed(tmp_path):
    pickled_decoder = cloudpickle.dumps(decoders.decode_page)
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)(b'<table><td>x').row(0))"
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_decoder,
        capture_output=True,
        cwd=tmp_path,
    )
    assert result.stdout.strip() == b"['x']", result.stderr


def test_stages_valid_files_and_rejects_invalid_files(spark, tmp_path):
    titled_workbook = documents.workbook(
        [["Title"], ["berth", "ship (name)"], ["B1", "007"]]
    )
    files = {
        "terminal_1_a b%20.xls": documents.page([["B2", "배"]], "cp949"),
        "terminal_1_a b%20.XML": documents.make_xml_dataset("ab", [["x", None]]),
        "terminal_1_no_rows.xls": documents.page([]),
        "terminal_02_titled.xlsx": titled_workbook,
        "terminal_3_named.xml": documents.make_xml_dataset("ab", [[None, "y"]]),
        "notes.txt": b"no schedule",
        "nobody.xls": b"",
        "terminal_1_empty.xls": b"",
        "terminal_1_text.xls": b"<p>closed today</p>",
        "terminal_2_cut.xlsx": titled_workbook[:-30],
        "terminal_3_cut.xml": documents.make_xml_dataset("ab", [])[:-3],
        "terminal_4_odd_mode.xlsx": titled_workbook,
        "terminal_9_unknown.xlsx": titled_workbook,
        "terminal_2_twice.xlsx": documents.workbook([["Title"], ["a", "a"]]),
        "terminal_2_short.xlsx": documents.workbook([["Title"]]),
        "terminal_3_page.xls": documents.page([["a"]]),
    }
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / name).write_bytes(content)
    header_rules = [
        ("no_header", None),
        ("header_row", 1),
        ("xml_custom", None),
        ("guess", None),
    ]
    terminals_df = spark.createDataFrame(
        [
            (f"terminal_{terminal_no}", *rule)
            for terminal_no, rule in enumerate_rows(header_rules)
        ],
        "terminal_id string, header_mode string, header_row int",
    )

    staging = Staging(spark, str(tmp_path / "staging"))
    for _ in range(2):
        manifest_df = stage_files(str(tmp_path / "landing"), terminals_df, staging)
    assert collect_sorted(
        manifest_df.select("file_name", "row_count", "column_names")
    ) == [
        ("terminal_02_titled.xlsx", 1, ["berth", "ship (name)"]),
        ("terminal_1_a b%20.XML", 1, ["col_1", "col_2"]),
        ("terminal_1_a b%20.xls", 1, ["col_1", "col_2"]),
        ("terminal_1_no_rows.xls", 0, []),
        ("terminal_3_named.xml", 1, ["a", "b"]),
    ]
    assert collect_sorted(staging.rejected.read().select("reason", "file_name")) == [
        ("bad_header", "terminal_2_short.xlsx"),
        ("bad_header", "terminal_2_twice.xlsx"),
        ("bad_header", "terminal_3_page.xls"),
        ("no_rule", "terminal_4_odd_mode.xlsx"),
        ("no_rule", "terminal_9_unknown.xlsx"),
        ("no_terminal", "nobody.xls"),
        ("unreadable", "terminal_1_empty.xls"),
        ("unreadable", "terminal_1_text.xls"),
        ("unreadable", "terminal_2_cut.xlsx"),
        ("unreadable", "terminal_3_cut.xml"),
    ]
    assert staging.rows.read().count() == 4
    file_df = staging.read_file("terminal_02_titled.xlsx")
    assert file_df.first().asDict() == {
        "row_no": 1,
        "berth": "B1",
        "ship (name)": "007",
    }
    (summary_file,) = Path(staging.summary_path).glob("*.json")
    assert json.loads(summary_file.read_text()) == {"file_count": 5}


@pytest.mark.parametrize(
    "query, extension",
    [(landing.html_table_rows, "xls"), (landing.xlsx_sheet_rows, "xlsx")],
)
def test_grids_match_reference_implementation(
    spark, medium_dir, landed, query, extension
):
    files = (file for file in landed if file.extension == extension)
    expected = [
        (file.name, *row) for file in files for row in enumerate_rows(file.grid)
    ]
    assert collect_sorted(query(spark, medium_dir)) == collect_sorted(expected) != []


def test_xml_datasets_match_reference_implementation(spark, medium_dir, landed):
    expected = [
        (file.name, row_no, file.declared, cells)
        for file in landed
        if file.extension == "xml"
        for row_no, cells in enumerate_rows(file.grid)
    ]
    assert (
        collect_sorted(landing.xml_dataset_rows(spark, medium_dir))
        == collect_sorted(expected)
        != []
    )


def test_header_rules_match_reference_implementation(spark, medium_dir, landed):
    expected = [
        (file.name, row_no, f"terminal_{file.number}", file.names, cells)
        for file in landed
        for row_no, cells in enumerate_rows(file.rows)
    ]
    assert collect_sorted(
        landing.landing_header_rules(spark, medium_dir)
    ) == collect_sorted(expected)


def test_every_schedule_file_is_either_staged_or_rejected(spark, medium_dir, landed):
    valid_files = (file for file in landed if not file.reason)
    expected_staged = [
        (f.name, f.number, len(f.rows), len(f.names), f.names) for f in valid_files
    ]
    expected_rejected = [
        (f.name, f.number, f.reason)
        for f in landed
        if f.reason not in (None, "ignored")
    ]
    assert collect_sorted(
        landing.landing_to_staging(spark, medium_dir)
    ) == collect_sorted(expected_staged)
    assert (
        collect_sorted(landing.landing_rejected_files(spark, medium_dir))
        == collect_sorted(expected_rejected)
        != []
    )


def test_stream_ledger_records_every_file(spark, medium_dir, landed):
    expected = [
        (
            (file.name, "loaded", file.snapshot_id, len(file.rows))
            if file.snapshot_id and not file.reason
            else (file.name, file.reason or "bad_stamp", None, None)
        )
        for file in landed
    ]
    assert (
        sorted(collect_tuples(streams.stream_landing_ingest(spark, medium_dir)))
        == expected
    )


@pytest.fixture
def sql(small_dir, tmp_path):
    """Connect DuckDB to the small dataset, staged in arrival order using the reference parser."""
    listing = pq.read_table(f"{small_dir}/landing_files.parquet").to_pydict()
    arrival_times = dict(zip(listing["file_name"], listing["modified_at"]))
    valid_files = (file for file in read_landing(small_dir) if not file.reason)
    files_by_id = dict(
        enumerate(sorted(valid_files, key=lambda file: arrival_times[file.name]))
    )
    tables = {
        "staged_files": [
            {
                "file_id": file_id,
                "file_name": file.name,
                "terminal_id": f"terminal_{file.number}",
                "staged_at": arrival_times[file.name],
                "column_names": file.names,
            }
            for file_id, file in files_by_id.items()
        ],
        "staged_rows": [
            {"file_id": file_id, "row_no": row_no, "cells": cells}
            for file_id, file in files_by_id.items()
            for row_no, cells in enumerate_rows(file.rows)
        ],
    }
    awkward_tables.write_tables(tmp_path, tables)
    connection = connect_duckdb(small_dir)
    for name in tables:
        connection.execute(
            f"CREATE OR REPLACE VIEW {name} AS FROM '{tmp_path}/{name}.parquet'"
        )
    return connection


def load_as_batch(
    connection, parsed_at_expr: str, source_query: str = silver_sql.BRONZE_TO_SILVER
) -> None:
    """Recreate ``silver_batch`` from staged rows; ``parsed_at_expr`` may use the file's ``staged_at``."""
    arrivals_sql = "(SELECT file_name AS source_file_name, staged_at FROM staged_files)"
    batch_sql = f"SELECT * REPLACE ({parsed_at_expr} AS parsed_at) FROM ({source_query}) NATURAL JOIN {arrivals_sql}"
    silver_columns = ", ".join(connection.view("silver_schedule").columns)
    connection.execute("DROP VIEW silver_batch")
    connection.execute(
        f"CREATE TABLE silver_batch AS SELECT {silver_columns} FROM ({batch_sql})"
    )


def test_live_stream_alerts_match_reference_sql_including_redeliveries(
    spark, small_dir, sql
):
    query_with_redeliveries = re.sub(
        "QUALIFY file_id = .*", "", silver_sql.BRONZE_TO_SILVER
    )
    load_as_batch(sql, "staged_at", query_with_redeliveries)
    actual_df = streams.stream_landing_to_alerts(spark, small_dir)
    alerts = sql.sql(
        streams_sql.STREAM_CHANGE_ALERTS.replace("silver_schedule", "silver_batch")
    )
    expected = alerts.select(*actual_df.columns).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(actual_df, expected)
