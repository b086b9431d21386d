"""Synthetic input tables with deliberately malformed data for edge-case tests.

Values are sampled from small pools, so ties, nulls and collisions are common. The data is also
skewed: one call, one file and one group of exact duplicates each make up much of their table.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.operators.blocks import BLOCK_ROWS
from quayside.sources.inputs import SCHEMAS

Rows = list[dict]

BASE_TIME = datetime(2026, 7, 1, 9)
INT_MAX = 2**31 - 1

# terminal_100 has data but no configuration; terminal_5 is configured but has no schedule or calls.
ACTIVE_TERMINAL_NUMBERS = (1, 1, 1, 2, 3, 10, 100)

NAMES = (
    None,
    None,
    "",
    " ",
    "ALDER",
    " ALDER ",
    "alder",
    "\tBIRCH",
    "은행나무",
    "😀",
    "Ｚ",
    "A_B",
)
COUNTS = (None, 0, 0, 7, 120, 333, -40, INT_MAX)
ARRIVALS = (
    None,
    BASE_TIME,
    datetime(2026, 7, 1, 5, 59, 59, 999999),
    datetime(2026, 7, 1, 6),
    datetime(2026, 7, 1, 11),
    datetime(2026, 6, 30, 23, 45),
    datetime(2026, 6, 29, 7, 10),
    datetime(2026, 6, 28, 20),
    datetime(2026, 7, 3, 6),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 11, 1, 0, 30),
    datetime(1969, 12, 31, 22, 30),
)
STAY_SECONDS = (None, -3600, 0, 17, 18, 54, 3600, 5 * 3600, 30000, 86400, 100000)

HEADER_MAPPING = {
    "선석": "berth",
    "quay": "berth",
    "Quay": "route",
    "ship (name)": "vessel_name",
    "ship__name_": "mother_vessel",
    "in\ntime": "eta",
    "out.time": "etd",
    "cut`off": "closing",
    "d/l/s": "_workload",
    "row_hash": "discharge",
    'v"': "loading",
    "a,b": "shift",
    "v": "amp",
    "No": "_drop",
}
TIME_CELLS = (
    "2026-07-02 05:59",
    "2026-7-2 6:00:30",
    "　2026/07/03 10:00\xa0",
    "2026-07-04",
    "2026-03-08 02:30",
    "2026/07/03",
    "2026-06-31 10:00",
    "2026-07-02 24:00",
    "2026-07-02 10:60",
    "0000-01-01",
    "(2026-07-02 10:00)",
    "２０２６-07-02",
    "10:00",
)
COUNT_CELLS = (
    "12",
    " 1,204 ",
    "+3",
    "-5",
    "007",
    "48.0",
    "1 204",
    "٣",
    str(2**31),
    str(-(2**31)),
)
WORKLOAD_CELLS = (
    "1,015 /960 / 12",
    "310//6",
    "-4/20/0",
    "1／2｜3|4",
    "/ /",
    "x",
    ",/5",
    "9" * 30,
)
TEXT_CELLS = (
    "B1",
    "\tb1 ",
    "Y",
    "y",
    'a"b\\c/d',
    "\x1f\x0b\x08",
    "\\u001F",
    '","v":',
    "😀 NaN",
)
EMPTY_CELLS = (None, "", " nan", "None", "<NA>", "NaT")


def make_tables(seed: int = 0) -> dict[str, Rows]:
    rng = random.Random(seed)
    files, rows = _make_staging_tables(rng)
    silver_rows = _make_silver_rows(
        rng, range(0, 80, 4), lambda: rng.choice((0, 0, 1, 1.5, 30))
    )
    batch_rows = _make_silver_rows(rng, (-2, 0, 3, 8), lambda: 20)
    return {
        "terminals": [_make_terminal(number) for number in (1, 2, 3, 5, 10)],
        "column_maps": _make_column_maps(),
        "landing_files": [
            {
                "file_name": f"{file['file_id']}{file['file_name']}",
                "content": b"\xff" * 3,
            }
            for file in files
        ],
        "staged_files": files,
        "staged_rows": rows,
        "silver_schedule": silver_rows
        + [silver_rows[5]] * 300
        + rng.sample(silver_rows, 50),
        "silver_batch": [
            {**row, "remark": "resent"} for row in batch_rows + batch_rows[:5]
        ],
        "port_calls": _make_port_calls(rng),
        "volume_reports": [_make_report(rng, report_id) for report_id in range(150)],
        "freight_index": [
            {
                "week_date": date(2024, 3, 1) + timedelta(weeks=week),
                "index_value": value,
            }
            for week, value in (
                (0, 900.0),
                (1, 1000.5),
                (2, None),
                (9, None),
                (30, 1200.0),
            )
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, Rows]) -> None:
    """Write every input table to Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_terminal(number: int) -> dict:
    return {
        "terminal_id": f"terminal_{number}",
        "port_code": "north" if number < 3 else "south",
        "layout_id": f"layout_{number % 3}",
        "header_mode": "no_header",
        "forecast_grain": "biweek" if number % 2 else "month",
    }


def _make_column_maps() -> Rows:
    layouts = {"layout_1": list(HEADER_MAPPING), "layout_2": list(HEADER_MAPPING)[3::2]}
    return [
        {"layout_id": layout, "raw_name": name, "std_name": HEADER_MAPPING[name]}
        for layout, names in layouts.items()
        for name in names
    ]


def _random_cell(rng: random.Random, header: str) -> str | None:
    pools = {
        **dict.fromkeys(("eta", "etd", "closing"), TIME_CELLS),
        **dict.fromkeys(("discharge", "loading", "shift"), COUNT_CELLS),
        "_workload": WORKLOAD_CELLS,
    }
    return rng.choice(
        (*pools.get(HEADER_MAPPING.get(header), TEXT_CELLS), *EMPTY_CELLS)
    )


def _make_staging_tables(rng: random.Random) -> tuple[Rows, Rows]:
    file_specs = [
        ([], 2),
        (list(HEADER_MAPPING), 2 * BLOCK_ROWS + 5),
        (list(HEADER_MAPPING)[:3], 0),
    ]
    file_specs += [
        (rng.sample([*HEADER_MAPPING, "", "extra=1"], 9), 12) for _ in range(8)
    ]
    grids = [
        [[_random_cell(rng, name) for name in names] for _ in range(n)]
        for names, n in file_specs
    ]
    timestamps = (
        "20260701_09",
        "20260701_23",
        "20260702_00",
        "20260308_02",
        "20260631_10",
        "7_1",
    )
    files, rows = [], []
    for file_id, spec_idx in enumerate(
        [*range(11), *rng.choices(range(2, 11), k=70)], start=-3
    ):
        terminal_id = (
            f"terminal_{1 if spec_idx == 1 else rng.choice(ACTIVE_TERMINAL_NUMBERS)}"
        )
        timestamp = timestamps[0] if spec_idx == 1 else rng.choice(timestamps)
        files.append(
            {
                "file_id": file_id,
                "file_name": f"{terminal_id}_schedule_{timestamp}.{rng.choice(('xls', 'XML'))}",
                "terminal_id": terminal_id,
                "staged_at": BASE_TIME + timedelta(hours=rng.randrange(24)),
                "column_names": file_specs[spec_idx][0],
            }
        )
        numbered_rows = enumerate(grids[spec_idx], start=1)
        rows += (
            {"file_id": file_id, "row_no": row_no, "cells": cells}
            for row_no, cells in numbered_rows
        )
    rng.shuffle(rows)
    return files, rows


def _random_end_time(rng: random.Random, start: datetime | None) -> datetime | None:
    seconds = rng.choice(STAY_SECONDS)
    return None if None in (start, seconds) else start + timedelta(seconds=seconds)


def _make_call(rng: random.Random) -> dict:
    random_value = rng.random()
    if random_value < 0.15:
        return {}
    fields = ("carrier", "vessel_name", "mother_vessel", "sun_vessel", "route")
    names = {field: rng.choice(NAMES[: rng.choice((5, 12))]) for field in fields}
    eta = rng.choice(ARRIVALS)
    if random_value < 0.5:
        names["mother_vessel"], eta = "BUSY", BASE_TIME + timedelta(
            minutes=rng.choice((0, 30))
        )
    return {
        **names,
        **{field: rng.choice(COUNTS) for field in ("discharge", "loading", "shift")},
        "berth": rng.choice((None, "", "B1", "B1", "b1")),
        "eta": eta,
        "etd": _random_end_time(rng, eta or BASE_TIME),
        "closing": _random_end_time(rng, eta),
        "amp": rng.choice((None, "Y", "y", "N", "Y ")),
        "status": rng.choice((None, "planned")),
    }


def _make_silver_rows(rng: random.Random, hours_ago, get_load_delay) -> Rows:
    calls = [_make_call(rng) for _ in range(200)]
    rows = []
    for number in sorted(set(ACTIVE_TERMINAL_NUMBERS)):
        for snapshot_time in (
            BASE_TIME - timedelta(hours=offset)
            for offset in hours_ago
            if rng.random() < 0.8
        ):
            timestamp = f"{snapshot_time:%Y%m%d_%H}"
            row_keys = {
                (rng.randrange(30), rng.choice("abc")) for _ in range(30 // number + 3)
            }
            rows += (
                {
                    **rng.choice(calls),
                    "bronze_row_id": f"brz_{number:02d}_{timestamp}_{row_no:04d}",
                    "terminal_id": f"terminal_{number}",
                    "snapshot_id": f"{number}_{timestamp}",
                    "snapshot_time": snapshot_time,
                    "source_file_name": f"terminal_{number}_{timestamp}.xls",
                    "source_file_path": f"/raw/terminal_{number}_{timestamp}.xls",
                    "source_row_number": str(row_no),
                    "row_hash": row_hash,
                    "parsed_at": snapshot_time + timedelta(hours=get_load_delay()),
                    "is_valid": rng.random() < 0.7,
                    "error_msg": rng.choice(
                        (None, "no_berth_or_vessel", "eta_missing", "")
                    ),
                }
                for row_no, row_hash in sorted(row_keys)
            )
    return rows


def _make_port_calls(rng: random.Random) -> Rows:
    calls = []
    for call_id in range(400):
        berthed_at = datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(1400))
        calls.append(
            {
                **{
                    name: rng.choice(COUNTS)
                    for name in ("discharge", "loading", "shift", "teu")
                },
                "call_id": call_id,
                "terminal_id": f"terminal_{rng.choice(ACTIVE_TERMINAL_NUMBERS)}",
                "berth": rng.choice((None, "B1", "b1")),
                "carrier": rng.choice((None, "UNKNOWN", "OAK")),
                "berthed_at": berthed_at if rng.random() < 0.9 else None,
                "departed_at": _random_end_time(rng, berthed_at),
            }
        )
    return calls + [calls[0]] * 200


def _make_report(rng: random.Random, report_id: int) -> dict:
    volumes = (None, 0, 0, 100, 240, 240, 1000, -100)
    return {
        **{
            f"{flow}_teu": rng.choice(volumes)
            for flow in ("import", "export", "transship")
        },
        "report_id": report_id,
        "terminal_id": f"terminal_{rng.choice((*ACTIVE_TERMINAL_NUMBERS, 5))}",
        "report_month": date(
            rng.choice((2022, 2024, 2025)), rng.randint(1, 12), report_id % 2 + 1
        ),
        "reported_at": BASE_TIME + timedelta(days=rng.randrange(2)),
    }
