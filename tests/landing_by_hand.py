"""Slow reference reader for landing files, using different parsers to cross-check the library."""

from __future__ import annotations

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq


@dataclass
class LandedFile:
    name: str
    extension: str
    number: int | None
    grid: list | None = None
    declared: list | None = None
    reason: str | None = None
    names: list = field(default_factory=list)
    rows: list = field(default_factory=list)

    @property
    def snapshot_id(self) -> str | None:
        suffix = self.name.rpartition(".")[0][-12:]
        try:
            is_valid = f"{datetime.strptime(suffix, '_%Y%m%d_%H'):_%Y%m%d_%H}" == suffix
        except ValueError:
            return None
        return f"{self.number}{suffix}" if is_valid else None


class _HtmlTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.rows, self.cell = 0, [], None

    def handle_starttag(self, tag, attrs):
        self.tables += tag == "table"
        if tag == "br":
            self.handle_data(" ")
        elif self.tables == 1 and tag == "tr":
            self.rows.append([])
        elif self.tables == 1 and tag in ("td", "th"):
            self.cell = [tag]
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("td", "th", "table"):
            self.cell = None

    def handle_data(self, data):
        if self.cell:
            self.cell.append(data)


def _read_html(file: LandedFile, content: bytes) -> None:
    is_utf8 = content.decode("utf-8", "ignore").encode() == content
    parser = _HtmlTableParser()
    parser.feed(content.decode("utf-8" if is_utf8 else "cp949", "replace"))
    while parser.rows and {cell[0] for cell in parser.rows[0]} == {"th"}:
        parser.rows.pop(0)
    if parser.tables:
        file.grid = [[None] * max(map(len, parser.rows)) for _ in parser.rows]
        for grid_row, row in zip(file.grid, parser.rows):
            for col_index, (_, *fragments) in enumerate(row):
                grid_row[col_index] = (
                    re.sub(r"\s+", " ", "".join(fragments)).strip() or None
                )


def _find_elements(node, name: str) -> list:
    return node.getElementsByTagNameNS("*", name)


def _text(*nodes) -> str | None:
    return "".join(child.data for node in nodes for child in node.childNodes) or None


def _read_xml_dataset(file: LandedFile, content: bytes) -> None:
    document = minidom.parseString(content)
    column_infos = _find_elements(document, "ColumnInfo")
    columns = _find_elements(column_infos[0], "Column") if column_infos else []
    if names := list(filter(None, (column.getAttribute("id") for column in columns))):
        file.declared, file.grid = names, []
        for row in _find_elements(document, "Row"):
            cells = {
                cell.getAttribute("id"): _text(cell)
                for cell in _find_elements(row, "*")
            }
            file.grid.append(list(map(cells.get, names)))


def _read_workbook(file: LandedFile, content: bytes) -> None:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        n.split("/")[-1]: minidom.parseString(archive.read(n))
        for n in archive.namelist()
    }
    rel_id = _find_elements(parts["workbook.xml"], "sheet")[0].getAttribute("r:id")
    rels = _find_elements(parts["workbook.xml.rels"], "Relationship")
    target = next(
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    )
    shared_strings = [
        _text(*_find_elements(item, "t"))
        for part in parts.values()
        for item in _find_elements(part, "si")
    ]

    populated_cells = []
    for cell in _find_elements(parts[target.split("/")[-1]], "c"):
        value = _text(*_find_elements(cell, "v"), *_find_elements(cell, "t"))
        value = (
            shared_strings[int(value)]
            if value and cell.getAttribute("t") == "s"
            else value
        )
        if value:
            address = cell.getAttribute("r")
            populated_cells.append(
                (int(address[1:]), ord(address[0]) - ord("A") + 1, value)
            )
    height, width = (
        max((entry[axis] for entry in populated_cells), default=0) for axis in (0, 1)
    )
    file.grid = [[None] * width for _ in range(height)]
    for row, column, value in populated_cells:
        file.grid[row - 1][column - 1] = value


_READERS = {"xls": _read_html, "xlsx": _read_workbook, "xml": _read_xml_dataset}


def _apply_rule(file: LandedFile, rule: dict) -> str | None:
    mode = rule.get("header_mode")
    header_index = rule.get("header_row")
    if file.number is None:
        return "no_terminal"
    if file.grid is None:
        return "unreadable"
    if mode == "no_header":
        width = len(file.grid[0]) if file.grid else 0
        file.names, file.rows = [
            f"col_{col_index + 1}" for col_index in range(width)
        ], file.grid
    elif mode == "xml_custom":
        if file.declared is None:
            return "bad_header"
        file.names, file.rows = file.declared, file.grid
    elif mode == "header_row":
        header = (
            file.grid[header_index] if header_index in range(len(file.grid)) else [None]
        )
        if None in header or len(set(header)) < len(header):
            return "bad_header"
        file.names, file.rows = header, file.grid[header_index + 1 :]
    else:
        return "no_rule"
    return None


def read_landing(data_dir: str) -> list[LandedFile]:
    """Parse and validate the landing files, returning all of them sorted by file name."""
    terminals = pq.read_table(f"{data_dir}/terminals.parquet").to_pylist()
    rules = {terminal["terminal_id"]: terminal for terminal in terminals}
    files = []
    for row in (
        pq.read_table(f"{data_dir}/landing_files.parquet")
        .sort_by("file_name")
        .to_pylist()
    ):
        matches = re.findall("terminal_([0-9]+)_", row["file_name"])
        extension = row["file_name"].split(".")[-1].lower()
        file = LandedFile(
            row["file_name"], extension, int(matches[0]) if matches else None
        )
        files.append(file)
        if extension not in _READERS:
            file.reason = "ignored"
            continue
        try:
            _READERS[extension](file, row["content"])
        except (ExpatError, zipfile.BadZipFile):
            file.grid = None
        file.reason = _apply_rule(file, rules.get(f"terminal_{file.number}", {}))
    return files
