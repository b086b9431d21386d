"""Builders for synthetic schedule files in the formats that terminals use: HTML, XML and XLSX."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

Grid = Sequence[Sequence[str | None]]


def page(grid: Grid, encoding: str = "utf-8") -> bytes:
    rows = ("".join(f"<td>{escape(cell or '')}</td>" for cell in row) for row in grid)
    table = "".join(f"<tr>{row}</tr>" for row in rows)
    return f'<html><meta charset="udf-8"><table>{table}</table></html>'.encode(encoding)


def make_xml_dataset(column_names: Sequence[str], grid: Grid) -> bytes:
    def render_row(row: Sequence[str | None]) -> str:
        cells = (
            f"<Col id={quoteattr(n)}>{escape(v)}</Col>"
            for n, v in zip(column_names, row)
            if v
        )
        return f"<Row>{''.join(cells)}</Row>"

    columns = "".join(f"<Column id={quoteattr(name)}/>" for name in column_names)
    body = f"<ColumnInfo>{columns}</ColumnInfo><Rows>{''.join(map(render_row, grid))}</Rows>"
    return f'<Root xmlns="urn:example"><Dataset>{body}</Dataset></Root>'.encode()


def workbook(grid: Grid) -> bytes:
    shared_strings = sorted({cell for row in grid for cell in row if cell})

    def render_row(row_no: int, row: Sequence[str | None]) -> str:
        cells = (
            f'<c r="{chr(ord("A") + i)}{row_no}" t="s"><v>{shared_strings.index(cell)}</v></c>'
            for i, cell in enumerate(row)
            if cell
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    rows = "".join(render_row(row_no, row) for row_no, row in enumerate(grid, start=1))
    return archive(
        rows, "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    )


def archive(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an XLSX archive whose first listed sheet is stored as ``sheet2.xml``."""
    parts = {
        "xl/workbook.xml": '<workbook xmlns="urn:a" xmlns:r="urn:b"><sheets>'
        '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": "<worksheet><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet><sheetData>{sheet_rows}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, text in parts.items():
            zip_file.writestr(name, text)
    return buffer.getvalue()
