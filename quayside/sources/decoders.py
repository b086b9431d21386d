"""Decode the bytes of a landing file into a grid of text cells.

This is the only per-file Python in the load: Spark has no built-in for unzipping a workbook, for
CP949 or for HTML character references. Each decoder raises if the content does not match the
file extension.
"""

from __future__ import annotations

import codecs
import html
import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import dropwhile
from typing import IO
from xml.etree import ElementTree

Cells = list[str | None]

# Approximate number of cells in each block of rows passed to Spark.
BLOCK_CELLS = 2**14

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_HIDDEN = re.compile(
    r"<!--.*?-->|<(script|style)\b.*?</\1\s*>", re.IGNORECASE | re.DOTALL
)
_TABLE_TAG = re.compile(
    rf"<(/?(?:table|tr|td|th))(?=[\s/>]){_ATTRIBUTES}>", re.IGNORECASE
)
_LINE_BREAK = re.compile(rf"</?br(?=[\s/>]){_ATTRIBUTES}>", re.IGNORECASE)
_OTHER_TAG = re.compile(rf"</?[A-Za-z]{_ATTRIBUTES}(?:>|\Z)")
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})([1-9][0-9]{0,8})")
_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)""")


@dataclass(frozen=True)
class Grid:
    """Sparse ``cells`` indexed by 0-based row and column, with any declared column ``names``."""

    cells: dict[int, dict[int, str | None]]
    names: list[str] | None = None

    @classmethod
    def of(
        cls, rows: Iterable[Iterable[str | None]], names: list[str] | None = None
    ) -> Grid:
        return cls(
            {index: dict(enumerate(row)) for index, row in enumerate(rows)}, names
        )

    def size(self) -> tuple[int, int]:
        """Return the row count and column count."""
        last_columns = (max(row, default=-1) for row in self.cells.values())
        return max(self.cells, default=-1) + 1, max(last_columns, default=-1) + 1

    def row(self, index: int) -> Cells:
        """Return a row's values up to its last cell, without padding to the grid width."""
        row = self.cells.get(index, {})
        return list(map(row.get, range(max(row, default=-1) + 1)))


def decode_page(content: bytes) -> Grid:
    """Decode the first table of an HTML page, skipping its leading header rows.

    The declared charset is often wrong or misspelt, so the encoding is detected from the bytes.
    """
    try:
        page = content.decode("utf-8")
    except UnicodeDecodeError:
        page = content.decode("cp949", errors="replace")

    rows = _parse_first_table(_HIDDEN.sub("", page))
    body = dropwhile(lambda row: row and all(tag == "th" for tag, _ in row), rows)
    return Grid.of((_extract_cell_text(markup) for _, markup in row) for row in body)


def _parse_first_table(page: str) -> list[list[list[str]]]:
    """Parse the first table into rows of ``[tag, markup]`` cells.

    End tags are optional, and a nested table is treated as cell text.
    """
    tokens = _TABLE_TAG.split(page)
    rows, row, cell, depth = [], None, None, 0
    for tag, markup in zip(map(str.lower, tokens[1::2]), tokens[2::2]):
        if tag == "table":
            depth += 1
        elif tag == "/table" and depth:
            depth -= 1
            if not depth:
                return rows
        elif depth == 1:
            cell = [tag, ""] if tag in ("td", "th") else None
            if tag == "tr" or (cell and row is None):
                rows.append(row := [])
            elif tag == "/tr":
                row = None
            if cell:
                row.append(cell)
        if cell:
            cell[1] += markup
    if not depth:
        raise ValueError("the page has no table")
    return rows


def _extract_cell_text(markup: str) -> str | None:
    if "<" in markup:
        markup = _OTHER_TAG.sub("", _LINE_BREAK.sub(" ", markup))
    return " ".join(html.unescape(markup).split()) or None


def decode_workbook(content: bytes) -> Grid:
    """Decode the workbook's first listed sheet, from A1 to the last non-empty row and column."""
    rows: dict[int, dict[int, str]] = {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for row_no, column_no, value in _iter_non_empty_cells(
            *_open_first_sheet(archive)
        ):
            rows.setdefault(row_no - 1, {})[column_no - 1] = value
    return Grid(rows)


def _open_first_sheet(archive: zipfile.ZipFile) -> tuple[IO[bytes], list[str]]:
    """Return the first sheet's open XML stream and the workbook's shared strings."""

    def open_part(target: str) -> IO[bytes]:
        return archive.open(
            posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        )

    def parse_part(target: str) -> ElementTree.Element:
        return ElementTree.parse(open_part(target)).getroot()

    first_sheet = parse_part("workbook.xml").find("{*}sheets/{*}sheet")
    rel_id = next(
        value for name, value in first_sheet.items() if _strip_namespace(name) == "id"
    )
    targets = {
        rel.get("Id"): rel.get("Target")
        for rel in parse_part("_rels/workbook.xml.rels")
    }
    has_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        parse_part("sharedStrings.xml").findall("{*}si") if has_strings else []
    )
    return open_part(targets[rel_id]), [
        _extract_rich_text(item) for item in shared_strings
    ]


def _iter_non_empty_cells(
    sheet: IO[bytes], strings: list[str]
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(row_no, column_no, value)``, streaming the sheet's XML one row at a time."""
    row_no = 0
    for _, row in ElementTree.iterparse(sheet):
        if row.tag != "row" and not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row:
            address = cell.get("r")
            row_no, column_no = _place(address) if address else (row_no, column_no + 1)
            if value := _parse_cell_value(cell, strings):
                yield row_no, column_no, value
        row.clear()


def _place(address: str) -> tuple[int, int]:
    letters, row_no = _CELL_ADDRESS.fullmatch(address.upper()).groups()
    column_no = 0
    for letter in letters:
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return int(row_no), column_no


def _parse_cell_value(cell: ElementTree.Element, strings: list[str]) -> str | None:
    for child in cell:
        tag = _strip_namespace(child.tag)
        if tag == "is":
            return _extract_rich_text(child)
        if tag == "v" and child.text:
            return strings[int(child.text)] if cell.get("t") == "s" else child.text
    return None


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and formatted runs, skipping phonetic hints."""
    tag = _strip_namespace(item.tag)
    if tag == "t":
        return item.text or ""
    return "" if tag == "rPh" else "".join(map(_extract_rich_text, item))


def _strip_namespace(name: str) -> str:
    """Return an XML name without its namespace."""
    return name.rpartition("}")[2]


def decode_dataset(content: bytes) -> Grid:
    """Decode an XML dataset into its declared column IDs and its rows in that column order."""
    document = ElementTree.Element("document")
    document.append(ElementTree.fromstring(_apply_declared_encoding(content)))
    column_info = document.find(".//{*}ColumnInfo")
    columns = [] if column_info is None else column_info.findall("{*}Column[@id!='']")
    names = [column.get("id") for column in columns]
    if not names:
        raise ValueError("the dataset declares no columns")
    rows = document.iterfind(".//{*}Row")
    records = ({cell.get("id"): cell.text for cell in row} for row in rows)
    return Grid.of(
        ([record.get(name) or None for name in names] for record in records), names
    )


def _apply_declared_encoding(content: bytes) -> bytes | str:
    """Decode ``content`` using the encoding in its XML declaration, if any.

    The XML parser does not support non-Unicode multi-byte encodings.
    """
    if not (match := _DECLARED_ENCODING.match(content)):
        return content
    encoding = codecs.lookup(match[1].decode()).name
    # Files declared as EUC-KR often contain syllables found only in its superset, CP949.
    return content.decode("cp949" if encoding == "euc_kr" else encoding)


DECODERS = {"xml": decode_dataset, "xlsx": decode_workbook, "xls": decode_page}


def decode(
    extension: str, content: bytes, header_row: int | None = None
) -> Iterator[dict]:
    """Yield a file's rows in blocks, each with the grid size, declared names and header row.

    The whole file is parsed before the first block is yielded, so a partly corrupt file yields a
    single block with no size. Decode errors are recorded, not raised, so other files still load.
    """
    try:
        grid = DECODERS[extension](content)
    except MemoryError:
        raise
    except Exception as exc:
        yield {"first_row": 0, "decode_error": f"{type(exc).__name__}: {exc}"}
        return

    height, width = grid.size()
    header = (
        grid.row(header_row)
        if header_row is not None and 0 <= header_row < height
        else None
    )
    metadata = {
        "height": height,
        "width": width,
        "declared_names": grid.names,
        "heading": header,
    }
    first_row, rows, cell_count = 0, [], 0
    for row_index in range(height):
        if cell_count >= BLOCK_CELLS:
            yield {**metadata, "first_row": first_row, "rows": rows}
            first_row, rows, cell_count = row_index, [], 0
        rows.append(grid.row(row_index))
        cell_count += len(rows[-1]) + 1
    yield {**metadata, "first_row": first_row, "rows": rows}
