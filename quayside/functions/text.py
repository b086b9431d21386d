"""Helpers for cleaning cell text and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in spreadsheet and DataFrame exports.
NULL_TOKENS = ("", "nan", "None", "<NA>", "NaT")

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters that table formats do not allow in column names.
UNSAFE_NAME_CHARACTERS = " ;{}()\n\t="


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends, including no-break and ideographic spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_cells(cells: Column | str) -> Column:
    """Trim each cell in an array and convert ``NULL_TOKENS`` to null."""
    stripped = F.transform(cells, strip)
    return F.transform(stripped, lambda cell: F.when(~cell.isin(*NULL_TOKENS), cell))


def non_blank(text: Column | str) -> Column:
    """Trim ASCII spaces and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def first_non_blank(*cols: Column | str) -> Column:
    """Return the first non-blank value in ``cols``, trimmed."""
    return F.coalesce(*map(non_blank, cols))


def clean_name(name: Column | str) -> Column:
    """Convert a raw header to a column name by replacing unsafe characters with underscores."""
    return F.regexp_replace(name, f"[{UNSAFE_NAME_CHARACTERS}]", "_")


def zero_pad(number: Column | str, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` digits, without truncating longer numbers."""
    digits = as_column(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def concat_sorted_distinct(value: Column | str) -> Column:
    """Aggregate distinct non-null values into a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.collect_set(value)), ", ")
