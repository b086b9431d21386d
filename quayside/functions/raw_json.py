"""Serialize raw rows to JSON. Output must be byte-stable, as row and file hashes depend on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import as_column

# Control characters with a hex letter in their escape: Spark writes \u001F, the hashes need \u001f.
_HEX_LETTER_CONTROL_CODES = (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))

# NUL never appears unescaped in JSON, so it is safe to use as a placeholder.
_SENTINEL = "\0"


def to_spaced_json(names: Column | str, cells: Column | str) -> Column:
    """Serialize a row as ``{"a": "x", "b": null}``, the format used for storage and row hashes.

    Only quotes, backslashes and control characters are escaped.
    """
    return _to_json_object(names, cells, ": ", ", ")


def to_compact_json(names: Column | str, cells: Column | str) -> Column:
    """Serialize a row as compact JSON with escaped slashes, the format used for file hashes."""
    return _replace_all(_to_json_object(names, cells, ":", ","), ("/", "\\/"))


def _to_json_object(
    names: Column | str, cells: Column | str, key_sep: str, item_sep: str
) -> Column:
    # Spark writes [{"n":"a","v":"x"},{"n":"b","v":null}]. Quotes inside strings are escaped, so
    # the delimiters between names and values can be rewritten with plain string replacement.
    pairs = F.arrays_zip(as_column(names).alias("n"), as_column(cells).alias("v"))
    pairs_json = F.concat(
        F.to_json(pairs, {"ignoreNullFields": "false"}), F.lit(_SENTINEL)
    )
    replacements = (
        (',"v":', key_sep),
        ('},{"n":', item_sep),
        ('[{"n":', "{"),
        (f"]{_SENTINEL}", ""),
    )
    json = F.when(F.size(cells) == 0, "{}").otherwise(
        _replace_all(pairs_json, *replacements)
    )
    return _lower_case_escapes(json)


def _lower_case_escapes(json: Column) -> Column:
    # Mask escaped backslashes so that one followed by "u001F" is not mistaken for a Unicode escape.
    escapes = (
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in _HEX_LETTER_CONTROL_CODES
    )
    lowercased = _replace_all(json, ("\\\\", _SENTINEL), *escapes, (_SENTINEL, "\\\\"))
    return F.when(json.contains("\\u00"), lowercased).otherwise(json)


def _replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
