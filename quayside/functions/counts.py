"""Parse and sum container counts for discharge, loading and on-board shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import strip

COUNT_FIELDS = ("discharge", "loading", "shift")

# Delimiters between the three counts in a compound cell, including full-width variants.
WORKLOAD_SEPARATORS = "/／｜|"


def parse_count(text: Column | str, signed: bool = True) -> Column:
    """Parse an integer, ignoring commas. Return null for invalid input or 32-bit overflow."""
    digits = F.replace(text, F.lit(","))
    pattern = r"\A[+-]?\d+\z" if signed else r"\A\d+\z"
    return F.when(digits.rlike(pattern), digits.try_cast("int"))


def split_workload(text: Column | str) -> Column:
    """Cut a cell such as ``1,015 / 960 / 12`` into its stripped parts, skipping blank ones."""
    return F.array_remove(
        F.transform(F.split(text, f"[{WORKLOAD_SEPARATORS}]"), strip), ""
    )


def total_workload() -> Column:
    """Sum the three counts as a 64-bit integer, treating nulls as zero."""
    discharge, loading, shift = (F.coalesce(name, F.lit(0)) for name in COUNT_FIELDS)
    return discharge.cast("long") + loading + shift
