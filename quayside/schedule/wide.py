"""Raw rows in wide format: the union of all layouts' columns, matched by cleaned name."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import clean_name


def resolve_column_names(
    files: DataFrame, reserved: Sequence[str], existing: Sequence[str] = ()
) -> dict[str, str]:
    """Map each cleaned header in ``files`` to a column name, resolving the most frequent first.

    A header gets a hash suffix if it is empty, differs only by case from another column, or is
    one of the ``reserved`` columns. ``existing`` lists the columns already in the table, so that
    a header maps to the same column in every run.
    """
    headers = files.select(F.explode("column_names").alias("raw"))
    header_counts = headers.groupBy(clean_name("raw").alias("name")).count()
    headers_by_frequency = header_counts.orderBy(F.desc("count"), "name").collect()

    used_names = {"", *(name.lower() for name in (*reserved, *existing))}
    existing_names, columns = set(existing), {}
    for name, _ in headers_by_frequency:
        is_usable = name.lower() not in used_names or name in existing_names
        column = (
            name
            if is_usable
            else f"{name}__{hashlib.md5(name.encode()).hexdigest()[:8]}"
        )
        columns[name] = column
        used_names.add(column.lower())
    return dict(sorted(columns.items()))


def with_cell_positions(files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``cell_places``: each column's 1-based position from the end of the row, 0 if absent.

    Counting from the end selects the last header when several have the same cleaned name.
    """
    reversed_names = F.reverse(F.transform("column_names", clean_name))
    headers = F.lit(list(columns)).cast("array<string>")
    # Wrap the names in an array so they are cleaned once rather than once per header.
    positions = F.transform(
        F.array(reversed_names),
        lambda names: F.transform(
            headers, lambda header: F.array_position(names, header)
        ),
    )
    return files.withColumn("cell_places", positions[0].cast("array<int>"))


def expand_cells_to_columns(
    rows: DataFrame, keep: Sequence[str], columns: dict[str, str]
) -> DataFrame:
    """Expand ``cells`` into ``columns`` using ``cell_places``, retaining the ``keep`` columns."""
    cell_exprs = (
        f"get(cells, size(cells) - cell_places[{i}])" for i in range(len(columns))
    )
    return rows.selectExpr(*keep, *cell_exprs).toDF(*keep, *columns.values())


def profile_columns(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each cleaned header's raw spellings and its file, row and non-null cell counts."""
    cell_counts = (
        rows.select("file_id", F.posexplode("cells").alias("place", "cell"))
        .groupBy("file_id", "place")
        .agg(F.count("*").alias("rows"), F.count("cell").alias("filled"))
    )
    cleaned = files.withColumn("names", F.transform("column_names", clean_name))
    headers = cleaned.select(
        "*", F.posexplode("names").alias("place", "column_name")
    ).selectExpr(
        "file_id",
        "place",
        "column_name",
        "column_names[place] AS raw_name",
        "NOT array_contains(slice(names, place + 2, size(names)), column_name) AS is_last",
    )

    def sum_last_occurrences(count: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("is_last"), count)))

    return (
        headers.join(cell_counts, ["file_id", "place"], "left")
        .groupBy("column_name")
        .agg(
            F.sort_array(F.collect_set("raw_name")).alias("raw_names"),
            F.count_if("is_last").alias("file_count"),
            sum_last_occurrences(F.col("rows")).alias("row_count"),
            sum_last_occurrences(F.col("filled")).alias("filled_count"),
        )
    )
