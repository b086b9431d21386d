"""Map each terminal's source columns to the standard text fields.

The mapping is data-driven. ``terminals`` assigns each terminal a ``layout_id``, and ``column_maps``
maps ``raw_name`` to ``std_name`` for each layout, so a new layout needs no code changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import clean_cells, clean_name
from quayside.operators.blocks import join_in_blocks
from quayside.operators.joins import lookup_join
from quayside.operators.keyset import fits_broadcast
from quayside.schedule.lineage import DELIVERY_KEY, with_raw_cells
from quayside.workspace import materialize

# Special mapping targets: drop the cell, or split it into three counts.
DROP = "_drop"
COMPOUND_WORKLOAD = "_workload"

STANDARD_FIELDS = (
    "berth",
    "carrier",
    "vessel_name",
    "mother_vessel",
    "sun_vessel",
    "head_bridge_stern",
    "route",
    "eta",
    "etd",
    "closing",
    "discharge",
    "loading",
    "shift",
    "workload",
    "amp",
    "status",
)

# A cell can map to several fields, so its target fields are encoded as a bitmask.
_FIELD_BITMASKS = {field: 1 << index for index, field in enumerate(STANDARD_FIELDS)}
_TARGET_FIELDS = [
    COMPOUND_WORKLOAD if field == "workload" else field for field in STANDARD_FIELDS
]


def with_cell_fields(
    files: DataFrame, terminals: DataFrame, column_maps: DataFrame
) -> DataFrame:
    """Add ``cell_fields``: a bitmask of target fields for each of a file's ``column_names``.

    Names are cleaned on both sides, since mappings may use either the raw or the cleaned spelling.
    """
    layouts = (
        column_maps.withColumn(
            "place", F.array_position(F.lit(_TARGET_FIELDS), F.col("std_name"))
        )
        .filter(F.col("place") > 0)
        .groupBy("layout_id", clean_name("raw_name").alias("name"))
        .agg(F.expr("bit_or(shiftleft(1, place - 1))").alias("fields"))
        .groupBy("layout_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "fields"))).alias(
                "layout"
            )
        )
    )
    cell_fields = F.transform(
        "column_names",
        lambda name: F.zeroifnull(F.try_element_at("layout", clean_name(name))),
    )
    file_layouts = files.join(
        terminals.select("terminal_id", "layout_id"), "terminal_id", "left"
    )
    return (
        lookup_join(file_layouts, layouts, ["layout_id"], "left")
        .withColumn("cell_fields", cell_fields)
        .drop("layout_id", "layout")
    )


def with_standard_text(rows: DataFrame) -> DataFrame:
    """Replace ``cells`` and ``cell_fields`` with one cleaned text column per standard field.

    If several cells map to the same field, the last non-null value is used.
    """
    text_columns = {
        field: F.expr(f"get(cells, int(array_position(cell_fields, {mask})) - 1)")
        for field, mask in _FIELD_BITMASKS.items()
    }
    cleaned = rows.withColumn("cells", clean_cells("cells"))
    return (
        _resolve_cell_mappings(cleaned)
        .withColumns(text_columns)
        .drop("cells", "cell_fields")
    )


def _resolve_cell_mappings(rows: DataFrame) -> DataFrame:
    """Resolve the rare mappings that are not one-to-one, so each field needs only a lookup."""
    masks = F.lit(list(_FIELD_BITMASKS.values()))
    mapped = F.array_remove("cell_fields", 0)

    def get_last_value(mask: Column) -> Column:
        def has_field_value(cell: Column, index: Column) -> Column:
            return (F.get("cell_fields", index).bitwiseAND(mask) > 0) & cell.isNotNull()

        return F.try_element_at(F.filter("cells", has_field_value), F.lit(-1))

    is_ambiguous = F.col("_tangled")
    resolved_columns = {
        "cells": F.when(is_ambiguous, F.transform(masks, get_last_value)).otherwise(
            F.col("cells")
        ),
        "cell_fields": F.when(is_ambiguous, masks).otherwise(F.col("cell_fields")),
    }
    return (
        rows.withColumn(
            "_tangled", F.size(F.array_intersect(mapped, masks)) < F.size(mapped)
        )
        .withColumns(resolved_columns)
        .drop("_tangled")
    )


def map_staged_rows(
    files: DataFrame, rows: DataFrame, terminals: DataFrame, column_maps: DataFrame
) -> DataFrame:
    """Map staged rows to the standard text fields, resolving the layout once per file.

    ``as_staged`` preserves the file name, headers and raw cells.
    """
    headers = files.select("file_id", "terminal_id", "file_name", "column_names")
    file_mappings = with_cell_fields(headers, terminals, column_maps)
    as_staged = F.struct("file_name", "column_names", "cells", "cell_fields").alias(
        "as_staged"
    )
    joined = join_in_blocks(file_mappings, rows, "file_id", "row_no")
    return with_standard_text(
        joined.select(
            "file_id", "row_no", "terminal_id", "cells", "cell_fields", as_staged
        )
    )


def map_bronze_rows(
    deliveries: DataFrame, rows: DataFrame, terminals: DataFrame, column_maps: DataFrame
) -> DataFrame:
    """Map bronze rows to the standard text fields, resolving the layout once per delivery."""
    file_mappings = with_cell_fields(deliveries, terminals, column_maps)
    # Materialize, or Spark would replan all the parsing after each small layout lookup stage.
    fields = materialize(file_mappings.select(*DELIVERY_KEY, "cell_fields"))
    if fits_broadcast(fields):
        fields = F.broadcast(fields)
    return with_standard_text(
        with_raw_cells(rows).drop("column_names").join(fields, DELIVERY_KEY)
    )


def get_source_cell(field: Column) -> Column:
    """Return ``raw_name`` and ``cell_text`` of a standard field's source cell in ``as_staged``.

    Uses the last non-null cell mapped to the field, falling back to the last mapped cell.
    """
    mask = F.create_map(
        *(F.lit(x) for entry in _FIELD_BITMASKS.items() for x in entry)
    )[field]
    cells = F.arrays_zip(
        F.col("as_staged.column_names").alias("raw_name"),
        F.col("as_staged.cells").alias("cell_text"),
        F.col("as_staged.cell_fields").alias("bits"),
        clean_cells("as_staged.cells").alias("value"),
    )
    mapped = F.filter(cells, lambda cell: cell["bits"].bitwiseAND(mask) > 0)
    non_null = F.filter(mapped, lambda cell: cell["value"].isNotNull())
    return F.coalesce(
        *(F.try_element_at(matches, F.lit(-1)) for matches in (non_null, mapped))
    )
