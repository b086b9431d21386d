"""Split the ordered rows of hot keys into slices that can be processed in parallel.

A window sends all rows of a key to one task, and AQE cannot split that partition. This module
samples the data to find keys too large for one task and picks evenly spaced boundary rows for each.
Sampling only affects how work is divided: any choice of boundaries gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Keys with fewer rows than this setting are never split.
MIN_SLICE_ROWS_SETTING = "spark.quayside.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2_000

# Sorting this many schedule rows takes about 200 MB, regardless of their shuffle size.
ROWS_PER_SORT = 400_000

SLICES_PER_PARTITION = 2
SAMPLES_PER_SLICE = 20

# Caps the number of boundaries that are collected and broadcast, regardless of table size.
MAX_SLICES = 50_000

KEY_COLUMN = "_key"
SLICE_COLUMN = "_slice"
IS_BOUNDARY_COLUMN = "_is_cut"


@dataclass(frozen=True)
class SliceBoundaries:
    """Full table rows, each the inclusive upper bound of one slice of its key."""

    rows: DataFrame
    count: int
    keys: Sequence[str]
    order: Sequence[str]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a null-safe struct key and a slice index (the number of boundaries before the row).

        ``IS_BOUNDARY_COLUMN`` flags boundary rows and their duplicates. Do not filter on the added
        columns: predicate pushdown would double the expression size at each binary search step.
        """
        struct_cols = {
            KEY_COLUMN: F.struct(*self.keys),
            "_place": F.struct(*self.order),
        }
        sorted_bounds = F.sort_array(F.collect_list("_place")).alias("_cuts")
        bounds_by_key = (
            self.rows.withColumns(struct_cols).groupBy(KEY_COLUMN).agg(sorted_bounds)
        )
        sliced = rows.withColumns({**struct_cols, SLICE_COLUMN: F.lit(0)})
        sliced = sliced.join(F.broadcast(bounds_by_key), KEY_COLUMN, "left")
        # Unroll the binary search into one projection per bit to stay in whole-stage codegen.
        for step in (1 << bit for bit in reversed(range(self.count.bit_length()))):
            past_boundary = f"get(_cuts, {SLICE_COLUMN} + {step - 1}) < _place"
            sliced = sliced.withColumn(
                SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} + if({past_boundary}, {step}, 0)")
            )
        is_boundary = F.expr(f"get(_cuts, {SLICE_COLUMN}) <=> _place")
        return sliced.withColumn(IS_BOUNDARY_COLUMN, is_boundary).drop(
            "_cuts", "_place"
        )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is not split."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def num_sort_tasks(row_count: int) -> int:
    """Return the number of tasks needed to sort ``row_count`` rows in memory."""
    return row_count // ROWS_PER_SORT + 1


def find_cuts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> SliceBoundaries | None:
    """Return slice boundaries for keys too large for one task, or ``None`` if there are none.

    ``rows`` is sampled eagerly, and also counted unless ``row_count`` is given, so it should be
    deterministic and cheap to read.
    """
    spark = rows.sparkSession
    min_rows = min_slice_rows(spark)
    row_count = rows.count() if row_count is None else row_count
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_sort_tasks(row_count)
    )
    if row_count <= min_rows:
        return None

    slice_size = max(
        min_rows, row_count // min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    )
    step = min(SAMPLES_PER_SLICE, slice_size)
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    # Unlike sample(), a filter is pushed down to the scan, so only sampled rows are computed.
    boundaries = (
        rows.filter(F.rand(seed=0) < step / slice_size)
        .withColumn("_closes_slice", row_num % step == 0)
        .filter("_closes_slice")
        .drop("_closes_slice")
        .dropDuplicates([*keys, *order])
        .toArrow()
    )
    if boundaries.num_rows == 0:
        return None
    return SliceBoundaries(
        spark.createDataFrame(boundaries, rows.schema), boundaries.num_rows, keys, order
    )
