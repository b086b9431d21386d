"""Order-dependent operators that avoid sending a hot key or a whole table to a single task.

``order`` lists the sort columns, which sort ascending with nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.placement import TASK_COLUMN, DateRowCounts
from quayside.operators.sieve import bloom_prefilter
from quayside.operators.slices import (
    IS_BOUNDARY_COLUMN,
    KEY_COLUMN,
    SLICE_COLUMN,
    find_cuts,
    num_sort_tasks,
)
from quayside.workspace import materialize


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *aggregates: Column,
    sift: bool = False,
) -> DataFrame:
    """Return the full last row for each key, plus any ``aggregates`` over all of the key's rows.

    Each task emits one row per key regardless of skew: like an aggregation, a limit on
    ``row_number`` is applied both before and after the shuffle.

    This requires each task to sort its entire input, which is at least one Parquet row group. If
    keys have many rows and the first ``order`` column is temporal or numeric, set ``sift`` to
    prefilter to the rows at each key's maximum before sorting. ``rows`` is then scanned twice, the
    first time eagerly, and must be deterministic.
    """
    if sift:
        return _latest_by_hash_aggregate(rows, keys, order, aggregates)

    value_cols = [name for name in rows.columns if name not in keys]
    if not aggregates:
        row_num = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*map(F.desc, order))
        )
        return (
            rows.withColumn("_from_end", row_num)
            .filter("_from_end = 1")
            .select(*keys, *value_cols)
        )

    last_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    aggregated = rows.groupBy(*keys).agg(last_row, *aggregates)
    return aggregated.select(*keys, "_last.*", *aggregated.columns[len(keys) + 1 :])


def _latest_by_hash_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return the last row for each key after prefiltering on the key's maximum ``order[0]``.

    Fixed-width values allow hash aggregation, which keeps one entry per key rather than per row.
    """
    per_key = rows.groupBy(*keys).agg(F.max(order[0]).alias("_greatest"), *aggregates)
    if aggregates:
        per_key = materialize(per_key)
    max_per_key = per_key.select(*keys, F.col("_greatest").alias(order[0]))
    latest = last_per_key(bloom_prefilter(rows, max_per_key), keys, order)
    if not aggregates:
        return latest

    # Force a sort-merge join. Spark estimates the size of the totals from the table's compressed
    # size and might otherwise broadcast them.
    totals = (
        per_key.withColumn(KEY_COLUMN, F.struct(*keys))
        .drop(*keys, "_greatest")
        .hint("merge")
    )
    return (
        latest.withColumn(KEY_COLUMN, F.struct(*keys))
        .join(totals, KEY_COLUMN)
        .drop(KEY_COLUMN)
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    dated_by: str | None = None,
) -> DataFrame:
    """Add ``prev_<column>`` from the previous row within each key, and an ``is_first`` flag.

    Rows are deduplicated on ``keys`` and ``order``. Hot keys are split into slices. The last row of
    each slice is replicated into the next, where it serves only as input to ``lag``, so the result
    is exact after a single shuffle.

    ``dated_by`` names a date column that is constant within each key. If set, the shuffle leaves
    each task with few dates, so the result can be written partitioned by date without reshuffling.
    """
    date_counts = DateRowCounts(rows, dated_by) if dated_by else None
    total = date_counts.total if date_counts else rows.count()
    boundaries = find_cuts(rows, keys, order, total)
    group_cols = list(keys)
    df = rows.withColumn("_opens", F.lit(0))
    if boundaries is not None:
        group_cols = [*keys, SLICE_COLUMN]
        # Replace all duplicates of a boundary row with one copy for each adjacent slice.
        slice_offsets = F.expr(
            f"CASE WHEN _chosen THEN array(0, 1) WHEN NOT {IS_BOUNDARY_COLUMN} THEN array(0) END"
        )
        boundary_rows = boundaries.rows.withColumn("_chosen", F.lit(True))
        df = (
            boundaries.assign(rows.unionByName(boundary_rows, allowMissingColumns=True))
            .withColumn("_opens", F.explode(slice_offsets))
            .withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN) + F.col("_opens"))
        )
    if date_counts:
        df = _repartition_by_date(df, group_cols, date_counts)
        group_cols = [*group_cols, TASK_COLUMN]
    else:
        df = _repartition_by_group(df, group_cols, total)

    window = Window.partitionBy(*group_cols).orderBy(*order)
    lag_cols = {f"prev_{name}": F.lag(name).over(window) for name in (*columns, *order)}
    is_duplicate = F.struct(*order) == F.struct(
        *(F.col(f"prev_{name}").alias(name) for name in order)
    )
    return (
        df.withColumns({**lag_cols, "is_first": F.row_number().over(window) == 1})
        .filter((F.col("_opens") == 0) & (F.col("is_first") | ~is_duplicate))
        .select(*rows.columns, *(f"prev_{name}" for name in columns), "is_first")
    )


def _repartition_by_group(
    rows: DataFrame, group_cols: Sequence[str], total: int
) -> DataFrame:
    """Repartition by ``group_cols`` into enough partitions to sort ``total`` rows in memory."""
    num_tasks = num_sort_tasks(total)
    if num_tasks == 1:
        return rows.repartition(*group_cols)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Sort first: a group's rows are similar, but shuffle compression benefits only if they are
    # adjacent.
    return rows.sortWithinPartitions(*group_cols).repartition(
        max(num_tasks, num_cores), *group_cols
    )


def _repartition_by_date(
    rows: DataFrame, group_cols: Sequence[str], date_counts: DateRowCounts
) -> DataFrame:
    """Repartition like :func:`_repartition_by_group`, giving each task a contiguous date range.

    The partition ID is added as ``TASK_COLUMN``.
    """
    num_tasks = max(
        num_sort_tasks(date_counts.total),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    assigned = date_counts.with_task(rows, group_cols, num_tasks)
    return assigned.sortWithinPartitions(*group_cols).repartitionById(
        num_tasks, TASK_COLUMN
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank within its key: one plus the number of strictly earlier rows."""
    return _accumulate(
        rows, keys, order, name, in_slice=F.rank(), of_slice=F.count("*")
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add an inclusive running total per key of ``amount``, a column of non-null integers."""
    return _accumulate(
        rows, keys, order, name, in_slice=F.sum(amount), of_slice=F.sum(amount)
    )


def _accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    in_slice: Column,
    of_slice: Column,
) -> DataFrame:
    """Evaluate ``in_slice`` per slice, offset by the sum of ``of_slice`` over preceding slices."""
    rows = materialize(rows)
    boundaries = find_cuts(rows, keys, order)
    if boundaries is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumn(name, in_slice.over(key_window).cast("long"))

    # Only split keys have preceding slices, so there are at most two offsets per boundary.
    split_keys = F.broadcast(boundaries.rows.select(F.struct(*keys).alias(KEY_COLUMN)))
    sliced = boundaries.assign(rows)
    preceding = (
        Window.partitionBy(KEY_COLUMN)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.join(split_keys, KEY_COLUMN, "left_semi")
        .groupBy(KEY_COLUMN, SLICE_COLUMN)
        .agg(of_slice.alias("_size"))
        .select(
            KEY_COLUMN, SLICE_COLUMN, F.sum("_size").over(preceding).alias("_offset")
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    total = F.coalesce("_offset", F.lit(0)) + in_slice.over(slice_window)
    return (
        sliced.join(F.broadcast(offsets), [KEY_COLUMN, SLICE_COLUMN], "left")
        .repartition(*keys, SLICE_COLUMN)
        .select(*rows.columns, total.alias(name))
    )


def with_position(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add a consecutive, 1-based global row number as ``position``; ``order`` may be descending.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    """
    ordered = materialize(
        rows.orderBy(*order).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition.
    stats = sorted(
        ordered.groupBy("_partition").agg(F.count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((count for _, count, _ in stats), initial=1)
    offsets = [start - min_id for (_, _, min_id), start in zip(stats, starts)]
    offset_table = pa.table(
        {
            "_partition": pa.array(
                [partition for partition, _, _ in stats], pa.int32()
            ),
            "_shift": pa.array(offsets, pa.int64()),
        }
    )
    joined = ordered.join(
        F.broadcast(rows.sparkSession.createDataFrame(offset_table)), "_partition"
    )
    return joined.select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias("position")
    )
