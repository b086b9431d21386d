"""Expansion of integer ranges into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 4096


def explode_range(
    rows: DataFrame,
    start: Column,
    end: Column,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, added as ``name``.

    Empty ranges produce no rows. Ranges are exploded in blocks. If they can be arbitrarily long,
    pass the row key as ``partition_by`` to repartition the blocks before exploding them. This keeps
    an outlier, such as a departure date mistyped by centuries, from overloading a single task.
    """
    block_starts = F.when(start <= end, F.sequence(start, end, F.lit(BLOCK_SIZE)))
    blocks = rows.withColumn("_block", F.explode(block_starts))
    if partition_by:
        # Set the partition count explicitly, or Spark would base it on the small unexploded size.
        num_tasks = rows.sparkSession.sparkContext.defaultParallelism
        blocks = blocks.repartition(num_tasks, *partition_by, "_block")
    block_values = F.sequence(
        "_block", F.least(F.col("_block") + (BLOCK_SIZE - 1), end)
    )
    return blocks.withColumn(name, F.explode(block_values)).drop("_block")
