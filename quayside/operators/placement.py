"""Balanced assignment of groups of rows to partitions, with few dates per partition.

The result can be written partitioned by date without another shuffle. The file count is at most
the number of dates plus the number of tasks, and a large date is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_COLUMN = "_task"


class DateRowCounts:
    """Row counts per date in ``column``, held on the driver (at most one per calendar day)."""

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        per_date = rows.groupBy(F.col(column).alias("_date")).agg(
            F.count("*").alias("_size")
        )
        counts = per_date.toArrow().sort_by("_date")
        *starts, self.total = accumulate(counts["_size"].to_pylist(), initial=0)
        self._ranges = counts.append_column("_start", pa.array(starts, pa.int64()))

    def with_task(
        self, rows: DataFrame, group_cols: Sequence[str], num_tasks: int
    ) -> DataFrame:
        """Add ``TASK_COLUMN`` in ``[0, num_tasks)``. All rows in a group must share a date."""
        ranges = F.broadcast(rows.sparkSession.createDataFrame(self._ranges))
        position = F.zeroifnull(
            F.col("_start") + F.pmod(F.xxhash64(*group_cols), "_size")
        )
        task_id = F.floor(position * num_tasks / max(self.total, 1)).cast("int")
        joined = rows.join(
            ranges, F.col(self.column).eqNullSafe(F.col("_date")), "left"
        )
        return joined.select(*rows.columns, task_id.alias(TASK_COLUMN))
