"""Build a web archive index sorted by URL key and timestamp, using an external merge sort.

Each task that reads archives sorts its captures into one run. Spark range-partitions all runs on
the same sampled boundaries, so every shard receives one key range from each run. A shard's runs
are then merged with a loser tree (Knuth, TAOCP 5.4.1). The sort key ends with the archive and
offset, so even captures with the same URL and timestamp can be split across shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.frames import materialize

ORDER = ("url_key", "timestamp", "archive", "offset")
# Keys are converted to Python objects only one block at a time per run.
_BLOCK_ROWS = 256
_OUTPUT_ROWS = 10_000
_URL = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"


def url_key(url: str | Column) -> Column:
    """Build a SURT-style sort key: ``https://www.A.org/b/?y&x#z`` becomes ``org,a)/b?x&y``."""
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        F.concat_ws("?", F.btrim(path, F.lit("/")), F.nullif(sorted_query, F.lit(""))),
    )


def merge_index(records: DataFrame, shard_rows: int = 250_000) -> DataFrame:
    """Sort records from ``read_archives`` into one index, materialized to the shared directory.

    Adds ``url_key``, ``timestamp`` (14 digits), ``shard`` and ``line``. The ``(shard, line)`` pair
    increases with ``ORDER`` across the index. Each task holds about ``shard_rows`` records.

    A null URL or date is treated as empty and sorts first. Ties on URL and timestamp are broken
    by archive and offset, and duplicate rows are preserved. Other columns pass through unless
    their names collide with the added columns.
    """
    digits = F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", "")
    keyed_df = records.drop("shard", "line").withColumns(
        {
            "url_key": url_key("url"),
            "timestamp": F.rpad(digits, 14, "0"),
            "archive": F.coalesce("archive", F.lit("")),
            "offset": F.zeroifnull("offset"),
        }
    )
    runs = materialize(keyed_df.sortWithinPartitions(*ORDER), "capture-runs")
    n_shards = max(
        runs.count() // shard_rows + 1,
        runs.sparkSession.sparkContext.defaultParallelism,
    )
    schema = StructType([*runs.schema]).add("shard", "integer").add("line", "long")
    return materialize(
        runs.repartitionByRange(n_shards, *ORDER).mapInArrow(_merge_shard, schema),
        "index",
    )


def summarize_captures(index_df: DataFrame) -> DataFrame:
    """Return the capture count, first and last timestamps, and first index position per URL key."""
    return index_df.groupBy("url_key").agg(
        F.count("*").alias("captures"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min(F.struct("shard", "line")).alias("starts_at"),
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs with log2(k) comparisons per item."""
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next(run_idx: int) -> tuple:
        item = next(iterators[run_idx], None)
        return item is None, item, run_idx

    # Node n has children 2n and 2n + 1. Runs are the leaves; internal nodes store the losing entry.
    winners = [None] * n_runs + [read_next(run_idx) for run_idx in range(n_runs)]
    losers = [None] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if n_runs else (True,)
    while not winner[0]:
        _, item, run_idx = winner
        yield item
        winner = read_next(run_idx)
        node = (n_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    captures = pa.Table.from_batches(input_batches).combine_chunks()
    keys = captures.select(ORDER)
    merged = loser_tree_merge(
        [_read_run(keys, *bounds) for bounds in pairwise(_run_bounds(keys))]
    )
    shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    line = 0
    while row_indices := [key[-1] for key in islice(merged, _OUTPUT_ROWS)]:
        chunk = captures.take(row_indices).append_column(
            "shard", pa.repeat(shard, len(row_indices))
        )
        yield from chunk.append_column(
            "line", [line + np.arange(len(row_indices))]
        ).to_batches()
        line += len(row_indices)


def _run_bounds(keys: pa.Table) -> list[int]:
    """Find sorted-run boundaries where the key decreases, so input can arrive in any order."""
    decreases = pa.scalar(False)
    for column in reversed(keys.columns):
        prev, curr = column[:-1], column[1:]
        decreases = pc.if_else(pc.equal(prev, curr), decreases, pc.greater(prev, curr))
    return [0, *(np.flatnonzero(decreases.to_numpy()) + 1).tolist(), keys.num_rows]


def _read_run(keys: pa.Table, start: int, end: int) -> Iterator[tuple]:
    """Yield each key tuple in a run with its row index appended."""
    for block_start in range(start, end, _BLOCK_ROWS):
        block = keys.slice(block_start, min(_BLOCK_ROWS, end - block_start))
        yield from zip(
            *(column.to_pylist() for column in block.columns), range(block_start, end)
        )
