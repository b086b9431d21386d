"""Skew-tolerant joins and hashing for groups of numbered rows.

Each group is split into blocks of consecutive row numbers that can be processed in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.operators.keyset import fits_broadcast
from quayside.operators.parallel import ensure_min_parallelism
from quayside.workspace import materialize

BLOCK_ROWS = 2048

EMPTY_ARRAY_MD5 = hashlib.md5(b"[]").hexdigest()


def join_in_blocks(
    groups: DataFrame, rows: DataFrame, key: str, number: str
) -> DataFrame:
    """Join ``rows`` to ``groups``, which must have one row per ``key``.

    ``groups`` is broadcast if its measured size allows, otherwise replicated per block and shuffled.
    """
    if fits_broadcast(groups):
        return _broadcast_join(groups, rows, key, number).drop("_block")
    sized = _with_last_block(groups, rows, key, number)
    return _shuffle_join(sized, rows, key, number).drop("_block", "_last_block")


def json_array_md5(
    groups: DataFrame, rows: DataFrame, key: str, number: str, element: Column
) -> DataFrame:
    """Return ``row_count`` and the ``md5`` of ``[element,element,...]`` for each non-empty group.

    ``element`` may reference columns from both inputs. The text is concatenated per block, and
    single-block groups are hashed without another shuffle.
    """
    elements = F.sort_array(F.collect_list(F.struct(number, "_element")))
    join = _broadcast_join if fits_broadcast(groups) else _shuffle_join
    blocks = (
        join(_with_last_block(groups, rows, key, number), rows, key, number)
        .withColumn("_element", element)
        .groupBy(key, "_block", "_last_block")
        .agg(
            F.count("*").alias("row_count"),
            F.array_join(elements["_element"], ",").alias("text"),
        )
    )
    is_single_block = F.col("_last_block") == 0
    hashed = materialize(
        blocks.select(
            key,
            "_block",
            "row_count",
            F.when(
                is_single_block, F.md5(F.concat(F.lit("["), "text", F.lit("]")))
            ).alias("md5"),
            F.when(~is_single_block, F.col("text").cast("binary")).alias("text"),
        )
    )
    completed = hashed.where(F.isnotnull("md5")).select(key, "row_count", "md5")
    pending = hashed.where(F.isnull("md5"))
    return (
        completed
        if pending.isEmpty()
        else completed.union(_md5_across_blocks(pending, key))
    )


def _block(number: str) -> Column:
    return F.expr(f"greatest({number}, 0) DIV {BLOCK_ROWS}")


def _with_last_block(
    groups: DataFrame, rows: DataFrame, key: str, number: str
) -> DataFrame:
    multi_block_groups = rows.where(F.col(number) >= BLOCK_ROWS).groupBy(key)
    last_blocks = multi_block_groups.agg(F.max(_block(number)).alias("_last_block"))
    return groups.join(last_blocks, key, "left").fillna(0, ["_last_block"])


def _broadcast_join(
    groups: DataFrame, rows: DataFrame, key: str, number: str
) -> DataFrame:
    partitioned = ensure_min_parallelism(
        rows.withColumn("_block", _block(number)), key, "_block"
    )
    return partitioned.join(F.broadcast(groups), key)


def _shuffle_join(
    sized: DataFrame, rows: DataFrame, key: str, number: str
) -> DataFrame:
    per_block = sized.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), "_last_block"))
    )
    # Force a sort-merge join. Text compresses so well that Spark would otherwise broadcast the
    # rows, leaving all the work to a few tasks.
    return rows.withColumn("_block", _block(number)).join(
        per_block.hint("merge"), [key, "_block"]
    )


def _md5_across_blocks(df: DataFrame, key: str) -> DataFrame:
    """Hash each group by streaming its blocks through one task, since MD5 is sequential."""
    schema = df.select(key, "row_count", "md5").schema
    arrow_schema = to_arrow_schema(schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_blocks = (block for batch in batches for block in batch.to_pylist())
        for key_value, blocks in groupby(sorted_blocks, itemgetter(key)):
            hasher, row_count = hashlib.md5(), 0
            for block in blocks:
                hasher.update(b"," if row_count else b"[")
                hasher.update(block["text"])
                row_count += block["row_count"]
            hasher.update(b"]")
            result = {key: key_value, "row_count": row_count, "md5": hasher.hexdigest()}
            yield pa.RecordBatch.from_pylist([result], arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, "_block")
        .mapInArrow(hash_groups, schema)
    )
