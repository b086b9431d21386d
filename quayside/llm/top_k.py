"""Exact top-k inner product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates and queries are partitioned into blocks, and each task processes one pair of blocks. It
sorts the candidates once per dimension and scans each list from both ends, since query weights
may be positive or negative. Unread values lie between a list's two cursors, which gives lower and
upper bounds on every candidate's score. A query stops when no candidate outside its top k has an
upper bound reaching the k-th best lower bound. Exact scores are then computed only for the top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import from_lists, segment_indices
from quayside.llm.frames import materialize

# Below this norm, the inner product of two vectors fits in 64 bits.
_MAX_NORM = 3e9


def quantise_vector(vector_col: str, scale: int) -> Column:
    """Quantise each component x to floor(scale * x).

    The result is null if the vector or a component is null, if a component is not finite, or if
    the norm is so large that scores could overflow 64 bits.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    norm = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm < _MAX_NORM, F.transform(scaled, lambda x: F.floor(x)))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 2048
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Self-matches by id are excluded,
    all candidates are returned if there are fewer than ``k``, and ties go to the smaller id. A task
    holds about ``block_rows`` candidates and a quarter as many queries; nothing is broadcast.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, num_query_blocks = _assign_blocks(queries, max(block_rows // 4, 1))
    candidates, num_candidate_blocks = _assign_blocks(candidates, block_rows)

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str, num_other_blocks: int
    ):
        other_block = F.explode(
            F.sequence(F.lit(0), F.lit(num_other_blocks - 1))
        ).alias(other_block_col)
        replicated_df = df.select(
            F.col("block").alias(block_col), other_block, "vec_id", "vector"
        )
        return replicated_df.groupBy("query_block", "candidate_block")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table.sort_by("vec_id"), k)

    local_top_k_df = (
        group_by_block_pair(
            queries, "query_block", "candidate_block", num_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "candidate_block", "query_block", num_query_blocks
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = local_top_k_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def top_k_no_random_access(
    weights: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices of ``values`` and the scan depth for each row of ``weights``.

    Ties go to the earlier row.
    """
    count = len(values)
    order = np.argsort(values, axis=0, kind="stable")
    sorted_values = np.take_along_axis(values, order, axis=0)
    seen_values = np.zeros_like(values)
    is_seen = np.zeros(values.shape, bool)
    # Scale the scores so that the row index breaks ties without reordering distinct scores.
    signed_weights = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)]) * count
    tiebreaker = np.arange(count)[::-1].astype(values.dtype)

    top_k_idx = np.zeros((len(weights), k), np.int64)
    depths = np.zeros(len(weights), np.int64)
    pending, prev_depth = np.arange(len(weights)), 0
    for depth in _scan_depths(count):
        new_positions = np.r_[prev_depth:depth, count - depth : count - prev_depth]
        np.put_along_axis(
            seen_values, order[new_positions], sorted_values[new_positions], axis=0
        )
        np.put_along_axis(is_seen, order[new_positions], True, axis=0)
        min_values = np.where(is_seen, seen_values, sorted_values[depth - 1])
        max_values = np.where(is_seen, seen_values, sorted_values[count - depth])
        lower = (
            signed_weights[pending] @ np.hstack([min_values, max_values]).T + tiebreaker
        )
        upper = (
            signed_weights[pending] @ np.hstack([max_values, min_values]).T + tiebreaker
        )
        lower.partition(count - k, axis=1)
        may_qualify = upper >= lower[:, count - k, None]
        is_resolved = may_qualify.sum(axis=1) == k
        top_k_idx[pending[is_resolved]] = np.nonzero(may_qualify[is_resolved])[
            1
        ].reshape(-1, k)
        depths[pending[is_resolved]] = prev_depth = depth
        pending = pending[~is_resolved]
        if not len(pending):
            break
    return top_k_idx, depths


def _scan_depths(count: int) -> Iterator[int]:
    """Yield the scan depth from each end for each stopping check, halving the unread range each time."""
    middle = (count + 1) // 2
    unread = middle // 2
    while unread > middle // 32:
        yield middle - unread
        unread //= 2
    yield middle


def _assign_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    grouped = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduped_df = materialize(
        grouped.agg(F.min("vector").cast("array<long>").alias("vector")), "vectors"
    )
    num_blocks = deduped_df.count() // block_rows + 1
    return (
        deduped_df.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(num_blocks))),
        num_blocks,
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_idx = candidate_idx = scores = np.zeros(0, np.int64)
    if len(query_ids) and len(candidate_ids):
        vectors = pa.chunked_array(
            [*queries["vector"].chunks, *candidates["vector"].chunks]
        )
        weights, values = np.split(_to_matrix(vectors), [len(query_ids)])
        # Fetch k + 1 results, since one of them may be a self-match.
        top_k_idx, _ = top_k_no_random_access(weights, values, min(k + 1, len(values)))
        query_idx, positions = np.nonzero(
            candidate_ids[top_k_idx] != query_ids[:, None]
        )
        candidate_idx = top_k_idx[query_idx, positions]
        scores = (
            (weights[query_idx] * values[candidate_idx]).sum(axis=1).astype(np.int64)
        )
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": scores,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, using float64 if all score bounds stay exact and Python ints otherwise."""
    components, offsets = from_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[segment_indices(sizes)] = components
    fits_float64 = int(np.abs(matrix).max()) ** 2 * matrix.size < 2**52
    return matrix.astype(np.float64 if fits_float64 else object)
