"""Test exact top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.top_k import (
    top_k_no_random_access,
    quantise_vector,
    top_k_inner_products,
)


def search(spark, rows, k, block_rows=2048):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    input_df = vectors_df.withColumns(
        {name: F.lit("clash") for name in ("block", "rank", "score")}
    )
    return sorted(
        map(tuple, top_k_inner_products(input_df, input_df, k, block_rows).collect())
    )


def run_brute_force(rows, k):
    results = []
    for query_id, query in rows:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("largest", "block_rows"), [(1, 16), (256, 64), (10**9, 2048)])
def test_matches_brute_force_with_ties_blocks_and_large_components(
    spark, largest, block_rows
):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (90, 6))
    rows = list(zip(range(200, -70, -3), vectors.tolist()))
    assert search(spark, rows, 5, block_rows) == run_brute_force(rows, 5)


def test_search_terminates_early_when_top_k_is_well_separated():
    vectors = np.random.default_rng(0).integers(0, 10, (1000, 4)).astype(float)
    vectors[[7, 500]] = 100
    top_indices, scan_depths = top_k_no_random_access(np.ones((1, 4)), vectors, 2)
    assert top_indices.tolist() == [[7, 500]] and scan_depths[0] <= 250


def test_deduplicates_ids_and_skips_rows_with_nulls(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, 1])]
    invalid_rows = [
        (1, [1, 2]),
        (4, [9, 9, 9]),
        (5, None),
        (6, [1, None]),
        (None, [5, 5]),
    ]
    assert search(spark, valid_rows + invalid_rows, 5) == run_brute_force(valid_rows, 5)


def test_empty_or_single_row_input_returns_no_rows(spark):
    assert search(spark, [], 5) == search(spark, [(1, [1])], 5) == []


def test_quantise_vector_floors_values_and_returns_null_for_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    df = spark.createDataFrame(
        [(vector,) for vector in [[0.5, -0.001], *invalid_vectors]], "v array<float>"
    )
    actual = [row[0] for row in df.select(quantise_vector("v", 256)).collect()]
    assert actual == [[128, -1], *[None] * 5]
