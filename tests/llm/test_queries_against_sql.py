"""Test corpus jobs that have a SQL equivalent against DuckDB on the same input tables."""

from __future__ import annotations

import duckdb
import pytest

from quayside.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name",
    [
        "nearest_vectors",
        "substring_dedup",
        "jaccard_classes",
        "benchmark_contamination",
    ],
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(getattr(queries_sql, name.upper()))
    result_df = getattr(queries, name)(spark, medium_dir)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
