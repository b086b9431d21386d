"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from importlib import import_module

import pytest

from quayside.queries.catalogue import QUERIES
from tests.compare import differences, connect_duckdb

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("query_name", STATEMENTS)
@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_query_matches_reference_sql(request, running_queries, query_name, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    expected = connect_duckdb(data_dir).sql(STATEMENTS[query_name]).to_arrow_table()
    assert expected.num_rows > 0 or tables != "awkward", "nothing to compare"
    assert differences(running_queries[query_name, tables].result(), expected) == ""
