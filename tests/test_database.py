"""JDBC publishing tests against embedded Derby, which ships with Spark and opens no port."""

from __future__ import annotations

import threading
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from quayside.sources.database import SETTINGS_PREFIX, Database
from tests.compare import collect_sorted

SCHEMA = "terminal_id string, note string, eta timestamp_ntz, day date, rate double, ok boolean"
# Synthetic rows covering text over the VARCHAR limit, non-Latin text, and nulls of every type.
ROWS = [
    (
        "terminal_1",
        "미확인 선박",
        datetime(2026, 7, 1, 9, 30),
        date(2026, 7, 1),
        0.1,
        True,
    ),
    ("terminal_1", "x" * 40_000, None, None, None, False),
    ("terminal_10", None, None, None, 2.0, None),
]


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database.from_session(spark)


def test_replace_table_round_trips_rows(spark, database):
    database.replace_table("calls", spark.range(5))
    database.replace_table("calls", spark.createDataFrame(ROWS, SCHEMA))
    assert collect_sorted(database.query("SELECT * FROM calls")) == collect_sorted(ROWS)
    assert collect_sorted(database.count_by("calls", "terminal_id")) == [
        ("terminal_1", 2),
        ("terminal_10", 1),
    ]


def test_row_count_mismatch_leaves_table_unchanged(spark, database, monkeypatch):
    database.replace_table("kept", spark.range(2))
    mismatched_df = spark.range(9)
    monkeypatch.setattr(mismatched_df, "count", lambda: 8)
    with pytest.raises(RuntimeError, match="kept is kept"):
        database.replace_table("kept", mismatched_df)
    assert collect_sorted(database.query("SELECT * FROM kept")) == [(0,), (1,)]


def test_jdbc_url_is_read_from_session_config(spark, database):
    session = spark.newSession()
    session.conf.set(f"{SETTINGS_PREFIX}url", database.options["url"])
    Database.from_session(session).replace_table("shared", session.range(1))
    assert collect_sorted(database.query("SELECT * FROM shared")) == [(0,)]


def test_replace_table_preserves_index(spark, database):
    database.replace_table("indexed", spark.range(2))
    with database._transaction() as connection:
        connection.createStatement().executeUpdate(
            'CREATE INDEX by_id ON indexed ("id")'
        )
    database.replace_table("indexed", spark.range(5, 6))
    assert collect_sorted(database.query("SELECT * FROM indexed")) == [(5,)]
    assert ("BY_ID",) in collect_sorted(
        database.query("SELECT conglomeratename FROM sys.sysconglomerates")
    )


def test_string_columns_use_dialect_unicode_type(spark, monkeypatch):
    captured_options = {}

    def capture_options(writer, **options):
        captured_options.update(options)
        return writer

    def raise_with_ddl(writer, mode):
        jdbc_utils = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        column_types = spark._jvm.scala.Option.apply(
            captured_options.get("createTableColumnTypes")
        )
        ddl = jdbc_utils.schemaString(
            sql_server.dialect, df._jdf.schema(), False, column_types
        )
        raise ConnectionError(ddl)

    def patch_writer_method(name, replacement):
        """Patch for this thread only, since other tests may have background queries running."""
        original = getattr(DataFrameWriter, name)
        test_thread = threading.current_thread()

        def dispatch(*args, **kwargs):
            method = (
                replacement if threading.current_thread() is test_thread else original
            )
            return method(*args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, name, dispatch)

    patch_writer_method("options", capture_options)
    patch_writer_method(
        "option", lambda writer, key, value: capture_options(writer, **{key: value})
    )
    patch_writer_method("save", raise_with_ddl)
    sql_server = Database(spark, {"url": "jdbc:sqlserver://nowhere.invalid"})
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    with pytest.raises(ConnectionError, match=r'"note" NVARCHAR\(MAX\)'):
        sql_server.replace_table("calls", df)
