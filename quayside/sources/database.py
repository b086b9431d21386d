"""Access the dashboards' relational database through Spark's JDBC source."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from quayside.workspace import new_shared_path

# Settings under this prefix are JDBC options: spark.quayside.jdbc.url, .user, .password and so on.
SETTINGS_PREFIX = "spark.quayside.jdbc."
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000"}

MAX_LOAD_ATTEMPTS = 3

_COLUMN_METADATA_FIELDS = ("COLUMN_NAME", "TYPE_NAME", "COLUMN_SIZE")

# Dialects that store text as CLOB (e.g. Derby, Db2) need a cast to the longest VARCHAR to group it.
_GROUPABLE_TEXT_TYPE = "VARCHAR(32672)"


class Database:
    """A database configured by JDBC ``options``; ``numPartitions`` caps connections per table."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self.options = {**DEFAULT_OPTIONS, **options}
        self.dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            options["url"]
        )

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create a ``Database`` from the session's JDBC settings.

        The URL is optional in local mode. It defaults to a new embedded Derby database, which
        is visible only to the current process and is intended for experimentation.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
                raise RuntimeError(
                    f"Set {SETTINGS_PREFIX}url to a database that executors reach."
                )
            db_path = urlparse(new_shared_path(spark, "database")).path
            spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
            options["url"] = f"jdbc:derby:{db_path};create=true"
        return cls(spark, options)

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Load ``df`` into a staging table and swap it in, so readers never see a partial load.

        Columns use the dialect's own types, so text of any length and script fits. If the schema
        is unchanged, the table is reloaded in place, which preserves its grants and indexes.
        A task whose executor is lost just after committing is retried and writes duplicate rows,
        so the row count is verified and the load is retried on a mismatch.
        """
        expected = df.count()
        staging = f"{table}_incoming"
        writer = df.write.format("jdbc").options(**self.options, dbtable=staging)
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.save(mode="overwrite")
            if (
                self.query(f"SELECT COUNT(*) AS loaded FROM {staging}").first()[0]
                == expected
            ):
                self._swap_in(staging, table)
                return
        raise RuntimeError(
            f"{staging} did not receive exactly {expected} rows; {table} is kept."
        )

    def query(self, sql: str) -> DataFrame:
        """Push a SQL query down to the database and return the result."""
        return self.spark.read.format("jdbc").options(**self.options, query=sql).load()

    def count_by(self, table: str, column: str) -> DataFrame:
        """Return the table's ``row_count`` per value of ``column``, aggregated in the database."""
        key = self.dialect.quoteIdentifier(column)
        text_type = self.dialect.getJDBCType(
            self.spark._jsparkSession.parseDataType('"string"')
        )
        if text_type.isDefined() and text_type.get().databaseTypeDefinition() == "CLOB":
            key = f"CAST({key} AS {_GROUPABLE_TEXT_TYPE})"
        counts = self.query(
            f"SELECT {key} AS v, COUNT(*) AS n FROM {table} GROUP BY {key}"
        )
        return counts.selectExpr(f"string(v) AS {column}", "bigint(n) AS row_count")

    def _swap_in(self, staging: str, target: str) -> None:
        with self._transaction() as connection:
            if connection.getMetaData().storesUpperCaseIdentifiers():
                staging, target = staging.upper(), target.upper()
            target_columns = self._columns(connection, target)
            if target_columns == self._columns(connection, staging):
                insert_sql = f"INSERT INTO {target} SELECT * FROM {staging}"
                statements = [
                    f"DELETE FROM {target}",
                    insert_sql,
                    f"DROP TABLE {staging}",
                ]
            else:
                statements = [f"DROP TABLE {target}"] if target_columns else []
                statements.append(self._rename_statement(staging, target))
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @staticmethod
    def _columns(connection: JavaObject, table: str) -> list[tuple[str, ...]]:
        """Return each column's name, type and size; empty if the table does not exist."""
        table_identifier = connection.getCatalog(), connection.getSchema(), table
        with closing(
            connection.getMetaData().getColumns(*table_identifier, None)
        ) as result_set:
            columns = []
            while result_set.next():
                columns.append(
                    tuple(map(result_set.getString, _COLUMN_METADATA_FIELDS))
                )
        return columns

    def _rename_statement(self, old: str, new: str) -> str:
        jvm = self.spark._jvm
        empty_namespace = self.spark.sparkContext._gateway.new_array(
            jvm.java.lang.String, 0
        )
        identifier = jvm.org.apache.spark.sql.connector.catalog.Identifier.of
        return self.dialect.renameTable(
            *(identifier(empty_namespace, name) for name in (old, new))
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.options)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
