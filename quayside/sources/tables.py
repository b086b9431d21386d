"""Parquet tables that support overwrite, append and upsert by key.

All writes use Spark's own writers, so losing an executor only causes a task retry. Overwrites are
written to a staging directory next to the table and swapped in once complete; the old data then
stays in the staging directory until it is next written. Plain Parquet is not transactional, so each
table should have only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.text import quote_identifier
from quayside.operators.keyset import KeySet
from quayside.session import prepare_session
from quayside.sources.storage import HadoopStorage

# The placeholder Spark uses for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Much of the data is hexadecimal hashes, which Spark's default codec, Snappy, cannot compress.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"


class Table:
    """A table backed by a Parquet directory. Set ``evolving`` to let later writes add columns."""

    def __init__(self, spark: SparkSession, path: str, evolving: bool = False):
        prepare_session(spark)
        self.spark = spark
        self.path = path.rstrip("/")
        self.evolving = evolving
        self.name = self.path.rpartition("/")[2]
        sibling_prefix = f"{self.path.removesuffix(self.name)}_{self.name}"
        self._spare = f"{sibling_prefix}.spare"
        self._outgoing = f"{sibling_prefix}.outgoing"

    def exists(self) -> bool:
        """Return whether any write has been committed, ignoring files from interrupted writes."""
        self._finish_swap()
        return any(self._storage.names(self.path))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all rows.

        Passing ``schema`` skips schema inference across the files, and returns an empty DataFrame
        if the table does not exist yet.
        """
        if not self.exists() and schema is not None:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self._reader() if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table. Existing data is preserved if the write fails."""
        self._finish_swap()
        self._write(df, self._spare, "overwrite")
        if self._storage.exists(self.path):
            self._storage.rename(self.path, self._outgoing)
            self._finish_swap()
        else:
            self._storage.rename(self._spare, self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed."""
        self._finish_swap()
        self._write(df, self.path, "append")

    def arranged(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing. Subclasses can override this to control partitioning."""
        return df

    def as_sql(self) -> str:
        """Return a SQL query over the table that refreshes its file listing on every run."""
        location = quote_identifier(self._storage.absolute(self.path))
        options = f"WITH (mergeSchema = '{self.evolving}')"
        return f"SELECT {self._shown_columns()} FROM parquet.{location} {options}"

    @cached_property
    def _storage(self) -> HadoopStorage:
        return HadoopStorage(self.spark, self.path)

    def _shown_columns(self) -> str:
        return "*"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("mergeSchema", self.evolving)

    def _writer(self, prepared_df: DataFrame) -> DataFrameWriter:
        codec = self.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)
        return prepared_df.write.options(
            partitionOverwriteMode="static", compression=codec
        )

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        self._writer(self.arranged(df)).parquet(path, mode)

    def _finish_swap(self) -> None:
        """Complete any pending directory swap, including one left by an interrupted run."""
        if self._storage.exists(self._outgoing):
            if not self._storage.exists(self.path):
                self._storage.rename(self._spare, self.path)
            self._storage.rename(self._outgoing, self._spare)


class DatePartitionedTable(Table):
    """A table partitioned by a date column, so updates rewrite only the affected partitions.

    ``column`` is either an input column, or is computed by ``derive`` on write and hidden from
    readers. ``rebalance`` keeps the file count per partition low while still splitting large
    partitions across tasks; data that spans few dates can skip that shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        derive: Callable[[], Column] | None = None,
        evolving: bool = False,
        rebalance: bool = True,
    ):
        super().__init__(spark, path, evolving)
        self.column = column
        self.derive = derive
        self.rebalance = rebalance

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self._as_written(super().read(schema))

    def dates_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``, at most one per calendar day."""
        date = F.coalesce(F.col(self.column).cast("string"), F.lit(NULL_PARTITION))
        return sorted(
            row[0] for row in self._with_date(df).select(date).distinct().collect()
        )

    def read_dates(
        self, dates: Sequence[str], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions, skipping any that do not exist.

        If ``like`` is given, only its columns are read and the table itself need not exist.
        """
        paths = self._stored_folders(dates)
        if not paths:
            return (self.read() if like is None else like).limit(0)
        if like is None:
            return self._as_written(
                self._reader().option("basePath", self.path).parquet(*paths)
            )
        reader = self.spark.read.schema(like.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(like.columns)

    def read_keys(self, keys: KeySet, like: DataFrame | None = None) -> DataFrame:
        """Read the rows matching ``keys``, scanning only the keys' date partitions."""
        return keys.select_from(self.read_dates(self._dates_to_search(keys), like))

    def replace_dates(self, dates: Sequence[str], df: DataFrame) -> None:
        """Overwrite the ``dates`` partitions with ``df``, which may itself read from them."""
        if self.exists():
            self._swap_dates(dates, self.arranged(df))
        else:
            self.replace(df)

    def dates_holding(self, keys: KeySet) -> list[str]:
        """Return the partitions that contain any of ``keys``, scanning only the keys' dates."""
        dates = self._dates_to_search(keys)
        if not self._stored_folders(dates):
            return []
        return self.dates_of(keys.select_from(self.read_dates(dates, keys.rows)))

    def replace_keys(
        self, keys: KeySet, df: DataFrame, dates: Sequence[str] | None = None
    ) -> None:
        """Delete the rows matching ``keys``, then insert ``df``, whose rows must all match a key.

        Only partitions that contain a key are rewritten; the others are appended to. Callers that
        already have the result of :meth:`dates_holding` can pass it as ``dates``. The upsert is
        idempotent.
        """
        if dates is None:
            dates = self.dates_holding(keys)
        if not dates:
            self.append(df)
            return
        retained_df = self._with_date(keys.remove_from(self.read_dates(dates)))
        self._swap_dates(
            dates, self.arranged(df.unionByName(retained_df, allowMissingColumns=True))
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        dated_df = self._with_date(df)
        return dated_df.hint("rebalance", self.column) if self.rebalance else dated_df

    def _shown_columns(self) -> str:
        data_cols = f"* EXCEPT ({self.column})"
        return (
            data_cols
            if self.derive
            else f"{data_cols}, date({self.column}) AS {self.column}"
        )

    def _writer(self, prepared_df: DataFrame) -> DataFrameWriter:
        return super()._writer(prepared_df).partitionBy(self.column)

    def _swap_dates(self, dates: Sequence[str], prepared_df: DataFrame) -> None:
        """Overwrite the ``dates`` partitions and append the rows for any other date."""
        self._writer(prepared_df).parquet(self._spare, "overwrite")
        storage = self._storage
        plan_dir = f"{self._spare}/_planned"
        replaced_partitions = {f"{self.column}={date}" for date in dates}
        storage.make_folder(plan_dir)
        # An empty outgoing directory marks a partition as append-only, so its files stay in place.
        for partition in set(storage.names(self._spare)) - replaced_partitions:
            storage.make_folder(f"{plan_dir}/{partition}")
        for partition in replaced_partitions:
            storage.make_folder(f"{self._spare}/{partition}")
        storage.rename(plan_dir, f"{self._spare}/_outgoing")
        self._finish_swap()
        if not self.exists():
            self.append(prepared_df.limit(0))

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        super()._write(df, path, mode)
        # An empty partitioned write creates no data files, so write one to preserve the schema.
        if not any(self._storage.names(path)):
            empty_df = df.drop(self.column).limit(0)
            empty_df.write.parquet(f"{path}/{self.column}={NULL_PARTITION}")

    def _finish_swap(self) -> None:
        """Swap in staged partitions one at a time; an empty one only removes the old data."""
        super()._finish_swap()
        storage = self._storage
        outgoing_dir = f"{self._spare}/_outgoing"
        if storage.exists(outgoing_dir):
            for partition in list(storage.names(self._spare)):
                if not storage.exists(f"{outgoing_dir}/{partition}"):
                    storage.make_folder(f"{self.path}/{partition}")
                    storage.rename(
                        f"{self.path}/{partition}", f"{outgoing_dir}/{partition}"
                    )
                storage.move_files(
                    f"{self._spare}/{partition}", f"{self.path}/{partition}"
                )
            storage.rename(outgoing_dir, f"{self._spare}/_replaced")

    def _with_date(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.derive()) if self.derive else df

    def _as_written(self, stored_df: DataFrame) -> DataFrame:
        if self.derive:
            return stored_df.drop(self.column)
        return stored_df.withColumn(self.column, F.col(self.column).cast("date"))

    def _folder(self, date: str) -> str:
        return f"{self.path}/{self.column}={date}"

    def _dates_to_search(self, keys: KeySet) -> list[str]:
        return self.dates_of(keys.rows) if self.exists() else []

    def _stored_folders(self, dates: Sequence[str]) -> list[str]:
        self._finish_swap()
        partitions = set(self._storage.names(self.path))
        return [
            self._folder(date)
            for date in dates
            if f"{self.column}={date}" in partitions
        ]


class MicroBatchTable(Table):
    """A streaming sink partitioned by micro-batch, so replaying a batch is idempotent."""

    def write_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch, overwriting any earlier attempt, and read it back."""
        batch_path = f"{self.path}/batch_id={batch_id}"
        self._write(df, batch_path, "overwrite")
        return self.spark.read.schema(df.schema).parquet(batch_path)

    def read_before(self, batch_id: int, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from the micro-batches before ``batch_id``."""
        df = super().read(f"{schema}, batch_id long")
        return df.filter(F.col("batch_id") < batch_id).drop("batch_id")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return super().read(schema).drop("batch_id")
