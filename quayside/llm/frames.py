"""Helpers for applying NumPy functions to DataFrame text and materializing the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.arrays import sizes_to_offsets, run_starts
from quayside.operators.parallel import ensure_min_parallelism
from quayside.workspace import new_shared_path

# Array operations use about 50x the memory of the input text and are fastest within the CPU cache.
CHUNK_BYTES = 2**18

# Spark's default Arrow batch of 10,000 rows holds tens of megabytes of documents. Both the JVM and
# Python store batches off-heap and their allocators retain that memory, so cap batches by bytes.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

DOC_KEY = "struct<doc_id: long, version: long>"

Columns = Sequence[pa.Array | np.ndarray | list]


def with_doc_key(documents: DataFrame) -> DataFrame:
    """Return ``text`` and ``doc``, a composite key distinguishing texts that share a ``doc_id``."""
    # Few texts share an ID, so a 32-bit hash is enough. Any number may have a null ID, so those
    # need 64 bits.
    version = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(F.hash("text"))
    doc_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), version.alias("version")
    )
    return ensure_min_parallelism(documents.select(doc_key.alias("doc"), "text"), "doc")


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of rows; it returns the columns of ``schema``, of any length.

    A chunk holds about ``CHUNK_BYTES`` in column ``by``. Rows are never split, so a chunk with an
    oversized value is larger.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, by):
            yield _to_batch(func(chunk), arrow_schema)

    return _limit_arrow_batch_size(df).mapInArrow(process_batches, output_schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Add the columns that ``func`` computes for each chunk, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    added_arrow_schema = to_arrow_schema(added_schema)
    all_fields = [*df.schema, *added_schema]
    output_indices = list(
        {field.name.lower(): i for i, field in enumerate(all_fields)}.values()
    )
    output_schema = StructType([all_fields[i] for i in output_indices])
    names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, by):
            columns = [
                *chunk.columns,
                *_to_batch(func(chunk), added_arrow_schema).columns,
            ]
            yield pa.RecordBatch.from_arrays(
                [columns[i] for i in output_indices], names
            )

    # mapInArrow would parse a dot or backtick in a column name as nested field syntax.
    safe_names = (
        name if name.isidentifier() else f"_{i}_" for i, name in enumerate(df.columns)
    )
    return _limit_arrow_batch_size(df.toDF(*safe_names)).mapInArrow(
        process_batches, output_schema
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics.
    """
    path = new_shared_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit unless one is already configured."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], by: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        sizes = length_func(batch[by]).fill_null(0).to_numpy()
        starts = run_starts(sizes_to_offsets(sizes + 1)[:-1] // CHUNK_BYTES)
        for start, count in zip(starts, np.diff(starts, append=batch.num_rows)):
            yield batch.slice(start, count)


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
