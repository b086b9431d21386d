"""Write pages to deduplicated ``.warc.gz`` archives and read archives into DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.functions.times import format_time
from quayside.llm.frames import Columns, map_chunks, materialize
from quayside.llm.warc_records import gzip_member, read_records, write_record
from quayside.sources.storage import HadoopStorage

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "date": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_RECORD_BATCH_SIZE = 1000


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    records_per_archive: int = 5000,
    compression_level: int = 1,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Pages are deduplicated by payload: the one with the largest id is stored as the response, and
    the rest as revisits. ``captured_at`` is the UTC capture time; ``compression_level`` is for gzip.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, a missing time
    becomes ``UNKNOWN_DATE``, and null ids sort first. Ties on id are broken by URL and time, and
    duplicate rows produce duplicate records. Empty input produces an archive with no records. Other
    columns are ignored.
    """
    date = F.lit(UNKNOWN_DATE)
    if captured_at is not None:
        iso_timestamp = F.translate(
            format_time(captured_at.cast("timestamp_ntz")), " ", "T"
        )
        date = F.coalesce(F.concat(iso_timestamp, F.lit("Z")), date)
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"), "url", date.alias("date")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads_df = pages.select(page.alias("page"), payload.alias("payload"))
    # Deduplicate on SHA-256, since anyone can publish two pages with colliding SHA-1 hashes.
    payloads_df = payloads_df.withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    original = F.max("page").alias("original")
    counts_df = payloads_df.groupBy("content_key").agg(
        original, F.count("*").alias("n")
    )
    originals_df = materialize(counts_df.where("n > 1").drop("n"), "originals")

    def serialize_chunk(chunk: pa.RecordBatch) -> Columns:
        lines = []
        for row in chunk.to_pylist():
            original = None if row["original"] == row["page"] else row["original"]
            lines.append(
                _strip_trailing_zero(
                    write_record(
                        row["page"], row["payload"], original, compression_level
                    )
                )
            )
        return [lines]

    joined_df = payloads_df.join(originals_df, "content_key", "left").drop(
        "content_key"
    )
    lines = map_chunks(joined_df, serialize_chunk, "line binary", by="payload")
    writer = lines.select(F.col("line").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    _rename_archives(pages.sparkSession, output_dir)


def read_archives(
    spark: SparkSession, input_dir: str, with_payload: bool = False
) -> DataFrame:
    """Read the response and revisit records from all ``.warc.gz`` files in ``input_dir``.

    Returns the ``RECORD_SCHEMA`` columns, plus ``payload`` if requested. Payload size and digest are
    computed for responses and taken from the headers for revisits. Each task holds one compressed
    archive at a time. A corrupt archive fails the job rather than silently dropping records.
    """
    schema = RECORD_SCHEMA
    if with_payload:
        schema = schema.append(pa.field("payload", pa.binary()))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
                records = (
                    {**record, "archive": name}
                    for record in read_records(content.as_buffer())
                )
                while batch_records := list(islice(records, _RECORD_BATCH_SIZE)):
                    yield pa.RecordBatch.from_pylist(batch_records, schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    archives_df = files_df.select(
        F.col("_metadata.file_name").alias("archive"), "content"
    )
    return archives_df.mapInArrow(parse_archives, from_arrow_schema(schema))


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as the line separator.

    Using the text writer gives archives Spark's commit protocol on any file system. The last byte
    is the high byte of the record size, so records of 16 MB or more get an empty member appended.
    """
    return (member if member.endswith(b"\0") else member + gzip_member(b""))[:-1]


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    storage = HadoopStorage(spark, output_dir)
    for name in list(storage.names(output_dir)):
        storage.rename(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )
