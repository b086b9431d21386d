"""Tests for writing, reading and indexing WARC archives. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.capture_index import (
    ORDER,
    summarize_captures,
    loser_tree_merge,
    merge_index,
    url_key,
)
from quayside.llm.warc import read_archives, write_archives
from quayside.llm.warc_records import read_records, write_record
from tests.llm.corpus import sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_records(pages) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            pid
            for pid, _, other_html in pages
            if (other_html or "") == (html or "") and pid is not None
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, len(payload), digest, *type_and_ref))
    return sort_rows(records)


def collect_records(index_df) -> list[tuple]:
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return sort_rows(index_df.select(*columns).collect())


def test_capture_index_job_returns_every_page(spark, small_dir):
    pages = queries.read_table(spark, small_dir, "pages").collect()
    assert collect_records(
        queries.warc_capture_index(spark, small_dir)
    ) == expected_records(pages)


def test_edge_case_pages_round_trip_and_records_are_readable_by_offset(spark, tmp_path):
    adversarial_html = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "http://a.org/", adversarial_html),
        (7, "http://b.org/ x\r\nPage-ID: 9", adversarial_html),
    ]
    pages += [(2, None, None), (3, "", ""), (4, "u", "twice"), (4, "u", "twice")]
    pages += [(None, "u", "twice"), (5, "http://long.org", "x" * 2**24)]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumn(
        "payload", F.lit("clash")
    )
    write_archives(
        pages_df, str(archive_dir := tmp_path / "archives"), records_per_archive=3
    )

    index_df = merge_index(
        read_archives(spark, str(archive_dir)).withColumn("shard", F.lit("clash"))
    )
    assert collect_records(index_df) == expected_records(pages)
    for row in index_df.collect():
        gzip_member = (archive_dir / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header = f"WARC/1.1\r\nWARC-Type: {row.record_type}"
        assert gzip.decompress(gzip_member).startswith(header.encode())
    payloads_df = read_archives(spark, str(archive_dir), with_payload=True)
    assert (
        payloads_df.filter("page_id = 7").first().payload == adversarial_html.encode()
    )


def test_index_is_sorted_across_shards_and_hot_url_is_split(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2024, 3, 10)
    urls = [f"http://site{rng.choice([0, rng.randrange(40)])}.org/" for _ in range(600)]
    pages = [
        (n, url, f"p{n}", start + timedelta(hours=n % 77)) for n, url in enumerate(urls)
    ]
    pages_df = spark.createDataFrame(
        pages, f"{PAGES_SCHEMA}, seen timestamp_ntz"
    ).repartition(5)
    write_archives(
        pages_df, archive_dir := str(tmp_path / "archives"), F.col("seen"), 100
    )

    index_df = merge_index(read_archives(spark, archive_dir), shard_rows=100)
    index_rows = index_df.orderBy("shard", "line").collect()
    sort_keys = [tuple(row[name] for name in ORDER) for row in index_rows]
    assert len(sort_keys) == len(pages) and sort_keys == sorted(sort_keys)
    assert all(
        row.timestamp == f"{pages[row.page_id][3]:%Y%m%d%H%M%S}" for row in index_rows
    )
    assert len({row.shard for row in index_rows if row.url_key == "org,site0)/"}) > 2
    summary = summarize_captures(index_df).filter("url_key = 'org,site0)/'").first()
    assert (summary.captures, tuple(summary.starts_at)) == (
        urls.count("http://site0.org/"),
        (0, 0),
    )


def test_empty_input_returns_empty_index(spark, tmp_path):
    write_archives(
        spark.createDataFrame([], PAGES_SCHEMA),
        archive_dir := str(tmp_path / "archives"),
    )
    assert merge_index(read_archives(spark, archive_dir)).collect() == []


def test_url_key_canonicalizes_to_surt_format(spark):
    expected = {
        "https://WWW.Example.org:443/A/b/?y=2&x=1#top": "org,example)/a/b?x=1&y=2",
        "http://user@m.example.org:8080": "org,example,m:8080)/",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_sorted_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(30), k=rng.randrange(12))) for _ in range(count)]
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_corrupt_archive_raises_value_error():
    record = write_record({"page_id": 1, "url": "u", "date": "2024"}, b"text", None, 1)
    for corrupt_archive in (record[:-3], record + b"junk that is no gzip member"):
        with pytest.raises(ValueError):
            list(read_records(corrupt_archive))
