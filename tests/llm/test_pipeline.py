"""Test that each corpus pipeline stage is applied and handles edge-case input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from quayside.llm import queries
from quayside.llm.piece_model import PieceModel
from quayside.llm.pieces import decode_pieces
from quayside.llm.secret_scan import REDACTED
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df

ALL_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]


def make_edge_case_documents_df(spark, rows):
    conflicting_cols = (
        "source",
        "score",
        "findings",
        "place",
        "count",
        "component_id",
        "n_hit",
    )
    return make_documents_df(spark, rows, *conflicting_cols).withColumn(
        "n_chars", F.lit(None).cast("long")
    )


def test_pipeline_keeps_only_clean_documents(spark, medium_dir):
    def collect_ids(df, condition: str) -> set[int]:
        return {row.doc_id for row in df.filter(condition).select("doc_id").collect()}

    result_df = decode_pieces(pipeline.run(spark, medium_dir), PieceModel())
    output_by_id = {row.doc_id: row for row in result_df.drop("token_ids").collect()}
    labels_df = queries.read_table(spark, medium_dir, "labels")
    contaminated_ids = collect_ids(
        queries.benchmark_contamination(spark, medium_dir), "contaminated"
    )
    component_by_id = dict(
        queries.jaccard_classes(spark, medium_dir).drop("n_shingles").collect()
    )

    assert contaminated_ids and not output_by_id.keys() & (
        contaminated_ids | collect_ids(labels_df, "quality = 0")
    )
    assert (
        collect_ids(labels_df, "quality = 1")
        & set(component_by_id.values()) - contaminated_ids
        <= output_by_id.keys()
    )
    assert len({component_by_id[doc_id] for doc_id in output_by_id}) == len(
        output_by_id
    )
    assert any(REDACTED in row.text for row in output_by_id.values())
    for row in output_by_id.values():
        assert row.lossless and row.n_chars == len(row.text) and "AKIA" not in row.text


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (
            pipeline.keep_one_of_near_copies,
            [-5, 9001, 9002, 9003, 9004, 9005, 9006, 9007],
        ),
        (
            pipeline.drop_contaminated,
            [doc_id for doc_id in ALL_IDS if doc_id is not None],
        ),
        (pipeline.redact_secrets, ALL_IDS),
    ],
)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, small_dir, stage, expected
):
    documents_df = make_edge_case_documents_df(spark, [*EDGE_CASE_ROWS, (1, LONG_TEXT)])
    result_df = stage(spark, documents_df, small_dir)
    assert result_df.dtypes == documents_df.dtypes
    rows = result_df.collect()
    assert sorted((row.doc_id for row in rows), key=repr) == sorted(
        [*expected, 1], key=repr
    )
    assert {value for row in rows for value in row[2:-1]} == {"clash"}


def test_quality_stage_drops_null_and_blank_texts(spark, small_dir):
    documents_df = make_edge_case_documents_df(spark, [*EDGE_CASE_ROWS, (1, LONG_TEXT)])
    result_df = pipeline.keep_good_quality(spark, documents_df, small_dir)
    assert result_df.dtypes == documents_df.dtypes
    assert all(row.text.strip() and row.score == "clash" for row in result_df.collect())


def test_encoding_stage_encodes_every_row_losslessly(spark, small_dir):
    encoded_df = pipeline.encode_for_training(
        spark, make_edge_case_documents_df(spark, EDGE_CASE_ROWS), small_dir
    )
    assert [row.lossless for row in encoded_df.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("stage", dict(pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, small_dir, stage):
    assert (
        stage(spark, make_edge_case_documents_df(spark, []), small_dir).collect() == []
    )
