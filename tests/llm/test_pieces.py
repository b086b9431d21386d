"""Test BPE-dropout against SentencePiece, the per-word heap encoder and round-trip decoding."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from quayside.llm import piece_model
from quayside.llm.piece_model import DEFAULT_MODEL, PieceModel
from quayside.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, sort_rows


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel()


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def texts(small_dir) -> list[str]:
    rng = random.Random(0)
    fragments = ["the", "ing", "a", " ", "  ", *"\né語\U0001d11e=1"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ]
    corpus_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    return [*corpus_texts, *random_texts, " " * 300, "=" * 999, "interesting" * 200]


def encode(model: PieceModel, texts: list[str], dropout: float) -> list[list[int]]:
    keys = np.arange(len(texts), dtype=np.uint64)
    return model.encode(pa.array(texts), keys, dropout).to_pylist()


def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    assert encode(model, texts, 0) == library.encode(texts)


def test_higher_dropout_yields_more_tokens_and_still_round_trips(model, library, texts):
    encodings = [encode(model, texts, dropout) for dropout in (0, 0.1, 0.5, 1)]
    for ids in encodings:
        assert library.decode(ids) == texts == model.decode(pa.array(ids)).to_pylist()
    token_counts = [sum(map(len, ids)) for ids in encodings]
    assert token_counts == sorted(set(token_counts))
    assert library.id_to_piece(encode(model, ["the"], 1)[0]) == list("▁the")


def test_merge_skip_rate_matches_dropout(model):
    unmerged = [len(ids) == 2 for ids in encode(model, ["a"] * 20_000, 0.3)]
    assert np.mean(unmerged) == pytest.approx(0.3, abs=0.015)


def test_vectorized_encoder_drops_same_merges_as_per_word_heap(
    model, texts, monkeypatch
):
    vectorized_ids = encode(model, texts[180:], 0.2)
    monkeypatch.setattr(piece_model, "_WIDTHS", (1,))
    assert encode(model, texts[180:], 0.2) == vectorized_ids


@pytest.mark.parametrize("slab_chars", [7, 1000])
def test_ids_are_independent_of_chunk_boundaries(model, texts, monkeypatch, slab_chars):
    sample_texts = ["", texts[0][:2000], None, *texts[-30:], ""]
    expected = encode(model, sample_texts, 0.2)
    monkeypatch.setattr(piece_model, "SLAB_CHARS", slab_chars)
    assert encode(model, sample_texts, 0.2) == expected


def test_peak_memory_is_bounded_relative_to_text_size(model):
    text = pa.array(["an interesting word " * 300_000])
    tracemalloc.start()
    try:
        model.encode(text, np.zeros(1, np.uint64), 0.1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 40 * text.nbytes


def test_ids_depend_on_seed_and_document_but_not_on_partitions(spark, model, texts):
    documents_df = make_documents_df(spark, [(doc_id, texts[0]) for doc_id in range(4)])

    def collect_token_ids(df, seed):
        encoded_rows = sorted(encode_pieces(df, model, seed=seed).collect())
        return [tuple(row.token_ids) for row in encoded_rows]

    baseline_ids = collect_token_ids(documents_df, 1)
    assert baseline_ids == collect_token_ids(documents_df.coalesce(1), 1)
    assert len({*baseline_ids, *collect_token_ids(documents_df, 2)}) == 8


def test_round_trip_handles_edge_cases_long_texts_and_column_conflicts(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, LONG_TEXT)]
    encoded_df = encode_pieces(
        make_documents_df(spark, rows, "token_ids", "lossless"), model
    ).drop("text")
    decoded_rows = decode_pieces(encoded_df, model).collect()
    assert sort_rows((row.doc_id, row.text) for row in decoded_rows) == sort_rows(rows)
    assert all(row.lossless for row in decoded_rows)
    assert {row.text: row.n_tokens for row in decoded_rows if not row.text} == {
        None: None,
        "": 0,
    }


def test_decode_skips_control_null_and_out_of_range_ids(model, library):
    ids = [1, *library.encode("ok"), None, -4, 10**6, 2]
    assert model.decode(
        pa.array([ids, [library.piece_to_id("<0xFF>")]])
    ).to_pylist() == ["ok", "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
