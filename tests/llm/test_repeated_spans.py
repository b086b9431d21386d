"""Test substring deduplication against a brute-force comparison of all windows."""

from __future__ import annotations

import pytest

from quayside.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    Rows,
    make_documents_df,
    split_on_whitespace,
    generate_near_duplicates,
    sort_rows,
)


def run_brute_force(rows: Rows, window: int) -> list[tuple]:
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    min_id_by_ngram, results = {}, []
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(
            split_on_whitespace(text) if doc_id is not None else []
        ):
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_on_whitespace(text), set()
        for start, ngram in enumerate_ngrams(words):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                deduped_text,
            )
        )
    return sort_rows(results)


def run_operator(spark, rows: Rows, window: int, *conflicting_cols: str) -> list[tuple]:
    results = remove_repeated_spans(
        make_documents_df(spark, rows, *conflicting_cols), window
    ).collect()
    return sort_rows(
        (*row[:3], [i for span in row.removed for i in range(*span)], row.text)
        for row in results
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "longest"),
    [(2, 30, 12), (7, 2, 40), (12, 1000, 80), (50, 50, 300)],
)
def test_removed_spans_match_brute_force_on_near_duplicates(
    spark, window, vocabulary, longest
):
    rows = generate_near_duplicates(window, 150, vocabulary, longest)
    assert run_operator(spark, rows, window) == run_brute_force(rows, window)


def test_handles_periodic_text_and_windows_at_document_boundaries(spark):
    rows = [
        (1, "a b " * 20),
        (2, "x " + "b a " * 9),
        (3, "a " * 6),
        (4, "a " * 30),
        (5, "a " * 5),
    ]
    assert run_operator(spark, rows, 6) == run_brute_force(rows, 6)


def test_handles_long_text_of_one_repeated_word(spark):
    rows = [(1, "ha " * 50), (2, "ha " * 200_000)]
    assert run_operator(spark, rows, 50) == run_brute_force(rows, 50)


def test_handles_edge_cases_long_texts_and_column_conflicts(spark):
    rows = [*EDGE_CASE_ROWS, (1, LONG_TEXT), (2, f"start {LONG_TEXT[5000:]} end")]
    assert run_operator(spark, rows, 5, "doc", "first", "n_words") == run_brute_force(
        rows, 5
    )


def test_empty_input_returns_no_rows(spark):
    assert run_operator(spark, [], 50) == []
