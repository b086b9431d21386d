"""Test benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import math
import re

import pytest

from quayside.llm.decontamination import find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    Rows,
    make_documents_df,
    ascii_lower,
    generate_near_duplicates,
    sort_rows,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def run_brute_force(
    rows: Rows, items: Rows, window: int, min_containment: float = 1.0
) -> list[tuple]:
    def is_match(doc_window: list[str], item_window: list[str]) -> bool:
        if min_containment == 1:
            return doc_window == item_window
        trigram_starts = range(max(len(item_window) - 2, 1))
        num_matches = sum(
            doc_window[i : i + 3] == item_window[i : i + 3] for i in trigram_starts
        )
        return num_matches >= math.ceil(min_containment * len(trigram_starts))

    item_windows = [
        (item_id, words[start : start + window])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - window + 1, 1))
    ]
    results = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item_window in item_windows:
            for start in range(len(words) - len(item_window) + 1):
                if is_match(words[start : start + len(item_window)], item_window):
                    hit_positions.update(range(start, start + len(item_window)))
                    matched_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(matched_ids - {None}),
            )
        )
    return sort_rows(results)


def run_operator(
    spark, rows: Rows, items: Rows, window: int, min_containment: float = 1.0
) -> list[tuple]:
    documents_df = make_documents_df(spark, rows, "item_id", "words", "n_hit")
    benchmark_df = make_documents_df(spark, items, "token").withColumnRenamed(
        "doc_id", "item_id"
    )
    result_df = find_contamination(
        documents_df, benchmark_df, window, min_containment=min_containment
    )
    return sort_rows(result_df.collect())


@pytest.mark.parametrize(
    "window, vocabulary, share", [(10, 500, 1), (6, 3, 1), (10, 40, 0.5)]
)
def test_hits_match_brute_force(spark, window, vocabulary, share):
    rows = generate_near_duplicates(vocabulary, 120, vocabulary, 40)
    args = (rows[20:], rows[:20], window, share)
    assert run_operator(spark, *args) == run_brute_force(*args)


def test_handles_edge_cases_short_items_and_long_texts(spark):
    rows = [*EDGE_CASE_ROWS, (1, LONG_TEXT), (2, "Ask: THE same-row? One_id!")]
    items = [
        (1, "ONE"),
        (2, "same row"),
        (2, "same row"),
        (3, None),
        (4, "?!"),
        (10, "the same"),
    ]
    items += [(None, "negative id is"), (5, LONG_TEXT[-100:]), (6, "Één twee")]
    assert run_operator(spark, rows, items, 10) == run_brute_force(rows, items, 10)


def test_handles_empty_inputs(spark):
    assert run_operator(spark, [], [(1, "an item")], 10) == []
    assert run_operator(spark, [(1, "two words")], [], 10) == [(1, 2, 0, [], [])]
