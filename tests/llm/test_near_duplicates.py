"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import pytest

from quayside.llm.near_duplicates import similar_pairs, similarity_classes
from quayside.llm.token_groups import TokenGroup, TokenSet
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    Rows,
    make_documents_df,
    ascii_lower,
    split_on_whitespace,
    generate_near_duplicates,
    sort_rows,
)


def shingle_set(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_pairs_brute_force(
    rows: Rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    ids_by_shingles = {}
    for doc_id, text in rows:
        if doc_id is not None and (shingles := shingle_set(text, shingle_size)):
            ids_by_shingles.setdefault(shingles, set()).add(doc_id)
    pairs = [
        (min(ids), doc_id, 1.0) for ids in ids_by_shingles.values() for doc_id in ids
    ]
    for left, right in combinations(ids_by_shingles, 2):
        overlap = len(left & right)
        if 100 * overlap >= threshold_pct * (
            union_size := len(left) + len(right) - overlap
        ):
            pairs.append(
                (
                    *sorted([min(ids_by_shingles[left]), min(ids_by_shingles[right])]),
                    overlap / union_size,
                )
            )
    return sort_rows(pair for pair in pairs if pair[0] != pair[1])


def run_brute_force(
    rows: Rows, shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    valid_indices = [
        i for i, row in enumerate(rows) if row[0] is not None and shingle_sets[i]
    ]
    for left, right in combinations(valid_indices, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for i in (merged := components[left] | components[right]):
                components[i] = merged
    return sort_rows(
        (doc_id, len(shingles), min(rows[i][0] for i in members))
        for (doc_id, _), shingles, members in zip(rows, shingle_sets, components)
    )


@pytest.mark.parametrize(
    ("shingle", "percent", "vocabulary", "longest", "shard_tokens"),
    [
        (5, 80, 1000, 150, 2**18),
        (5, 80, 1000, 150, 200),
        (2, 50, 12, 20, 30),
        (1, 70, 25, 25, 20),
    ],
)
def test_classes_match_brute_force_regardless_of_shard_size(
    spark, shingle, percent, vocabulary, longest, shard_tokens
):
    rows = generate_near_duplicates(shard_tokens, 300, vocabulary, longest)
    result_df = similarity_classes(
        make_documents_df(spark, rows), shingle, percent / 100, shard_tokens
    )
    assert sort_rows(result_df.collect()) == run_brute_force(rows, shingle, percent)


def test_class_larger_than_shard_is_not_split_and_threshold_is_inclusive(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(doc_id, f"{passage} own{doc_id % 150}") for doc_id in range(300)]
    rows += [
        (400, "a b c d e f g h"),
        (401, "A B C D E F G H i"),
        (402, "a b c d e f g x"),
    ]
    actual = similarity_classes(
        make_documents_df(spark, rows), shard_tokens=500
    ).collect()
    assert sort_rows(actual) == run_brute_force(rows)
    assert {row.component_id for row in actual} == {0, 400, 402}


def test_handles_edge_cases_long_texts_and_column_conflicts(spark):
    rows = [*EDGE_CASE_ROWS, (1, LONG_TEXT), (2, LONG_TEXT[5000:]), (3, "ONE"), (4, "")]
    result_df = similarity_classes(
        make_documents_df(spark, rows, "tokens", "shard", "component_id")
    )
    assert sort_rows(result_df.collect()) == run_brute_force(rows)


@pytest.mark.parametrize(
    ("shingle", "percent", "vocabulary", "longest", "shard_tokens", "more"),
    [
        pytest.param(
            5,
            80,
            1000,
            150,
            2**14,
            [(-1, LONG_TEXT), (-2, LONG_TEXT[5000:])],
            id="long",
        ),
        pytest.param(2, 50, 12, 20, 30, [], id="crowded"),
    ],
)
def test_returns_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(
    spark, shingle, percent, vocabulary, longest, shard_tokens, more
):
    rows = [
        *generate_near_duplicates(shard_tokens, 300, vocabulary, longest),
        *EDGE_CASE_ROWS,
        *more,
    ]
    documents_df = make_documents_df(spark, rows, "content", "other_id", "similarity")
    result_df = similar_pairs(documents_df, shingle, percent / 100, shard_tokens)
    assert sort_rows(result_df.collect()) == find_pairs_brute_force(
        rows, shingle, percent
    )


@pytest.mark.parametrize("join", [similarity_classes, similar_pairs])
def test_empty_input_returns_no_rows(spark, join):
    assert join(make_documents_df(spark, [])).collect() == []


def test_prunes_group_when_union_overlap_is_below_threshold():
    query = TokenSet(5, frozenset(range(5)))
    assert not TokenGroup([query], union={0, 1, 2}).has_partner(query, Fraction(4, 5))
    assert TokenGroup([query], union=set(range(5))).has_partner(query, Fraction(4, 5))
