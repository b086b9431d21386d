"""Exact Jaccard self-join on word shingles using a token-group matrix (Li et al., 2021).

1. Documents are sharded by their minimum shingle hash, which similar documents usually share.
   Oversized shards are salted, so skew from heavily duplicated documents cannot overload a task.
2. Within a shard, linked documents form groups, and each group's token union is stored.
3. Token frequencies are counted across shards. Tokens unique to a shard cannot produce cross-shard
   links. The rest are ordered rarest first, which keeps boilerplate out of the matrix index.
4. Groups that share a rare token become candidate pairs. A member's overlap with the other group's
   union is an upper bound on its overlap with any member of that group, so members are compared
   only for groups that pass this filter.

Sharding affects performance but never the result. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.arrays import (
    distinct,
    from_lists,
    run_starts,
    segment_indices,
    to_lists,
)
from quayside.llm.frames import Columns, with_doc_key, map_chunks, materialize
from quayside.llm.token_groups import RankedSets, TokenGroup, TokenSet, group_similar
from quayside.llm.words import Words
from quayside.operators.components import component_roots
from quayside.operators.joins import lookup_join

# Each token-counting task holds about this many shards' worth of token keys.
SHARDS_PER_BUCKET = 8
_LINK_BATCH_SIZE = 10_000

_GROUPS_SCHEMA = """
    group struct<first_id: long, tag: long>,
    documents array<struct<doc_id: long, n_shingles: long>>,
    members array<struct<doc_id: long, size: int, shared: array<long>>>,
    token_union array<long>,
    cells array<struct<token: long, least_size: int, reach: int>>
"""
# True if the size bounds of a token's cells a and b allow a link with it as rarest shared token.
_SIZE_FILTER = "a.least_size <= b.reach AND b.least_size <= a.reach"


def similarity_classes(
    documents: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    shard_tokens: int = 2**18,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than
    ``shingle`` words forms a single shingle. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the minimum ID in the connected component. Pairs are not
    listed, as a cluster of n documents can have O(n^2) of them. Each task holds about
    ``shard_tokens`` tokens.

    Rows with null text, no words or a null ID are never linked. Rows that share an ID are linked
    like any others. Other columns are ignored.
    """
    exact_threshold = _as_fraction(threshold)
    groups_df = _build_group_matrix(
        _shingle_sets(with_doc_key(documents), shingle), shard_tokens, exact_threshold
    )
    roots_df = _find_group_components(
        groups_df.where(F.col("members").isNotNull()), exact_threshold
    )
    components_df = lookup_join(
        groups_df.select("group", "documents"), roots_df, ["group"], "left"
    )
    component_id = F.coalesce("root", "group")["first_id"].alias("component_id")
    return components_df.select(F.inline("documents"), component_id)


def similar_pairs(
    documents: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    shard_tokens: int = 2**18,
) -> DataFrame:
    """Return the links of :func:`similarity_classes`: ``doc_id`` < ``other_id``, ``similarity``.

    Documents with identical shingle sets are represented by the one with the minimum ID; the
    others are paired only with it, at similarity 1. Every link between distinct sets is returned,
    so cost grows with the number of links. Work is distributed across tasks by group pair.

    Rows with null text, no words or a null ID are excluded. Duplicate rows count once, different
    texts with the same ID are never paired with each other, and empty input returns no rows.
    Other columns are ignored.
    """
    exact_threshold = _as_fraction(threshold)
    sets_df = _shingle_sets(with_doc_key(documents), shingle)
    sets_df = sets_df.where(F.isnotnull("doc_id") & (F.size("tokens") > 0))
    content_hash = F.struct(F.xxhash64("tokens"), F.hash("tokens")).alias("content")
    agg_exprs = F.min("doc_id").alias("doc_id"), F.any_value("tokens").alias("tokens")
    distinct_sets_df = materialize(
        sets_df.groupBy(content_hash).agg(*agg_exprs), "distinct-sets"
    )
    doc_hashes_df = sets_df.select(
        content_hash, F.col("doc_id").alias("other_id")
    ).distinct()
    duplicates_df = doc_hashes_df.join(distinct_sets_df, "content").select(
        "doc_id", "other_id", F.lit(1.0)
    )

    groups_df = _build_group_matrix(
        distinct_sets_df.drop("content"),
        shard_tokens,
        exact_threshold,
        inner_links=True,
    )
    cells_df = groups_df.select("group", F.inline("cells"))
    candidates_df = (
        cells_df.alias("a").join(cells_df.alias("b"), "token").where(_SIZE_FILTER)
    )
    pairs_df = candidates_df.where("a.group <= b.group").select(
        "a.group", F.col("b.group").alias("other")
    )
    return (
        _find_member_links(pairs_df, groups_df, exact_threshold)
        .union(duplicates_df)
        .where("doc_id != other_id")
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    return Fraction(threshold).limit_denominator(10**6)


def _shingle_sets(texts_df: DataFrame, shingle: int) -> DataFrame:
    """Return ``doc_id`` and ``tokens``, the distinct shingle hashes in ascending order."""
    if shingle < 1:
        raise ValueError("A shingle must have at least one word.")

    def build_sets(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = Words(chunk["text"], lower=True).shingles(shingle)
        tokens = shingles.view(np.int64)
        doc_idx = segment_indices(np.diff(offsets))[0]
        for doc_tokens in np.split(tokens, offsets[1:-1]):
            doc_tokens.sort()
        unique_idx = run_starts(doc_idx, tokens)
        token_sets = to_lists(tokens[unique_idx], np.searchsorted(unique_idx, offsets))
        return [chunk["doc"].field("doc_id"), token_sets]

    return map_chunks(texts_df, build_sets, "doc_id long, tokens array<long>")


def _assign_shards(sets_df: DataFrame, shard_tokens: int) -> tuple[DataFrame, int]:
    """Assign each set a ``shard``, and return the result with the approximate shard count."""
    shard_key = F.xxhash64(F.coalesce(F.get("tokens", 0), "doc_id")).alias("anchor")
    loads_df = materialize(
        sets_df.select(shard_key, (F.size("tokens") + 1).alias("load")), "shard-loads"
    )
    n_shards = loads_df.agg(F.zeroifnull(F.sum("load"))).first()[0] // shard_tokens + 1
    base_shard = F.pmod("anchor", F.lit(n_shards)).alias("home")
    n_splits = F.floor(F.sum("load") / shard_tokens).alias("parts")
    oversized_df = materialize(
        loads_df.groupBy(base_shard).agg(n_splits).where("parts > 1"),
        "oversized-shards",
    )
    assigned_df = (
        sets_df.select("*", shard_key)
        .select("*", base_shard)
        .join(oversized_df, "home", "left")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    shard = (salt * n_shards + F.col("home")).alias("shard")
    return assigned_df.select(shard, "doc_id", "tokens"), n_shards


def _short_keys(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each token's bucket into the high 32 bits of a key, keeping the token's low 32 bits.

    Counting tokens by these keys halves the shuffle size. A collision overestimates a token's
    frequency equally for all shards, so no links are missed.
    """
    return (tokens >> 32) % n_buckets << 32 | tokens & 0xFFFFFFFF


def _shared_tokens(sets_df: DataFrame, n_buckets: int) -> DataFrame:
    """Return the cross-shard tokens and their shard counts per ``shard`` and ``bucket``."""

    def bucket_tokens(shard: pa.Table) -> pa.Table:
        keys = distinct(_short_keys(from_lists(shard["tokens"])[0], n_buckets))
        starts = run_starts(keys >> 32)
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "bucket": keys[starts] >> 32,
                "keys": to_lists(keys.astype(np.int32), np.append(starts, len(keys))),
            }
        )

    def count_shards(bucket: pa.Table) -> pa.Table:
        keys, offsets = from_lists(bucket["keys"])
        sorted_keys = np.sort(keys)
        shared_keys, repeat_counts = np.unique(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], return_counts=True
        )
        key_idx = pc.index_in(keys, pa.array(shared_keys)).fill_null(-1).to_numpy()
        shared_idx = np.flatnonzero(key_idx >= 0)
        offsets = np.searchsorted(shared_idx, offsets)
        shard_counts = to_lists(
            (repeat_counts[key_idx[shared_idx]] + 1).astype(np.int32), offsets
        )
        columns = [
            bucket["shard"],
            bucket["bucket"],
            to_lists(keys[shared_idx], offsets),
            shard_counts,
        ]
        return pa.table(columns, names=["shard", "bucket", "keys", "holders"])

    keys_schema = "shard long, bucket long, keys array<int>"
    keys_df = sets_df.groupBy("shard").applyInArrow(bucket_tokens, keys_schema)
    return keys_df.groupBy("bucket").applyInArrow(
        count_shards, f"{keys_schema}, holders array<int>"
    )


def _build_group_matrix(
    sets_df: DataFrame,
    shard_tokens: int,
    threshold: Fraction,
    inner_links: bool = False,
) -> DataFrame:
    """Build and materialize the token-group matrix, with one row per group.

    ``members`` holds the group's sets that may match a set in another shard or, with
    ``inner_links``, in any shard.
    """
    sets_df, n_shards = _assign_shards(sets_df, shard_tokens)
    n_buckets = -(-n_shards // SHARDS_PER_BUCKET)
    schema = to_arrow_schema(StructType.fromDDL(_GROUPS_SCHEMA))

    def build_groups(shard: pa.Table, shared_tokens: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        doc_ids = shard["doc_id"].to_pylist()
        first_occurrences = _first_duplicate_indices(shard)
        unique_rows, row_to_set = np.unique(first_occurrences, return_inverse=True)
        tokens, offsets = from_lists(shard["tokens"].take(unique_rows))
        # Rows with a null ID sort last and remain singleton groups.
        non_null_offsets = offsets[: len(offsets) - shard["doc_id"].null_count]
        roots = np.arange(len(unique_rows))
        roots[: len(non_null_offsets) - 1] = group_similar(
            tokens[: non_null_offsets[-1]], non_null_offsets, threshold
        )

        groups, sizes = {}, np.diff(offsets).tolist()
        for doc_id, set_idx, root in zip(
            doc_ids, row_to_set.tolist(), roots[row_to_set].tolist()
        ):
            if root not in groups:
                checksum = int(tokens[offsets[root] : offsets[root + 1]].sum())
                groups[root] = {"group": (doc_id, checksum), "documents": []}
            groups[root]["documents"].append((doc_id, sizes[set_idx]))

        tokens = tokens[: non_null_offsets[-1]]
        frequency = _count_shards_per_token(tokens, shared_tokens, n_buckets)
        if inner_links:
            frequency = _adjust_for_local_repeats(frequency, tokens)
        ranked = RankedSets(tokens, non_null_offsets, frequency, threshold)
        member_ids = [doc_ids[row] for row in unique_rows[ranked.rows]]
        member_roots = roots[ranked.rows]
        for root in np.unique(member_roots).tolist():
            groups[root] |= _build_matrix_row(
                ranked, np.flatnonzero(member_roots == root), member_ids
            )
        return pa.Table.from_pylist(list(groups.values()), schema)

    cogrouped = sets_df.groupBy("shard").cogroup(
        _shared_tokens(sets_df, n_buckets).groupBy("shard")
    )
    return materialize(
        cogrouped.applyInArrow(build_groups, _GROUPS_SCHEMA), "token-groups"
    )


def _first_duplicate_indices(shard: pa.Table) -> list[int]:
    """Map each row to the first row with the same set, or to itself if empty or its ID is null."""
    tokens, offsets = from_lists(shard["tokens"])
    n_non_null = shard.num_rows - shard["doc_id"].null_count
    seen = {}
    return [
        (
            seen.setdefault(doc_tokens.tobytes(), row)
            if len(doc_tokens) and row < n_non_null
            else row
        )
        for row, doc_tokens in enumerate(np.split(tokens, offsets[1:-1]))
    ]


def _count_shards_per_token(
    tokens: np.ndarray, shared_tokens: pa.Table, n_buckets: int
) -> np.ndarray:
    """Return the number of shards that contain each token."""
    low_bits, offsets = from_lists(shared_tokens["keys"])
    keys = np.repeat(
        shared_tokens["bucket"].to_numpy(), np.diff(offsets)
    ) << 32 | low_bits.view(np.uint32)
    key_idx = (
        pc.index_in(_short_keys(tokens, n_buckets), pa.array(keys))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(from_lists(shared_tokens["holders"])[0], 1)[key_idx]


def _adjust_for_local_repeats(
    shard_counts: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Rank tokens repeated only within this shard between unique and cross-shard tokens."""
    _, token_idx, local_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    return shard_counts + ((shard_counts > 1) | (local_counts[token_idx] > 1))


def _build_matrix_row(
    ranked: RankedSets, set_indices: np.ndarray, doc_ids: list[int]
) -> dict:
    """Build a group's members, token union and one cell per token in any member's prefix."""
    members, cells = [], {}
    for set_idx in set_indices:
        size, (prefix, size_bounds) = ranked.sizes[set_idx], ranked.prefix(set_idx)
        members.append((doc_ids[set_idx], size, ranked.shared(set_idx)))
        for token, size_bound in zip(prefix.tolist(), size_bounds.tolist()):
            _, min_size, max_size_bound = cells.get(token, (token, size, size_bound))
            cells[token] = (token, min(size, min_size), max(size_bound, max_size_bound))
    token_union = distinct(
        np.concatenate([shared_tokens for *_, shared_tokens in members])
    )
    return {
        "members": members,
        "token_union": token_union,
        "cells": list(cells.values()),
    }


def _find_group_components(groups_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each non-root ``group`` to ``root``, the minimum group in its connected component.

    The first pass compares each group only with the hub of each of its tokens, the largest group
    containing that token. This connects a cluster of any size in linear work. In the second pass,
    only groups outside their hub's component are compared with the token's other groups.
    """
    cells_df = groups_df.select(
        "group", F.size("members").alias("weight"), F.inline("cells")
    )
    largest_group = F.max(F.struct("weight", "group"))["group"].alias("hub")
    hubs_df = cells_df.groupBy("token").agg(largest_group)
    spokes_df = materialize(
        lookup_join(cells_df, hubs_df, ["token"]).where("group != hub"), "spokes"
    )
    links_df = _filter_linked_pairs(
        spokes_df.select("group", F.col("hub").alias("other")), groups_df, threshold
    )
    roots_df = component_roots(links_df, "group", "other").toDF("group", "root")

    components_df = lookup_join(spokes_df, roots_df, ["group"], "left")
    components_df = lookup_join(
        components_df, roots_df.toDF("hub", "hub_root"), ["hub"], "left"
    ).withColumns(
        {"root": F.coalesce("root", "group"), "hub_root": F.coalesce("hub_root", "hub")}
    )
    unmatched_df = components_df.where("root != hub_root").alias("a")
    candidates_df = components_df.alias("b")
    pairs_df = unmatched_df.join(candidates_df, "token").where(
        f"a.root != b.root AND {_SIZE_FILTER}"
    )
    ordered_pair = F.least("a.group", "b.group"), F.greatest("a.group", "b.group")
    extra_links_df = _filter_linked_pairs(
        pairs_df.select(*ordered_pair).toDF("group", "other"), groups_df, threshold
    )
    if extra_links_df.isEmpty():
        return roots_df
    return component_roots(roots_df.union(extra_links_df), "group", "root").toDF(
        "group", "root"
    )


def _filter_linked_pairs(
    pairs_df: DataFrame, groups_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the (``group``, ``other``) pairs with at least one link between their members."""

    def verify_pairs(chunk: pa.RecordBatch) -> Columns:
        is_linked = [
            any(target.has_partner(query, threshold) for query in queries)
            for queries, target in _iter_pair_members(chunk)
        ]
        return chunk.select(["group", "other"]).filter(is_linked).columns

    key_type = "struct<first_id: long, tag: long>"
    links_df = map_chunks(
        _join_group_members(pairs_df, groups_df),
        verify_pairs,
        f"group {key_type}, other {key_type}",
        by="union",
    )
    return materialize(links_df, "links")


def _find_member_links(
    pairs_df: DataFrame, groups_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all links between members of ``group`` and ``other``, streaming them in batches."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
    )

    def iter_links(batch: pa.RecordBatch) -> Iterator[tuple[int, int, float]]:
        for is_cross_group, (queries, target) in zip(
            batch["apart"].to_pylist(), _iter_pair_members(batch)
        ):
            for query in queries:
                for member, similarity in target.partners(query, threshold):
                    if is_cross_group or query.doc_id < member.doc_id:
                        yield *sorted([query.doc_id, member.doc_id]), similarity

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = chain.from_iterable(map(iter_links, batches))
        while link_batch := list(islice(links, _LINK_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*link_batch)), schema=schema)

    pair_members_df = _join_group_members(
        pairs_df.withColumn("apart", F.col("group") != F.col("other")), groups_df
    )
    return pair_members_df.mapInArrow(process_batches, from_arrow_schema(schema))


def _join_group_members(pairs_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Join each distinct pair to both groups' member sets and the token union of ``other``."""
    queries_df = groups_df.select("group", F.col("members").alias("queries"))
    targets_df = groups_df.select("group", "members", "token_union").toDF(
        "other", "members", "union"
    )
    return lookup_join(
        lookup_join(pairs_df.distinct(), queries_df, ["group"]), targets_df, ["other"]
    )


def _iter_pair_members(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[list[TokenSet], TokenGroup]]:
    for queries, members, token_union in zip(
        chunk["queries"], chunk["members"], chunk["union"]
    ):
        target = TokenGroup(
            _token_sets(members), set(token_union.values.to_numpy().tolist())
        )
        yield _token_sets(queries), target


def _token_sets(members: pa.ListScalar) -> list[TokenSet]:
    doc_ids, sizes = (
        members.values.field(name).to_pylist() for name in ("doc_id", "size")
    )
    tokens, offsets = from_lists(members.values.field("shared"))
    shared_tokens = (
        frozenset(part.tolist()) for part in np.split(tokens, offsets[1:-1])
    )
    return list(map(TokenSet, sizes, shared_tokens, doc_ids))
