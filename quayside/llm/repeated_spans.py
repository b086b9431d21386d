"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

Each n-gram of ``window`` words is an edge from the node of its first ``window - 1`` words to the
node of its last, and a document is a walk. A node is a junction if its visits differ in the
preceding or following word. The graph does not branch between junctions, so any walk entering such
a path traverses all of it, and it can be treated as one edge (Minkin, Pham and Medvedev, 2017).

1. Find junctions with an aggregation and join them back to the positions that visit them. To
   reduce the data volume, first aggregate runs of nodes that share a minimizer. Only runs that
   differ are expanded into nodes, using one representative for each group of identical runs.
2. Split each document at its junctions into compacted paths.
3. Hash each path's source words with SHA-256. A path is removed only if a document with a smaller
   id has exactly the same words, so collisions in the graph's short hashes never remove text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    from_lists,
    pair_hashes,
    run_starts,
    segment_sums,
    segment_indices,
    to_lists,
    window_hashes,
    window_minima,
)
from quayside.llm.frames import DOC_KEY, Columns, with_doc_key, map_chunks, materialize
from quayside.llm.words import Words
from quayside.operators.joins import lookup_join

_POSITION_MASK = np.uint64(2**32 - 1)
_RANGE_SCHEMA = f"doc {DOC_KEY}, first int, size int"


def remove_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. All windows are matched
    against the original input. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``removed`` (zero-based, end-exclusive word ranges) and ``text`` (the remaining
    words joined by spaces).

    Null text has no words. Rows with the same id are never deduplicated against each other, and
    rows with a null id neither lose words nor cause removals. Other columns are ignored.
    """
    if window < 2:
        raise ValueError("A window must have at least two words.")
    texts = with_doc_key(documents)
    paths = _compacted_paths(
        texts, _find_junction_visits(texts, window - 1), window - 1
    )
    owners = paths.groupBy("path").agg(F.min("doc.doc_id").alias("owner"))
    duplicates = lookup_join(paths, owners, ["path"]).filter(
        F.col("doc.doc_id") > F.col("owner")
    )
    return map_chunks(
        _with_ranges(texts, duplicates.select("doc", "first", "size"), "left"),
        _remove_ranges,
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text string",
    )


def _find_junction_visits(texts: DataFrame, node_words: int) -> DataFrame:
    """Return the document key ``doc`` and word offset ``first`` of each junction visit."""

    def extract_minimizer_runs(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        text_idx, node_starts = words.windows(node_words)
        hashes = words.hashes()
        minimizer_words = max(node_words // 3, 1)
        candidates = window_hashes(hashes, minimizer_words)
        packed = candidates & ~_POSITION_MASK | np.arange(
            len(candidates), dtype=np.uint64
        )
        minimizers = window_minima(packed, node_words - minimizer_words + 1)[
            node_starts
        ]
        starts = run_starts(minimizers)
        bounds = np.append(starts, len(node_starts))
        visit_hashes = pair_hashes(
            *_hash_nodes_and_contexts(words, hashes, text_idx, node_starts, node_words)
        )
        return [
            candidates[minimizers[starts] & _POSITION_MASK].view(np.int64),
            segment_sums(visit_hashes, bounds).view(np.int64),
            chunk["doc"].take(text_idx[starts]),
            node_starts[starts] - words.offsets[text_idx[starts]],
            np.diff(bounds),
        ]

    def expand_runs_to_nodes(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        run_idx, offset = segment_indices(from_lists(chunk["size"])[0])
        text_idx, start = (
            idx[run_idx] for idx in _resolve_word_positions(words, chunk["first"])
        )
        node, context = _hash_nodes_and_contexts(
            words, words.hashes(), text_idx, start + offset, node_words
        )
        content = from_lists(chunk["content"])[0][run_idx]
        return [node.view(np.int64), context.view(np.int64), content, offset]

    runs = map_chunks(
        texts, extract_minimizer_runs, f"key long, context long, {_RANGE_SCHEMA}"
    )
    branching = _filter_branching_visits(
        materialize(runs, "stretches")
    ).withColumnRenamed("context", "content")
    branching = materialize(branching.drop("key"), "varied-stretches")
    first_run = F.min(F.struct("doc", "first", "size")).alias("specimen")
    representatives = (
        branching.groupBy("content").agg(first_run).select("content", "specimen.*")
    )
    schema = "key long, context long, content long, step int"
    nodes = map_chunks(
        _with_ranges(texts, representatives), expand_runs_to_nodes, schema
    )
    visits = branching.join(_filter_branching_visits(nodes), "content")
    return visits.select("doc", (F.col("first") + F.col("step")).alias("first"))


def _hash_nodes_and_contexts(
    words: Words,
    hashes: np.ndarray,
    text_idx: np.ndarray,
    starts: np.ndarray,
    node_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each node beginning at ``starts`` and its context (the word on either side)."""
    ends = starts + node_words
    previous = np.where(
        starts > words.offsets[text_idx], hashes[starts - 1], np.uint64(0)
    )
    following = np.where(
        ends < words.offsets[text_idx + 1], hashes.take(ends, mode="clip"), np.uint64(0)
    )
    return window_hashes(hashes, node_words)[starts], pair_hashes(previous, following)


def _filter_branching_visits(visits: DataFrame) -> DataFrame:
    """Keep the visits whose ``key`` has more than one distinct ``context``."""
    is_branching = (F.min("context") != F.max("context")).alias("varies")
    branching_keys = (
        visits.groupBy("key").agg(is_branching).filter("varies").select("key")
    )
    return lookup_join(visits, branching_keys, ["key"], "left_semi")


def _compacted_paths(
    texts: DataFrame, junctions: DataFrame, node_words: int
) -> DataFrame:
    """Return the word range and digest (``path``) of each document's nonbranching paths."""

    def extract_paths(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        eligible_rows = np.flatnonzero(words.counts > node_words)
        _, junction_starts = _resolve_word_positions(words, chunk["first"])
        endpoints = [
            words.offsets[eligible_rows],
            words.offsets[eligible_rows + 1] - node_words,
        ]
        splits = np.unique(np.concatenate([junction_starts, *endpoints]))
        text_idx = np.searchsorted(words.offsets, splits, "right") - 1
        path_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1])
        text_idx = text_idx[path_idx]
        starts = splits[path_idx]
        sizes = np.diff(splits)[path_idx] + node_words
        digests = [
            hashlib.sha256(passage).digest()
            for passage in words.passages(starts, sizes)
        ]
        return [
            chunk["doc"].take(text_idx),
            starts - words.offsets[text_idx],
            sizes,
            digests,
        ]

    return map_chunks(
        _with_ranges(texts, junctions, "left"),
        extract_paths,
        f"{_RANGE_SCHEMA}, path binary",
    )


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Join each text to its distinct ``ranges``, collected into one array per non-key column."""
    names = ranges.drop("doc").columns
    by_doc = ranges.groupBy("doc").agg(F.collect_set(F.struct(*names)).alias("ranges"))
    return lookup_join(
        texts, by_doc.select("doc", *(f"ranges.{name}" for name in names)), ["doc"], how
    )


def _resolve_word_positions(
    words: Words, positions: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text word positions to text indices and chunk-wide word indices."""
    flat_positions, offsets = from_lists(positions)
    text_idx = segment_indices(np.diff(offsets))[0]
    return text_idx, words.offsets[text_idx] + flat_positions


def _words_in_ranges(
    words: Words, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word index of every word covered by the chunk's ranges."""
    _, starts = _resolve_word_positions(words, chunk["first"])
    ends = starts + from_lists(chunk["size"])[0]
    limit = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=limit) - np.bincount(ends, minlength=limit)
    )
    word_idx = np.flatnonzero(coverage)
    return np.searchsorted(words.offsets, word_idx, "right") - 1, word_idx


def _remove_ranges(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    text_idx, removed_idx = _words_in_ranges(words, chunk)
    retained_idx = np.delete(np.arange(len(words.starts)), removed_idx)
    starts = run_starts(text_idx, removed_idx - np.arange(len(removed_idx)))
    start = removed_idx[starts] - words.offsets[text_idx[starts]]
    end = start + np.diff(starts, append=len(removed_idx))
    ranges = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return [
        chunk["doc"].field("doc_id"),
        words.counts,
        np.bincount(text_idx, minlength=chunk.num_rows),
        to_lists(ranges, np.searchsorted(removed_idx[starts], words.offsets)),
        words.joined(retained_idx, np.searchsorted(retained_idx, words.offsets)),
    ]
