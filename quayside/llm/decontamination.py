"""Benchmark decontamination using a prefix-filtered containment join (Chaudhuri et al., 2006).

Each window of a benchmark item is a set of shingles with their offsets. Any document span that
meets the containment threshold must contain one of the window's rarest shingles (its prefix), so
only prefix shingles are joined. The shingle offset aligns the window with the document, a bounds
check discards windows that do not fit, and the remaining candidates are verified word by word.

Documents are never shuffled. A fixed-size Bloom filter selects candidate shingles during the
scan, and the join removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    sizes_to_offsets,
    segment_indices,
    to_lists,
    window_hashes,
)
from quayside.llm.frames import DOC_KEY, Columns, with_doc_key, map_chunks, materialize
from quayside.llm.words import ALPHANUMERIC, Words
from quayside.operators.joins import lookup_join

# Bloom filter size in 64-bit words: 4 MB regardless of benchmark size.
FILTER_WORDS = 2**19
_HASH_BIT_SHIFTS = (32, 38, 44)


def find_contamination(
    documents: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shingle: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of a benchmark item.

    Words are runs of letters and digits, with ASCII letters lowercased. A non-empty item shorter
    than ``window`` forms a single window. A window matches when at least the fraction
    ``min_containment`` of its ``shingle``-word shingles appear at their expected offsets; values
    below 1 tolerate word substitutions.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (number of words in any
    match), ``hit_words`` (their zero-based positions) and ``item_ids``. Both arrays are sorted and
    deduplicated. Null text has no words. An item with a null ID produces hits but is not listed.
    Duplicate documents get identical results, duplicate items count once, and other columns are
    ignored.
    """
    if not (1 <= shingle <= window and 0 < min_containment <= 1):
        raise ValueError(
            "Shingles must fit into a window, and containment must lie in (0, 1]."
        )
    texts_df = with_doc_key(documents)
    windows_df = materialize(_item_windows(benchmark_df, window, shingle), "windows")
    shingles_df = windows_df.select("words", "tokens").distinct()
    shingles_df = shingles_df.select(
        "words", F.posexplode("tokens").alias("offset", "token")
    )
    shingles_df = shingles_df.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle))
    )
    prefixes_df = materialize(
        _select_prefix_shingles(
            shingles_df,
            _count_shingle_frequencies(texts_df, shingles_df),
            min_containment,
        ),
        "prefixes",
    )
    probes_df = materialize(
        _build_probes(texts_df, _ShingleBloomFilter.of(prefixes_df), window, shingle),
        "probes",
    )

    matches_df = _find_verified_matches(
        probes_df.select("doc", "n_words", F.inline("probes")), prefixes_df
    )
    hit_positions = F.sequence("start", F.col("start") + F.size("words") - 1)
    word_hits_df = matches_df.select("doc", F.explode(hit_positions).alias("word"))
    item_hits_df = matches_df.select("doc", "words").join(
        windows_df.select("words", "item_id"), "words"
    )
    hits_df = word_hits_df.unionByName(
        item_hits_df.drop("words"), allowMissingColumns=True
    )
    summary_df = hits_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("word")).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_words = F.coalesce("hit_words", F.array())
    return lookup_join(probes_df.drop("probes"), summary_df, ["doc"], "left").select(
        "doc.doc_id",
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        hit_words.alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter of shingle hashes, with the distinct shingle widths in words."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles_df: DataFrame) -> _ShingleBloomFilter:
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(token, {n}) & 63))" for n in _HASH_BIT_SHIFTS
        )
        blocks = (
            shingles_df.groupBy(F.pmod("token", F.lit(FILTER_WORDS)).alias("slot"))
            .agg(
                F.bit_or(F.expr(mask_expr)).alias("bits"),
                F.collect_set("width").alias("widths"),
            )
            .toArrow()
        )
        bits = np.zeros(FILTER_WORDS, np.int64)
        bits[blocks["slot"].to_numpy()] = blocks["bits"].to_numpy()
        return cls(
            bits,
            sorted(blocks["widths"].combine_chunks().flatten().unique().to_pylist()),
        )

    def matches(self, words: Words) -> np.ndarray:
        """Return a 3 x N array of start index, width and hash of filter hits, sorted by start."""
        candidates = np.hstack(
            [np.zeros((3, 0), np.int64), *self._matches_by_width(words)]
        )
        return candidates[:, np.argsort(candidates[0], kind="stable")]

    def _matches_by_width(self, words: Words) -> Iterator[np.ndarray]:
        hashes = words.hashes()
        for width in self.widths:
            starts = words.windows(width)[1]
            tokens = window_hashes(hashes, width)[starts].view(np.int64)
            for shift in _HASH_BIT_SHIFTS:
                match_idx = np.flatnonzero(
                    self.bits[tokens & FILTER_WORDS - 1] >> (tokens >> shift & 63) & 1
                )
                starts = starts[match_idx]
                tokens = tokens[match_idx]
            yield np.stack([starts, np.full_like(starts, width), tokens])


def _words(chunk: pa.RecordBatch) -> Words:
    return Words(chunk["text"], ALPHANUMERIC, lower=True)


def _word_lists(words: Words, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    list_idx, positions = segment_indices(sizes)
    return to_lists(words.take(starts[list_idx] + positions), sizes_to_offsets(sizes))


def _item_windows(benchmark_df: DataFrame, window: int, shingle: int) -> DataFrame:
    """Return ``item_id``, ``words`` and ``tokens`` (shingle hashes) for each sliding window."""

    def extract_windows(chunk: pa.RecordBatch) -> Columns:
        words = _words(chunk)
        item_idx, starts = segment_indices(
            np.maximum(words.counts - window + 1, words.counts > 0)
        )
        lengths = np.minimum(words.counts[item_idx], window)
        tokens, offsets = words.shingles(shingle)
        shingle_counts = np.maximum(lengths - shingle + 1, 1)
        window_idx, positions = segment_indices(shingle_counts)
        window_tokens = tokens[
            (offsets[item_idx] + starts)[window_idx] + positions
        ].view(np.int64)
        return [
            chunk["item_id"].take(item_idx),
            _word_lists(words, words.offsets[item_idx] + starts, lengths),
            to_lists(window_tokens, sizes_to_offsets(shingle_counts)),
        ]

    items_df = benchmark_df.select("item_id", "text")
    schema = f"item_id {items_df.dtypes[0][1]}, words array<string>, tokens array<long>"
    return map_chunks(items_df, extract_windows, schema)


def _count_shingle_frequencies(
    texts_df: DataFrame, shingles_df: DataFrame
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    bloom_filter = _ShingleBloomFilter.of(shingles_df)

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        return np.unique(bloom_filter.matches(_words(chunk))[2], return_counts=True)

    partial_counts_df = map_chunks(
        texts_df.select("text"), count_chunk, "token long, frequency long"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles_df: DataFrame, frequencies_df: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of allowed mismatches.

    Selected shingles that never occur in the corpus are dropped.
    """
    n_shingles = F.size("words") - F.col("width") + 1
    min_overlap = F.ceil(n_shingles * F.lit(min_containment).cast("decimal(10, 9)"))
    rank_window = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked_df = lookup_join(shingles_df, frequencies_df, ["token"], "left").withColumns(
        {"needed": min_overlap, "rarity": F.row_number().over(rank_window)}
    )
    in_prefix = (F.col("rarity") <= n_shingles - F.col("needed") + 1) & F.col(
        "frequency"
    ).isNotNull()
    return ranked_df.filter(in_prefix).select(
        "token", "width", "offset", "needed", "words"
    )


def _build_probes(
    texts_df: DataFrame, bloom_filter: _ShingleBloomFilter, window: int, shingle: int
) -> DataFrame:
    """Return each document's candidate prefix shingles with the context needed to verify them."""

    def extract_probes(chunk: pa.RecordBatch) -> Columns:
        words = _words(chunk)
        starts, widths, tokens = bloom_filter.matches(words)
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        # A shingle shorter than the configured width is an entire item and needs no context.
        context_size = np.where(widths == shingle, window - shingle, 0)
        context_start = np.maximum(starts - context_size, words.offsets[doc_idx])
        context_end = np.minimum(
            starts + widths + context_size, words.offsets[doc_idx + 1]
        )
        context = _word_lists(words, context_start, context_end - context_start)
        probes = pa.StructArray.from_arrays(
            [
                tokens,
                widths,
                starts - words.offsets[doc_idx],
                starts - context_start,
                context,
            ],
            ["token", "width", "place", "lead", "nearby"],
        )
        return [
            chunk["doc"],
            words.counts,
            to_lists(probes, np.searchsorted(starts, words.offsets)),
        ]

    schema = f"""
        doc {DOC_KEY}, n_words long,
        probes array<struct<token: long, width: int, place: int, lead: int, nearby: array<string>>>
    """
    return map_chunks(texts_df, extract_probes, schema)


def _find_verified_matches(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return ``doc``, the window's ``words`` and the ``start`` position of each verified match."""
    start = F.col("place") - F.col("offset")
    length = F.size("words")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))

    def matches_at(position: Column) -> Column:
        doc_shingle = F.slice(
            "nearby", position + F.col("lead") - F.col("offset"), F.col("width")
        )
        return doc_shingle == F.slice("words", position, F.col("width"))

    overlap = F.size(
        F.filter(F.sequence(F.lit(1), length - F.col("width") + 1), matches_at)
    )
    is_match = F.when(in_bounds, overlap >= F.col("needed"))
    candidates_df = probes_df.join(prefixes_df, ["token", "width"])
    return candidates_df.filter(is_match).select("doc", "words", start.alias("start"))
