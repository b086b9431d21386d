"""Bloom filtering to drop most non-matching rows at scan time, ahead of an exact operation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import materialize

# Number of 64-bit words; must be a power of two. At this size the broadcast takes a few dozen MB,
# and the false-positive rate is about 1 in 30 with four million keys.
BLOOM_FILTER_WORDS = 2**19


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, plus a few false positives.

    Column types must be the same on both sides, and matching is null-safe. ``keys_df`` is eagerly
    loaded into a Bloom filter of at most ``words`` 64-bit words, so ``rows`` is neither shuffled
    nor buffered.
    """
    key_masks = _with_bloom_bits(keys_df, keys_df.columns, words)
    bitmap = materialize(
        key_masks.groupBy("_word").agg(F.bit_or("_mark").alias("_marks"))
    )
    # A semi join would be pushed below the key expressions and re-evaluate them for each bit.
    joined = _with_bloom_bits(rows, keys_df.columns, words).join(
        F.broadcast(bitmap), "_word"
    )
    return joined.filter("_marks & _mark = _mark").select(rows.columns)


def _with_bloom_bits(rows: DataFrame, keys: Sequence[str], words: int) -> DataFrame:
    """Add each key's Bloom filter word index (``_word``) and three-bit mask (``_mark``)."""
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))")
        for shift in (46, 52, 58)
    )
    bloom_cols = {
        "_word": F.col("_digest").bitwiseAND(words - 1),
        "_mark": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }
    return rows.withColumn("_digest", F.xxhash64(*keys)).withColumns(bloom_cols)
