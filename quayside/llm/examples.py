"""Helpers for preparing labelled training data for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_fold(n_folds: int) -> Column:
    """Assign each ``doc_id`` a zero-based fold using the CRC-32 of its decimal string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def sample_labelled_texts(
    documents: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` labelled documents.

    Documents are sampled by ID hash. The size limit allows the labels to be broadcast, so the
    text is never shuffled. Labels other than 0 and 1 are ignored, and conflicting labels for a
    document resolve to the maximum.
    """
    valid_labels_df = labels_df.filter(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    # Downsample first so the top-k does not send every partition's top IDs through a single task.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(valid_labels_df.count() + 1))
    downsampled_df = valid_labels_df.filter(hash_bucket <= 2 * max_examples)
    deduplicated_df = downsampled_df.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sample_df = deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return documents.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
