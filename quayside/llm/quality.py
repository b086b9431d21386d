"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk
towards the pooled covariance and then towards the diagonal, so that a feature with low variance
in one class cannot dominate. The score is the posterior probability of the good class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import distinct, segment_sums, segment_indices
from quayside.llm.examples import sample_labelled_texts, sigmoid
from quayside.llm.frames import Columns, map_chunks, with_computed_columns
from quayside.llm.words import Words, byte_class

STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "capitals",
    "digits",
    "stops",
    "symbols",
)

_BYTE_CLASSES = (
    byte_class(rb"[A-Z]"),
    byte_class(rb"[0-9]"),
    byte_class(rb"[.,;:]"),
    byte_class(rb"[^0-9A-Za-z\x80-\xFF\s.,;:'\"()-]"),
)
_SHORT_WORD_BYTES = 3
# Smoothing terms added to ratio denominators to limit the effect of one outlier in a short text.
_SPARE_WORDS, _SPARE_BYTES = 8, 48


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, taking logs of counts, square roots of ratios."""
    words = Words(texts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    repeats_previous = (hashes == np.roll(hashes, 1)) & (
        segment_indices(words.counts)[1] > 0
    )
    word_counts = [
        segment_sums(lengths <= _SHORT_WORD_BYTES, words.offsets),
        segment_sums(repeats_previous, words.offsets),
        _count_repeats(hashes, words.offsets),
        _count_repeats(*words.shingles(3)),
    ]
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(words.marks(kind)), words.bounds))
        for kind in _BYTE_CLASSES
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(
                segment_sums(lengths, words.offsets) / np.maximum(words.counts, 1)
            ),
            *np.sqrt(word_counts / (words.counts + _SPARE_WORDS)),
            *np.sqrt(byte_counts / (np.diff(words.bounds) + _SPARE_BYTES)),
        ]
    )


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density weighted by its class prior, with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_distance = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_scale - squared_distance / 2


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier holding the class densities of poor and good documents."""

    poor: ClassDensity
    good: ClassDensity

    def score(self, documents: DataFrame, output: str = "score") -> DataFrame:
        """Add a quality score from 0 to 1 as column ``output``, in one pass without a shuffle.

        Text that is null or has no words scores 0. Scores depend only on the row's full ``text``,
        so duplicate rows score the same. Other columns pass through, except one named ``output``.
        """

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            features = text_statistics(chunk["text"])
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return [np.where(features[:, 0] > 0, sigmoid(log_odds), 0.0)]

        return with_computed_columns(documents, score_chunk, f"{output} double")


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    pooling: float = 0.8,
    shrinkage: float = 0.1,
    max_examples: int = 200_000,
) -> QualityModel:
    """Fit a quality model on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage``
    is the weight of the diagonal of overall variances. Poor texts have much higher variance than
    good ones, so low pooling classifies any out-of-distribution text as poor. Only per-class
    moments are collected to the driver. A class without examples falls back to the overall
    density, so the score equals the smoothed prior.
    """
    moments = _compute_class_moments(
        sample_labelled_texts(documents, labels, label, max_examples)
    )
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    overall = _fit_gaussian(moments.sum(axis=0))
    classes = [
        _fit_gaussian(sums) if count else overall
        for sums, count in zip(moments, counts)
    ]
    pooled = sum(prior * covariance for prior, (_, covariance) in zip(priors, classes))
    diagonal = np.diag(np.diag(overall[1]) + 1e-6)

    def shrink(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        return (1 - shrinkage) * blended + shrinkage * diagonal

    return QualityModel(
        *(
            ClassDensity.of(mean, shrink(cov), prior)
            for prior, (mean, cov) in zip(priors, classes)
        )
    )


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products v v' per class, where v is an example's features prefixed with 1."""
    size = len(STATISTICS) + 1

    def sum_chunk(chunk: pa.RecordBatch) -> Columns:
        features = np.insert(text_statistics(chunk["text"]), 0, 1, axis=1)
        by_class = (features[chunk["label"].to_numpy() == label] for label in (0, 1))
        sums = np.ravel(
            [class_features.T @ class_features for class_features in by_class]
        )
        return [np.arange(len(sums)), sums]

    moments = np.zeros((2, size, size))
    partial_sums = map_chunks(examples, sum_chunk, "cell long, total double")
    for cell, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        moments.flat[cell] = total
    return moments


def _fit_gaussian(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    normalised = moments / max(moments[0, 0], 1)
    mean = normalised[0, 1:]
    return mean, normalised[1:, 1:] - np.outer(mean, mean)


def _count_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes in each segment, excluding first occurrences."""
    sizes, shift = np.diff(offsets), np.uint64(40)
    segment_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    unique_keys = distinct(segment_ids << shift | hashes >> np.uint64(24))
    return sizes - np.bincount(
        (unique_keys >> shift).view(np.int64), minlength=len(sizes)
    )
