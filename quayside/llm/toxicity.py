"""Toxicity scoring by logistic regression with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names the group it targets, so a naive classifier learns to flag the identity
term itself. Here, identity terms in labelled texts are swapped to create counterfactuals, and
training penalises any change in score. This shifts weight from identity terms to abusive language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    read_uint64_at,
    from_lists,
    mix64,
    run_starts,
    segment_indices,
    to_lists,
)
from quayside.llm.examples import sample_labelled_texts, sigmoid
from quayside.llm.frames import Columns, map_chunks, with_computed_columns
from quayside.llm.words import ALPHANUMERIC, Words

# Identity terms by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "transgender"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "nigerian",
        "german",
        "korean",
        "turkish",
    ),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "citizens"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "citizen"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

# Word prefixes are also features, so the model generalises to other forms of the same word.
STEM_BYTES = (4, 5, 6, 7)
_LOW_BITS = np.uint64(2**20 - 1)
_REPEAT_FLAG = _LOW_BITS + np.uint64(1)
_SOLVER_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per hashed word or stem in ``features``, counted once per text."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame, output: str = "score") -> DataFrame:
        """Add a toxicity score from 0 to 1 as the column ``output``, in one pass without a shuffle.

        Null or empty text scores the same as text with no known words. Each score depends only on
        the row's full ``text``, so duplicate rows get identical scores. Other columns pass through,
        except one named ``output``.
        """

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            text_idx, feature_idx = _find_active_features(chunk["text"], self.features)
            weight_sums = np.bincount(
                text_idx, self.weights[feature_idx], chunk.num_rows
            )
            return [sigmoid(self.intercept + weight_sums)]

        return with_computed_columns(documents, score_chunk, f"{output} double")


class IdentitySwapper:
    """Generates counterfactual texts by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._places = {
            term: (terms, index)
            for terms in identity_terms
            for index, term in enumerate(terms)
        }
        self._variants = max(map(len, identity_terms)) - 1
        self.pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, self._places))})\b"

    def counterfactuals(self, text: str) -> Iterator[str]:
        """Yield ``text`` with each identity term rotated by 1, 2, ... positions within its category."""
        for shift in range(1, self._variants + 1):

            def swap(match: re.Match) -> str:
                terms, index = self._places[match[0].lower()]
                return terms[(index + shift) % len(terms)]

            yield re.sub(self.pattern, swap, text, flags=re.ASCII)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    pairing: float = 1.0,
    sparsity: float = 0.5,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_features: int = 1024,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    The loss is the log loss, plus ``pairing`` times the mean squared change of each example's
    logit under identity swaps, plus ``sparsity`` times the sum of the weights. Weights are
    non-negative, so extra text cannot mask abuse. Selection of the top ``max_features`` features
    and featurization run on the executors; the two limits bound the solver's memory use.
    If either class is missing, the score is the smoothed fraction of toxic examples.
    """
    examples = sample_labelled_texts(documents, labels, label, max_examples)
    features = _select_top_features(examples, max_features)
    swapper = IdentitySwapper(identity_terms)

    def featurize_chunk(chunk: pa.RecordBatch) -> Columns:
        text_idx, feature_idx = _find_active_features(chunk["text"], features)
        present = to_lists(
            feature_idx, np.searchsorted(text_idx, np.arange(chunk.num_rows + 1))
        )
        return [
            chunk["doc_id"],
            chunk["label"],
            present,
            *_swap_delta_moments(chunk["text"], swapper, features),
        ]

    schema = "doc_id long, label int, present array<int>, cells array<int>, changes array<double>"
    features_df = map_chunks(examples, featurize_chunk, schema).distinct()
    table = features_df.orderBy("doc_id", "present").limit(max_examples).toArrow()
    num_features = len(features)
    delta_moments = np.bincount(
        from_lists(table["cells"])[0], from_lists(table["changes"])[0], num_features**2
    )
    weights, intercept = _fit_weights(
        *from_lists(table["present"]),
        table["label"].to_numpy(),
        pairing * delta_moments.reshape(num_features, num_features),
        sparsity,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], intercept)


def _feature_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature hash) pairs, grouped by feature.

    Each word or stem produces a presence feature, plus a second feature if it repeats in the text.
    """
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    text_idx = segment_indices(words.counts)[0].view(np.uint64)
    lengths = words.ends - words.starts
    prefixes = read_uint64_at(words.data, words.starts)
    pairs = [words.hashes() & ~_LOW_BITS | text_idx]
    for size in STEM_BYTES:
        word_idx = np.flatnonzero(lengths >= size)
        pairs.append(
            mix64(prefixes[word_idx] << np.uint64(64 - 8 * size)) & ~_LOW_BITS
            | text_idx[word_idx]
        )
    sorted_pairs = np.sort(np.concatenate(pairs))
    starts = run_starts(sorted_pairs)
    repeat_starts = starts[np.diff(starts, append=len(sorted_pairs)) > 1]
    distinct_pairs = np.concatenate(
        [sorted_pairs[starts], sorted_pairs[repeat_starts] ^ _REPEAT_FLAG]
    )
    return (distinct_pairs & _LOW_BITS).view(np.int64), (
        distinct_pairs & ~_LOW_BITS
    ).view(np.int64)


def _find_active_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature index) pairs for the ``features`` in each text, sorted by text."""
    text_idx, hashes = _feature_hashes(texts)
    feature_idx = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(feature_idx >= 0)
    matches = matches[np.lexsort((feature_idx[matches], text_idx[matches]))]
    return text_idx[matches], feature_idx[matches]


def _select_top_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the features with the highest positive lower confidence bound on the toxic log odds ratio."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        text_idx, hashes = _feature_hashes(chunk["text"])
        labels = chunk["label"].to_numpy()[text_idx]
        starts = run_starts(hashes)
        return [
            hashes[starts],
            np.add.reduceat(labels, starts),
            np.add.reduceat(1 - labels, starts),
        ]

    total_toxic, total_clean = examples.agg(
        *(F.count_if(F.col("label") == n) for n in (1, 0))
    ).first()
    partial_counts_df = map_chunks(
        examples, count_chunk, "feature long, toxic int, clean int"
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    # Log odds ratio minus three standard errors, with 0.5 added to each count (Haldane correction).
    cells = [
        count + 0.5
        for count in (toxic, total_clean - clean, clean, total_toxic - toxic)
    ]
    log_odds_ratio = F.log(cells[0] * cells[1] / (cells[2] * cells[3]))
    lower_bound = log_odds_ratio - 3 * F.sqrt(sum(1 / cell for cell in cells))
    scored_df = (
        partial_counts_df.groupBy("feature")
        .agg(lower_bound.alias("sureness"))
        .filter("sureness > 0")
    )
    top_df = scored_df.orderBy(F.desc("sureness"), "feature").limit(limit)
    return top_df.toArrow()["feature"].to_numpy()


def _swap_delta_moments(
    texts: pa.Array, swapper: IdentitySwapper, features: np.ndarray
) -> tuple[list, list]:
    """Return each text's mean of d d' as flat indices and values, where d is a swap's feature delta."""
    flat_indices = [None] * len(texts)
    values = [None] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, swapper.pattern)
    ).to_pylist():
        variants = [original := texts[row].as_py(), *swapper.counterfactuals(original)]
        present = np.zeros((len(variants), len(features)))
        present[_find_active_features(pa.array(variants), features)] = 1
        deltas = present[1:] - present[0]
        changed_idx = np.flatnonzero(deltas.any(axis=0))
        flat_indices[row] = (
            np.add.outer(changed_idx * len(features), changed_idx).ravel().tolist()
        )
        values[row] = (deltas[:, changed_idx].T @ deltas[:, changed_idx]).ravel() / len(
            deltas
        )
    return flat_indices, values


def _fit_weights(
    feature_idx: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalty: np.ndarray,
    l1_reg: float,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + w' penalty w + l1_reg * sum(w) over w >= 0 by accelerated gradient descent."""
    sizes = np.diff(offsets)
    num_features = len(penalty)
    example_idx = segment_indices(sizes)[0]
    # Absolute row sums bound the Hessian, which gives a safe per-parameter step size.
    curvature = np.append(
        np.bincount(feature_idx, sizes[example_idx] + 1, num_features) / 4
        + 2 * np.abs(penalty).sum(axis=1)
        + 1,
        (sizes.sum() + len(sizes) + 1) / 4,
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, intercept = params[:-1], params[-1]
        error = (
            sigmoid(
                intercept + np.bincount(example_idx, weights[feature_idx], len(sizes))
            )
            - labels
        )
        weight_grad = (
            np.bincount(feature_idx, error[example_idx], num_features)
            + 2 * penalty @ weights
            + l1_reg
        )
        # A pseudo-example with no features and label 0.5 keeps the intercept finite.
        return np.append(weight_grad, error.sum() + sigmoid(intercept) - 0.5)

    lower_bounds = np.append(np.zeros(num_features), -np.inf)
    params = lookahead = np.zeros(num_features + 1)
    for step in range(_SOLVER_STEPS):
        next_params = np.maximum(
            lookahead - compute_gradient(lookahead) / curvature, lower_bounds
        )
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])
