"""Tests for the quality and toxicity classifiers: held-out accuracy, algorithms and edge cases."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.examples import sample_labelled_texts
from quayside.llm.quality import ClassDensity, fit_quality
from quayside.llm.toxicity import IdentitySwapper, fit_toxicity
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, mark int")


@pytest.mark.parametrize(
    ("query", "label", "folds", "held", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.98),
        (queries.toxicity_scores, "toxic", 4, 2, 0.92),
    ],
)
def test_held_out_accuracy(
    spark, medium_dir, query, label, folds, held, least_accuracy
):
    scored = {row.doc_id: row for row in query(spark, medium_dir).collect()}
    assert len(scored) == queries.read_table(spark, medium_dir, "documents").count()
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == held)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = (
        queries.read_table(spark, medium_dir, "labels")
        .select("doc_id", label)
        .collect()
    )
    correct = [
        scored[doc_id].predicted == target
        for doc_id, target in labels
        if scored[doc_id].held_out
    ]
    assert np.mean(correct) >= least_accuracy


def test_quality_model_generalizes_to_out_of_distribution_prose(spark, medium_dir):
    # Synthetic texts: plain English with numbers and names, then an uppercase copy with "!!" added.
    prose = (
        "The Port of Alder handled 412 calls in May 2026, up from 388 a year before. Most of the "
        "rise came from feeder ships, which stay for less than a day and use Berth 3 or Berth 4."
    )
    train_dfs = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    test_df = make_documents_df(
        spark, [(1, prose), (2, prose.upper().replace(" ", "!! "))]
    )
    clean_row, noisy_row = sorted(fit_quality(*train_dfs).score(test_df).collect())
    assert clean_row.score > 0.9 and noisy_row.score < 0.1


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_handles_edge_cases_long_texts_and_column_conflicts(spark, fit):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, LONG_TEXT)], "Score", "label", "a.b"
    )
    labels = [
        (1, 1),
        (9001, 0),
        (9004, 0),
        (9004, 1),
        (9005, None),
        (9006, 1),
        (None, 1),
        (77, 0),
    ]
    scored_df = fit(documents_df, make_labels_df(spark, labels), "mark").score(
        documents_df
    )
    assert scored_df.columns == ["doc_id", "text", "score", "label", "a.b"]
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_score_defaults_to_half_without_training_data(spark, fit):
    empty_df = make_documents_df(spark, [])
    model = fit(empty_df, make_labels_df(spark, []), "mark")
    assert model.score(empty_df).collect() == []
    assert model.score(
        make_documents_df(spark, [(1, "some words")])
    ).first().score == pytest.approx(0.5)


def test_sample_size_is_capped_at_limit(spark):
    documents_df = spark.range(50).select(
        F.col("id").alias("doc_id"), F.lit("words").alias("text")
    )
    assert (
        sample_labelled_texts(
            documents_df, documents_df.withColumn("mark", F.lit(1)), "mark", 7
        ).count()
        == 7
    )


def test_log_density_from_cached_factor_matches_gaussian_formula():
    rng = np.random.default_rng(0)
    mean = rng.random(3)
    covariance = np.cov(rng.random((3, 20)))
    point = rng.random(3)
    mahalanobis_sq = (point - mean) @ np.linalg.solve(covariance, point - mean)
    expected = np.log(0.25) - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
    density = ClassDensity.of(mean, covariance, 0.25)
    assert density.log_density(point[None]) == pytest.approx(expected)


def test_identity_swapper_replaces_whole_words_within_category():
    swapper = IdentitySwapper([("old", "young", "grown")])
    assert list(swapper.counterfactuals("Old gold")) == ["young gold", "grown gold"]


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(spark):
    # Synthetic, deliberately biased data: one identity term appears only in toxic texts.
    rng = random.Random(0)
    filler = "we met them near our shop for some tea last week".split()
    texts = [f"muslim {rng.choice(['idiot', 'scum', 'moron'])}" for _ in range(60)]
    texts += [rng.choice(["christian", "hindu", "neighbour"]) for _ in range(240)]
    rows = [
        (doc_id, " ".join([text, *rng.sample(filler, 5)]))
        for doc_id, text in enumerate(texts)
    ]
    documents_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 60)) for doc_id, _ in rows]
    )
    test_df = make_documents_df(spark, [(1, "Our Muslim friend"), (2, "What an idiot")])

    def fit_and_score(pairing: float) -> list[float]:
        model = fit_toxicity(documents_df, labels_df, "mark", pairing=pairing)
        return [row.score for row in sorted(model.score(test_df).collect())]

    assert fit_and_score(pairing=0)[0] > 0.5
    benign_score, toxic_score = fit_and_score(pairing=1)
    assert benign_score < 0.05 and toxic_score > 0.5
