"""Tests for the quality classifier. The prose and its low-quality variants are synthetic."""

import numpy as np
import pytest

from landfall.llm.quality import (
    FourierFeatures,
    fit_isotonic,
    filter_by_quality,
    train_quality_model,
    score_quality,
)
from landfall.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_inputs,
    collect_sorted_by_id,
    make_docs,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(number):
    """Return prose if ``number`` is even, otherwise one of three kinds of low-quality text."""
    words = generate_words(20 + number * 7 % 150, number)
    if number % 2 == 0:
        return (
            " ".join(f"{word}." if n % 9 == 8 else word for n, word in enumerate(words))
            + "."
        )
    low_quality_texts = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 9)),
    )
    return low_quality_texts[number % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(make_docs(spark, list(map(example, range(200)))))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    edge_case_labels = [(0, 1), (0, 0), (1, None), (None, 1), (999, 0)]
    return train_quality_model(
        docs,
        with_conflicting_columns(
            spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)
        ),
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_distributed_fit_matches_local_ridge_regression(model):
    features = model.features(
        text_statistics([example(doc_id).encode() for doc_id in range(200)])
    )
    regularized_gram = features.T @ features + 0.01 * np.eye(len(model.features))
    weights = np.linalg.solve(regularized_gram, features.T @ (1 - np.arange(200) % 2))
    assert model.weights == pytest.approx(weights, abs=1e-7)


def test_isotonic_calibration_finds_optimal_monotonic_fit():
    labels = (np.random.default_rng(2).random(40) < np.linspace(0, 1, 40)).astype(float)
    knots, probabilities = fit_isotonic(
        np.column_stack([np.ones(40), np.arange(40), labels])
    )
    expected = [
        max(min(labels[a : b + 1].mean() for b in range(i, 40)) for a in range(i + 1))
        for i in range(40)
    ]
    assert (
        probabilities == pytest.approx(sorted(set(expected)))
        and (np.diff(knots) > 0).all()
    )


def test_filter_keeps_unseen_prose_and_drops_low_quality_text(spark, model):
    docs = make_docs(spark, list(map(example, range(200, 300))))
    assert [
        row["doc_id"] for row in collect_sorted_by_id(filter_by_quality(docs, model))
    ] == list(range(0, 100, 2))


def test_scores_edge_case_and_long_texts(spark, model):
    text_with_noisy_suffix = (
        f"{example(0)}\n{'!! '.join(generate_words(400, 1)).upper()}"
    )
    rows = collect_sorted_by_id(
        score_quality(
            make_docs(spark, [*EDGE_CASE_TEXTS, LONG_TEXT, text_with_noisy_suffix]),
            model,
        )
    )
    scores = [row["score"] for row in rows]
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
        and scores[-1] < 0.5
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1)], 1.0)])
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    docs = make_docs(spark, [example(0), example(1)])
    model = train_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model.score([b"any text", b"ANY | OTHER"]).tolist() == [score, score]


def test_handles_edge_case_inputs(spark, model):
    assert_handles_edge_case_inputs(spark, lambda docs: score_quality(docs, model))
