"""Test the toxicity classifier on two synthetic languages with made-up insults."""

import numpy as np
import pytest

from landfall.llm import toxicity
from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.convnet import ConvNet, Texts
from landfall.llm.toxicity import TOXIC_SCORE, train_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_inputs,
    collect_sorted_by_id,
    make_docs,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# (alphabet, insult stem) for each language.
LANGUAGES = [("abcd", "grolk"), ("mnop", "zwerb")]


def example(number):
    """Generate a text, including an insult with a random suffix if `number` is divisible by 3."""
    letters, stem = LANGUAGES[number % 2]
    words = generate_words(60, number, letters)
    if number % 3 == 0:
        words[number % 60] = stem + words[0]
    return " ".join(words)


def random_texts(rng, lengths, vocab_size):
    word_ids = rng.integers(0, vocab_size, sum(lengths))
    evidence = rng.random((vocab_size, 2), np.float32)
    return Texts(
        lengths_to_offsets(lengths),
        word_ids,
        np.arange(2 * vocab_size).reshape(-1, 2),
        evidence,
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        make_docs(spark, [*map(example, range(400)), None, ""])
    )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(402)]
    edge_cases = [(0, 1), (0, 0), (1, None), (None, 1), (999, 1)]
    return train_toxicity_model(
        docs,
        with_conflicting_columns(
            spark.createDataFrame(labels + edge_cases, LABEL_SCHEMA)
        ),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = random_texts(rng, [5, 0, 1, 9], 6)
    labels = np.array([1, 0, 1, 0])
    network = ConvNet(2, rng)
    network.embeddings = rng.normal(0, 0.3, network.embeddings.shape)
    network.filters, network.biases = (
        network.filters.astype(float),
        network.biases + 0.1,
    )
    for name, gradient in network.gradients(texts, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        losses = []
        step *= network.in_width if name == "filters" else 1
        for sign in (1, -1):
            getattr(network, name)[:] += sign * step
            losses.append(
                np.logaddexp(0, network.logits(texts) * (1 - 2 * labels)).mean()
            )
        assert losses[0] - losses[1] == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_wider_filters_learn_word_order():
    rng = np.random.default_rng(2)
    texts = random_texts(rng, [12] * 900, 5)
    word_ids = texts.entry.reshape(-1, 12)
    labels = ((word_ids[:, :-1] == 1) & (word_ids[:, 1:] == 2)).any(axis=1).astype(int)
    network = ConvNet(2, rng)
    network.train(texts, labels, np.arange(600), 400, rng)
    assert ((network.logits(texts) > 0) == labels)[600:].mean() > 0.97


def test_threshold_moves_away_from_prior_as_sample_size_grows():
    unit_histogram = np.isclose(toxicity.LOGITS, [[1], [5]])
    no_data, small_sample, large_sample = (
        toxicity.calibrate_threshold(unit_histogram * n, prior=0.5)
        for n in (0, 4, 5000)
    )
    assert no_data == pytest.approx(
        0.5
    ) and no_data < small_sample < large_sample == pytest.approx(3)


def test_detects_unseen_insult_variants_in_both_languages(spark, model):
    seeds = range(600, 750)
    rows = collect_sorted_by_id(
        score_toxicity(make_docs(spark, [example(n).upper() for n in seeds]), model)
    )
    assert [row["score"] >= TOXIC_SCORE for row in rows] == [n % 3 == 0 for n in seeds]
    assert len(model.thresholds) == len(LANGUAGES)


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    long_text = f"{example(1)} " * 8000
    rows = collect_sorted_by_id(
        score_toxicity(
            make_docs(
                spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text}grolkab cd ab"]
            ),
            model,
        )
    )
    scores = [row["score"] for row in rows]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-2] < TOXIC_SCORE <= scores[-1]


@pytest.mark.parametrize("bound", [{"most_texts": 32}, {"most_bytes": 12_000}])
def test_training_sample_is_bounded_but_calibration_uses_all_labels(
    spark, monkeypatch, bound
):
    samples, original_fit = [], toxicity.fit_toxicity
    monkeypatch.setattr(
        toxicity,
        "fit_toxicity",
        lambda *args: samples.append(args[0]) or original_fit(*args),
    )
    texts = list(map(example, range(180)))
    labels = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(180)], LABEL_SCHEMA
    )
    model = train_toxicity_model(make_docs(spark, texts), labels, steps=5, **bound)
    (sampled_texts,) = samples
    assert 30 <= len(sampled_texts) <= 34 and sum(map(len, sampled_texts)) <= 12_000
    assert set(map(bytes.decode, sampled_texts)) < set(texts)
    assert model.tallies.sum() == pytest.approx(len(texts), abs=6)


def test_model_trained_without_labels_scores_zero(spark):
    model = train_toxicity_model(
        make_docs(spark, [example(0)]), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score([example(0).encode()]).tolist() == [0]


@pytest.mark.parametrize("label", [0, 1])
def test_fits_model_on_single_example(label):
    for text in (b"", b"some words"):
        assert (
            0
            <= toxicity.fit_toxicity([text], [label], steps=5).score([b"other words"])[
                0
            ]
            <= 1
        )


def test_handles_edge_case_inputs(spark, model):
    assert_handles_edge_case_inputs(spark, lambda docs: score_toxicity(docs, model))
