"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate the Gaussian kernel with a dot product (Rahimi and Recht, 2007),
so the model is linear. Each partition computes partial sums of the normal equations, and only these
small aggregates are collected. Calibration uses leave-one-out scores, so both steps can use all
labelled rows without label leakage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from landfall.functions.sql import quoted
from landfall.llm.batches import (
    Columns,
    apply_chunked_udf,
    sum_partition_arrays,
    utf8,
    with_struct_fields,
)
from landfall.llm.labels import majority_vote_labels
from landfall.llm.scratch import ScratchDir
from landfall.llm.text_statistics import STATISTICS, text_statistics

# Keeps a statistic with near-zero training variance from dominating the kernel distance.
_MIN_STDDEV = 0.05
# Histogram bin edges for ridge scores. Out-of-range scores fall into the outermost bins.
_BIN_EDGES = np.linspace(-0.25, 1.25, 301)
_BATCH_SIZE = 4096


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, followed by an intercept term."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random frequencies. ``bandwidths`` is the kernel's standard deviation per statistic."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_features // 2)
        )
        return cls(samples / bandwidths[:, None])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve from scores (``knots``) to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        ridge_scores = self.features(text_statistics(texts)) @ self.weights
        has_text = [bool(text.strip()) for text in texts]
        # Round away floating-point noise that depends on summation order.
        return (np.interp(ridge_scores, self.knots, self.chances) * has_text).round(9)


def fit_isotonic(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    ``bins`` has rows of (count, score sum, label sum) in ascending score order. Returns the mean
    score and mean label of each pool; both are strictly increasing.
    """
    pools: list[np.ndarray] = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools or [[1.0, 0.0, 0.5]])
    return score_sums / counts, label_sums / counts


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            chunk = batch.slice(start, _BATCH_SIZE)
            statistics = (
                chunk["statistics"].flatten().to_numpy().reshape(len(chunk), -1)
            )
            yield statistics, chunk["label"].to_numpy()


def _compute_stddevs(examples: DataFrame) -> np.ndarray:
    """Return the standard deviation of each statistic, floored at ``_MIN_STDDEV``."""
    stddev_exprs = (
        f"coalesce(stddev_pop(statistics[{i}]), 0)" for i in range(len(STATISTICS))
    )
    return np.maximum(
        np.round(examples.selectExpr(*stddev_exprs).first(), 6), _MIN_STDDEV
    )


def _fit(examples: DataFrame, features: FourierFeatures, ridge: float) -> QualityModel:
    def accumulate_normal_equations(
        acc: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for statistics, labels in _iter_example_batches(batches):
            design_matrix = features(statistics)
            acc += design_matrix.T @ np.column_stack([design_matrix, labels])

    equations = sum_partition_arrays(
        examples, (len(features), len(features) + 1), accumulate_normal_equations
    )
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(len(features)))
    weights = inverse @ equations[:, -1]

    def accumulate_score_bins(
        bins: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for statistics, labels in _iter_example_batches(batches):
            design_matrix = features(statistics)
            leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
            loo_scores = (design_matrix @ weights - leverage * labels) / (1 - leverage)
            increments = np.column_stack([np.ones(len(labels)), loo_scores, labels])
            np.add.at(bins, np.searchsorted(_BIN_EDGES, loo_scores), increments)

    bins = sum_partition_arrays(
        examples, (len(_BIN_EDGES) + 1, 3), accumulate_score_bins
    )
    return QualityModel(features, weights, *fit_isotonic(bins))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 384,
    kernel_width: float = 4.0,
    ridge: float = 0.01,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train on all labelled documents, where 1 means good quality. Texts are not shuffled.

    ``kernel_width`` is in standard deviations of the statistics. Null ids and labels are ignored,
    duplicate labels are resolved by majority vote, and documents are not deduplicated. With no
    labels, the model predicts 0.5; with only one class, it predicts that class's label.
    """

    def compute_statistics(texts: pa.Array) -> Columns:
        return [list(text_statistics(texts.to_pylist()))]

    statistics = apply_chunked_udf(
        utf8(text), "statistics array<double>", compute_statistics
    )["statistics"]
    statistics_df = docs.select(quoted(doc_id), statistics).toDF("id", "statistics")
    with ScratchDir(docs.sparkSession, "quality") as scratch:
        examples = scratch.keep(
            statistics_df.join(majority_vote_labels(labels, doc_id, label), "id")
        )
        features = FourierFeatures.draw(
            kernel_width * _compute_stddevs(examples), n_features, seed
        )
        return _fit(examples, features, ridge)


def _predict_quality(model: QualityModel, text: str) -> Column:
    return apply_chunked_udf(
        utf8(text), "score double", lambda texts: [model.score(texts.to_pylist())]
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of good quality, using only the text and without a shuffle.

    Null, empty and blank texts score 0, and long texts are not truncated. Duplicate rows are
    preserved and empty input yields empty output. An existing ``score`` column is replaced; all
    other columns are preserved.
    """
    return with_struct_fields(docs, _predict_quality(model, text))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, preserving all columns."""
    return docs.filter(_predict_quality(model, text)["score"] >= min_score)
