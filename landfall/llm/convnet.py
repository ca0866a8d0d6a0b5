"""A convolutional text classifier with max pooling (Kim, 2014), trained in NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from landfall.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
)

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Pool the top k activations per filter to distinguish an isolated word from repeated abuse.
POOLING_TOP_K = 2
EMBEDDING_ROWS = 2**16
EMBEDDING_SIZE = 8

_BATCH_SIZE = 24
_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class Texts:
    """A batch of texts, stored as a flat array of ``entry`` indices delimited by ``offsets``.

    Each entry has hash buckets (``slots``) and fixed features (``evidence``). Its input vector
    concatenates the fixed features with the mean of the buckets' learned embeddings.
    """

    offsets: np.ndarray
    entry: np.ndarray
    slots: np.ndarray
    evidence: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence["Texts"]) -> "Texts":
        entry_offsets = lengths_to_offsets(
            [len(batch.slots) for batch in batches]
        ).tolist()
        return cls(
            lengths_to_offsets(
                np.concatenate([np.diff(batch.offsets) for batch in batches])
            ),
            np.concatenate(
                [batch.entry + entry_offsets[i] for i, batch in enumerate(batches)]
            ),
            np.concatenate([batch.slots for batch in batches]),
            np.concatenate([batch.evidence for batch in batches]),
        )

    def take(self, indices: np.ndarray) -> "Texts":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = self.entry[concat_ranges(self.offsets[indices], lengths)]
        unique, inverse = np.unique(entries, return_inverse=True)
        return Texts(
            lengths_to_offsets(lengths),
            inverse,
            self.slots[unique],
            self.evidence[unique],
        )

    def windows(self) -> np.ndarray:
        """Return the sliding window of entries at each word, padded with -1 past a text's end."""
        positions = np.arange(len(self.entry))
        remaining = self.offsets[1:][parent_indices(self.offsets)] - positions
        return np.array(
            [
                np.where(n < remaining, np.roll(self.entry, -n), -1)
                for n in range(max(WIDTHS))
            ]
        )


class ConvNet:
    """A text CNN: word embeddings, multi-width convolutions, k-max pooling and a logit output."""

    def __init__(self, n_fixed_features: int, rng: np.random.Generator):
        widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        shape = max(WIDTHS), n_fixed_features + EMBEDDING_SIZE, len(widths)
        self.in_width = (np.arange(max(WIDTHS))[:, None] < widths)[:, None, :]
        filters = rng.normal(0, 0.1, shape)
        # Bias the initial filters towards the fixed features. Max pooling only backpropagates to the
        # top windows, so purely random filters would rarely find the few informative words.
        filters[:, :n_fixed_features] += 1 / (n_fixed_features * widths)
        self.filters = (filters * self.in_width).astype(np.float32)
        self.embeddings = np.zeros((EMBEDDING_ROWS, EMBEDDING_SIZE), np.float32)
        self.biases = np.zeros((POOLING_TOP_K, len(widths)))
        self.weights = np.full((POOLING_TOP_K, len(widths)), 0.1 / POOLING_TOP_K)
        self.intercept = np.array([-3.0])

    def _vectors(self, texts: Texts) -> np.ndarray:
        """Return the input vector of each entry, plus a trailing zero vector for padding."""
        mean_embeddings = self.embeddings.take(
            texts.slots.T % EMBEDDING_ROWS, axis=0
        ).mean(axis=0)
        return np.pad(np.hstack([texts.evidence, mean_embeddings]), ((0, 1), (0, 0)))

    def _winners(self, texts: Texts, vectors: np.ndarray) -> np.ndarray:
        """Return the top-k windows' entries, indexed by (window position, text, rank, filter)."""
        windows = texts.windows()
        activations = (vectors @ self.filters[0]).take(windows[0], axis=0)
        for filters, entries in zip(self.filters[1:], windows[1:], strict=True):
            activations += (vectors @ filters).take(entries, axis=0)
        top_entries = np.full(
            (len(windows), len(texts.offsets) - 1, *self.weights.shape), -1
        )
        filter_indices = np.arange(activations.shape[1])
        for i, (start, end) in enumerate(pairwise(texts.offsets.tolist())):
            for rank in range(min(POOLING_TOP_K, end - start)):
                best = start + activations[start:end].argmax(axis=0)
                top_entries[:, i, rank], activations[best, filter_indices] = (
                    windows[:, best],
                    -np.inf,
                )
        return top_entries

    def _pooled(self, top_vectors: np.ndarray) -> np.ndarray:
        activations = np.einsum(
            "ptrfv,pvf->trf", top_vectors, self.filters, dtype=float
        )
        return np.maximum(activations + self.biases, 0)

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return np.tensordot(pooled, self.weights) + self.intercept

    def logits(self, texts: Texts) -> np.ndarray:
        vectors = self._vectors(texts)
        return self._output(self._pooled(vectors[self._winners(texts, vectors)]))

    def _at_embeddings(
        self, buckets: np.ndarray, grad_vectors: np.ndarray
    ) -> np.ndarray:
        """Backpropagate each word vector's gradient to the embeddings of its hash buckets."""
        grad = np.zeros_like(self.embeddings)
        flat_indices = buckets.reshape(
            -1, 1
        ) % EMBEDDING_ROWS * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
        grad_buckets = (grad_vectors / buckets.shape[1]).repeat(
            buckets.shape[1], axis=0
        )
        # NumPy's scatter-add is only fast on flat arrays of the same dtype.
        np.add.at(
            grad.ravel(), flat_indices.ravel(), grad_buckets.astype(grad.dtype).ravel()
        )
        return grad

    def gradients(self, texts: Texts, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean logistic loss, keyed by parameter name."""
        vectors = self._vectors(texts)
        top_entries = self._winners(texts, vectors)
        pooled = self._pooled(vectors[top_entries])
        grad_logits = (sigmoid(self._output(pooled)) - labels) / len(labels)
        grad_pooled = np.multiply.outer(grad_logits, self.weights) * (pooled > 0)
        grad_vectors = np.einsum(
            "trf,pvf->ptrfv", grad_pooled, self.filters[:, -EMBEDDING_SIZE:]
        )
        is_word = top_entries >= 0
        return {
            "embeddings": self._at_embeddings(
                texts.slots[top_entries[is_word]], grad_vectors[is_word]
            ),
            "filters": np.einsum("ptrfv,trf->pvf", vectors[top_entries], grad_pooled)
            * self.in_width,
            "biases": grad_pooled.sum(axis=0),
            "weights": np.tensordot(grad_logits, pooled, 1),
            "intercept": grad_logits.sum(keepdims=True),
        }

    def train(
        self,
        texts: Texts,
        labels: np.ndarray,
        train_indices: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train on class-balanced mini-batches sampled from ``train_indices``.

        The embeddings use plain SGD and the other parameters use Adam. With Adam, a word seen
        only once would get as large an update as a frequent one.
        """
        sample_weights = 1 / np.bincount(labels[train_indices])[labels[train_indices]]
        first_moments: dict[str, np.ndarray] = {}
        second_moments: dict[str, np.ndarray] = {}
        for step in range(1, steps + 1):
            batch = rng.choice(
                train_indices, _BATCH_SIZE, p=sample_weights / sample_weights.sum()
            )
            gradients = self.gradients(texts.take(batch), labels[batch])
            self.embeddings -= _EMBEDDING_LEARNING_RATE * gradients.pop("embeddings")
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
                second_moments[name] = (
                    0.99 * second_moments.get(name, 0) + 0.01 * gradient**2
                )
                getattr(self, name)[:] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-3)
                )
