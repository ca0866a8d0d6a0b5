"""A toxicity classifier: a convolutional network over hashed words, with a threshold per language.

Each word is hashed in full and by its prefixes and suffix, so inflected forms share features. Its
vector combines a learned embedding with a target encoding (``evidence``), which measures how much
more often each hash occurs in toxic texts than in clean ones. Training uses out-of-fold encodings,
so the network learns how reliable they are on unseen texts.

Raw text has no language tag, so languages are inferred by clustering word prefixes. The network is
trained on a bounded sample; each language's threshold is then calibrated on all labelled texts held
out from training.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.sql import aliased_columns, quoted
from landfall.llm.arrays import distinct, parent_indices, sigmoid
from landfall.llm.batches import Columns, with_small_batches, utf8, with_udf_columns
from landfall.llm.convnet import ConvNet, Texts
from landfall.llm.labels import majority_vote_labels
from landfall.llm.words import split_words

# The score of a text that lies exactly at the threshold of its language.
TOXIC_SCORE = 0.7

_BEGINNINGS = (3, 4, 5, 6, None)
_ENDINGS = (4,)
_KINDS = len(_BEGINNINGS) + len(_ENDINGS)
_SLOTS_PER_KIND = 2**19
# Smooth target encodings towards zero with this many pseudo-counts per hash, split by class prior.
_PRIOR_TEXTS = 4
_FOLDS = 16
_CALIBRATION_FOLDS = 4

_PROFILE_SIZE = 512
_CLUSTERS = 24
_CLUSTERING_ROUNDS = 10
# Clusters whose centroids have at least this cosine similarity are treated as one language.
_SAME_LANGUAGE = 0.8
# Quantization grid for the logit histograms. Thresholds are chosen from these values.
LOGITS = np.linspace(-16, 16, 321)
_TEXTS_AT_ONCE = 256


def _hash_texts(texts: Sequence[bytes]) -> Texts:
    """Hash each text's words into feature slots, leaving the target encodings at zero."""
    words = split_words(texts, digits=True)
    hashes = np.hstack(
        [words.affix_hashes(_BEGINNINGS), words.affix_hashes(_ENDINGS, True)]
    )
    slots = (hashes % _SLOTS_PER_KIND).astype(np.int32)
    slots += np.arange(_KINDS, dtype=np.int32) * _SLOTS_PER_KIND
    return Texts(words.offsets, words.entry, slots, np.zeros(slots.shape, np.float32))


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _word_prefix_profiles(texts: Texts) -> np.ndarray:
    """Return a unit vector of square-rooted word prefix counts for each text."""
    flat_indices = (
        parent_indices(texts.offsets) * _PROFILE_SIZE
        + (texts.slots[:, 0] % _PROFILE_SIZE)[texts.entry]
    )
    counts = np.bincount(
        flat_indices, minlength=(len(texts.offsets) - 1) * _PROFILE_SIZE
    )
    return _l2_normalize(np.sqrt(counts.reshape(-1, _PROFILE_SIZE), dtype=np.float32))


def _nearest_centroid(profiles: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (profiles @ centroids.T).argmax(axis=1)


def _quantize_logits(logits: np.ndarray) -> np.ndarray:
    """Return the index of the nearest value in ``LOGITS`` for each logit."""
    return np.searchsorted((LOGITS[1:] + LOGITS[:-1]) / 2, logits)


def calibrate_threshold(histogram: np.ndarray, prior: float) -> float:
    """Return the threshold that minimizes logistic loss, given clean and toxic counts per logit.

    The threshold is regularized towards ``prior``, which dominates when there are few texts.
    """
    (clean, toxic), margins = histogram, LOGITS - LOGITS[:, None]
    loss = np.logaddexp(0, margins) @ clean + np.logaddexp(0, -margins) @ toxic
    return LOGITS[np.argmin(loss + (LOGITS - prior) ** 2)]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Attributes:
        evidence: The target encoding of each slot; higher values indicate toxicity.
        languages: The centroid of each language's word prefix profiles.
        tallies: Histograms over ``LOGITS`` for held-out texts, by language and label.
    """

    evidence: np.ndarray
    network: ConvNet
    languages: np.ndarray
    tallies: np.ndarray

    @cached_property
    def thresholds(self) -> np.ndarray:
        global_threshold = calibrate_threshold(self.tallies.sum(axis=0), 0.0)
        return np.array(
            [
                calibrate_threshold(histogram, global_threshold)
                for histogram in self.tallies
            ]
        )

    def judge(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Predict the language and logit of each text. Texts with no words get a logit of -inf."""
        hashed = _hash_texts(texts)
        hashed.evidence[:] = self.evidence[hashed.slots]
        logits = np.where(
            np.diff(hashed.offsets) > 0, self.network.logits(hashed), -np.inf
        )
        return _nearest_centroid(_word_prefix_profiles(hashed), self.languages), logits

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        language_ids, logits = self.judge(texts)
        logit_offset = np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
        return sigmoid(logits - self.thresholds[language_ids] + logit_offset).round(9)


def _target_encode_folds(folds: list[Texts], labels: list[np.ndarray]) -> np.ndarray:
    """Set out-of-fold target encodings in place, and return the encoding fitted on all folds."""
    doc_freqs = np.zeros((2, _KINDS * _SLOTS_PER_KIND), np.int32)
    toxic_rate = (sum(map(np.sum, labels)) + 1) / (sum(map(len, labels)) + 2)

    def encode_counts(counts: np.ndarray) -> np.ndarray:
        clean, toxic = counts.astype(np.float32) / _PRIOR_TEXTS
        return np.maximum(
            np.log1p(toxic / toxic_rate) - np.log1p(clean / (1 - toxic_rate)), 0
        )

    doc_freqs_by_fold = []
    for fold, fold_labels in zip(folds, labels, strict=True):
        prev_freqs = doc_freqs[:, fold.slots]
        doc_slot_pairs = distinct(
            parent_indices(fold.offsets)[:, None] << 32 | fold.slots[fold.entry]
        )
        flat_indices = fold_labels[doc_slot_pairs >> 32] * doc_freqs.shape[1] + (
            doc_slot_pairs & 0xFFFFFFFF
        )
        np.add.at(doc_freqs.ravel(), flat_indices, np.int32(1))
        doc_freqs_by_fold.append(doc_freqs[:, fold.slots] - prev_freqs)
    for fold, fold_freqs in zip(folds, doc_freqs_by_fold, strict=True):
        fold.evidence[:] = encode_counts(doc_freqs[:, fold.slots] - fold_freqs)
    return np.concatenate(
        [
            encode_counts(freqs).astype(np.float16)
            for freqs in np.hsplit(doc_freqs, _KINDS)
        ]
    )


def _cluster_languages(profiles: np.ndarray) -> np.ndarray:
    """Return spherical k-means centroids, dropping small clusters and near-duplicate centroids."""
    centroids = profiles[:_CLUSTERS]
    for _ in range(_CLUSTERING_ROUNDS):
        cluster_ids = _nearest_centroid(profiles, centroids)
        large_clusters = np.flatnonzero(
            np.bincount(cluster_ids) * 2 * _CLUSTERS > len(profiles)
        )
        centroids = _l2_normalize((large_clusters[:, None] == cluster_ids) @ profiles)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= _SAME_LANGUAGE, -1).any(axis=1)
        ]
    return centroids


def fit_toxicity(
    texts: Sequence[bytes], labels: Sequence[int], steps: int = 300, seed: int = 0
) -> ToxicityModel:
    """Fit a model to texts, which must be in random order. With no texts, the model always scores 0."""
    rng, labels = np.random.default_rng(seed), np.array(labels, np.intp)
    network = ConvNet(_KINDS, rng)
    fold_indices = np.array_split(np.arange(len(texts)), _FOLDS)
    folds = [_hash_texts([texts[i] for i in indices]) for indices in fold_indices]
    target_encoding = _target_encode_folds(
        folds, [labels[indices] for indices in fold_indices]
    )
    if not texts:
        network.intercept[:] = -np.inf
        empty_histograms = np.zeros((1, 2, len(LOGITS)))
        return ToxicityModel(
            target_encoding, network, np.zeros((1, _PROFILE_SIZE)), empty_histograms
        )

    profiles = np.concatenate(list(map(_word_prefix_profiles, folds)))
    centroids = _cluster_languages(profiles)
    hashed = Texts.joined(folds)
    folds.clear()
    network.train(
        hashed, labels, np.concatenate(fold_indices[:-_CALIBRATION_FOLDS]), steps, rng
    )

    holdout = np.concatenate(fold_indices[-_CALIBRATION_FOLDS:])
    batches = np.array_split(holdout, len(holdout) // _TEXTS_AT_ONCE + 1)
    logits = np.concatenate([network.logits(hashed.take(batch)) for batch in batches])
    histograms = np.zeros((len(centroids), 2, len(LOGITS)))
    bin_indices = (
        _nearest_centroid(profiles[holdout], centroids),
        labels[holdout],
        _quantize_logits(logits),
    )
    # Upweight the calibration folds so that they represent the full sample size.
    np.add.at(histograms, bin_indices, _FOLDS / _CALIBRATION_FOLDS)
    return ToxicityModel(target_encoding, network, centroids, histograms)


def _draw_sample(
    texts: DataFrame, labels: DataFrame, most_texts: int, most_bytes: int
) -> tuple[dict[int, int], bool]:
    """Draw a stratified sample, giving each class half of the text and byte budgets.

    Returns the label of each sampled ``key``, and whether unsampled labelled texts may remain.
    """
    labelled = (
        texts.selectExpr("id", "key", "length(text) AS size")
        .join(labels, "id")
        .groupBy("key")
        .agg(*aliased_columns(size="max(size)", label="max(label)"))
    )
    class_samples = (
        labelled.filter(f"label = {n}").orderBy("key").limit(most_texts // 2)
        for n in (0, 1)
    )
    candidates = sorted(reduce(DataFrame.union, class_samples).collect())
    label_by_key = {}
    remaining_bytes = [most_bytes // 2] * 2
    for key, size, label in candidates:
        if size <= remaining_bytes[label]:
            label_by_key[key] = label
            remaining_bytes[label] -= size
    max_class_size = max(Counter(label_by_key.values()).values(), default=0)
    return (
        label_by_key,
        len(label_by_key) < len(candidates) or max_class_size == most_texts // 2,
    )


def _calibrate_model(
    model: ToxicityModel, texts: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Return a copy of the model with the labelled texts added to its calibration histograms."""

    def predict(chunk: pa.Array) -> Columns:
        language_ids, logits = model.judge(chunk.to_pylist())
        return language_ids, _quantize_logits(logits)

    predictions = with_udf_columns(
        texts, F.col("text"), "language int, logit int", predict
    )
    counts = (
        predictions.join(labels, "id").groupBy("language", "label", "logit").count()
    )
    histograms = model.tallies.copy()
    for language, label, logit, count in with_small_batches(counts).collect():
        histograms[language, label, logit] += count
    return replace(model, tallies=histograms)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_texts: int = 8000,
    most_bytes: int = 20 * 1024**2,
    steps: int = 300,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on a sample limited by ``most_texts`` and ``most_bytes``, and calibrate on all labels.

    Texts are sampled by hash from all labelled documents, deduplicated and never truncated. Null
    ids and labels are ignored, and duplicate labels are resolved by majority vote. A sampled text
    is labelled toxic if any of its duplicates is.
    """
    texts = docs.select(quoted(doc_id), utf8(text)).toDF("id", "text")
    texts = texts.withColumn("key", F.xxhash64("text"))
    labels = majority_vote_labels(labels, doc_id, label)
    label_by_key, has_unsampled = _draw_sample(texts, labels, most_texts, most_bytes)
    sample_keys = pa.table({"key": pa.array(label_by_key, pa.int64())})
    sample_keys = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample_rows = sorted(
        texts.join(sample_keys, "key")
        .select("key", "text")
        .dropDuplicates(["key"])
        .collect()
    )
    sample = [bytes(row.text) for row in sample_rows], [
        label_by_key[row.key] for row in sample_rows
    ]
    model = fit_toxicity(*sample, steps, seed)
    return (
        _calibrate_model(model, texts.join(sample_keys, "key", "left_anti"), labels)
        if has_unsampled
        else model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score``, using only the text and without a shuffle.

    Scores of ``TOXIC_SCORE`` or higher are toxic. Null texts and texts with no words score 0, and
    long texts are not truncated. Duplicate rows are preserved and empty input yields empty output.
    An existing ``score`` column is replaced; all other columns are preserved.
    """
    return with_udf_columns(
        docs, utf8(text), "score double", lambda chunk: [model.score(chunk.to_pylist())]
    )
