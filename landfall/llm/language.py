"""Identify the language of a text, and of each span in a mixed-language text.

A word's script rules out the languages that don't use it. The remaining languages are scored on
the word's character n-grams, and the Viterbi algorithm finds the best language sequence given a
penalty for each switch. The predicted language is the one that covers the most letters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.sql import quoted
from landfall.llm.arrays import (
    parent_indices,
    concat_ranges,
    splitmix64,
    sigmoid,
    run_start_mask,
)
from landfall.llm.batches import (
    CHUNK_SIZE,
    Columns,
    apply_chunked_udf,
    sum_partition_arrays,
    iter_text_chunks,
    utf8,
    with_struct_fields,
)
from landfall.llm.words import (
    MARK,
    SCRIPTS,
    Words,
    map_code_points,
    script_of,
    split_words,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 14.0
# Low enough to accept a short text whose header and footer are in another language.
MIN_SCORE = 0.25
MAX_LANGUAGES = 256

_NUM_HASH_BUCKETS = 2**16
# Caps how much one word can penalize a language, so a proper name can't force a switch.
_WORD_SCORE_LIMIT = 6.0
_EXCLUDED_SCORE = -1000.0
# Unigrams, bigrams and trigrams overlap, so each letter is counted three times.
_FEATURE_OVERLAP = 3.0
_SMOOTHING = 0.01
# A language uses a script if more than this fraction of its words are written in it.
_MIN_SCRIPT_FRACTION = 0.02

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, start bigint, end bigint>>"


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-word offsets of the distinct words for each feature type."""
    letters = words.letters
    offsets = words.letter_offsets
    left = np.roll(letters, 1)
    right = np.roll(letters, -1)
    left[offsets[:-1]] = right[offsets[1:] - 1] = ord(" ")
    for ngrams in letters, left << 21 | letters, left << 42 | letters << 21 | right:
        yield (splitmix64(ngrams) % _NUM_HASH_BUCKETS).astype(np.intp), offsets
    word_hashes = words.affix_hashes([None])[:, 0]
    yield (word_hashes % _NUM_HASH_BUCKETS + _NUM_HASH_BUCKETS).astype(
        np.intp
    ), np.arange(len(offsets))


def _detect_scripts(words: Words) -> np.ndarray:
    """Return the script of each distinct word, or ``MARK`` if it has no letters."""
    scripts = map_code_points(words.letters, script_of, np.uint8)
    return np.maximum.reduceat(scripts, words.letter_offsets[:-1])


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi state for each row of ``scores``, vectorized across all sequences."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    sorted_starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )

    # Scores relative to the best state. Switching from it bounds any carried-over score at -penalty.
    relative_scores = np.empty_like(scores)
    current = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, num_active in enumerate(active_counts.tolist()):
        rows = sorted_starts[:num_active] + step
        current = np.maximum(current[:num_active], -penalty) + scores.take(rows, axis=0)
        current -= np.maximum.reduce(current, axis=1, keepdims=True)
        relative_scores[rows] = current

    switched = np.roll(relative_scores < -penalty, 1, axis=0)
    seq_start = offsets[:-1][lengths > 0]
    end = offsets[1:][lengths > 0]
    switched[seq_start] = True
    run_starts = np.maximum.accumulate(
        switched * np.arange(len(scores), dtype=np.int32)[:, None]
    )
    path = np.empty(len(scores), np.intp)
    while len(end):
        state = relative_scores[end - 1].argmax(axis=1)
        start = run_starts[end - 1, state]
        path[concat_ranges(start, end - start)] = np.repeat(state, end - start)
        seq_start, end = seq_start[start > seq_start], start[start > seq_start]
    return path


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model, with one array column for each of ``languages``.

    Attributes:
        log_chances: Log probability of each feature bucket.
        written_in: Whether the language uses each script.
    """

    languages: list[str]
    log_chances: np.ndarray
    written_in: np.ndarray

    def word_scores(self, words: Words, allowed: np.ndarray) -> np.ndarray:
        """Score each distinct word per language, relative to its best allowed language."""
        scores = sum(
            np.add.reduceat(self.log_chances.take(buckets, axis=0), offsets[:-1])
            for buckets, offsets in _extract_features(words)
        )
        best_scores = scores.max(axis=1, keepdims=True, where=allowed, initial=-np.inf)
        relative_scores = np.clip(
            (scores - best_scores) / _FEATURE_OVERLAP, -_WORD_SCORE_LIMIT, 0
        )
        # A word in a script that no language uses scores 0 for every language.
        return np.where(allowed, relative_scores, _EXCLUDED_SCORE) * allowed.any(
            axis=1, keepdims=True
        )

    def identify(
        self, texts: Sequence[bytes], penalty: float = SWITCH_PENALTY
    ) -> Columns:
        """Return the predicted language, score and language spans of each text."""
        num_texts = len(texts)
        if not self.languages:
            return [UNDETERMINED] * num_texts, [0.0] * num_texts, [[]] * num_texts
        words = split_words(texts)
        scripts = _detect_scripts(words)
        allowed = self.written_in[scripts]
        scores = self.word_scores(words, allowed).take(words.entry, axis=0)
        path = viterbi_decode(scores, words.offsets, penalty)

        text_idx = parent_indices(words.offsets)
        num_langs = len(self.languages)
        letter_counts = (words.end - words.start) * (scripts != MARK)[words.entry]
        weights = letter_counts * allowed.any(axis=1)[words.entry]
        coverage = np.bincount(
            text_idx * num_langs + path, weights, num_texts * num_langs
        ).reshape(num_texts, num_langs)
        best_lang = coverage.argmax(axis=1)
        total_letters = np.bincount(text_idx, letter_counts, num_texts)

        in_best_lang = path == best_lang[text_idx]
        support = np.array(
            [
                np.bincount(text_idx, column * in_best_lang, num_texts)
                for column in scores.T
            ],
            float,
        )
        best_support = support[best_lang, np.arange(num_texts)]
        support[best_lang, np.arange(num_texts)] = -np.inf
        score = (
            coverage.max(axis=1)
            / np.maximum(total_letters, 1)
            * sigmoid(best_support - support.max(axis=0))
        )
        names = pa.array([*self.languages, UNDETERMINED])
        spans = _build_language_spans(words, np.flatnonzero(weights), path, names)
        return (
            names.take(np.where(total_letters > 0, best_lang, num_langs)),
            score,
            spans,
        )


def _build_language_spans(
    words: Words, word_idx: np.ndarray, path: np.ndarray, names: pa.Array
) -> pa.ListArray:
    """Group the words at ``word_idx`` into consecutive same-language spans within each text."""
    text_idx = parent_indices(words.offsets)
    is_span_start = run_start_mask(text_idx[word_idx]) | run_start_mask(path[word_idx])
    first_word = word_idx[is_span_start]
    last_word = word_idx[np.roll(is_span_start, -1)]
    fields = [
        names.take(path[first_word]),
        words.start[first_word],
        words.end[last_word],
    ]
    offsets = pa.array(np.searchsorted(first_word, words.offsets), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    )


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Train a model from the feature and script counts of all rows with a non-null ``lang``.

    Each task accumulates into one fixed-size array, so skew across languages is not a problem.
    Null and empty texts contribute nothing, and duplicate rows are counted each time.
    """
    labelled = docs.select(
        utf8(text).alias("text"), F.expr(f"string({quoted(lang)}) AS lang")
    )
    labelled = labelled.filter("lang IS NOT NULL")
    lang_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang} has over {MAX_LANGUAGES} values, too many for language codes"
        )
    languages = [row.lang for row in lang_rows]
    lang_to_idx = {language: lang_idx for lang_idx, language in enumerate(languages)}

    def accumulate_counts(
        counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for texts, rows in iter_text_chunks(batches):
            words = split_words(texts)
            text_langs = np.array(
                [lang_to_idx[language] for language in rows["lang"].to_pylist()]
            )
            word_langs = text_langs[parent_indices(words.offsets)]
            vocab_size = len(words.letter_offsets) - 1
            script_feature = _detect_scripts(words).astype(
                np.intp
            ) + 2 * _NUM_HASH_BUCKETS, np.arange(vocab_size + 1)
            features = [*_extract_features(words), script_feature]
            for lang_idx in set(text_langs):
                word_counts = np.bincount(
                    words.entry[word_langs == lang_idx], minlength=vocab_size
                )
                for buckets, offsets in features:
                    weights = np.repeat(word_counts.astype(float), np.diff(offsets))
                    counts[lang_idx] += np.bincount(buckets, weights, counts.shape[1])

    counts = sum_partition_arrays(
        labelled,
        (len(languages), 2 * _NUM_HASH_BUCKETS + len(SCRIPTS)),
        accumulate_counts,
    )
    feature_counts, script_counts = np.split(counts.T, [2 * _NUM_HASH_BUCKETS])
    probs = feature_counts / np.maximum(feature_counts.sum(axis=0), 1)
    background_probs = probs.sum(axis=1, keepdims=True) / max(
        len(languages), 1
    ) + 1 / len(feature_counts)
    log_probs = np.log(probs + _SMOOTHING * background_probs).astype(
        np.float32, order="C"
    )
    script_mask = script_counts > _MIN_SCRIPT_FRACTION * script_counts.sum(axis=0)
    return LanguageModel(languages, log_probs, script_mask)


def _predict_language(model: LanguageModel, text: str, penalty: float) -> Column:
    def predict_chunk(texts: pa.Array) -> Columns:
        return model.identify(texts.to_pylist(), penalty)

    # Each word has a score per language, so shrink the chunks as the number of languages grows.
    chunk_size = CHUNK_SIZE // (1 + len(model.languages) // 16)
    return apply_chunked_udf(utf8(text), _PREDICTION_SCHEMA, predict_chunk, chunk_size)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns from the text alone, without a shuffle.

    The score, from 0 to 1, is the fraction of letters in the predicted language times the
    confidence in that language. Spans are zero-based, end-exclusive code point offsets. Ties go to
    the first language by name, as does a text in a script that no language uses (with score 0).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are not truncated, duplicate rows are preserved, and empty input
    produces an empty result. Other columns are kept unless an output column has the same name.
    """
    return with_struct_fields(docs, _predict_language(model, text, penalty))


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows whose language score is at least ``min_score``, with all their columns."""
    return docs.filter(
        _predict_language(model, text, SWITCH_PENALTY)["score"] >= min_score
    )
