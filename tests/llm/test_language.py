"""Tests for language identification, using three synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest

from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.language import (
    viterbi_decode,
    identify_language,
    filter_known_languages,
    train_language_model,
)
from landfall.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_inputs,
    collect_sorted_by_id,
    make_docs,
    generate_words,
)

ALPHABETS = {"aa": "aeioubcdfg", "bb": "aeioumnprs", "cc": "абвгдежзик"}


def generate_text(language, num_words, seed=0):
    return " ".join(generate_words(num_words, seed, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    languages = [*ALPHABETS] * 10
    texts = [
        generate_text(language, 200, seed) for seed, language in enumerate(languages, 1)
    ]
    return train_language_model(
        make_docs(spark, [*texts, None, "ωω"], lang=[*languages, "aa", None])
    )


def test_viterbi_finds_optimal_path():
    def score_path(scores, path):
        return scores[range(len(path)), path].sum() - 1.5 * np.count_nonzero(
            np.diff(path)
        )

    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    scores = rng.normal(0, 2, (offsets[-1], 3))
    decoded_path = viterbi_decode(scores, offsets, 1.5)
    for start, end in pairwise(np.unique(offsets)):
        best_score = max(
            score_path(scores[start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], decoded_path[start:end]) == pytest.approx(
            best_score
        )


def test_splits_words_at_script_boundaries_and_keeps_combining_marks():
    texts = ["", "Céдом, 12x 漢字かな", "😀X"]
    words = split_words([text.encode() for text in texts])
    assert words.offsets.tolist() == [0, 0, 5, 6]
    assert words.start.tolist() == [0, 3, 10, 12, 14, 1]
    assert words.end.tolist() == [3, 6, 11, 14, 16, 2]
    word_hashes = words.affix_hashes([None])[words.entry, 0]
    assert word_hashes[2] == word_hashes[5] and len(set(word_hashes)) == 5


def test_spans_track_language_switches_but_ignore_isolated_foreign_word(spark, model):
    segments = [
        generate_text("aa", 30),
        generate_text("bb", 60, 77),
        generate_text("cc", 1),
    ]
    foreign_word_text = (
        f"{generate_text('aa', 20)} smrpnms {generate_text('aa', 20, 99)}"
    )
    multilingual, monolingual = collect_sorted_by_id(
        identify_language(
            make_docs(spark, ["! ".join(segments), foreign_word_text]), model
        )
    )
    spans = [
        (span["lang"], multilingual["text"][span["start"] : span["end"]])
        for span in multilingual["spans"]
    ]
    assert spans == list(zip(ALPHABETS, segments))
    assert multilingual["lang_pred"] == "bb" and multilingual["score"] == pytest.approx(
        2 / 3, abs=0.08
    )
    assert (monolingual["lang_pred"], len(monolingual["spans"])) == (
        "aa",
        1,
    ) and monolingual["score"] > 0.99


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́́ ½ Ⅷ", "ωω ωω"]
    rows = collect_sorted_by_id(identify_language(make_docs(spark, texts), model))
    for text, row in zip(texts, rows, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row["lang_pred"] in (ALPHABETS if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter
    assert (rows[-1]["lang_pred"], rows[-1]["score"], rows[-1]["spans"]) == (
        "aa",
        0,
        [],
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text('aa', 20_000)} {generate_text('bb', 30_000)}"
    (row,) = identify_language(make_docs(spark, [text]), model).collect()
    assert row.lang_pred == "bb" and row.spans[-1].end == len(text)


def test_filter_keeps_only_known_languages(spark, model):
    docs = make_docs(
        spark, [generate_text("cc", 3), "ωω", "123", None, generate_text("aa", 3)]
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(filter_known_languages(docs, model))
    ] == [0, 4]


def test_predicts_undetermined_without_labeled_training_data(spark):
    docs = make_docs(spark, ["some words"]).selectExpr("*", "string(NULL) AS lang")
    assert (
        identify_language(docs, train_language_model(docs)).first().lang_pred == "und"
    )


def test_handles_edge_case_inputs(spark, model):
    assert_handles_edge_case_inputs(spark, lambda docs: identify_language(docs, model))
