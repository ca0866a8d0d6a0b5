"""Test byte-pair encoding, decoding and token counting against the tokenizers library."""

import json
import os
import random
from itertools import product
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import bpe
from landfall.llm.token_counts import TokenCounter, count_tokens
from landfall.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_inputs,
    collect_sorted_by_id,
    make_docs,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_FILE))
VOCABULARY = load_vocabulary()
CODEC = bpe.Codec(VOCABULARY)
COUNTER = TokenCounter(VOCABULARY)

CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "'S"]
FRAGMENTS = st.sampled_from(
    [
        "a",
        "aa",
        "'",
        " ",
        "  ",
        "\n",
        "\u3000",
        "0",
        "é",
        "<|endoftext|>",
        "-",
        *CONTRACTIONS,
    ]
)
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=40).map("".join)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def library_pieces(text):
    return [
        text[start:end]
        for _, (start, end) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_token_ids_and_counts_match_reference(texts):
    expected = list(map(library_ids, texts))
    batch = pa.array([text.encode() for text in texts])
    encoded = CODEC.encode(batch)
    assert encoded.to_pylist() == expected
    assert CODEC.decode(encoded) == texts
    _, counts = COUNTER(batch)
    assert counts.tolist() == list(map(len, expected))


def test_pre_tokenization_of_batched_short_texts_matches_reference():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slre1 \n", repeat=length)
    ]
    random.Random(3).shuffle(texts)
    pre_tokens = VOCABULARY.cut([text.encode() for text in texts])
    assert pre_tokens.to_pylist() == list(map(library_pieces, texts))


def test_character_classification_matches_reference():
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    for start in range(0, len(code_points), 4096):
        text = "".join(
            f"a{chr(code_point)}1{chr(code_point)}!"
            for code_point in code_points[start : start + 4096]
        )
        assert VOCABULARY.cut([text.encode()]).to_pylist() == [library_pieces(text)]


def test_encodes_decodes_and_counts_edge_case_and_long_texts(spark):
    alphabets = "acgt", ascii_lowercase
    long_words = (
        "".join(random.Random(1).choices(letters, k=200_000)) for letters in alphabets
    )
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *long_words]
    encoded_df = bpe.encode(make_docs(spark, texts), VOCABULARY)
    rows = collect_sorted_by_id(
        count_tokens(bpe.decode(encoded_df, VOCABULARY), VOCABULARY)
    )
    for text, row in zip(texts, rows, strict=True):
        assert row["token_ids"] == library_ids(text)
        assert row["decoded"] == (text or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["n_bytes"] == len(row["decoded"].encode())


def test_decoding_invalid_token_sequences_matches_reference(spark):
    rng = random.Random(2)
    sequences = [rng.choices(range(256), k=30) for _ in range(50)] + [
        [],
        [50256, 99999, 64],
    ]
    rows = [*enumerate(sequences), (98, None), (99, [None, -1, 64])]
    ids_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    expected = [
        REFERENCE_TOKENIZER.decode(token_ids, skip_special_tokens=False)
        for token_ids in sequences
    ]
    assert [
        row["decoded"] for row in collect_sorted_by_id(bpe.decode(ids_df, VOCABULARY))
    ] == [*expected, "", "a"]


@pytest.mark.parametrize("operator", [bpe.round_trip, count_tokens])
def test_handles_edge_case_inputs(spark, operator):
    assert_handles_edge_case_inputs(spark, lambda docs: operator(docs, VOCABULARY))


def test_rejects_incompatible_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(TOKENIZER_DIR / "word_bpe_49k.json")
    # The merges are put out of order on purpose.
    tokenizer_config = json.loads((TOKENIZER_DIR / DEFAULT_FILE).read_text())
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="comes before"):
        bpe.Codec(load_vocabulary(tmp_path / "reversed.json"))
