"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from landfall.llm.pieces import PreTokenizer

DEFAULT_FILE = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """The lookup tables and pre-tokenizer used for BPE encoding and decoding.

    Attributes:
        tokens: The bytes of each token, indexed by id.
        byte_ids: The token id of each single byte.
        merges: One row of (left id, right id, merged id) per merge rank.
        specials: The ids of special tokens, which are never split wherever they occur.
        cut: The pre-tokenizer that splits texts into pieces before merging.
    """

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[str, int]
    cut: PreTokenizer


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode alphabet: visible bytes map to themselves, others to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return "".join(
        chr(byte) if is_visible else next(substitutes)
        for byte, is_visible in enumerate(visible)
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(map(model.get, model_options))
        or any(any(map(token.get, token_options)) for token in config["added_tokens"])
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalizer or affixes"
        )


def load_vocabulary(path: str | os.PathLike | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, by default ``DEFAULT_FILE`` in $TOKENIZER_DIR."""
    path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(path.read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    ids = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}

    byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
    tokens = [b""] * (max((ids | specials).values()) + 1)
    for token_str, token_id in (ids | specials).items():
        is_special = token_str in specials
        tokens[token_id] = (
            token_str.encode()
            if is_special
            else token_str.translate(byte_decoder).encode("latin-1")
        )

    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    byte_ids = np.array([ids[character] for character in alphabet], np.int32)
    merges_by_rank = np.array(merges, np.int32).reshape(-1, 3)
    return Vocabulary(
        tokens, byte_ids, merges_by_rank, specials, PreTokenizer(specials)
    )
