"""Text statistics that distinguish prose from menus, keyword lists, all-caps text and symbol noise."""

import unicodedata
from collections.abc import Sequence
from operator import eq

import numpy as np

from landfall.llm.arrays import parent_indices
from landfall.llm.words import code_points, map_code_points

_CHAR_CLASSES = (
    "small_letters",
    "capitals",
    "digits",
    "spaces",
    "stops",
    "exclamations",
    "symbols",
)
_RATIO_STATISTICS = (
    "distinct_words",
    "doubled_words",
    "short_words",
    "finished_lines",
    "repeated_lines",
)
_SIZE_STATISTICS = ("words", "word_length", "line_length")
STATISTICS = (*_CHAR_CLASSES, *_RATIO_STATISTICS, *_SIZE_STATISTICS)

_PUNCTUATION = ".,;:'\"’“”«»。，、"
_EXCLAMATIONS = "!?¡¿！？"
_TERMINAL_PUNCTUATION = tuple(char.encode() for char in '.?:"”»。？')
_SHORT_WORD_BYTES = (2, 3)


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        char_class = "capitals" if character.isupper() else "small_letters"
    elif character.isnumeric():
        char_class = "digits"
    elif character.isspace():
        char_class = "spaces"
    elif character in _PUNCTUATION:
        char_class = "stops"
    else:
        char_class = "exclamations" if character in _EXCLAMATIONS else "symbols"
    return _CHAR_CLASSES.index(char_class)


def _word_and_line_statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    lengths = list(map(len, words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    line_bytes = max(sum(map(len, lines)), 1)
    return (
        len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        sum(map(lengths.count, _SHORT_WORD_BYTES)) / n_words,
        sum(len(line) for line in lines if line.endswith(_TERMINAL_PUNCTUATION))
        / line_bytes,
        1 - sum(map(len, set(lines))) / line_bytes,
        len(words),
        sum(lengths) / n_words,
        line_bytes / max(len(lines), 1),
    )


def text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, applying sqrt to ratios and log1p to sizes."""
    points, offsets = code_points(texts)
    flat_indices = parent_indices(offsets) * len(_CHAR_CLASSES) + map_code_points(
        points, _classify_char, np.uint8
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(len(texts), -1)
    ratios, sizes = np.hsplit(
        np.array(list(map(_word_and_line_statistics, texts))), [len(_RATIO_STATISTICS)]
    )
    return np.hstack(
        [
            np.sqrt(class_counts / np.diff(offsets)[:, None]),
            np.sqrt(ratios),
            np.log1p(sizes),
        ]
    )
