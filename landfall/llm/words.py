"""Tokenize a batch of texts with NumPy, dictionary-encoding words so each is processed once."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    parent_indices,
    splitmix64,
)

# Unicode blocks for each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "latin": ((0x0030, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "gurmukhi": ((0x0A00, 0x0A7F),),
    "gujarati": ((0x0A80, 0x0AFF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "telugu": ((0x0C00, 0x0C7F),),
    "kannada": ((0x0C80, 0x0CFF),),
    "malayalam": ((0x0D00, 0x0D7F),),
    "sinhala": ((0x0D80, 0x0DFF),),
    "thai": ((0x0E00, 0x0E7F),),
    "lao": ((0x0E80, 0x0EFF),),
    "tibetan": ((0x0F00, 0x0FFF),),
    "myanmar": ((0x1000, 0x109F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "ethiopic": ((0x1200, 0x137F),),
    "khmer": ((0x1780, 0x17FF),),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x9FFF), (0x20000, 0x3FFFF)),
}
SCRIPTS = ("none", "mark", "other", *SCRIPT_RANGES)
_NO_WORD, MARK, _OTHER = range(3)


def script_of(character: str) -> int:
    """Return the index in ``SCRIPTS`` of a word character's script."""
    if unicodedata.category(character).startswith("M"):
        return MARK
    for name, blocks in SCRIPT_RANGES.items():
        if any(first <= ord(character) <= last for first, last in blocks):
            return SCRIPTS.index(name)
    return _OTHER


def code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and the text offsets."""
    decoded = [text.decode(errors="replace") + "\n" for text in texts]
    points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.int32)
    return points, lengths_to_offsets(list(map(len, decoded)))


def map_code_points(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``func`` to each code point, calling it only once per distinct value."""
    counts = np.bincount(points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [func(chr(point)) for point in distinct_points]
    return lookup_table.take(points)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. A word is a run of same-script letters and their combining marks.

    Attributes:
        offsets: Index of the first word of each text.
        start, end: Span of each word within its text, in code points.
        entry: Index of each word in the dictionary of distinct words.
        letters, letter_offsets: Lowercase code points of the distinct words, and their offsets.
    """

    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    entry: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    def affix_hashes(
        self, lengths: Sequence[int | None], from_end: bool = False
    ) -> np.ndarray:
        """Hash each distinct word's prefix or suffix at each length; None means the whole word."""
        word_ids = parent_indices(self.letter_offsets)
        positions = np.arange(len(self.letters))
        starts = self.letter_offsets[:-1, None]
        ends = self.letter_offsets[1:, None]
        pos_in_word = (
            ends[word_ids, 0] - positions
            if from_end
            else positions - starts[word_ids, 0]
        )
        sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(splitmix64(pos_in_word << 21 | self.letters), out=sums[1:])
        sizes = np.minimum(
            [length or len(positions) for length in lengths], ends - starts
        )
        return (
            sums[ends] - sums[ends - sizes]
            if from_end
            else sums[starts + sizes] - sums[starts]
        )


def split_words(texts: Sequence[bytes], digits: bool = False) -> Words:
    """Tokenize UTF-8 texts into words, treating digits as letters if ``digits`` is true."""

    def classify(character: str) -> int:
        script = script_of(character)
        is_letter = character.isalnum() if digits else character.isalpha()
        return script if is_letter or script == MARK else _NO_WORD

    points, text_offsets = code_points(texts)
    script = map_code_points(points, classify, np.uint8)
    marks = np.flatnonzero(script == MARK)
    base_indices = (
        np.maximum.accumulate(np.where(np.diff(marks, prepend=-2) > 1, marks, 0)) - 1
    )
    script[marks] = np.maximum(script[base_indices], MARK)
    prev_script = np.roll(script, 1)
    in_word = script != _NO_WORD
    start = np.flatnonzero((script != prev_script) & in_word)
    end = np.flatnonzero((script != prev_script) & (prev_script != _NO_WORD))

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(end - start) * 4),
        pa.py_buffer(points[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(start), buffers
    ).dictionary_encode()
    data, byte_offsets = get_binary_buffers(encoded.dictionary)
    letters = map_code_points(
        data.view(np.int32), lambda letter: ord(letter.lower()[0]), np.int64
    )

    offsets = np.searchsorted(start, text_offsets)
    text_start = text_offsets[parent_indices(offsets)]
    word_ids = encoded.indices.to_numpy()
    return Words(
        offsets,
        start - text_start,
        end - text_start,
        word_ids,
        letters,
        byte_offsets // 4,
    )
