"""Pre-tokenization for byte-level BPE: split a chunk of texts into pieces that no token can cross.

A piece is a contraction, a run of letters, digits or other symbols with its leading space, or a
run of whitespace. Piece boundaries depend only on nearby characters, so they are computed for a
whole chunk with vectorized operations, without creating a Python object per piece.
"""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from landfall.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from landfall.llm.words import map_code_points

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A character's class is the index of its capture group in ``PreTokenizer.kind_pattern``.
_WHITE_SPACE = 1


def _post_unicode16_ranges() -> str:
    """Return character ranges for the letters and digits known to ``regex`` but not Unicode 16.

    The ``tokenizers`` library treats them as other symbols. Arrow provides the Unicode 16 tables.
    """
    all_chars = "".join(map(chr, range(0x40000)))
    alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    code_points = np.array(
        list(map(ord, alnum.filter(pc.invert(pc.utf8_is_alnum(alnum))).to_pylist()))
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points, prepend=0) > 1))[
        1:
    ]
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) or r"\p{Cn}"


def _piece_starts(
    code_points: np.ndarray, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of piece starts, always splitting at ``boundaries`` (which include the last index)."""
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[boundaries] = True
    is_start = run_start_mask(char_classes) | is_boundary
    is_whitespace = char_classes == _WHITE_SPACE

    # Split off the last character of a whitespace run if text follows; a plain space joins that text.
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


class PreTokenizer:
    """Splits texts into pieces. Every occurrence of a special token becomes its own piece."""

    def __init__(self, special_tokens: Collection[str]):
        self.specials = sorted(special_tokens, key=len, reverse=True)
        excluded = _post_unicode16_ranges()
        self.kind_pattern = (
            rf"(?V1s)(\s)|([\p{{L}}--[{excluded}]])|([\p{{N}}--[{excluded}]])|(.)"
        )

    def _sections(self, text: str) -> list[str]:
        """Split a text into alternating sections of plain text and special tokens."""
        pattern = "|".join(
            regex.escape(token) for token in self.specials if token in text
        )
        return regex.split(f"({pattern})", text) if pattern else [text]

    def __call__(self, texts: Sequence[bytes]) -> pa.LargeListArray:
        """Return the pieces of each UTF-8 text. Invalid byte sequences are replaced with U+FFFD."""
        sections_by_text = [
            self._sections(text.decode(errors="replace")) for text in texts
        ]
        sections = [section for parts in sections_by_text for section in parts]
        boundaries = lengths_to_offsets(list(map(len, sections)))
        # The sentinel newline starts an unused piece, which terminates the last real one.
        joined = "".join([*sections, "\n"])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        match_class = regex.compile(self.kind_pattern).match
        char_classes = map_code_points(
            code_points, lambda char: match_class(char).lastindex, np.uint8
        )

        is_start = _piece_starts(code_points, char_classes, boundaries)
        special_idx = np.flatnonzero(
            [i % 2 for parts in sections_by_text for i in range(len(parts))]
        )
        is_start[
            concat_ranges(
                boundaries[special_idx] + 1, np.diff(boundaries)[special_idx] - 1
            )
        ] = False
        starts = np.flatnonzero(is_start)

        data = joined.encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [None, pa.py_buffer(byte_offsets[starts]), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        text_boundaries = boundaries[
            lengths_to_offsets(list(map(len, sections_by_text)))
        ]
        return pa.LargeListArray.from_arrays(
            np.searchsorted(starts, text_boundaries), pieces
        )
