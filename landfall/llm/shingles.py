"""Word shingling and the Jaccard similarity threshold for linking near-duplicate texts."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from landfall.llm.arrays import distinct

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two texts are linked if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``words`` is the shingle size. Texts are split on ASCII whitespace, and A-Z is lowercased. A text
    shorter than the shingle size has one shingle; a text with no words has none and is never linked.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"words must be positive and percent from 1 to 100: {self}"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.percent / 100

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any linked set."""
        return -(-size * self.percent // 100)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_size = min(self.words, len(word_hashes))
        n_shingles = len(word_hashes) - shingle_size + 1
        hashes = word_hashes[:n_shingles]
        for offset in range(1, shingle_size):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
            )
        return distinct(hashes.view(np.int64))


def set_digest(shingles: np.ndarray) -> list[int]:
    """Return a set's 128-bit digest as two 64-bit integers. The first is used as its ``key``."""
    return np.frombuffer(xxh3_128_digest(shingles), np.int64).tolist()
