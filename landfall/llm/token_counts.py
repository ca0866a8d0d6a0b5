"""Count byte-pair encoding (BPE) tokens without producing their ids.

The bytes of a piece form a linked list, and a heap orders adjacent pairs by merge rank. Each pair
that is still valid when popped is merged. The token count is the byte count minus the merge count.
"""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.batches import Columns, utf8, with_udf_columns
from landfall.llm.vocabulary import Vocabulary

# Per-task limit on cached piece counts. A full cache takes about 80 MB.
_MAX_CACHED_PIECES = 690_000
_MAX_CACHED_PIECE_LENGTH = 64
# Heap entries pack the rank (high bits) and position (low bits), so ties go to the leftmost pair.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_TOMBSTONE = -1


class PieceCounts(dict):
    """A cache of token counts per piece, computed on first access."""

    def __init__(self, vocabulary: Vocabulary):
        self.specials = vocabulary.specials
        self.byte_ids = vocabulary.byte_ids.tolist()
        self.merges = list(zip(*vocabulary.merges.T.tolist(), strict=True))
        # Indexed by left symbol, then right symbol. The extra last entry is for ``_TOMBSTONE``.
        self.ranks: list[dict[int, int]] = [
            {} for _ in range(len(vocabulary.tokens) + 1)
        ]
        for rank, (left, right, _) in enumerate(self.merges):
            self.ranks[left][right] = rank << _POSITION_BITS

    def __missing__(self, piece: str) -> int:
        data = piece.encode()
        count = 1 if piece in self.specials else len(data) - self.count_merges(data)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(data) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = count
        return count

    def count_merges(self, data: bytes) -> int:
        ranks = self.ranks
        merges = self.merges
        byte_ids = self.byte_ids
        symbols = [byte_ids[byte] for byte in data]
        heap = [
            rank | pos
            for pos, (left, right) in enumerate(pairwise(symbols))
            if (rank := ranks[left].get(right)) is not None
        ]
        heapify(heap)
        # One sentinel terminates both ends of the list, since the first symbol's predecessor is -1.
        symbols.append(_TOMBSTONE)
        successors = list(range(1, len(data) + 2))
        predecessors = list(range(-1, len(data)))
        n_merges = 0
        while heap:
            entry = heappop(heap)
            pos = entry & _POSITION_MASK
            left, right, merged = merges[entry >> _POSITION_BITS]
            if symbols[pos] != left or symbols[right_pos := successors[pos]] != right:
                continue
            n_merges += 1
            prev_pos = predecessors[pos]
            next_pos = successors[right_pos]
            symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
            successors[pos], predecessors[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank | prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank | pos)
        return n_merges


class TokenCounter:
    """Count the bytes and tokens of each text in a chunk.

    Lookup tables are built lazily in the task, because the vocabulary is smaller to serialize.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.counts: PieceCounts | None = None

    def __call__(self, chunk: pa.Array) -> Columns:
        if self.counts is None:
            self.counts = PieceCounts(self.vocabulary)
        texts = chunk.to_pylist()
        pretokenized = self.vocabulary.cut(texts)
        pieces = pretokenized.values.dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self.counts.__getitem__, unique_pieces), np.int64, len(unique_pieces)
        )
        token_offsets = lengths_to_offsets(counts[pieces.indices.to_numpy()])
        return list(map(len, texts)), np.diff(
            token_offsets[pretokenized.offsets.to_numpy()]
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to each row without a shuffle.

    A special token counts as one. Null and empty texts count as 0, and long texts are not truncated.
    Duplicate rows are preserved and empty input yields empty output. Existing columns are preserved
    unless an output column has the same name.
    """
    counter = TokenCounter(vocabulary)
    return with_udf_columns(
        docs, utf8(text), "n_bytes bigint, n_tokens bigint", counter
    )
