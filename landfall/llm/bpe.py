"""Byte-pair encoding (BPE) and decoding, vectorized across many words at once.

The distinct pre-tokens of a batch of texts are concatenated into one symbol array. In each round,
every pre-token merges its lowest-ranked pair; ranks are looked up by binary search over the sorted
pair keys. A pre-token is removed from the array once it has no mergeable pairs left.

All three operators are row-wise and need no shuffle. A null text or id list is treated as empty,
texts are never truncated, duplicate rows are preserved and empty input gives empty output.
Other columns pass through, unless an output column has the same name.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.sql import quoted
from landfall.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from landfall.llm.batches import utf8, with_udf_columns
from landfall.llm.vocabulary import Vocabulary


class Codec:
    """Encodes batches of texts to token ids and decodes them back."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        left, right, self.merged = vocabulary.merges.T
        self.no_rank = len(self.merged)
        creation_rank = np.full(len(vocabulary.tokens), -1)
        np.maximum.at(creation_rank, self.merged, np.arange(self.no_rank))
        # With out-of-order merges, merging all occurrences at once would differ from sequential BPE.
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(self.no_rank)
        ).any():
            raise ValueError("a merge comes before the one that makes its parts")
        keys = self._keys(left, right)
        order = np.argsort(keys)
        self.sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.rank_of_key = np.append(order, self.no_rank).astype(np.int32)
        self.spellings = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        data, offsets = get_binary_buffers(self.spellings)
        self.joins = np.zeros((256, 256), bool)
        self.joins[data[offsets[left + 1] - 1], data[offsets[right]]] = True

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        # Pairs are highly repetitive, so dictionary-encode them and look up each only once.
        pairs = pa.array(
            self._keys(symbols[positions], symbols[next_positions])
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_indices = np.searchsorted(self.sorted_keys, keys)
        ranks = np.where(
            self.sorted_keys[key_indices] == keys,
            self.rank_of_key[key_indices],
            self.no_rank,
        )
        is_pair = (next_positions > positions) & (
            segment_ids[next_positions] == segment_ids[positions]
        )
        return np.where(is_pair, ranks.take(pairs.indices.to_numpy()), self.no_rank)

    def merge(
        self, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges within each segment and return the symbols with their segment ids."""
        finished = [(symbols[:0], segment_ids[:0])]
        ranks = self._ranks(symbols, segment_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
            lengths = np.diff(starts, append=len(segment_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks < self.no_rank
            finished.append((symbols[~is_active], segment_ids[~is_active]))

            positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[positions] = self.merged[ranks[positions]]
            is_active[positions + 1] = False
            ranks[positions] = ranks[np.maximum(positions - 1, 0)] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            segment_ids = segment_ids[active]
            ranks = ranks[active]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, segment_ids, changed)
        symbols, segment_ids = map(np.concatenate, zip(*finished, strict=True))
        order = np.argsort(segment_ids, kind="stable")
        return symbols[order], segment_ids[order]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokenized = self.vocabulary.cut(texts.to_pylist())
        pretokens = pretokenized.values.dictionary_encode()
        data, offsets = get_binary_buffers(pretokens.dictionary)
        # A very long pre-token would take many rounds, so split at byte boundaries no merge crosses.
        pretoken_ids = parent_indices(offsets)
        is_boundary = run_start_mask(pretoken_ids) | ~self.joins[np.roll(data, 1), data]
        ids, segment_ids = self.merge(
            self.vocabulary.byte_ids[data], is_boundary.cumsum(dtype=np.int32) - 1
        )
        lengths = np.bincount(
            pretoken_ids[is_boundary][segment_ids], minlength=len(pretokens.dictionary)
        )
        starts = lengths_to_offsets(lengths)
        for special_token, token_id in self.vocabulary.specials.items():
            if (index := pc.index(pretokens.dictionary, special_token).as_py()) >= 0:
                ids[starts[index]], lengths[index] = token_id, 1

        indices = pretokens.indices.to_numpy()
        text_offsets = lengths_to_offsets(lengths[indices])[
            pretokenized.offsets.to_numpy()
        ]
        ordered_ids = ids[concat_ranges(starts[indices], lengths[indices])]
        return pa.ListArray.from_arrays(pa.array(text_offsets, pa.int32()), ordered_ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        token_bytes = self.spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, offsets = get_binary_buffers(token_bytes)
        bounds = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(bounds)
        ]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column. Special tokens in the text map to their ids; none are inserted."""
    codec = Codec(vocabulary)
    return with_udf_columns(
        docs, utf8(text), "token_ids array<int>", lambda t: [codec.encode(t)]
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    codec = Codec(vocabulary)
    id_lists = F.col(quoted(ids)).cast("array<bigint>")
    return with_udf_columns(
        df, id_lists, "decoded string", lambda batch: [codec.decode(batch)]
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` text in a single Python UDF pass."""
    codec = Codec(vocabulary)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
        id_lists = codec.encode(texts)
        return id_lists, codec.decode(id_lists)

    return with_udf_columns(
        docs, utf8(text), "token_ids array<int>, decoded string", encode_and_decode
    )
