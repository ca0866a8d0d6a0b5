"""Initial regions for the similarity join: each groups the sets sharing a pivot's rare shingles.

Unrelated texts are all at Jaccard distance 1 from each other, so random pivots can't partition a
whole corpus: every text would lie on every boundary. The initial pivots are instead chosen by
prefix filtering, which never misses a similar pair:

* Order all shingles, frequent ones last. Two similar sets must then share several shingles within
  their prefixes (roughly the first third of each set).
* A shingle's pivot is the set with the minimum key among those that have it in their prefix. Each
  set is assigned to the regions of its prefix's pivots, so it shares one with every similar set.
* A set with too few shared prefix shingles has no match and is assigned no region. Other sets can
  skip their lowest-overlap regions, as long as those total less than half the required overlap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.functions.sql import aliased_columns
from landfall.llm.arrays import run_start_mask
from landfall.llm.batches import (
    Columns,
    map_batches,
    sum_partition_arrays,
    iter_text_chunks,
)
from landfall.llm.scratch import ScratchDir
from landfall.llm.shingles import Similarity, set_digest
from landfall.operators.joins import lookup_join

_NUM_COUNTERS = 2**21
# Extend each prefix by one shingle per this many in the set, to filter out chance overlaps.
_FREQUENCY_MARGIN = 16
_SHINGLES_PER_BUCKET = 2**20
_BUCKETS_PER_PARTITION = 4
_MAX_CACHED_SETS = 2**18

# Within a bucket, 31 bits of a shingle hash suffice. Frequent shingles are flagged by inverting them.
_POSTING_DTYPE = np.dtype([("shingle", "<i4"), ("key", "<i8"), ("needed", "<i2")])
_SHARED_POSTING_SCHEMA = "key bigint, needed smallint, pivot bigint, shingle int"


def _frequency_levels(
    texts: DataFrame, similarity: Similarity
) -> tuple[np.ndarray, int]:
    """Return each hash counter's frequency level above the median, and the total shingle count.

    The counter table has a fixed size. It only orders the shingles, and any order is correct.
    """

    def accumulate_counts(
        counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for chunk, _ in iter_text_chunks(batches):
            np.add.at(
                counts,
                np.concatenate(list(map(similarity.shingles, chunk))) % _NUM_COUNTERS,
                1,
            )

    counts = sum_partition_arrays(texts, (_NUM_COUNTERS,), accumulate_counts, np.int64)
    median_count = np.median(counts)
    thresholds = median_count + (16 + 4 * np.sqrt(median_count)) * 2.0 ** np.arange(48)
    return np.searchsorted(thresholds, counts).astype(np.uint8), int(counts.sum())


def _prefix_postings(
    shingles: np.ndarray, key: int, levels: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings for a set's prefix, and the hashes that assign them to buckets.

    All postings of a rare shingle go to the same bucket. Frequent shingles are salted with the key.
    """
    size = len(shingles)
    min_overlap = similarity.least_overlap(len(shingles))
    shingle_levels = levels[shingles % _NUM_COUNTERS]
    prefix_idx = np.argsort(shingle_levels, kind="stable")[
        : size - min_overlap + 1 + size // _FREQUENCY_MARGIN
    ]
    prefix = shingles[prefix_idx]
    is_frequent = shingle_levels[prefix_idx] > 0
    postings = np.empty(len(prefix), _POSTING_DTYPE)
    postings["shingle"] = (prefix & 0x7FFFFFFF) ^ (is_frequent * -1)
    postings["key"] = key
    postings["needed"] = min(1 + min_overlap // _FREQUENCY_MARGIN, 0x7FFF)
    return postings, (prefix ^ (is_frequent * key)) >> 31


def _bucketed_postings(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all prefix postings packed by bucket, deduplicating identical sets within each task."""
    levels, total_shingles = _frequency_levels(texts, similarity)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        total_shingles // _SHINGLES_PER_BUCKET, num_partitions * _BUCKETS_PER_PARTITION
    )

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen: set[int] = set()
        for chunk, _ in iter_text_chunks(batches):
            sets = {
                set_digest(shingles)[0]: shingles
                for shingles in map(similarity.shingles, chunk)
            }
            new_postings = [
                _prefix_postings(sets[k], k, levels, similarity)
                for k in sets
                if k not in seen
            ]
            if len(seen) < _MAX_CACHED_SETS:
                seen.update(sets)
            if new_postings:
                postings = np.frombuffer(
                    b"".join(part.tobytes() for part, _ in new_postings), _POSTING_DTYPE
                )
                bucket_ids = (
                    np.concatenate([hashes for _, hashes in new_postings]) % num_buckets
                )
                order = np.argsort(bucket_ids)
                starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
                parts = np.split(postings.take(order), starts)[1:]
                yield bucket_ids[order[starts]], [part.tobytes() for part in parts]

    return map_batches(texts, "bucket bigint, postings binary", pack_postings)


def _shared_postings(bucket: pa.Table) -> pa.Table:
    """Drop rare shingles that occur in only one set, and assign a pivot to the other rare ones."""
    postings = np.frombuffer(b"".join(bucket["postings"].to_pylist()), _POSTING_DTYPE)
    postings = postings.take(np.lexsort([postings["key"], postings["shingle"]]))
    postings = postings.compress(
        run_start_mask(postings["shingle"]) | run_start_mask(postings["key"])
    )
    starts = np.flatnonzero(run_start_mask(postings["shingle"]))
    set_counts = np.diff(starts, append=len(postings))
    keep_mask = (postings["shingle"] < 0) | np.repeat(set_counts > 1, set_counts)
    pivot = np.repeat(postings["key"][starts], set_counts)[keep_mask]
    postings = postings.compress(keep_mask)
    is_frequent = postings["shingle"] < 0
    return pa.table(
        {
            "key": postings["key"].copy(),
            "needed": postings["needed"].copy(),
            "pivot": pa.array(pivot, mask=is_frequent),
            "shingle": pa.array(postings["shingle"].copy(), mask=~is_frequent),
        }
    )


def assign_initial_regions(
    texts: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> DataFrame:
    """Return ``region`` and set ``key`` rows such that any two distinct similar sets share a region."""
    postings = _bucketed_postings(texts.select("text"), similarity)
    shared = scratch.keep(
        postings.groupBy("bucket").applyInArrow(
            _shared_postings, _SHARED_POSTING_SCHEMA
        )
    )

    # A frequent shingle can occur in any number of sets, so find its pivot with a Spark aggregation.
    frequent = shared.filter("shingle IS NOT NULL").drop("pivot")
    pivots = frequent.groupBy("shingle").agg(
        *aliased_columns(pivot="min(key)", holders="count(*)")
    )
    group_cols = "key", "needed", "pivot"
    pivot_overlaps = (
        lookup_join(frequent, pivots.filter("holders > 1"), ["shingle"], "inner")
        .select(*group_cols)
        .union(shared.filter("pivot IS NOT NULL").select(*group_cols))
        .groupBy(*group_cols)
        .agg(*aliased_columns(shingles="count(*)"))
    )
    partition_clause = "PARTITION BY key, needed"
    return (
        pivot_overlaps.selectExpr(
            "*",
            f"sum(shingles) OVER ({partition_clause}) AS in_all",
            f"sum(shingles) OVER ({partition_clause} ORDER BY shingles, pivot) AS up_to_here",
        )
        .filter("in_all >= needed AND 2 * up_to_here >= needed")
        .selectExpr("pivot AS region", "key")
    )
