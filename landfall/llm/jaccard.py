"""Exact Jaccard similarity join over the shingle sets of texts.

Texts with identical sets form an equivalence class, represented in the join by its minimum id.
Classes are grouped into regions around pivots (``neighbourhoods``), which are partitioned into
Voronoi cells with overlapping windows (``voronoi``) and joined recursively (``regions``). Texts are
scanned three times and never shuffled, and only sets assigned to a region are materialized.
Shingles are compared as 64-bit hashes.

All functions here expect integer ids. Rows with a null id, a null text or no words match nothing.
Rows that share an id are treated as one document with the matches of all its texts. Long texts are
not truncated, the similarity threshold is inclusive, and empty input produces an empty result.
Other columns do not affect the join, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.sql import aliased_columns, quoted
from landfall.llm.batches import Columns, map_batches, iter_text_chunks, utf8
from landfall.llm.components import connected_components
from landfall.llm.neighbourhoods import assign_initial_regions
from landfall.llm.regions import RegionJoin, with_region_load
from landfall.llm.scratch import ScratchDir
from landfall.llm.shingles import Similarity, set_digest
from landfall.operators.joins import lookup_join

_BITMAP_WORDS = 2**19
_SHINGLE_SET_SCHEMA = (
    "id bigint, n_shingles bigint, key bigint, key_rest bigint, shingles array<bigint>"
)


def _build_key_bitmap(keys: DataFrame) -> np.ndarray:
    """Build a fixed-size membership bitmap of the ``key`` column. False positives are possible."""
    words = keys.groupBy(
        *aliased_columns(word=f"pmod(shiftright(key, 6), {_BITMAP_WORDS})")
    )
    words = words.agg(
        *aliased_columns(bits="bit_or(shiftleft(1L, int(key & 63)))")
    ).toArrow()
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _build_shingle_sets(
    texts: DataFrame, similarity: Similarity, bitmap: np.ndarray
) -> DataFrame:
    """Return each text's shingle count and digest, plus its shingles if its key is in ``bitmap``."""

    def shingle_text(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        key, key_rest = set_digest(shingles)
        in_bitmap = bitmap[(key >> 6) % _BITMAP_WORDS] >> (key & 63) & 1
        return len(shingles), key, key_rest, shingles if in_bitmap else None

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, rows in iter_text_chunks(batches):
            yield rows["id"], *zip(*map(shingle_text, chunk), strict=True)

    return map_batches(texts, _SHINGLE_SET_SCHEMA, shingle_batches)


def _run_similarity_join(
    docs: DataFrame, join: RegionJoin, doc_id: str, text: str, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id``, ``n_shingles`` and ``class_id``, and the edges between classes."""
    texts = docs.select(F.col(quoted(doc_id)).cast("bigint"), utf8(text)).toDF(
        "id", "text"
    )
    regions = scratch.keep(assign_initial_regions(texts, join.similarity, scratch))
    sets = scratch.keep(
        _build_shingle_sets(texts, join.similarity, _build_key_bitmap(regions))
    )

    digest_cols = ["key", "key_rest"]
    is_eligible = "id IS NOT NULL AND n_shingles > 0"
    eligible = sets.filter(is_eligible).drop("shingles")
    classes = eligible.groupBy(digest_cols).agg(*aliased_columns(class_id="min(id)"))
    ineligible = (
        sets.filter(f"NOT ({is_eligible})")
        .drop("shingles")
        .withColumn("class_id", F.col("id"))
    )
    membership = scratch.keep(
        lookup_join(eligible, classes, digest_cols).unionByName(ineligible)
    )

    members = (
        membership.filter(f"{is_eligible} AND id = class_id")
        .join(regions, "key")
        .selectExpr(
            "region", "id", *digest_cols, f"{join.weight('n_shingles')} AS weight"
        )
        .distinct()
    )
    shingles = (
        sets.filter("shingles IS NOT NULL")
        .select(*digest_cols, "shingles")
        .dropDuplicates(digest_cols)
    )
    return membership.drop(*digest_cols), join.links(
        with_region_load(members).join(shingles, digest_cols), scratch
    )


def similar_pairs(
    docs: DataFrame,
    join: RegionJoin = RegionJoin(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the equivalence class of each row, and all pairs of similar classes.

    The first result has the id, ``n_shingles`` and ``class_id``; the second has ``class_id`` and
    the smaller ``other_class_id``. The pair count is quadratic in the size of a near-duplicate
    cluster, so prefer :func:`similarity_components` unless the pairs themselves are needed.
    """
    output_dir = ScratchDir(docs.sparkSession, "similar-pairs")
    with ScratchDir(docs.sparkSession, "similarity") as scratch:
        membership, edges = _run_similarity_join(
            docs, replace(join, every_link=True), doc_id, text, scratch
        )
        pairs = (
            edges.filter("id != other").distinct().toDF("class_id", "other_class_id")
        )
        return output_dir.keep(
            membership.withColumnRenamed("id", doc_id)
        ), output_dir.keep(pairs)


def similarity_components(
    docs: DataFrame,
    join: RegionJoin = RegionJoin(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id)."""
    with ScratchDir(docs.sparkSession, "similarity") as scratch:
        membership, edges = _run_similarity_join(docs, join, doc_id, text, scratch)
        components = connected_components(
            edges.union(membership.select("id", "class_id")), scratch
        )
        assignments = membership.join(components, "id", "left").selectExpr(
            f"id AS {quoted(doc_id)}",
            "n_shingles",
            "coalesce(component_id, id) AS component_id",
        )
        return ScratchDir(docs.sparkSession, "components").keep(assignments)


def drop_near_duplicates(
    docs: DataFrame,
    join: RegionJoin = RegionJoin(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first row of each connected component by id, then text, with all its columns."""
    components = similarity_components(docs, join, doc_id, text).toDF(
        "id", "n_shingles", "component_id"
    )
    id_stats = components.filter("id IS NOT NULL").groupBy("id")
    id_stats = id_stats.agg(
        *aliased_columns(stays="min(component_id) = id", copies="count(*)")
    )
    # Materialize the ids so Spark knows their size and, if small, broadcasts them to avoid shuffling texts.
    duplicate_ids = ScratchDir(docs.sparkSession, "copies").keep(
        id_stats.filter("NOT stays OR copies > 1")
    )

    rows = docs.select(quoted(doc_id), quoted(text), F.struct("*")).toDF(
        "id", "text", "whole"
    )
    unique_rows = rows.drop("text").join(duplicate_ids, "id", "left_anti")
    deduplicated = rows.join(duplicate_ids.filter("stays"), "id", "left_semi").groupBy(
        "id"
    )
    deduplicated = deduplicated.agg(
        *aliased_columns(whole="min_by(whole, struct(text))")
    )
    return unique_rows.union(deduplicated).select("whole.*")
