"""Tests comparing the metric-space similarity join with a brute-force all-pairs search."""

import random
from itertools import combinations

import numpy as np
import pytest

from landfall.llm import voronoi
from landfall.llm.components import connected_components
from landfall.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from landfall.llm.regions import RegionJoin
from landfall.llm.scratch import ScratchDir
from landfall.llm.shingles import Similarity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs,
    generate_words,
    with_conflicting_columns,
)


def shingles_of(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_similar_pairs(shingle_sets, threshold_percent=75):
    return {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_percent * (len(x) + len(y) - overlap)
    }


def compute_component_ids(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def make_near_duplicate_chains(seed, num_chains, chain_length, num_words):
    """Generate long chains of near-duplicates, each a small edit of an earlier text."""
    rng, texts = random.Random(seed), []
    for chain_id in range(num_chains):
        chain = [generate_words(num_words, (seed, chain_id))]
        for step in range(chain_length - 1):
            words = list(rng.choice(chain[-2:]))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = generate_words(rng.randrange(3), step)
            chain.append(words)
        texts += map(" ".join, chain)
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(spark, texts, join=RegionJoin()):
    shingle_sets = [shingles_of(text, join.similarity.words) for text in texts]
    expected = compute_component_ids(
        len(shingle_sets),
        brute_force_similar_pairs(shingle_sets, join.similarity.percent),
    )
    rows = collect_sorted_by_id(similarity_components(make_docs(spark, texts), join))
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in rows] == expected


@pytest.mark.parametrize("percent", [50, 75, 90])
def test_voronoi_partitioning_preserves_all_similar_pairs(percent):
    similarity = Similarity(percent=percent)
    texts = make_near_duplicate_chains(percent, 4, 70, 90)
    shingle_sets = [similarity.shingles(text.encode()) for text in texts]
    expected_pairs = brute_force_similar_pairs(list(map(shingles_of, texts)), percent)
    cells = voronoi.place(shingle_sets, shingle_sets[:16], similarity).cells
    assert all((cells[a] & cells[b]).any() for a, b in expected_pairs)
    partitions = list(voronoi.leaves(shingle_sets, similarity))
    candidate_pairs = {
        pair for partition in partitions for pair in combinations(partition.tolist(), 2)
    }
    assert expected_pairs <= candidate_pairs


def test_partitioning_prunes_most_comparisons():
    shingle_sets = [
        Similarity().shingles(text.encode())
        for text in make_near_duplicate_chains(75, 4, 70, 90)
    ]
    num_comparisons = sum(
        len(partition) ** 2 for partition in voronoi.leaves(shingle_sets, Similarity())
    )
    assert num_comparisons < len(shingle_sets) ** 2 / 4


def test_distances_are_exact_across_blocks_of_shingles(monkeypatch):
    monkeypatch.setattr(voronoi, "_MATRIX_CELLS", 10)
    shingle_sets = [np.arange(0, 30), np.arange(0, 40), np.arange(35, 45)]
    distances, is_similar = voronoi.compare_sets(shingle_sets, 2, Similarity())
    assert distances == pytest.approx(np.array([[0, 1 / 4], [1 / 4, 0], [1, 8 / 9]]))
    assert is_similar.tolist() == [[True, True], [True, True], [False, False]]


def test_handles_edge_case_texts_chains_threshold_ties_and_shared_passages(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME\twords  again",
        "É a",
        "é a",
        LONG_TEXT,
        LONG_TEXT[:-9] + " tail",
    ]
    texts += make_near_duplicate_chains(1, 6, 20, 45)
    for size in (1, 2, 4, 5, 11, 16, 43, 300):
        # A 3:4 shingle ratio gives a similarity of exactly 0.75; one extra misses the threshold.
        for extra in (0, 1):
            words = generate_words(4 * size + 4 + extra, (size, extra))
            texts += [" ".join(words[: 3 * size + 4]), " ".join(words)]
    passage = generate_words(40, "passage")
    texts += [" ".join(passage + generate_words(n % 14, n)) for n in range(300)]
    assert_matches_brute_force(spark, texts + [texts[-1]] * 300)


def test_splits_regions_that_exceed_task_size_limit(spark):
    rng = random.Random(3)
    overlapping_texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvw", 8)) for _ in range(300)
    ]
    join = RegionJoin(Similarity(words=1), task_sets=16)
    assert_matches_brute_force(
        spark, overlapping_texts + make_near_duplicate_chains(2, 2, 100, 30), join
    )


def test_similar_pairs_returns_all_edges_between_equivalence_classes(spark):
    texts = make_near_duplicate_chains(4, 2, 60, 70)
    shingle_sets = list(map(shingles_of, texts))
    classes_df, pairs_df = similar_pairs(
        make_docs(spark, texts), RegionJoin(task_sets=8)
    )
    class_ids = list(map(shingle_sets.index, shingle_sets))
    assert [row["class_id"] for row in collect_sorted_by_id(classes_df)] == class_ids
    expected_pairs = {
        (b, a)
        for a, b in brute_force_similar_pairs(shingle_sets)
        if {a, b} <= set(class_ids)
    }
    assert sorted(pairs_df.collect()) == sorted(expected_pairs)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    texts = ["a b", "A B", "a b", "c d", "c d", "e f", "a b", "a b", None, None]
    docs = with_conflicting_columns(
        make_docs(spark, texts, [2, 2, 3, 3, 4, 5, None, None, 6, 7])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (2, "A B"),
        (5, "e f"),
        (6, None),
        (7, None),
        (None, "a b"),
        (None, "a b"),
    ]
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 200))]
    with ScratchDir(spark, "test") as scratch:
        components_df = connected_components(
            spark.createDataFrame(edges, "id long, other long"), scratch
        )
        expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 200), 100)
        assert sorted(components_df.collect()) == sorted(expected.items())
