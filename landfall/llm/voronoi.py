"""Voronoi partitioning of shingle sets under the Jaccard distance, which is a metric.

A set's primary cell is that of its nearest pivot, or a final outlier cell if no pivot is within
twice the link radius r. Let x have its primary cell at pivot p and be linked to y, whose nearest
pivot is q. By the triangle inequality, d(y, p) <= d(x, p) + r, which is at most 3r and at most
d(y, q) + 2r. Replicating y into each earlier cell whose pivot is within that bound therefore
guarantees that every linked pair shares a cell.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import lengths_to_offsets, parent_indices, run_start_mask
from landfall.llm.shingles import Similarity

Sets = Sequence[np.ndarray]

# Split only if at most this fraction of the pairwise comparisons remains.
WORTHWHILE = 0.75

_LEAF_SETS = 8
_PIVOTS = 8
_MATRIX_CELLS = 2**22
# Floating-point tolerance for replication bounds. Links are decided with exact integer arithmetic.
_SLACK = 1e-9


def _intersection_sizes(sets: Sets, first: int) -> np.ndarray:
    """Return the size of the intersection of each set with each of ``sets[:first]``."""
    sizes = list(map(len, sets))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = parent_indices(lengths_to_offsets(sizes))[order]
    starts = np.flatnonzero(run_start_mask(shingles[order]))
    doc_freqs = np.diff(starts, append=len(order))
    is_shared = (doc_freqs > 1) & (set_ids[starts] < first)
    set_ids = set_ids[np.repeat(is_shared, doc_freqs)]
    offsets = lengths_to_offsets(doc_freqs[is_shared])

    intersection_sizes = np.zeros((len(sets), first), np.int64)
    block_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(offsets) - 1, block_size):
        block = offsets[start : start + block_size + 1]
        incidence = np.zeros((len(block) - 1, len(sets)), np.float32)
        incidence[parent_indices(block), set_ids[block[0] : block[-1]]] = 1
        intersection_sizes += (incidence.T @ incidence[:, :first]).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes[:first])
    return intersection_sizes


def compare_sets(
    sets: Sets, first: int, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard distance and adjacency matrices between ``sets`` and ``sets[:first]``."""
    sizes = np.array(list(map(len, sets)))
    intersection_sizes = _intersection_sizes(sets, first)
    union_sizes = sizes[:, None] + sizes[:first] - intersection_sizes
    return (
        1 - intersection_sizes / union_sizes,
        100 * intersection_sizes >= similarity.percent * union_sizes,
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component.

    ``adjacency`` must be symmetric and reflexive.
    """
    labels = adjacency.argmax(axis=1)
    while True:
        new_labels = labels[np.where(adjacency, labels, len(labels)).min(axis=1)]
        if (new_labels == labels).all():
            return labels
        labels = new_labels


@dataclass(frozen=True)
class CellAssignment:
    """An assignment of sets to Voronoi cells.

    Attributes:
        home: The primary cell of each set.
        cells: A set-by-cell membership mask, covering primary cells and replicas.
        clan: A pivot known to be in the same connected component as the set, or -1.
    """

    home: np.ndarray
    cells: np.ndarray
    clan: np.ndarray


def place(sets: Sets, pivots: Sets, similarity: Similarity) -> CellAssignment:
    """Assign sets to cells. A pivot too close to an earlier one to separate the sets gets no cell."""
    n_pivots, radius = len(pivots), similarity.radius
    distances, adjacency = compare_sets([*pivots, *sets], n_pivots, similarity)
    centres: list[int] = []
    for pivot in range(n_pivots):
        if (distances[pivot, centres] > 2 * radius).all():
            centres.append(pivot)

    cell_distances = np.column_stack(
        [distances[n_pivots:, centres], np.full(len(sets), 2 * radius)]
    )
    primary_cells = cell_distances.argmin(axis=1, keepdims=True)
    cell_ids = np.arange(len(centres) + 1)
    bounds = (
        np.minimum(cell_distances.min(axis=1, keepdims=True) + 2 * radius, 3 * radius)
        + _SLACK
    )
    components = label_components(adjacency[:n_pivots])[
        adjacency[n_pivots:].argmax(axis=1)
    ]
    return CellAssignment(
        primary_cells[:, 0],
        (cell_ids == primary_cells)
        | (cell_ids < primary_cells) & (cell_distances <= bounds),
        np.where(adjacency[n_pivots:].any(axis=1), components, -1),
    )


def leaves(sets: Sets, similarity: Similarity) -> Iterator[np.ndarray]:
    """Recursively partition sets while that saves enough comparisons, yielding each leaf's indices.

    Every linked pair shares at least one leaf.
    """
    stack = [np.arange(len(sets))]
    while stack:
        members = stack.pop()
        if len(members) > _LEAF_SETS:
            member_sets = [sets[i] for i in members]
            cells = place(
                member_sets, member_sets[:: -(-len(member_sets) // _PIVOTS)], similarity
            ).cells
            if (cells.sum(axis=0) ** 2).sum() <= WORTHWHILE * len(members) ** 2:
                stack += [members[mask] for mask in cells.T]
                continue
        if len(members) > 1:
            yield members
