"""Similarity self-join within regions of shingle sets, splitting each until its parts fit in a task.

A large region is partitioned into Voronoi cells in parallel: each task receives a slice of its
members and all of its pivots. If that saves too little work, the region is split into blocks
instead, and each pair of blocks becomes a small region. Members already connected through the
pivots form a component (the ``clan`` column), whose blocks need not be compared with each other.
Even a very large group of near-duplicates therefore takes only linear time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.functions.sql import Sql, aliased_columns
from landfall.llm.batches import Columns, map_batches
from landfall.llm.scratch import ScratchDir
from landfall.llm.shingles import Similarity
from landfall.llm.voronoi import (
    WORTHWHILE,
    compare_sets,
    label_components,
    leaves,
    place,
)
from landfall.operators.joins import lookup_join

_NUM_PIVOTS = 32
_LINKS_PER_BATCH = 10_000
_MEMBER_COLUMNS = ["id", "key", "weight", "shingles"]
_ASSIGNMENT_SCHEMA = (
    "region bigint, id bigint, key bigint, weight bigint, shingles array<bigint>, "
    "cell bigint, at_home boolean, clan bigint"
)


def _extract_shingle_sets(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    return [
        shingles.values.to_numpy()
        for batch in batches
        for shingles in batch["shingles"]
    ]


def _assign_slice_to_cells(
    members: pa.Table, pivots: pa.Table, similarity: Similarity, every_link: bool
) -> pa.Table:
    pivots = pivots.sort_by("draw")
    assignment = place(
        _extract_shingle_sets(members.to_batches()),
        _extract_shingle_sets(pivots.to_batches()),
        similarity,
    )
    rows, cells = np.nonzero(assignment.cells)
    components = pa.array(
        assignment.clan[rows], mask=(assignment.clan[rows] < 0) | every_link
    )
    return (
        members.select(["region", *_MEMBER_COLUMNS])
        .take(rows)
        .append_column("cell", pa.array(cells))
        .append_column("at_home", pa.array(assignment.home[rows] == cells))
        .append_column("clan", pivots["id"].take(components))
    )


def _join_in_task(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, every_link: bool
) -> Iterator[Columns]:
    """Yield the links within each region. The input must be sorted by region and id."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["region"].to_pylist(),
            batch["id"].to_pylist(),
            _extract_shingle_sets([batch]),
        )
    )
    links: list[list[int]] = []
    for _, members in groupby(rows, itemgetter(0)):
        _, ids, sets = zip(*members, strict=True)
        for leaf in leaves(sets, similarity):
            _, adjacency = compare_sets([sets[i] for i in leaf], len(leaf), similarity)
            if not every_link:
                adjacency = label_components(adjacency)[:, None] == np.arange(len(leaf))
            links += np.array(ids)[leaf[np.argwhere(np.tril(adjacency, -1))]].tolist()
        if len(links) >= _LINKS_PER_BATCH:
            yield list(zip(*links, strict=True))
            links = []
    if links:
        yield list(zip(*links, strict=True))


def with_region_load(members: DataFrame) -> DataFrame:
    """Add ``load``, the total weight of each member's region, and drop single-member regions."""
    loads = members.groupBy("region").agg(
        *aliased_columns(load="sum(weight)", members="count(*)")
    )
    return lookup_join(
        members, loads.filter("members > 1").drop("members"), ["region"], "inner"
    )


def _estimate_remaining_work(assignments: DataFrame, *keys: str) -> DataFrame:
    """Return each group's ``load``, largest component and ``work`` for pairs not within that component."""
    component_loads = assignments.groupBy(*keys, "clan").agg(
        *aliased_columns(load="sum(weight)")
    )
    largest_expr = "max(struct(load, clan)) FILTER (WHERE clan IS NOT NULL)"
    return (
        component_loads.groupBy(*keys)
        .agg(*aliased_columns(load="sum(load)", largest=largest_expr))
        .selectExpr(
            *keys,
            "load",
            "largest.clan AS main_clan",
            "nvl(largest.load, 0) AS main_load",
        )
        .selectExpr("*", "double(load - main_load) * (load + main_load) AS work")
    )


@dataclass(frozen=True)
class RegionJoin:
    """A configurable similarity self-join within regions.

    Attributes:
        every_link: Return all linked pairs, rather than just enough to preserve connected components.
        task_sets, task_shingles: Size limits for a region that is joined in a single task.
    """

    similarity: Similarity = Similarity()
    every_link: bool = False
    task_sets: int = 256
    task_shingles: int = 2**20

    def weight(self, size: Sql) -> Sql:
        """Return a set's contribution to its region's load, capped so at least four sets fit in a task."""
        min_weight = self.task_shingles // self.task_sets
        max_weight = self.task_shingles // 4
        return f"bigint(least(greatest({size}, {min_weight}), {max_weight}))"

    def links(self, members: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return linked pairs as ``id`` and ``other``, possibly with duplicates.

        ``members`` must have columns ``region``, ``load``, ``id``, ``key``, ``weight`` and ``shingles``.
        """
        small_region_dfs, link_dfs = [], []
        while True:
            members = scratch.keep(members)
            small_region_dfs.append(
                members.filter(f"load <= {self.task_shingles}").select(
                    "region", *_MEMBER_COLUMNS
                )
            )
            large_regions = members.filter(f"load > {self.task_shingles}")
            if not large_regions.count():
                break
            assignments = scratch.keep(self._placed(large_regions))
            link_dfs.append(
                assignments.filter("at_home AND clan != id").selectExpr(
                    "id", "clan AS other"
                )
            )
            assignments = assignments.join(
                scratch.keep(self._decisions(assignments)), "region"
            )
            small_region_dfs.append(
                self._block_pairs(
                    assignments.filter("at_home AND NOT divide AND work > 0")
                )
            )
            cells = assignments.filter("divide").selectExpr(
                "xxhash64(region, cell) AS region", *_MEMBER_COLUMNS
            )
            members = with_region_load(cells)

        small_regions = reduce(DataFrame.union, small_region_dfs).select(
            "region", "id", "shingles"
        )
        small_regions = small_regions.repartition("region").sortWithinPartitions(
            "region", "id"
        )
        join_partition = partial(
            _join_in_task, similarity=self.similarity, every_link=self.every_link
        )
        link_dfs.append(
            map_batches(small_regions, "id bigint, other bigint", join_partition)
        )
        return reduce(DataFrame.union, link_dfs)

    def _placed(self, large_regions: DataFrame) -> DataFrame:
        """Assign members to Voronoi cells, returning one row per member and assigned cell."""
        large_regions = large_regions.selectExpr(
            "*", f"ceil(load / {self.task_shingles}) AS slices"
        )
        pivot_bucket = aliased_columns(
            draw=f"pmod(xxhash64(key, region), {_NUM_PIVOTS})"
        )
        pivots = (
            large_regions.groupBy("region", "slices", *pivot_bucket)
            .agg(
                *aliased_columns(
                    pivot="min_by(struct(id, shingles), xxhash64(region, key))"
                )
            )
            .selectExpr(
                "region",
                "explode(sequence(0L, slices - 1)) AS slice",
                "draw",
                "pivot.*",
            )
        )
        members = large_regions.selectExpr(
            "region", "pmod(key, slices) AS slice", *_MEMBER_COLUMNS
        )
        slices = members.groupBy("region", "slice").cogroup(
            pivots.groupBy("region", "slice")
        )
        options = self.similarity, self.every_link
        return slices.applyInArrow(
            lambda left, right: _assign_slice_to_cells(left, right, *options),
            _ASSIGNMENT_SCHEMA,
        )

    @staticmethod
    def _decisions(assignments: DataFrame) -> DataFrame:
        """Return a ``divide`` flag per region, true if splitting it into cells saves enough work."""
        cell_costs = _estimate_remaining_work(assignments, "region", "cell")
        split_costs = cell_costs.groupBy("region").agg(
            *aliased_columns(divided_work="sum(work)")
        )
        region_costs = _estimate_remaining_work(
            assignments.filter("at_home"), "region"
        ).join(split_costs, "region")
        return region_costs.selectExpr(
            "*", f"divided_work < {WORTHWHILE} * work AS divide"
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Create a region per pair of blocks. Blocks of the largest component are numbered last."""
        block_load = self.task_shingles // 2
        return (
            members.selectExpr(
                "*",
                "(clan = main_clan) IS TRUE AS in_main",
                f"ceil((load - main_load) / {block_load}) AS outside",
                f"ceil(main_load / {block_load}) AS inside",
            )
            .selectExpr(
                "*",
                "IF(in_main, outside + pmod(key, inside), pmod(key, outside)) AS block",
                "explode(sequence(0L, outside + IF(in_main, 0, inside) - 1)) AS partner",
            )
            .selectExpr(
                "xxhash64(region, least(block, partner), greatest(block, partner)) AS region",
                *_MEMBER_COLUMNS,
            )
        )
