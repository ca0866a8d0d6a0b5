"""Connected components using the small-star/large-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join, so Spark can use partial aggregation and skew-join
splitting for high-degree nodes. The number of iterations is logarithmic in the longest path.
"""

from pyspark.sql import DataFrame

from landfall.functions.sql import aliased_columns
from landfall.llm.scratch import ScratchDir
from landfall.operators.joins import lookup_join


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_columns(least="min(low)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("low", "least"), ["low"])
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    nodes = endpoints.groupBy("node").agg(
        *aliased_columns(is_high="max(is_high)", degree="count(*)")
    )
    return not nodes.filter("is_high = 1 AND degree > 1").count()


def connected_components(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``id`` to its ``component_id``, the minimum id in its component.

    ``pairs`` has columns ``id`` and ``other``. Edges are undirected and may be duplicated.
    """
    edges = pairs.filter("id != other")
    edges = edges.selectExpr("greatest(id, other) AS high", "least(id, other) AS low")
    edges = scratch.keep(edges)
    while True:
        edges = scratch.keep(_large_star(_small_star(edges)).distinct())
        if _is_star_forest(edges):
            return edges.toDF("id", "component_id")
