"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and path lengths shrink geometrically with each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import ScratchResult, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its component, given a two-column integer edge list.

    Returns ``node`` and ``component`` for every node except the minimum of each component.
    """
    node_cols = edge_list.columns
    directed = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = _materialize_edges(directed.filter("high <> low").distinct())
    steps = (_large_star, _small_star)
    unchanged_steps = 0
    while edges.count and unchanged_steps < len(steps):
        next_edges = _materialize_edges(steps[0](edges.rows))
        # Steps only merge edges or lower endpoint ids, so an equal count and sum imply no change.
        unchanged = (next_edges.count, next_edges.figures) == (
            edges.count,
            edges.figures,
        )
        unchanged_steps = unchanged_steps + 1 if unchanged else 0
        edges.discard()
        edges, steps = next_edges, steps[::-1]
    return edges.rows.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> ScratchResult:
    return materialize(edges, ends=F.expr("sum(CAST(high AS decimal(20)) + low)"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it is lower."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
