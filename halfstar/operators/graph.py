"""Connected components and k-cores of large graphs, computed with iterative joins.

Each iteration is materialized, so query plans don't grow and losing an executor recomputes at most
one step. No step collects a node's adjacency list, so a hub with most of the edges costs no more
than other nodes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, least, lit

from halfstar.operators.frames import piece_count, union_all
from halfstar.operators.joins import FactTable, LookupTable, lookup
from halfstar.operators.peeling import peel_block
from halfstar.session import map_concurrently
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
    tidies_up,
)

MIN_BLOCK_EDGES = 200_000
MAX_BLOCK_EDGES = 2_000_000


@tidies_up
def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest in its component.

    Nodes whose only edge is a self-loop are excluded. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shorten
    paths geometrically and never increase the edge count.
    """
    src, dst = (col(name) for name in edges.columns)
    current_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    current_edges = materialize(current_edges.distinct())
    while True:
        nodes, metrics = materialize_with_metrics(
            _summarize_neighbourhoods(current_edges), left=count_if("unfinished")
        )
        if metrics["left"] == 0:
            return nodes.select("node", "root")
        large_star_edges = materialize(_large_star(current_edges, nodes))
        drop_scratch_tables(current_edges, nodes)
        current_edges = materialize(_small_star(large_star_edges).distinct())
        drop_scratch_tables(large_star_edges)


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and flag nodes not yet in a star."""
    children = edges.selectExpr("high AS node", "low AS root", "true AS is_child")
    parents = edges.selectExpr("low AS node", "low AS root", "false AS is_child")
    # In a converged star, a node with a smaller neighbour has no other neighbour.
    is_unfinished = bool_or("is_child") & (count("*") > 1)
    by_node = children.union(parents).groupBy("node")
    return by_node.agg(F.min("root").alias("root"), is_unfinished.alias("unfinished"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, nodes.selectExpr("node AS low", "root"), ["low"])
    return joined.selectExpr("high", "root AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


@tidies_up
def bipartite_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Find the k-core: the largest subgraph in which every degree is at least ``min_degree``.

    ``edges`` holds distinct pairs in two columns whose names become the ``side`` values. Returns
    ``side, member_id, n_in_core, n_overall``. Each iteration computes the global degrees, then
    peels each block of edges locally as far as possible. Only the remaining edges are passed to
    the next iteration.
    """
    spark, sides = edges.sparkSession, edges.columns
    remaining_edges, initial_degrees = edges, None
    while True:
        results = map_concurrently(
            spark, partial(_compute_degrees, remaining_edges), sides
        )
        degrees = {side: degrees_df for side, (degrees_df, _) in results.items()}
        side_metrics = [metrics for _, metrics in results.values()]
        initial_degrees = initial_degrees or degrees
        if all(
            metrics["least"] is None or metrics["least"] >= min_degree
            for metrics in side_metrics
        ):
            break
        num_blocks = piece_count(
            spark, side_metrics[0]["edges"], MIN_BLOCK_EDGES, MAX_BLOCK_EDGES
        )
        with_degrees = FactTable(remaining_edges).join(
            *[LookupTable(degrees[side], [side]) for side in sides]
        )
        partitioned = with_degrees.repartitionByRange(num_blocks, *sides)
        peeled = materialize(
            partitioned.mapInArrow(partial(peel_block, min_degree), edges.schema)
        )
        if remaining_edges is not edges:
            drop_scratch_tables(remaining_edges, *degrees.values())
        remaining_edges = peeled
    return union_all(
        degrees[side]
        .toDF("member_id", "n_in_core")
        .join(initial_degrees[side].toDF("member_id", "n_overall"), "member_id")
        .select(lit(side).alias("side"), "*")
        for side in sides
    )


def _compute_degrees(edges: DataFrame, side: str) -> tuple[DataFrame, dict]:
    """Return one side's node degrees, with metrics ``least`` (min degree) and ``edges`` (count)."""
    degree_col = f"{side}_degree"
    degrees = edges.groupBy(side).agg(count("*").alias(degree_col))
    return materialize_with_metrics(
        degrees, least=F.min(degree_col), edges=F.sum(degree_col)
    )
