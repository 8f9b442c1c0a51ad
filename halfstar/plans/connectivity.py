"""Connectivity analysis of the bipartite user-movie graph, in which each rating is an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from halfstar.operators.frames import union_all
from halfstar.operators.graph import bipartite_core, component_roots
from halfstar.operators.joins import lookup
from halfstar.sources.ratings import USER_MOVIE_KEY, load_history
from halfstar.storage.scratch import materialize, tidies_up

MIN_DEGREE = 10


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users and movies. Effects are only comparable within one.

    Each user is first contracted into their rated movie with the smallest ID (``anchor``), so the
    iterations run on a movie-only graph. A component's ID is its smallest movie ID.
    """
    edges = load_history(spark, data_dir).select(*USER_MOVIE_KEY)
    anchors = materialize(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    roots = component_roots(
        lookup(edges, anchors, ["user_id"]).select("movie_id", "anchor")
    )

    members = union_all(
        [
            anchors.selectExpr(
                "'user' AS side", "user_id AS member_id", "anchor AS node"
            ),
            edges.selectExpr(
                "'movie' AS side", "movie_id AS member_id", "movie_id AS node"
            ).distinct(),
        ]
    )
    component_id = coalesce("root", "node").alias("component_id")
    members = materialize(
        lookup(members, roots, ["node"]).select("side", "member_id", component_id)
    )
    sizes = materialize(
        members.groupBy("component_id").agg(count("*").alias("component_size"))
    )
    return lookup(members, sizes, ["component_id"])


@tidies_up
def warm_core(
    spark: SparkSession, data_dir: str, min_partners: int = MIN_DEGREE
) -> DataFrame:
    """Find the k-core: the largest subgraph in which every node has degree >= ``min_partners``."""
    edges = (
        load_history(spark, data_dir)
        .selectExpr("user_id AS user", "movie_id AS movie")
        .distinct()
    )
    return bipartite_core(materialize(edges), min_partners)
