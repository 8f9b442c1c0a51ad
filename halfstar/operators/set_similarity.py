"""Jaccard similarity self-join of users' movie sets, by prefix filtering on pairs of rare movies.

Each set is sorted rarest movie first. If two sets share m movies, the first j of those lie within
each set's first size - m + j positions (Xiao et al., "Efficient Similarity Joins", 2008). Movies are
hashed into c classes, so the first c + 2 shared movies form at least two same-class pairs. These
pairs are the join keys: they are far more selective than single movies, and their number is linear
in the set size because c grows with it. The same algorithm handles every set size and has no false
negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from halfstar.operators.joins import FactTable, LookupTable, lookup
from halfstar.operators.ordering import add_running_total
from halfstar.storage.scratch import materialize

MOVIES_PER_CLASS = 8
MIN_SHARED_KEYS = 2
MOVIES_PER_PIECE = 4096
ROUNDING_TOLERANCE = 1e-6


def find_similar_sets(pairs: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return ``user_a, user_b, n_common, jaccard`` for pairs with ``jaccard >= threshold``.

    ``pairs`` holds distinct ``user_id, movie_id`` rows. Only users with at least ``min_size`` movies
    are compared. Identical sets are deduplicated before the search.
    """
    if min_size * (threshold - 1 / MOVIES_PER_CLASS) <= MIN_SHARED_KEYS:
        raise ValueError(
            "sets this small may share too few movies to be found at this threshold"
        )
    digest = struct(*[bit_xor(xxhash64(lit(seed), "movie_id")) for seed in (1, 2)])
    users = pairs.groupBy("user_id").agg(
        count("*").alias("size"), digest.alias("digest")
    )
    users = materialize(users.filter(col("size") >= min_size))
    representatives = materialize(
        users.groupBy("size", "digest").agg(F.min("user_id").alias("leader"))
    )
    members = materialize(
        lookup(users, representatives, ["size", "digest"]).drop("digest")
    )

    set_sizes = representatives.selectExpr("leader AS user_id", "size")
    sets = materialize(lookup(pairs, set_sizes, ["user_id"], "inner"))
    matches = _verify_candidates(
        materialize(generate_candidate_pairs(sets, threshold)), sets, threshold
    )
    exact_matches = members.filter("user_id != leader").selectExpr(
        "leader a", "leader b", "size", "1D"
    )
    expanded = FactTable(materialize(matches.union(exact_matches.distinct()))).join(
        *[
            LookupTable(
                members.selectExpr(f"leader {side}", f"user_id user_{side}"),
                [side],
                "inner",
            )
            for side in "ab"
        ]
    )
    return expanded.filter("a != b OR user_a < user_b").selectExpr(
        "least(user_a, user_b) user_a",
        "greatest(user_a, user_b) user_b",
        "n_common",
        "jaccard",
    )


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate user pairs ``a, b`` and their set sizes from ``user_id, size, movie_id``.

    ``a`` has the smaller set. Its ``tier``, a power of two, determines the number of hash classes.
    """

    def prefix_length(other_size: Column, size_col: str = "size") -> Column:
        min_overlap = (col(size_col) + other_size) * threshold / (1 + threshold)
        return (
            col(size_col)
            - ceil(min_overlap - ROUNDING_TOLERANCE)
            + num_classes
            + MIN_SHARED_KEYS
        )

    num_classes = ceil(col("tier") / MOVIES_PER_CLASS)
    min_match_size = ceil(col("size") * threshold - ROUNDING_TOLERANCE)
    tier_exponents = sequence(_floor_log2(min_match_size), _floor_log2(col("size")))
    tiered = _rank_by_rarity(sets).withColumn("tier", explode(tier_exponents))
    tiered = tiered.withColumn("tier", expr("shiftleft(1L, tier)"))
    prefixes = tiered.filter(
        col("place") <= prefix_length(greatest(min_match_size, "tier"))
    )
    by_class = prefixes.groupBy(
        "user_id", "size", "tier", pmod(F.hash("movie_id"), num_classes)
    )
    movie_lists = by_class.agg(
        expr("array_sort(collect_list(struct(place, movie_id))) AS movies")
    )
    signatures = (
        materialize(movie_lists.select("user_id", "size", "tier", "movies"))
        .select("*", posexplode("movies").alias("before", "second"))
        .withColumn("first", explode(F.slice("movies", 1, col("before"))))
        .withColumn("key", xxhash64("tier", "first.movie_id", "second.movie_id"))
        .select("key", "user_id", "size", "second.place", "tier")
    )

    is_smaller_side = (col("size") < 2 * col("tier")) & (
        col("place") <= prefix_length(col("size"))
    )
    smaller = (
        signatures.filter(is_smaller_side)
        .drop("tier")
        .toDF("key", "a", "size_a", "place_a")
    )
    larger = signatures.toDF("key", "b", "size_b", "place_b", "tier")
    key_matches = lookup(larger, materialize(smaller), ["key"], "inner").filter(
        expr("size_a < size_b OR size_a = size_b AND a < b")
        & (col("size_a") / col("size_b") >= threshold)
        & (col("place_a") <= prefix_length(col("size_b"), "size_a"))
        & (col("place_b") <= prefix_length(col("size_a"), "size_b"))
    )
    match_counts = key_matches.groupBy("a", "b", "size_a", "size_b", "tier").count()
    return match_counts.filter(col("count") >= MIN_SHARED_KEYS).drop("count")


def _rank_by_rarity(sets: DataFrame) -> DataFrame:
    """Add ``place``, each movie's 1-based rank in its set, rarest first.

    A very large set is sorted across several tasks.
    """
    with_counts = lookup(
        sets, materialize(sets.groupBy("movie_id").count()), ["movie_id"]
    )
    numbered, _ = add_running_total(
        with_counts, ["user_id", "count", "movie_id"], lit(1), "number"
    )
    numbered = materialize(numbered.drop("count"))
    offsets = materialize(
        numbered.groupBy("user_id").agg(F.min("number").alias("start"))
    )
    return lookup(numbered, offsets, ["user_id"]).withColumn(
        "place", expr("number - start + 1")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least ``threshold``.

    Large sets are intersected in chunks; the pair's tier determines the number of chunks.
    """
    num_chunks = ceil(col("tier") / MOVIES_PER_PIECE)
    candidate_users = materialize(
        candidates.selectExpr("explode(array(a, b)) user_id", "tier").distinct()
    )
    chunk_id = pmod(xxhash64("movie_id"), num_chunks).alias("piece")
    by_chunk = lookup(sets, candidate_users, ["user_id"], "inner").groupBy(
        "user_id", "tier", chunk_id
    )
    movie_lists = materialize(by_chunk.agg(collect_list("movie_id").alias("movies")))

    def build_lookup(user_col: str) -> LookupTable:
        keys = [user_col, "tier", "piece"]
        return LookupTable(movie_lists.toDF(*keys, f"movies_{user_col}"), keys, "inner")

    candidate_chunks = FactTable(
        candidates.withColumn("piece", explode(sequence(lit(0), num_chunks - 1)))
    )
    overlaps = (
        candidate_chunks.join(build_lookup("a"), build_lookup("b"))
        .groupBy(*candidates.columns)
        .agg(expr("sum(size(array_intersect(movies_a, movies_b))) AS n_common"))
    )
    jaccard = expr("n_common / (size_a + size_b - n_common) AS jaccard")
    return overlaps.select("a", "b", "n_common", jaccard).filter(
        col("jaccard") >= threshold
    )


def _floor_log2(value: Column) -> Column:
    return length(F.bin(value)) - 1
