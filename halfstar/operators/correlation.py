"""Exact Pearson correlations between movies over the users who rated both.

The moments for all correlations form a sparse matrix product, which is computed in tiles. Movies
are hashed into at most ``MAX_BLOCKS`` blocks, and a tile is a pair of blocks. Users are hashed into
groups. A group's ratings for one block are packed once, in a few bytes each, into a single row (a
segment) that is replicated to the block's tiles. Each rating is therefore copied at most once per
block, regardless of data size.

An unsharded tile sees all users of its movie pairs and can filter by ``min_common`` locally, so the
number of blocks is chosen to fit each tile in one task. A tile that is still too large is sharded
by user. Its shards first emit partial pair counts, at five bytes per pair, and then compute moments
only for the candidate pairs that can qualify.

A pair with ``min_common`` shared users has at least one outside any set of ``min_common - 1`` users.
The most active (heavy) users are therefore excluded from candidate generation for the whole job,
and their ratings are added only to pairs found through other users. This avoids the quadratic cost
of a user who rated every movie.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from halfstar.operators import tile_product
from halfstar.operators.frames import union_all
from halfstar.operators.joins import (
    FactTable,
    LookupTable,
    lookup,
    materialize_if_large,
)
from halfstar.operators.tile_product import MOMENTS
from halfstar.storage.scratch import materialize, materialize_with_metrics

MAX_BLOCKS = 32
RATINGS_PER_TASK = 24_000_000
# A tile holds the ratings of two blocks, which may be several times the average size.
BLOCKS_PER_TASK = 6
# Groups are much smaller than a task so that tiles can be sharded evenly by group.
GROUPS_PER_TASK, RATINGS_PER_GROUP = 3, 2_000_000
# Memory cost of aggregating one partial pair count, relative to holding one rating.
CANDIDATE_COUNT_WEIGHT = 4
# Each heavy user takes one bit of a movie's ``busy_bits`` bitmask.
MAX_HEAVY_USERS = 31
# A variance below this fraction of the mean square is rounding error: the ratings are constant.
ZERO_VARIANCE_TOLERANCE = 1e-13


def compute_movie_correlations(
    ratings: DataFrame, min_common: int, ratings_per_task: int = RATINGS_PER_TASK
) -> DataFrame:
    """Return ``movie_a, movie_b, n_common, similarity`` for pairs with enough shared users.

    ``ratings`` must have one row per user and movie. Each pair with at least ``min_common`` shared
    users appears once, in either order, unless either movie has zero variance over those users.
    """
    user_counts = ratings.groupBy("user_id").count().orderBy(desc("count"), "user_id")
    heavy_user_ids = [
        row.user_id for row in user_counts.take(min(min_common - 1, MAX_HEAVY_USERS))
    ]
    movies, metrics = materialize_with_metrics(
        _pivot_heavy_user_ratings(ratings, heavy_user_ids).filter(
            col("support") >= min_common
        ),
        movies=F.count("*"),
        ratings=F.sum("support"),
    )
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    num_ratings = metrics["ratings"] or 0
    num_blocks = _block_count(metrics["movies"], num_ratings, ratings_per_task, cores)
    group_size = min(ratings_per_task / GROUPS_PER_TASK, RATINGS_PER_GROUP)
    num_groups = max(math.ceil(num_ratings / group_size), cores)

    regular_ratings = ratings.filter(~col("user_id").isin(heavy_user_ids))
    regular_ratings = lookup(
        regular_ratings, movies.select("movie_id", "busy_bits"), ["movie_id"], "inner"
    )
    routed = _replicate_to_tiles(
        materialize(_pack_segments(regular_ratings, num_blocks, num_groups)), num_blocks
    )
    shards_by_tile = [1] * num_blocks**2
    buckets_by_tile = [0] * num_blocks**2
    for tile, *counts in (
        _find_oversized_tiles(routed, ratings_per_task)
        if num_ratings > ratings_per_task
        else ()
    ):
        shards_by_tile[tile], buckets_by_tile[tile] = counts
    moments = _multiply(
        routed.withColumn("ballots", _lookup_by_tile(buckets_by_tile)),
        shards_by_tile,
        min_common,
    )
    if any(buckets_by_tile):
        sums = [F.sum(name).alias(name) for name in MOMENTS]
        moments = moments.groupBy("movie_a", "movie_b", "n_busy").agg(*sums)
    qualifying_pairs = materialize(
        moments.filter(col("n") + col("n_busy") >= min_common)
    )
    return _compute_pearson(
        _add_heavy_user_moments(qualifying_pairs, movies, len(heavy_user_ids))
    )


def _block_count(movies: int, ratings: int, ratings_per_task: int, cores: int) -> int:
    """Choose enough blocks for either a tile's ratings or all its movie pairs to fit in a task."""
    blocks_for_memory = min(
        BLOCKS_PER_TASK * ratings / ratings_per_task,
        movies / math.sqrt(ratings_per_task),
    )
    blocks_for_parallelism = math.isqrt(2 * cores) + 1
    return min(max(math.ceil(blocks_for_memory), blocks_for_parallelism), MAX_BLOCKS)


def _pivot_heavy_user_ratings(
    ratings: DataFrame, heavy_user_ids: list[int]
) -> DataFrame:
    """Return each movie's ``support``, heavy-user ratings (null if unrated) and presence bitmask."""
    user_filters = [col("user_id") == user_id for user_id in heavy_user_ids]
    bits = [when(is_user, 1 << slot) for slot, is_user in enumerate(user_filters)]
    return (
        ratings.groupBy("movie_id")
        .agg(
            F.count("*").alias("support"),
            array(
                *[F.max(when(is_user, col("rating"))) for is_user in user_filters]
            ).alias("busy"),
            bit_or(coalesce(*bits, lit(0))).alias("busy_bits"),
        )
        .withColumn("busy", col("busy").cast("array<double>"))
    )


def _pack_segments(ratings: DataFrame, num_blocks: int, num_groups: int) -> DataFrame:
    """Pack ratings into one row per ``group`` and ``block``; ``partners`` lists the group's blocks."""

    def hash_bucket(column: str, num_buckets: int) -> Column:
        return pmod(xxhash64(column), lit(num_buckets)).cast("int")

    partitioned_df = ratings.withColumn(
        "group", hash_bucket("user_id", num_groups)
    ).repartitionById(num_groups, "group")
    by_group = partitioned_df.withColumn(
        "block", hash_bucket("movie_id", num_blocks)
    ).groupBy("group")
    return by_group.applyInArrow(
        tile_product.packed_segments, tile_product.SEGMENTS_SCHEMA
    )


def _replicate_to_tiles(segments: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each segment to every ``tile`` in which it can contribute to a movie pair."""
    block, partner = col("block"), col("partner")
    exploded_df = segments.withColumn("partner", explode("partners"))
    return exploded_df.filter(
        (block != partner) | (col("squares") > col("length"))
    ).select(
        (least(block, partner) * num_blocks + greatest(block, partner)).alias("tile"),
        (block <= partner).alias("is_left"),
        "group",
        "length",
        "squares",
        "packed",
    )


def _find_oversized_tiles(
    routed: DataFrame, ratings_per_task: int
) -> list[tuple[int, int, int]]:
    """Return (tile, number of shards, number of pair-count buckets) for tiles too big for a task."""
    num_shards = ceil(F.sum("length") / ratings_per_task).alias("shards")
    max_pairs = F.sum("squares") / 2
    tile_sizes = routed.groupBy("tile").agg(
        num_shards, ceil(CANDIDATE_COUNT_WEIGHT * max_pairs / ratings_per_task)
    )
    return tile_sizes.filter("shards > 1").collect()


def _lookup_by_tile(values: list[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})[tile]")


def _multiply(
    routed: DataFrame, shards_by_tile: list[int], min_common: int
) -> DataFrame:
    def group_by_shard(df: DataFrame, num_partitions: int) -> GroupedData:
        return df.repartition(num_partitions, "tile", "shard").groupBy("tile", "shard")

    shard = pmod("group", _lookup_by_tile(shards_by_tile)).cast("long")
    sharded_df = routed.withColumns({"shard": shard, "min_common": lit(min_common)})
    if num_counting_shards := sum(count for count in shards_by_tile if count > 1):
        partial_counts = group_by_shard(
            sharded_df.filter("ballots > 0"), num_counting_shards
        ).applyInArrow(tile_product.tile_votes, tile_product.PARTIAL_COUNTS_SCHEMA)
        candidates = partial_counts.groupBy("tile", "ballot").applyInArrow(
            tile_product.elected, tile_product.CANDIDATES_SCHEMA
        )
        sharded_df = union_all([sharded_df, candidates])
    tiles = group_by_shard(sharded_df, sum(shards_by_tile))
    return tiles.applyInArrow(tile_product.tile_moments, tile_product.MOMENTS_SCHEMA)


def _add_heavy_user_moments(
    moments: DataFrame, movies: DataFrame, num_heavy_users: int
) -> DataFrame:
    """Update each pair's moments with the ratings of the heavy users who rated both movies."""
    heavy_ratings = materialize_if_large(
        movies.filter("busy_bits != 0").select("movie_id", "busy")
    )
    lookups = [
        LookupTable(
            heavy_ratings.toDF(f"movie_{suffix}", f"busy_{suffix}"), [f"movie_{suffix}"]
        )
        for suffix in "ab"
    ]
    totals = {name: col(name) for name in MOMENTS}
    for slot in range(num_heavy_users):
        x = col("busy_a")[slot]
        y = col("busy_b")[slot]
        for name, increment in zip(MOMENTS, (1, x, y, x * x, y * y, x * y)):
            totals[name] += when((x * y).isNotNull(), increment).otherwise(0)
    return FactTable(moments).join(*lookups).withColumns(totals)


def _compute_pearson(moments: DataFrame) -> DataFrame:
    n, x, y, xx, yy, xy = (col(name) for name in MOMENTS)
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    has_variance = (scaled_var_x > ZERO_VARIANCE_TOLERANCE * n * xx) & (
        scaled_var_y > ZERO_VARIANCE_TOLERANCE * n * yy
    )
    similarity = try_divide(n * xy - x * y, sqrt(scaled_var_x * scaled_var_y))
    return moments.filter(has_variance).select(
        "movie_a", "movie_b", n.alias("n_common"), similarity.alias("similarity")
    )
