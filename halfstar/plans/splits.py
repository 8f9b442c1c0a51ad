"""Nested holdout splits and cross-validation folds for model fitting, tuning and evaluation.

By default, 10% of the ratings are held out for final validation. The remaining working set is
split again into a test set (10%) and a train set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from halfstar.functions.ratings import MAX_RATING, MIN_RATING
from halfstar.models.effects import EffectModel, fit_model
from halfstar.models.tuning import NUM_FOLDS, LAMBDA_GRID
from halfstar.operators.frames import union_all
from halfstar.operators.joins import FactTable, LookupTable, lookup
from halfstar.operators.sampling import (
    SamplingSpec,
    assign_folds,
    flag_holdout,
    flag_cold_start,
    holdout_size,
    rank_in_strata,
)
from halfstar.session import map_concurrently
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import (
    FEATURE_COLUMNS,
    USER_MOVIE_KEY,
    PREPARED_COLUMNS,
    RATING_COLUMNS,
    load_history,
    load_messages,
    extract_movie_features,
    prepare_with_features,
    with_features,
    with_rating_year,
)
from halfstar.storage.scratch import materialize, resolve_output_folder, tidies_up
from halfstar.storage.tables import write_tables

DEFAULT_SEED = 1
HOLDOUT_PERCENT = 10
HOLDOUT_SHARE = Fraction(HOLDOUT_PERCENT, 100)
SEEN_FLAG_KEYS = {
    "user_seen": ("user_id",),
    "movie_seen": ("movie_id",),
    "pair_seen": USER_MOVIE_KEY,
}


@dataclass(frozen=True)
class Settings:
    """Settings for holdout sampling, fold assignment and the lambda search grid."""

    seed: int = DEFAULT_SEED
    holdout_percent: int = HOLDOUT_PERCENT
    n_folds: int = NUM_FOLDS
    lambdas: Sequence[float] = LAMBDA_GRID


DEFAULT_SETTINGS = Settings()


def build_rating_sampling_spec(salt: str, seed: int = DEFAULT_SEED) -> SamplingSpec:
    """Build the spec for a seeded random ordering of ratings, stratified by rating value."""
    return SamplingSpec(
        "rating", (*USER_MOVIE_KEY, "rated_at"), salt, seed, (MIN_RATING, MAX_RATING)
    )


def split_validation(
    ratings: DataFrame,
    seed: int = DEFAULT_SEED,
    fraction: Fraction = HOLDOUT_SHARE,
    later: Sequence[SamplingSpec] = (),
) -> DataFrame:
    """Add the ``subset`` label ('working' or 'validation') and the ``returned`` flag.

    A sampled rating whose user or movie has no rating outside the holdout is a cold start that
    cannot be predicted reliably, so it is returned to the working set. No rows are dropped.
    The sampling specs in ``later`` are prepared in the same pass.
    """
    flagged = flag_cold_start(
        flag_holdout(
            ratings, build_rating_sampling_spec("outer", seed), fraction, later
        ),
        USER_MOVIE_KEY,
    )
    subset_label = when(col("held_out") & ~col("cold"), "validation").otherwise(
        "working"
    )
    return flagged.withColumns({"subset": subset_label, "returned": col("cold")}).drop(
        "held_out", "cold"
    )


def split_train_test(
    working_set: DataFrame, seed: int = DEFAULT_SEED, fraction: Fraction = HOLDOUT_SHARE
) -> DataFrame:
    """Add ``subset``: 'train', 'test', or 'dropped' if a holdout user or movie is not in train."""
    return _with_test_subsets(
        flag_holdout(working_set, build_rating_sampling_spec("inner", seed), fraction)
    )


def _with_test_subsets(flagged: DataFrame) -> DataFrame:
    subset_label = (
        when(~col("held_out"), "train").when(col("cold"), "dropped").otherwise("test")
    )
    return (
        flag_cold_start(flagged, USER_MOVIE_KEY)
        .withColumn("subset", subset_label)
        .drop("held_out", "cold")
    )


def build_nested_splits(
    ratings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return the validation split and its nested train/test split from one materialized copy."""
    outer_split, flagged_working_set = _sample_nested_holdouts(ratings, settings)
    return outer_split, _with_test_subsets(flagged_working_set)


def _sample_nested_holdouts(
    ratings: DataFrame, settings: Settings, later: Sequence[SamplingSpec] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the validation split and its working set, with non-train rows flagged ``held_out``."""
    seed = settings.seed
    fraction = Fraction(settings.holdout_percent, 100)
    outer_split = split_validation(
        ratings,
        seed,
        fraction,
        later=[build_rating_sampling_spec("inner", seed), *later],
    )
    flagged_working_set = flag_holdout(
        subset(outer_split, "working"),
        build_rating_sampling_spec("inner", seed),
        fraction,
    )
    return (
        outer_split.select(*ratings.columns, "subset", "returned"),
        flagged_working_set,
    )


def subset(split: DataFrame, name: str) -> DataFrame:
    """Filter to the named subset and drop the columns added by the split."""
    return split.filter(col("subset") == name).drop("subset", "returned")


def materialize_folds(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Materialize the ratings with ``fold`` and features, joined from ``movies`` if given."""
    ratings_with_folds = assign_folds(
        ratings, build_rating_sampling_spec("fold", settings.seed), settings.n_folds
    )
    if movies is not None:
        # Derive the year before the join to keep timestamps out of the shuffle.
        movie_lookup = LookupTable(extract_movie_features(movies), ["movie_id"])
        ratings_with_folds = FactTable(
            with_rating_year(ratings_with_folds), like=ratings
        ).join(movie_lookup)
    return materialize(ratings_with_folds.select(*PREPARED_COLUMNS, "fold"))


def load_history_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full rating history with features and folds for cross-validation."""
    return materialize_folds(
        load_history(spark, data_dir), read_dataset(spark, data_dir, "movies")
    )


class HoldoutSplits:
    """Train, test and validation splits of the rating history for model selection.

    Sampling shuffles only the four rating columns; features are joined to each subset on first use.
    Only the test set needs the inner holdout's cold-start check, so that check runs only when the
    test set is read. With ``for_folds``, the single materialized copy of the ratings is also
    prepared for fold assignment.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        for_folds: bool = True,
    ):
        self.settings = settings
        self._movies = read_dataset(spark, data_dir, "movies")
        fold_spec = build_rating_sampling_spec("fold", settings.seed)
        later_specs = [fold_spec] if for_folds else []
        self._outer, flagged_working_set = _sample_nested_holdouts(
            load_history(spark, data_dir), settings, later_specs
        )
        self._drawn = flagged_working_set.drop(fold_spec.bucket_column)
        self.train_ratings = flagged_working_set.filter(~col("held_out")).drop(
            "held_out"
        )

    def fit(self, lam: float) -> EffectModel:
        """Fit the additive model on the train set without joining its rows to the movie catalog."""
        movie_features = extract_movie_features(self._movies)
        return fit_model(
            with_rating_year(self.train_ratings), lam, attributes=movie_features
        )

    @cached_property
    def folded_train(self) -> DataFrame:
        """The train set with a ``fold`` column assigned over the train rows only."""
        return materialize_folds(self.train_ratings, self._movies, self.settings)

    @cached_property
    def drawn_for_test(self) -> DataFrame:
        """The test set plus the held-out rows whose user or movie is missing from the train set."""
        return prepare_with_features(
            self._drawn.filter("held_out").drop("held_out"), self._movies
        )

    @cached_property
    def test(self) -> DataFrame:
        """The test set, used to compare models."""
        return prepare_with_features(
            subset(_with_test_subsets(self._drawn), "test"), self._movies
        )

    @cached_property
    def validation(self) -> DataFrame:
        """The validation set, reserved for evaluating the final model."""
        return prepare_with_features(subset(self._outer, "validation"), self._movies)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact 10% holdout in each rating quantile stratum and return every row's rank."""
    ranked = rank_in_strata(
        load_history(spark, data_dir), build_rating_sampling_spec("outer")
    )
    is_held_out = col("draw_rank") <= holdout_size(col("stratum_size"), HOLDOUT_SHARE)
    return ranked.select(
        "stratum", "draw_rank", *RATING_COLUMNS, is_held_out.alias("held_out")
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the ratings to five deterministic folds, balanced within each quantile stratum."""
    return assign_folds(
        load_history(spark, data_dir), build_rating_sampling_spec("fold"), NUM_FOLDS
    )


@tidies_up
def validation_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out a stratified 10% sample and write the ``working`` and ``validation`` tables."""
    split = split_validation(load_history(spark, data_dir))
    written = _write_subsets(split, ["working", "validation"], data_dir, out_dir)
    return written.select(*RATING_COLUMNS, *FEATURE_COLUMNS, "subset", "returned")


@tidies_up
def train_test_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the working set and write the ``train``, ``test`` and ``dropped`` tables."""
    _, split = build_nested_splits(load_history(spark, data_dir))
    written = _write_subsets(split, ["train", "test", "dropped"], data_dir, out_dir)
    return written.select(*RATING_COLUMNS, *FEATURE_COLUMNS, "subset")


@tidies_up
def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subset's size, mean rating, and user, movie and pair overlap with train."""
    outer_split, inner_split = build_nested_splits(load_history(spark, data_dir))
    held_out = union_all(
        [
            outer_split.filter("subset = 'validation'"),
            inner_split.filter("subset != 'train'"),
        ]
    )
    flagged_holdout = with_seen_flags(
        materialize(held_out), subset(inner_split, "train")
    )
    all_subsets = union_all(
        [flagged_holdout, inner_split.filter("subset = 'train'")]
    ).fillna(True, list(SEEN_FLAG_KEYS))
    return all_subsets.groupBy("subset").agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("mean_rating"),
        count_if(~(col("user_seen") & col("movie_seen"))).alias("n_cold"),
        count_if("pair_seen").alias("n_pair_in_train"),
    )


def cold_start_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each new rating by whether its user, movie and pair appear in the history."""
    flagged = with_seen_flags(
        load_messages(spark, data_dir), load_history(spark, data_dir)
    )
    user_seen = col("user_seen")
    movie_seen = col("movie_seen")
    status = (
        when(user_seen & movie_seen, "warm")
        .when(movie_seen, "new_user")
        .when(user_seen, "new_movie")
        .otherwise("both_new")
    )
    return flagged.select(
        "message_id", *USER_MOVIE_KEY, status.alias("status"), "pair_seen"
    )


def with_seen_flags(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add ``user_seen``, ``movie_seen`` and ``pair_seen`` for keys present in ``reference_df``."""

    def build_seen_lookup(flag_column: str) -> LookupTable:
        join_keys = SEEN_FLAG_KEYS[flag_column]
        seen_keys = reference_df.select(*join_keys)
        if join_keys == USER_MOVIE_KEY:
            # Nearly all reference pairs are distinct, so semi-join to keep only those in df.
            seen_keys = lookup(
                seen_keys,
                materialize(df.select(*USER_MOVIE_KEY).distinct()),
                USER_MOVIE_KEY,
                "left_semi",
            )
        return LookupTable(
            materialize(seen_keys.distinct().withColumn(flag_column, lit(True))),
            join_keys,
        )

    lookup_tables = map_concurrently(df.sparkSession, build_seen_lookup, SEEN_FLAG_KEYS)
    return (
        FactTable(df).join(*lookup_tables.values()).fillna(False, list(SEEN_FLAG_KEYS))
    )


def _write_subsets(
    split: DataFrame, subset_names: Sequence[str], data_dir: str, out_dir: str | None
) -> DataFrame:
    spark = split.sparkSession
    movies = read_dataset(spark, data_dir, "movies")
    tables = {
        name: with_features(split.filter(col("subset") == name), movies)
        for name in subset_names
    }
    return union_all(
        write_tables(resolve_output_folder(spark, out_dir), tables).values()
    )
