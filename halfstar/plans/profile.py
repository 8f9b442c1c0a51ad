"""Profile the rating history with exact summary counts and histograms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log10,
    struct,
)

from halfstar.operators.frames import union_all
from halfstar.operators.histogram import HistogramSpec, compute_histograms
from halfstar.plans.splits import split_validation, subset
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import (
    load_history,
    extract_movie_features,
    with_rating_year,
)
from halfstar.storage.scratch import resolve_output_folder, tidies_up
from halfstar.storage.tables import write_tables

DEFAULT_BINS = 50
RATING_BINS = 10
REPORT_TABLES = ("report/histograms", "report/summary", "report/mean_rating")


@dataclass(frozen=True)
class RatingProfile:
    """Rating counts (``n``) grouped by each dimension used in the summary and histograms."""

    by_movie: DataFrame
    by_user: DataFrame
    by_rating_year: DataFrame
    by_rating: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, movies: DataFrame | None = None) -> RatingProfile:
        """Build a profile from ratings, which must have feature columns unless ``movies`` is given.

        Movie features are joined after aggregation, when there is only one row per movie.
        """
        if movies is None:
            by_movie = _count_by(ratings, "movie_id", "genres", "release_year")
        else:
            movie_features = extract_movie_features(movies)
            by_movie = _count_by(ratings, "movie_id").join(
                movie_features, "movie_id", "left"
            )
            ratings = with_rating_year(ratings)
        return cls(
            by_movie,
            *[_count_by(ratings, key) for key in ("user_id", "rating_year", "rating")],
        )

    def summary(self) -> DataFrame:
        """Return one row of exact counts, treating null as a distinct value."""
        aggregates = [
            self.by_user.agg(count("*").alias("n_users")),
            self.by_movie.groupBy("genres", "release_year")
            .agg(count("*").alias("movies"), F.sum("n").alias("n"))
            .agg(
                F.sum("movies").alias("n_movies"),
                F.sum("n").alias("n_ratings"),
                _count_distinct_with_null("genres").alias("n_genres"),
                _count_distinct_with_null("release_year").alias("n_release_years"),
            ),
            self.by_rating_year.agg(count("*").alias("n_rating_years")),
        ]
        combined = union_all(aggregates)
        return combined.agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in combined.columns]
        )

    def mean_rating(self) -> DataFrame:
        """Return one row with the global mean rating."""
        return self.by_rating.agg(
            (F.sum(col("rating") * col("n")) / F.sum("n")).alias("mean_rating")
        )

    def popularity_charts(self) -> list[HistogramSpec]:
        """Return histogram specs for the log10 rating count per movie, user and genre string."""
        by_genres = self.by_movie.groupBy("genres").agg(F.sum("n").alias("n"))
        counts_by_chart = {
            "movie": self.by_movie,
            "user": self.by_user,
            "genres": by_genres,
        }
        return [
            HistogramSpec(name, counts, log10("n"), DEFAULT_BINS)
            for name, counts in counts_by_chart.items()
        ]

    def year_charts(self) -> list[HistogramSpec]:
        """Return histogram specs for ratings by release year and by rating year."""
        return [
            HistogramSpec(
                "release_year",
                self.by_movie,
                col("release_year"),
                DEFAULT_BINS,
                weight="n",
            ),
            HistogramSpec(
                "rating_year",
                self.by_rating_year,
                col("rating_year"),
                DEFAULT_BINS,
                weight="n",
            ),
        ]

    def rating_chart(self) -> HistogramSpec:
        """Return the histogram spec for rating values."""
        return HistogramSpec(
            "rating", self.by_rating, col("rating"), RATING_BINS, weight="n"
        )

    def write_report(self, folder: str) -> DataFrame:
        """Write the six histograms, the summary and the mean rating; return the histograms."""
        histograms = compute_histograms(
            [*self.popularity_charts(), *self.year_charts(), self.rating_chart()]
        )
        tables = dict(
            zip(REPORT_TABLES, (histograms, self.summary(), self.mean_rating()))
        )
        return write_tables(folder, tables)["report/histograms"]


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of ratings and of distinct users, movies, genre strings and years."""
    return _build_history_profile(spark, data_dir).summary()


def popularity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the rating count per movie, user and genre string, on a log10 scale."""
    return compute_histograms(
        _build_history_profile(spark, data_dir).popularity_charts()
    )


def year_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of ratings by release year and by rating year."""
    return compute_histograms(_build_history_profile(spark, data_dir).year_charts())


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of rating values, with the mean rating in every row."""
    spec = HistogramSpec(
        "rating", load_history(spark, data_dir), col("rating"), RATING_BINS
    )
    return compute_histograms([spec], mean="mean_rating").drop("chart")


@tidies_up
def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exploratory report on the working set, excluding the held-out validation rows."""
    working_set = subset(split_validation(load_history(spark, data_dir)), "working")
    profile = RatingProfile.of(working_set, read_dataset(spark, data_dir, "movies"))
    return profile.write_report(resolve_output_folder(spark, out_dir))


def _build_history_profile(spark: SparkSession, data_dir: str) -> RatingProfile:
    return RatingProfile.of(
        load_history(spark, data_dir), read_dataset(spark, data_dir, "movies")
    )


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n"))


def _count_distinct_with_null(column: str) -> Column:
    return count_distinct(struct(column))
