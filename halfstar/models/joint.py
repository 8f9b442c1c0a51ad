"""Joint fit of movie and user effects: the ridge regression that a one-pass fit approximates.

Given the movie effects, each user's effect has a closed form. Substituting it leaves one linear
system in the movie effects, which is solved by preconditioned conjugate gradients. Each
matrix-vector product aggregates from movies to users and back, over ratings that are packed once.
Only scalars are collected to the driver; every vector is a materialized table.

The system is diagonally dominant, so the error of each effect is bounded by the largest ratio of a
row's residual to its row sum. Convergence is tested on this error bound rather than on step size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from halfstar.functions.metrics import shrunk_mean
from halfstar.models.factors import MOVIE, USER
from halfstar.models.raters import UserRatings
from halfstar.operators.joins import FactTable
from halfstar.operators.totals import deviation_sum, pooled_mean, aggregate_totals
from halfstar.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class JointFit:
    """Result of a joint fit; ``settled`` is true if the solver converged.

    ``movies`` and ``users`` each have an ID column, ``n_ratings`` and ``effect``. Every effect is
    within ``error_bound`` of the optimum.
    """

    mu: float | None
    movies: DataFrame
    users: DataFrame
    iterations: int
    error_bound: float
    settled: bool


def fit_jointly(
    ratings: DataFrame, lam: float, tolerance: float, max_iterations: int = 200
) -> JointFit:
    """Minimize the squared errors plus ``lam`` times the squared effects, with the mean fixed."""
    if lam <= 0:
        raise ValueError("the joint fit is unique only for a positive lambda")
    facts = FactTable(ratings.select("user_id", "movie_id", "rating"))
    users, metrics = materialize_with_metrics(
        aggregate_totals(ratings, "user_id"), mu=pooled_mean(), n=F.sum("n")
    )
    mu = metrics["mu"]

    system = _build_movie_system(facts, users, mu, lam)
    user_ratings = UserRatings(ratings, users, metrics["n"] or 0)
    solution, iterations, bound = _solve_conjugate_gradient(
        user_ratings, system, lam, tolerance, max_iterations
    )
    movies = solution.select("movie_id", "n_ratings", "effect")

    residual = col("rating") - lit(mu) - col("effect")
    by_user = facts.join(MOVIE.side(movies)).groupBy("user_id")
    users = by_user.agg(
        count("*").alias("n_ratings"), shrunk_mean(residual, lam).alias("effect")
    )
    return JointFit(mu, movies, users, iterations, bound, settled=bound <= tolerance)


def _build_movie_system(
    facts: FactTable, users: DataFrame, mu: float | None, lam: float
) -> DataFrame:
    """Return each movie's right-hand side (``residual``), diagonal (``scale``) and ``row_sum``."""
    user_weight = col("n") + lam
    residual = col("rating") - lit(mu) - deviation_sum(mu) / user_weight
    by_movie = facts.join(USER.side(users)).groupBy("movie_id")
    return by_movie.agg(
        count("*").alias("n_ratings"),
        F.sum(residual).alias("residual"),
        (lam + F.sum(1 - 1 / user_weight)).alias("scale"),
        (lam + F.sum(lam / user_weight)).alias("row_sum"),
    )


def _solve_conjugate_gradient(
    user_ratings: UserRatings,
    movies: DataFrame,
    lam: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[DataFrame, int, float]:
    """Solve from a zero initial guess; return (movies with ``effect``, iterations, error bound)."""
    effect = col("effect")
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    preconditioned = residual / col("scale")
    movies = movies.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    iterations, previous_norm = 0, math.inf
    while True:
        movies, metrics = materialize_with_metrics(
            movies,
            norm=F.sum(residual * preconditioned),
            bound=F.max(F.abs(residual) / col("row_sum")),
        )
        norm = metrics["norm"]
        bound = metrics["bound"] or 0.0
        if bound <= tolerance or iterations == max_iterations:
            return movies, iterations, bound

        movies = movies.withColumn(
            "direction", preconditioned + direction * (norm / previous_norm)
        )
        movies = _with_matrix_vector_product(user_ratings, movies, lam)
        movies, step_metrics = materialize_with_metrics(
            movies, curvature=F.sum(direction * product)
        )
        step_size = norm / step_metrics["curvature"]
        updates = {
            "effect": effect + step_size * direction,
            "residual": residual - step_size * product,
        }
        movies = movies.withColumns(updates).drop("product")
        iterations, previous_norm = iterations + 1, norm


def _with_matrix_vector_product(
    user_ratings: UserRatings, movies: DataFrame, lam: float
) -> DataFrame:
    """Add ``product``, the system matrix times ``direction``: the movie term minus the user term."""
    user_term = user_ratings.absorbed(movies, "direction", lam)
    product = (col("n_ratings") + lam) * col("direction") - col("absorbed")
    return (
        movies.join(user_term, "movie_id")
        .withColumn("product", product)
        .drop("absorbed")
    )
