"""Tune the additive model's regularization by cross-validation or on a holdout set."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, when

from halfstar.models.effects import DEFAULT_LAMBDA
from halfstar.models.sweep import Sample, Sweep
from halfstar.operators.frames import create_small_df, union_all

NUM_FOLDS = 5
# Candidate lambdas for cross-validation: 0 to 10 in steps of 0.25.
LAMBDA_GRID = tuple(step / 4 for step in range(41))
# Scores this close differ only by floating-point summation order and are treated as ties.
SUMMATION_TOLERANCE = 1e-14
SEARCH_LAMBDAS = (0.0, 1.0, 2.0, 5.0, 10.0, 50.0)
SEARCH_TOLERANCE = 1e-10


def cross_validate(
    df: DataFrame,
    fit_on: Literal["fold", "rest"] = "fold",
    lambdas: Sequence[float] = LAMBDA_GRID,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Score every lambda in every ``fold``: ``lam, fold, n_fit, n_scored, n_fallback, rmse``.

    ``fit_on="fold"`` trains on one fold and evaluates on the others; ``"rest"`` is standard k-fold
    cross-validation. ``rmse`` is null if the training or validation set is empty.
    """
    return compute_fold_scores(build_cv_sweep(df, fit_on, num_folds), lambdas)


def build_cv_sweep(
    df: DataFrame, fit_on: Literal["fold", "rest"] = "fold", num_folds: int = NUM_FOLDS
) -> Sweep:
    """Build a sweep with one split per ``fold``; see :func:`cross_validate` for ``fit_on``."""
    if fit_on not in ("fold", "rest"):
        raise ValueError("fit_on must be 'fold' or 'rest'")
    all_folds = set(range(1, num_folds + 1))
    samples = {}
    for fold in all_folds:
        current, others = {fold}, all_folds - {fold}
        samples[fold] = (
            Sample(current, others) if fit_on == "fold" else Sample(others, current)
        )
    return Sweep(df, col("fold"), samples)


def compute_fold_scores(sweep: Sweep, lambdas: Sequence[float]) -> DataFrame:
    """Compute the :func:`cross_validate` scores for a sweep from :func:`build_cv_sweep`."""
    lam = lit([float(lam) for lam in lambdas])[col("variant")]
    return sweep.errors(sweep.uniform(lambdas)).select(
        lam.alias("lam"),
        col("sample").alias("fold"),
        "n_fit",
        "n_scored",
        "n_fallback",
        "rmse",
    )


def compute_tuning_curve(scores: DataFrame) -> DataFrame:
    """Aggregate fold scores by ``lam`` into unweighted ``mean_rmse``, ``sd_rmse`` and ``is_best``.

    A lambda with a null RMSE in any fold gets a null score and cannot be the best.
    """
    is_complete = count("rmse") == count("*")
    curve = scores.groupBy("lam").agg(
        when(is_complete, avg("rmse")).alias("mean_rmse"),
        when(is_complete, stddev_samp("rmse")).alias("sd_rmse"),
    )
    best = get_best_lambda_row(curve)
    return curve.withColumn("is_best", col("lam") == best.lam if best else lit(False))


def get_best_lambda_row(curve: DataFrame) -> Row | None:
    """Return the row with the lowest ``mean_rmse``, if any, breaking ties by smallest ``lam``."""
    rows = sorted(curve.dropna(subset=["mean_rmse"]).collect(), key=lambda row: row.lam)
    min_rmse = min((row.mean_rmse for row in rows), default=None)
    return next(
        (row for row in rows if row.mean_rmse <= min_rmse + SUMMATION_TOLERANCE), None
    )


def build_holdout_sweep(train: DataFrame, holdout: DataFrame) -> Sweep:
    """Build a sweep with a single split that trains on ``train`` and evaluates on ``holdout``."""
    df = union_all(
        [train.withColumn("part", lit(0)), holdout.withColumn("part", lit(1))]
    )
    return Sweep(df, col("part"), {0: Sample(fitted={0}, scored={1})})


def search_lambdas(
    train: DataFrame,
    holdout: DataFrame,
    candidates: Sequence[float] = SEARCH_LAMBDAS,
    initial_lambda: float = DEFAULT_LAMBDA,
    num_passes: int = 2,
) -> DataFrame:
    """Tune per-factor lambdas by coordinate descent on ``holdout``: ``sweep, factor, lam, rmse``.

    Each step picks the smallest candidate that scores within a tolerance of the best. On a cache
    miss, a step also fits every variant the next step could need, which halves the number of scans.
    """
    sweep = build_holdout_sweep(train, holdout)
    current, scores, history = (initial_lambda,) * len(sweep.factors), {}, []

    def build_trials(variant: tuple[float, ...], idx: int) -> list[tuple[float, ...]]:
        return [
            (*variant[:idx], lam, *variant[idx + 1 :]) for lam in sorted(candidates)
        ]

    for pass_num, (idx, factor) in product(
        range(1, num_passes + 1), enumerate(sweep.factors)
    ):
        trials = build_trials(current, idx)
        if not scores.keys() >= set(trials):
            lookahead = [
                variant
                for trial in trials
                for variant in build_trials(trial, (idx + 1) % len(current))
            ]
            variants = sorted({*trials, *lookahead} - scores.keys())
            scores |= {
                variants[r.variant]: r.rmse for r in sweep.errors(variants).collect()
            }
        if scores[trials[0]] is None:
            break
        rmse_threshold = min(scores[trial] for trial in trials) + SEARCH_TOLERANCE
        current = next(trial for trial in trials if scores[trial] <= rmse_threshold)
        history.append((pass_num, factor.name, float(current[idx]), scores[current]))
    schema = "sweep INT, factor STRING, lam DOUBLE, rmse DOUBLE"
    return create_small_df(train.sparkSession, history, schema)
