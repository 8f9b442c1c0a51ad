"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    analysis,
    connectivity,
    curation,
    diagnostics,
    drift,
    duplicates,
    estimates,
    experiments,
    features,
    ingest,
    learning,
    modelling,
    profile,
    recommendations,
    releases,
    segments,
    selection,
    similarity,
    splits,
    statistics,
    uncertainty,
    variance,
)
from halfstar.session import build_session
from halfstar.storage.tables import write_table
from halfstar.streaming import activity as stream_activity
from halfstar.streaming import ingest as stream_ingest
from halfstar.streaming import modelling as stream_modelling
from halfstar.streaming.runner import Intake

JOBS: Sequence[Callable[..., DataFrame]] = (
    analysis.full_analysis_run,
    ingest.ingest_archives,
    ingest.load_rating_files,
    ingest.load_movie_files,
    ingest.rating_line_rejects,
    ingest.archive_manifest,
    curation.prepare_ratings,
    curation.rating_quality_audit,
    curation.catalog_gaps,
    curation.upsert_ratings,
    curation.upsert_movie_catalog,
    curation.restate_prepared_ratings,
    duplicates.merge_duplicate_movies,
    features.point_in_time_features,
    profile.exploration_report,
    profile.dataset_summary,
    profile.popularity_histograms,
    profile.year_histograms,
    profile.rating_histogram,
    statistics.movie_rating_stats,
    statistics.user_rating_stats,
    statistics.genre_rating_stats,
    statistics.year_cube,
    statistics.popularity_concentration,
    statistics.single_genre_trends,
    estimates.approx_dataset_summary,
    estimates.approx_audience_sizes,
    estimates.approx_error_quantiles,
    estimates.approx_popular_movies,
    splits.validation_split,
    splits.train_test_split,
    splits.stratified_holdout,
    splits.fold_assignment,
    splits.split_balance_report,
    splits.cold_start_screen,
    selection.compare_effect_models,
    selection.tune_and_refit,
    selection.model_leaderboard,
    selection.final_validation,
    selection.compare_analysis_settings,
    selection.score_with_tuned_model,
    selection.cv_fold_scores,
    selection.cv_tuning_curve,
    selection.cv_standard_curve,
    modelling.sequential_effects,
    modelling.regularized_effects,
    modelling.staged_predictions,
    modelling.score_new_ratings,
    modelling.refit_with_feed,
    modelling.joint_effects,
    releases.retrain_and_promote,
    diagnostics.fallback_policy_comparison,
    diagnostics.error_by_segment,
    diagnostics.error_by_support,
    diagnostics.prediction_calibration,
    diagnostics.ranking_quality,
    drift.feed_drift_report,
    variance.variance_explained,
    variance.estimated_lambdas,
    variance.rating_noise_floor,
    uncertainty.rmse_bootstrap_interval,
    uncertainty.effect_gain_intervals,
    experiments.yearly_backtest,
    experiments.effect_ablation,
    experiments.effect_order_comparison,
    experiments.per_effect_lambda_search,
    experiments.learning_curve,
    recommendations.top_movies_per_genre,
    recommendations.recommend_unseen_movies,
    recommendations.personal_recommendations,
    recommendations.recommendation_backtest,
    similarity.similar_movies,
    similarity.neighbor_predictions,
    similarity.approx_similar_users,
    connectivity.rating_graph_components,
    connectivity.warm_core,
    segments.user_genre_affinity,
    segments.user_taste_groups,
    segments.movie_audience_groups,
    segments.grouped_effect_predictions,
    learning.factor_model_predictions,
    learning.cold_movie_estimates,
    learning.factor_model_tuning,
    stream_ingest.stream_ingest_rating_files,
    stream_ingest.stream_prepare_feed,
    stream_activity.stream_current_movie_means,
    stream_activity.stream_trending_movies,
    stream_activity.stream_rating_sessions,
    stream_activity.stream_late_ratings,
    stream_modelling.stream_movie_effects,
    stream_modelling.stream_daily_rmse,
    stream_modelling.stream_online_model,
)

# Dataclass parameters whose fields are exposed as individual CLI options.
OPTION_GROUPS = {"intake": Intake, "settings": splits.Settings}


def run_settings(text: str) -> splits.Settings:
    """Parse ``SEED,PERCENT,FOLDS[,LAMBDA...]`` into the settings for one run."""
    seed, percent, folds, *lambdas = text.split(",")
    grid = [float(lam) for lam in lambdas] or splits.DEFAULT_SETTINGS.lambdas
    return splits.Settings(int(seed), int(percent), int(folds), grid)


OPTIONS = {
    "out_dir": {
        "help": "folder for the job's tables; use the same one to rerun or resume"
    },
    "seed": {"type": int, "help": "seed of the holdouts and folds"},
    "holdout_percent": {
        "type": int,
        "help": "percent of the ratings that each holdout takes",
    },
    "n_folds": {"type": int, "help": "folds of the cross-validation"},
    "lambdas": {
        "type": float,
        "nargs": "+",
        "help": "shrinkage values that tuning tries",
    },
    "runs": {
        "type": run_settings,
        "nargs": "+",
        "metavar": "SEED,PERCENT,FOLDS[,LAMBDA...]",
    },
    "model_dir": {
        "help": "folder of a saved model, such as OUT_DIR/model after tuning"
    },
    "lam": {"type": float, "help": "shrinkage of the effects"},
    "min_gain": {
        "type": float,
        "help": "share by which a candidate must lower the error",
    },
    "k": {"type": int, "help": "length of each list"},
    "min_partners": {
        "type": int,
        "help": "partners that each member of the core needs",
    },
    "in_parts": {
        "action": "store_true",
        "help": "each file is a folder file_name=NAME of pieces",
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "most files that one batch takes"},
    "inbox": {"help": "folder in which the feed's Parquet files arrive"},
}


def build_parser(
    prog: str = "halfstar",
    description: str = "Rating analytics on Apache Spark.",
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
    option_specs: Mapping[str, dict] = OPTIONS,
) -> argparse.ArgumentParser:
    """Build a parser that returns ``job``, ``input``, ``save`` and any explicitly set options."""
    parser = argparse.ArgumentParser(prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        text = inspect.getdoc(job)
        summary = text.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=summary, description=text)
        subparser.set_defaults(job=job)
        _, input_param, *options = inspect.signature(job).parameters
        input_help = (
            "the Parquet tables" if input_param == "data_dir" else "the delivered files"
        )
        subparser.add_argument("input", help=f"folder of {input_help}")
        subparser.add_argument(
            "--save", metavar="TABLE", help="store the result as this table"
        )
        for name in OPTION_GROUPS.keys() & options:
            options.remove(name)
            options += [field.name for field in fields(OPTION_GROUPS[name])]
        for name in options:
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **option_specs[name]
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments."""
    options = dict(vars(args))
    job = options.pop("job")
    input_dir = options.pop("input")
    table = options.pop("save")
    for name in OPTION_GROUPS.keys() & inspect.signature(job).parameters.keys():
        provided = [
            field.name for field in fields(OPTION_GROUPS[name]) if field.name in options
        ]
        options[name] = OPTION_GROUPS[name](
            **{field: options.pop(field) for field in provided}
        )
    result = job(spark, input_dir, **options)
    return write_table(result, table) if table else result


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job and print the first rows of its result."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    with build_session(f"halfstar {args.job.__name__}") as spark:
        run(spark, args).show(50, truncate=80)
