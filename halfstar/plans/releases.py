"""Monthly model release cycle: retrain, evaluate the candidate on unseen ratings, and promote."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_set, count, floor, trunc, unix_date

from halfstar.functions.dates import utc_date
from halfstar.functions.metrics import rmse
from halfstar.models.effects import DEFAULT_LAMBDA, fit_model, load_model
from halfstar.operators.frames import create_small_df
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import (
    load_prepared_history,
    filter_valid_ratings,
    with_features,
)
from halfstar.storage.scratch import (
    materialize_with_metrics,
    resolve_output_folder,
    tidies_up,
)
from halfstar.storage.tables import read_table, table_exists, write_table

MIN_PROMOTION_GAIN = 0.01
DECISION_SCHEMA = (
    "received_month DATE, serving_version INT, candidate_version INT, n_fit BIGINT, "
    "n_scored BIGINT, serving_rmse DOUBLE, candidate_rmse DOUBLE, promoted BOOLEAN"
)


@tidies_up
def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    min_gain: float = MIN_PROMOTION_GAIN,
) -> DataFrame:
    """Train a candidate for each month of the feed and promote it if it improves RMSE enough.

    Each candidate is fitted on the history and all earlier months, and saved under ``candidates``.
    The candidate and the serving model are both evaluated on that month's messages. The candidate
    becomes ``serving_model`` if its relative RMSE improvement exceeds ``min_gain``; the first
    candidate is the initial serving model. Each month's decision is written under ``decisions``,
    so a rerun evaluates only new months.
    """
    history = load_prepared_history(spark, data_dir)
    movies = read_dataset(spark, data_dir, "movies")
    month = trunc(utc_date(floor(col("received_at").cast("double"))), "month")
    valid_messages = filter_valid_ratings(
        read_dataset(spark, data_dir, "rating_feed")
    ).withColumn("month", month)
    feed, metrics = materialize_with_metrics(
        with_features(valid_messages, movies).distinct(),
        months=collect_set(unix_date("month")),
    )
    epoch = datetime.date(1970, 1, 1)
    months = (
        []
        if history.isEmpty()
        else [epoch + datetime.timedelta(days) for days in metrics["months"]]
    )
    month_by_version = dict(enumerate(sorted(months), 1))
    cycle = _ReleaseCycle(
        resolve_output_folder(spark, out_dir),
        history,
        feed,
        month_by_version,
        lam,
        min_gain,
    )

    decisions, serving_version = [], 1
    # Fit and evaluate one model at a time so that broadcasts don't accumulate across months.
    for version in month_by_version:
        cycle.save_candidate(version)
        decisions.append(cycle.decision(version, serving_version))
        serving_version = version if decisions[-1].promoted else serving_version
    return create_small_df(spark, decisions, DECISION_SCHEMA)


@dataclass(frozen=True)
class _ReleaseCycle:
    """Persists candidates and promotion decisions; ``months`` maps each version to its month."""

    folder: str
    past: DataFrame
    feed: DataFrame
    months: dict[int, datetime.date]
    lam: float
    min_gain: float

    def save_candidate(self, version: int) -> None:
        if not table_exists(self.past.sparkSession, self._path(version)):
            prior_messages = self.feed.filter(col("month") < self.months[version])
            train_df = self.past.union(prior_messages.select(*self.past.columns))
            fit_model(train_df, self.lam).save(self._path(version))

    def decision(self, version: int, serving_version: int) -> Row:
        """Return the month's saved promotion decision, computing and writing it if it is missing.

        The decision is written last. If the job fails before then, a retry evaluates the same
        saved models and reaches the same decision.
        """
        spark = self.past.sparkSession
        month = self.months[version]
        path = f"{self.folder}/decisions/{month.isoformat()}"
        if table_exists(spark, path):
            return read_table(spark, path).first()

        models = {
            v: load_model(spark, self._path(v)) for v in {serving_version, version}
        }
        holdout_df = self.feed.filter(col("month") == month)

        def evaluate(model_version: int) -> Row:
            return (
                models[model_version]
                .score(holdout_df)
                .agg(count("*"), rmse(col("error")))
                .first()
            )

        results = {v: evaluate(v) for v in models}
        (n_scored, serving_rmse), (_, candidate_rmse) = (
            results[serving_version],
            results[version],
        )
        promoted = candidate_rmse < (1 - self.min_gain) * serving_rmse
        if promoted or version == serving_version:
            models[version].save(f"{self.folder}/serving_model")
        metrics = models[version].n_ratings, n_scored, serving_rmse, candidate_rmse
        row = (month, serving_version, version, *metrics, promoted)
        return write_table(create_small_df(spark, [row], DECISION_SCHEMA), path).first()

    def _path(self, version: int) -> str:
        return f"{self.folder}/candidates/{version:04d}"
