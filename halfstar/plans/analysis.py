"""End-to-end analysis pipeline, from zip archives to a validated model."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.functions.text import release_year
from halfstar.models.effects import EffectModel, load_model
from halfstar.operators.frames import create_small_df, union_all
from halfstar.plans import selection
from halfstar.plans.ingest import ARCHIVE_TABLES, ingest_archives
from halfstar.plans.profile import REPORT_TABLES, RatingProfile
from halfstar.plans.splits import (
    DEFAULT_SEED,
    Settings,
    materialize_folds,
    split_train_test,
    split_validation,
    subset,
)
from halfstar.session import run_concurrently
from halfstar.sources.ratings import with_rating_year
from halfstar.storage.scratch import resolve_output_folder, tidies_up
from halfstar.storage.tables import (
    read_or_build,
    read_table,
    table_exists,
    write_table,
    write_tables,
)


@tidies_up
def full_analysis_run(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Ingest a folder of zip archives, split, profile, fit seven models, tune and validate.

    Returns the seven test scores and the tuned model's validation score. Rerun with the same
    ``out_dir`` to resume an interrupted run.
    """
    return AnalysisRun(
        spark, folder, resolve_output_folder(spark, out_dir), seed
    ).complete()


class AnalysisRun:
    """A resumable pipeline. Stages share data only via stored tables, so completed ones are skipped."""

    def __init__(self, spark: SparkSession, archive_dir: str, out_dir: str, seed: int):
        self.spark = spark
        self.archive_dir = archive_dir
        self.out_dir = out_dir
        self.seed = seed

    def complete(self) -> DataFrame:
        """Run the stages whose output tables are missing and return the scores."""
        self._check_parameters()
        self._stage(ARCHIVE_TABLES, self._ingest)
        self._stage(["working", "validation"], self._draw_validation)
        self._stage(["train", "test"], self._draw_test)
        run_concurrently(
            self.spark,
            lambda: self._stage(REPORT_TABLES, self._profile),
            lambda: self._stage(["plain_scores"], self._compare_plain_models),
            lambda: self._stage(["tuning_curve"], self._tune),
        )
        self._stage(["model"], self._refit)
        self._stage(["test_score", "validation_score"], self._score_tuned_model)
        test_scores = selection.named_scores(
            self._read("plain_scores"), self._read("test_score")
        )
        self._stage(
            ["leaderboard"], lambda: selection.publish_scores(test_scores, self.out_dir)
        )

        validation_score = self._read("validation_score").withColumn(
            "model_id", lit(selection.TUNED_MODEL_ID)
        )
        scores_by_subset = {"test": test_scores, "validation": validation_score}
        scores = union_all(
            df.withColumn("scored_on", lit(name))
            for name, df in scores_by_subset.items()
        )
        return scores.select("model_id", "scored_on", "lam", "n_scored", "rmse")

    def _stage(self, output_tables: Sequence[str], run: Callable[[], object]) -> None:
        if not all(
            table_exists(self.spark, f"{self.out_dir}/{name}") for name in output_tables
        ):
            run()

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.out_dir}/{name}")

    def _check_parameters(self) -> None:
        requested = (self.archive_dir, self.seed)
        params_df = create_small_df(
            self.spark, [requested], "archive_dir STRING, seed BIGINT"
        )
        stored = tuple(
            read_or_build(
                self.spark, f"{self.out_dir}/parameters", lambda: params_df
            ).first()
        )
        if stored != requested:
            raise ValueError(
                f"{self.out_dir} holds a run of {stored[0]} with seed {stored[1]}"
            )

    def _ingest(self) -> None:
        ingest_archives(self.spark, self.archive_dir, self.out_dir)

    def _draw_validation(self) -> None:
        ingested = with_rating_year(self._read("movie_ratings"))
        prepared = ingested.withColumn("release_year", release_year("title")).drop(
            "title"
        )
        self._write_subsets(
            split_validation(prepared, self.seed), "working", "validation"
        )

    def _draw_test(self) -> None:
        self._write_subsets(
            split_train_test(self._read("working"), self.seed), "train", "test"
        )

    def _write_subsets(self, split_df: DataFrame, *names: str) -> None:
        write_tables(self.out_dir, {name: subset(split_df, name) for name in names})

    def _profile(self) -> None:
        RatingProfile.of(self._read("working")).write_report(self.out_dir)

    def _compare_plain_models(self) -> None:
        scores = selection.plain_model_scores(self._read("train"), self._read("test"))
        write_table(scores, f"{self.out_dir}/plain_scores")

    def _tune(self) -> None:
        train = materialize_folds(self._read("train"), settings=Settings(self.seed))
        selection.store_curve(train, self.out_dir)

    def _refit(self) -> None:
        selection.refit_best(
            self._read("train"), self._read("tuning_curve"), self.out_dir
        )

    def _score_tuned_model(self) -> None:
        model = self._saved_model()
        scores = {
            f"{name}_score": selection.holdout_score(model, self._read(name))
            for name in ("test", "validation")
        }
        write_tables(self.out_dir, scores)

    def _saved_model(self) -> EffectModel | None:
        path = f"{self.out_dir}/model"
        return load_model(self.spark, path) if table_exists(self.spark, path) else None
