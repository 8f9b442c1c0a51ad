"""DuckDB SQL for cross-validation, model comparison and final validation."""

from halfstar.plans.common_sql import (
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    fit,
    build_holdout_ctes,
    build_query,
    build_ranked_cte,
    rmse,
    score,
    union_all,
)
from halfstar.plans.selection import COMPARED_RUNS, MODEL_NAMES
from halfstar.plans.splits import DEFAULT_SETTINGS, Settings


def _build_cv_ctes(
    source: str,
    fit_condition: str = "fold = own_fold",
    settings: Settings = DEFAULT_SETTINGS,
) -> str:
    """Build the CTEs ``fold_scores`` (RMSE per lambda and fold) and ``curve`` (per lambda)."""
    n_folds = settings.n_folds
    lambdas = list(settings.lambdas)
    return f"""{build_ranked_cte("dealt", source, "fold", settings)},
    trials AS (
        SELECT step * {n_folds} + fold AS trial, {lambdas}[step + 1]::DOUBLE AS lam, fold::INT AS fold
        FROM range({len(lambdas)}) a(step), range(1, {n_folds + 1}) b(fold)),
    trial_rows AS NOT MATERIALIZED (
        SELECT *, (draw_rank - 1) % {n_folds} + 1 AS own_fold FROM dealt, trials),
    {fit("cv", f"(FROM trial_rows WHERE {fit_condition})", "lam", trial="trial")},
    {score("cv_scored", "cv", f"(FROM trial_rows WHERE NOT ({fit_condition}))", trial="trial")},
    fold_scores AS (
        SELECT lam, fold, coalesce(n, 0) AS n_fit, coalesce(scored, 0) AS n_scored,
            coalesce(fallback, 0) AS n_fallback, rmse
        FROM trials LEFT JOIN cv_b0 ON t = trial LEFT JOIN (
            SELECT trial, count(*) AS scored, count(*) FILTER (fell_back) AS fallback,
                {rmse()} AS rmse
            FROM cv_scored GROUP BY trial) USING (trial)),
    curve AS MATERIALIZED (
        SELECT lam, if(count(rmse) = {n_folds}, avg(rmse ORDER BY fold), NULL) AS mean_rmse,
            if(count(rmse) = {n_folds}, stddev_samp(rmse), NULL) AS sd_rmse,
            mean_rmse IS NOT NULL AND row_number() OVER (ORDER BY mean_rmse, lam) = 1 AS is_best
        FROM fold_scores GROUP BY lam)"""


def _build_tuned_ctes(settings: Settings) -> str:
    """Build CTEs for the ``best`` lambda on train, the ``tuned`` model and its ``tested`` rows."""
    return f"""{_build_cv_ctes("train", settings=settings)}, best AS (FROM curve WHERE is_best),
    {fit("tuned", "train, best", "lam")}, {score("tested", "tuned", "test")}"""


def _build_run_scores_query(run_id: int, settings: Settings) -> str:
    return build_query(
        PREPARED_CTE,
        build_holdout_ctes("prepared", settings),
        _build_tuned_ctes(settings),
        score("validated", "tuned", "validation"),
        f"""SELECT {run_id} AS run_id, {settings.seed} AS seed,
            {settings.holdout_percent} AS holdout_percent, {settings.n_folds} AS n_folds,
            lam, mean_rmse AS cv_rmse, n AS n_train, on_test.*, on_validation.*
        FROM best, tuned_b0, (SELECT count(*) AS n_test, {rmse()} AS test_rmse FROM tested) on_test,
            (SELECT count(*) AS n_validation, {rmse()} AS validation_rmse FROM validated)
                on_validation""",
    )


_SPLITS_CTE = f"{PREPARED_CTE}, {build_holdout_ctes('prepared')}"
_UNREGULARIZED_SCORE_SELECTS = [
    f"""SELECT {i + 1} AS model_id, count(*) AS n_scored, count(*) - count(p{i}) AS n_unknown,
        {rmse(f"rating - p{i}")} AS rmse FROM plain_scored"""
    for i in range(6)
]
_UNREGULARIZED_CTE = f"""{fit("plain", "train", "0")}, {score("plain_scored", "plain", "test")},
    plain_scores AS ({union_all(_UNREGULARIZED_SCORE_SELECTS)})"""
_TUNED_CTE = _build_tuned_ctes(DEFAULT_SETTINGS)

CV_FOLD_SCORES = build_query(
    PREPARED_CTE, _build_cv_ctes("prepared"), "SELECT * FROM fold_scores"
)

CV_TUNING_CURVE = build_query(
    PREPARED_CTE, _build_cv_ctes("prepared"), "SELECT * EXCLUDE (sd_rmse) FROM curve"
)

CV_STANDARD_CURVE = build_query(
    PREPARED_CTE, _build_cv_ctes("prepared", "fold <> own_fold"), "SELECT * FROM curve"
)

COMPARE_EFFECT_MODELS = build_query(
    _SPLITS_CTE, _UNREGULARIZED_CTE, "SELECT * FROM plain_scores"
)

TUNE_AND_REFIT = build_query(
    _SPLITS_CTE,
    _TUNED_CTE,
    f"""SELECT lam, mean_rmse AS cv_rmse, b AS mu, n AS n_train, n_test, test_rmse
    FROM best, tuned_b0, (SELECT count(*) AS n_test, {rmse()} AS test_rmse FROM tested)""",
)

MODEL_LEADERBOARD = build_query(
    _SPLITS_CTE,
    _UNREGULARIZED_CTE,
    _TUNED_CTE,
    f"""board AS MATERIALIZED (
        SELECT model_id, rmse FROM plain_scores UNION ALL SELECT 7, {rmse()} FROM tested)""",
    f"""SELECT model_id, {list(MODEL_NAMES.values())}[model_id] AS model_name, rmse,
        if(rmse IS NULL, NULL,
            1 + (SELECT count(*) FROM board o WHERE b.rmse - o.rmse > 1e-9))::INT AS place
    FROM board b""",
)

FINAL_VALIDATION = build_query(
    _SPLITS_CTE,
    _TUNED_CTE,
    score("validated", "tuned", "validation"),
    f"""SELECT lam, v.* FROM best, (
        SELECT count(*) AS n_scored, count(*) FILTER (fell_back) AS n_fallback, {rmse()} AS rmse
        FROM validated) v""",
)

COMPARE_ANALYSIS_SETTINGS = union_all(
    [_build_run_scores_query(*run) for run in enumerate(COMPARED_RUNS, 1)]
)

SCORE_WITH_TUNED_MODEL = build_query(
    _SPLITS_CTE,
    _TUNED_CTE,
    PREPARED_MESSAGES_CTE,
    score("scored", "tuned", "feed"),
    "SELECT message_id, user_id, movie_id, rating, lam, prediction, fell_back FROM scored, best",
)
