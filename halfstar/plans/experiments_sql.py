"""DuckDB SQL for the model experiments, with each variant fitted independently."""

from halfstar.plans.common_sql import (
    FACTOR_COLUMNS,
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    SCORED_CTE,
    STANDARD_ORDER,
    fit,
    build_query,
    build_ranked_cte,
    rmse,
    score,
    union_all,
)

_FIT_ORDERS = {
    "standard": STANDARD_ORDER,
    "genres_before_year": (
        "movie_id",
        "user_id",
        "genres",
        "release_year",
        "rating_year",
    ),
    "user_first": ("user_id", "movie_id", "release_year", "genres", "rating_year"),
    "coarse_first": ("release_year", "genres", "rating_year", "movie_id", "user_id"),
}


def _build_ablation_query(excluded_factor: str) -> str:
    fit_order = [
        column for name, column in FACTOR_COLUMNS.items() if name != excluded_factor
    ]
    return build_query(
        fit("reduced", "prepared", "5", fit_order),
        score("tried", "reduced", "known", fit_order),
        f"SELECT '{excluded_factor}' AS left_out, count(*) AS n_scored, {rmse()} AS rmse FROM tried",
    )


def _build_fit_order_query(order_name: str) -> str:
    return build_query(
        fit("m", "prepared", "5", _FIT_ORDERS[order_name]),
        score("scored", "m", "feed", _FIT_ORDERS[order_name]),
        f"""SELECT '{order_name}' AS fit_order, (SELECT {rmse("residual")} FROM m_r5) AS train_rmse,
            (SELECT {rmse()} FROM scored) AS feed_rmse""",
    )


EFFECT_ABLATION = build_query(
    SCORED_CTE,
    "known AS (FROM feed WHERE message_id IN (SELECT message_id FROM scored WHERE NOT fell_back))",
    union_all([_build_ablation_query(name) for name in ["none", *FACTOR_COLUMNS]]),
)

EFFECT_ORDER_COMPARISON = build_query(
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    union_all([_build_fit_order_query(name) for name in _FIT_ORDERS]),
)

YEARLY_BACKTEST = build_query(
    PREPARED_CTE,
    "cutoffs AS (SELECT DISTINCT rating_year AS cutoff FROM prepared)",
    fit(
        "m",
        "prepared JOIN cutoffs ON rating_year < cutoff",
        "5",
        STANDARD_ORDER[:4],
        "cutoff",
    ),
    score("scored", "m", "prepared", STANDARD_ORDER[:4], "rating_year"),
    f"""SELECT rating_year, n0 AS n_fit, count(*) AS n_scored,
        count(*) FILTER (fell_back) AS n_fallback, {rmse()} AS rmse,
        {rmse("rating - p0")} AS baseline_rmse
    FROM scored WHERE n0 IS NOT NULL GROUP BY ALL""",
)

LEARNING_CURVE = build_query(
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    build_ranked_cte("dealt", "prepared", "fold"),
    "sizes AS (SELECT range::INT AS folds_used FROM range(1, 6))",
    fit(
        "m",
        "dealt JOIN sizes ON (draw_rank - 1) % 5 < folds_used",
        "5",
        trial="folds_used",
    ),
    score("scored", "m", "feed, sizes", trial="folds_used"),
    f"""SELECT folds_used, coalesce(n0, 0) AS n_fit, count(*) AS n_scored,
        count(*) FILTER (fell_back) AS n_fallback, {rmse()} AS rmse,
        {rmse("rating - p0")} AS baseline_rmse
    FROM scored GROUP BY ALL""",
)
