"""DuckDB SQL for fitting effect models and generating predictions."""

from halfstar.plans.common_sql import (
    FACTOR_COLUMNS,
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    SCORED_CTE,
    fit,
    build_query,
    score,
    union_all,
)


def _build_effects_query(model: str) -> str:
    mean_query = f"""SELECT 'mean' AS factor, NULL::VARCHAR AS factor_value, n AS n_ratings, b AS effect
        FROM {model}_b0"""
    factor_queries = [
        f"SELECT '{name}', v::VARCHAR, n, b FROM {model}_b{i}"
        for i, name in enumerate(FACTOR_COLUMNS, 1)
    ]
    return union_all([mean_query, *factor_queries])


SEQUENTIAL_EFFECTS = build_query(
    PREPARED_CTE, fit("m", "prepared", "0"), _build_effects_query("m")
)

REGULARIZED_EFFECTS = build_query(
    PREPARED_CTE, fit("m", "prepared", "5"), _build_effects_query("m")
)

STAGED_PREDICTIONS = build_query(
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    fit("m", "prepared", "0"),
    score("scored", "m", "feed"),
    """SELECT message_id, rating, p0 AS model_1, p1 AS model_2, p2 AS model_3,
        p3 AS model_4, p4 AS model_5, p5 AS model_6
    FROM scored""",
)

SCORE_NEW_RATINGS = build_query(
    SCORED_CTE,
    "SELECT message_id, user_id, movie_id, rating, prediction, fell_back FROM scored",
)

REFIT_WITH_FEED = build_query(
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    fit("earlier", "prepared", "5"),
    fit("later", "(FROM prepared UNION ALL BY NAME FROM feed)", "5"),
    f"""SELECT l.factor, l.factor_value, l.n_ratings - coalesce(e.n_ratings, 0) AS n_added,
        e.effect AS old_effect, l.effect AS new_effect
    FROM ({_build_effects_query("later")}) l LEFT JOIN ({_build_effects_query("earlier")}) e
        ON l.factor = e.factor AND l.factor_value IS NOT DISTINCT FROM e.factor_value""",
)
