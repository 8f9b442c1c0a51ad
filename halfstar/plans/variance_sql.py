"""DuckDB SQL for variance decomposition, lambda estimates and the rating noise floor."""

from halfstar.plans.common_sql import (
    FACTOR_COLUMNS,
    HISTORY_CTE,
    PREPARED_CTE,
    fit,
    build_query,
    union_all,
)

_STAGE_SELECTS = [
    f"""SELECT {i} AS stage, '{name}' AS factor, (SELECT count(*) FROM m_b{i}) AS n_values,
        sum(residual ** 2) AS residual_ss FROM m_r{i} HAVING count(*) > 0"""
    for i, name in enumerate(["mean", *FACTOR_COLUMNS])
]

VARIANCE_EXPLAINED = build_query(
    PREPARED_CTE,
    fit("m", "prepared", "0"),
    f"stages AS ({union_all(_STAGE_SELECTS)})",
    """SELECT *, if((SELECT min(rating) < max(rating) FROM history),
        1 - residual_ss / (SELECT residual_ss FROM stages WHERE stage = 0), NULL) AS explained_share
    FROM stages""",
)

_MEAN_SQUARE_SELECTS = [f"""SELECT '{name}' AS factor, count(*) AS n_values,
        (SELECT sum(residual ** 2) FROM m_r{i}) / nullif(sum(n) - count(*), 0) AS within_variance,
        sum(n * b * b) / nullif(count(*) - 1, 0) AS between_square,
        (sum(n) - sum(n * n) / sum(n)) / nullif(count(*) - 1, 0) AS typical_size
    FROM m_b{i} HAVING count(*) > 0""" for i, name in enumerate(FACTOR_COLUMNS, 1)]

ESTIMATED_LAMBDAS = build_query(
    PREPARED_CTE,
    fit("m", "prepared", "0"),
    f"""SELECT factor, n_values, within_variance,
        (between_square - within_variance) / typical_size AS between_variance,
        if(between_variance > 1e-12, within_variance / between_variance, NULL) AS lam
    FROM ({union_all(_MEAN_SQUARE_SELECTS)})""",
)

RATING_NOISE_FLOOR = build_query(
    HISTORY_CTE,
    """repeated AS (
        SELECT (user_id, movie_id) AS pair, rating - avg(rating) OVER w AS deviation,
            min(rating) OVER w < max(rating) OVER w AS changed,
            max(rated_at) OVER w - min(rated_at) OVER w AS seconds
        FROM (SELECT DISTINCT * FROM history WHERE rated_at IS NOT NULL)
        WINDOW w AS (PARTITION BY user_id, movie_id) QUALIFY count(*) OVER w > 1)""",
    """SELECT CASE WHEN seconds < 86400 THEN 'under_a_day'
            WHEN seconds < 365 * 86400 THEN 'under_a_year' ELSE 'longer' END AS span,
        count(DISTINCT pair) AS n_pairs,
        count(DISTINCT pair) FILTER (changed) / n_pairs AS changed_share,
        sqrt(sum(deviation ** 2) / (count(*) - n_pairs)) AS noise_sd
    FROM repeated GROUP BY span""",
)
