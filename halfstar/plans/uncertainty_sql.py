"""DuckDB SQL for confidence intervals on each effect's reduction in mean squared error."""

from halfstar.plans.common_sql import FACTOR_COLUMNS, SCORED_CTE, build_query, union_all

_GAIN_SELECTS = [
    f"""SELECT '{name}' AS factor, user_id, (rating - p{i}) ** 2 - (rating - p{i + 1}) ** 2 AS gain,
        avg(gain) OVER () AS mse_gain FROM scored WHERE NOT fell_back"""
    for i, name in enumerate(FACTOR_COLUMNS)
]

EFFECT_GAIN_INTERVALS = build_query(
    SCORED_CTE,
    f"""users AS (
        SELECT factor, mse_gain, count(*) AS n, sum(gain - mse_gain) AS excess
        FROM ({union_all(_GAIN_SELECTS)}) GROUP BY factor, mse_gain, user_id),
    margins AS (
        SELECT factor, sum(n)::BIGINT AS n_scored, mse_gain,
            if(count(*) > 1, 1.96 * sqrt(sum(excess ** 2)) / sum(n), NULL) AS margin
        FROM users GROUP BY factor, mse_gain)""",
    """SELECT * EXCLUDE (margin), mse_gain - margin AS gain_low, mse_gain + margin AS gain_high
    FROM margins""",
)
