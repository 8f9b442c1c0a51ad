"""DuckDB SQL for user genre affinities."""

from halfstar.plans.common_sql import GENRE_NAMES, PREPARED_CTE, fit, build_query

USER_GENRE_AFFINITY = build_query(
    PREPARED_CTE,
    fit("m", "prepared", "5"),
    f"""SELECT user_id, genre, count(*) AS n_ratings, sum(residual) / (count(*) + 5) AS affinity
    FROM (SELECT *, unnest({GENRE_NAMES}) AS genre FROM m_r5) GROUP BY ALL""",
)
