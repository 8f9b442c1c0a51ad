"""DuckDB SQL for the point-in-time training features."""

from halfstar.plans.common_sql import PREPARED_CTE, build_query

_PRIOR_ROWS_WINDOW = (
    "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP"
)

POINT_IN_TIME_FEATURES = build_query(
    PREPARED_CTE,
    f"""SELECT user_id, movie_id, rating, rated_at,
        avg(rating) OVER past AS past_mu,
        count(*) OVER movie AS n_movie,
        coalesce((sum(rating) OVER movie - n_movie * past_mu) / (n_movie + 5), 0) AS movie_effect,
        count(*) OVER own AS n_user,
        avg(rating) OVER own AS user_mean,
        count(*) OVER alike AS n_user_genres,
        avg(rating) OVER alike AS user_genres_mean
    FROM prepared
    WINDOW past AS (PARTITION BY rated_at IS NULL {_PRIOR_ROWS_WINDOW}),
        movie AS (PARTITION BY rated_at IS NULL, movie_id {_PRIOR_ROWS_WINDOW}),
        own AS (PARTITION BY rated_at IS NULL, user_id {_PRIOR_ROWS_WINDOW}),
        alike AS (PARTITION BY rated_at IS NULL, user_id, genres {_PRIOR_ROWS_WINDOW})""",
)
