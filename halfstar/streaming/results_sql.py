"""DuckDB reference queries for each stream's output after the entire feed has been processed."""

from halfstar.plans.common_sql import (
    HISTORY_CTE,
    MESSAGES_CTE,
    PREPARED_MESSAGES_CTE,
    RATING_DAY,
    SCORED_CTE,
    build_query,
    rmse,
)

_DATED_CTE = f"""{MESSAGES_CTE},
    dated AS (SELECT *, {RATING_DAY} AS rating_day FROM messages WHERE rated_at IS NOT NULL)"""

PREPARED_FEED = build_query(
    PREPARED_MESSAGES_CTE, "SELECT * EXCLUDE (received_at, rated_at) FROM feed"
)

CURRENT_MOVIE_MEANS = build_query(
    MESSAGES_CTE,
    """aged AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, movie_id
                ORDER BY rated_at DESC NULLS LAST, message_id DESC) AS age
        FROM messages)""",
    """SELECT movie_id, count(*) FILTER (age = 1) AS n_users,
        count(*) FILTER (age > 1) AS n_replaced, avg(rating) FILTER (age = 1) AS mean_rating
    FROM aged GROUP BY movie_id""",
)

MOVIE_EFFECTS = build_query(
    HISTORY_CTE,
    MESSAGES_CTE,
    "together AS (FROM history UNION ALL BY NAME FROM messages)",
    """SELECT movie_id, count(*) AS n_ratings, mu, sum(rating - mu) / (count(*) + 5) AS effect
    FROM together, (SELECT avg(rating) AS mu FROM together) GROUP BY movie_id, mu""",
)

DAILY_RMSE = build_query(
    SCORED_CTE,
    f"""SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS n_scored,
        count(*) FILTER (fell_back) AS n_fallback, avg(error) AS mean_error, {rmse()} AS rmse
    FROM scored GROUP BY 1""",
)

TRENDING_MOVIES = build_query(
    _DATED_CTE,
    """weeks AS (
        SELECT rating_day - back::INT AS window_start, movie_id, count(*) AS n_ratings,
            avg(rating) AS mean_rating
        FROM dated, range(7) r(back) GROUP BY ALL)""",
    """SELECT window_start,
        row_number() OVER (PARTITION BY window_start
            ORDER BY n_ratings DESC, movie_id)::INT AS place,
        movie_id, n_ratings, mean_rating
    FROM weeks QUALIFY place <= 10""",
)

RATING_SESSIONS = build_query(
    _DATED_CTE,
    """gaps AS (
        SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap
        FROM dated),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800)
            OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
        FROM gaps)""",
    """SELECT user_id, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
        count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
    FROM numbered GROUP BY user_id, sitting""",
)

LATE_RATINGS = build_query(
    _DATED_CTE,
    """judged AS (
        SELECT *, make_timestamp(epoch_us(received_at)) >= rating_day + INTERVAL 25 HOUR AS late
        FROM dated)""",
    """SELECT rating_day, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
        avg(rating) FILTER (NOT late) AS on_time_mean, avg(rating) AS final_mean
    FROM judged GROUP BY rating_day""",
)
