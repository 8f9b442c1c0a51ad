"""DuckDB SQL for holdout splits, fold assignment, and balance and cold-start checks."""

from halfstar.plans.common_sql import (
    HISTORY_CTE,
    MESSAGES_CTE,
    PREPARED_CTE,
    build_holdout_ctes,
    build_query,
    build_ranked_cte,
)

STRATIFIED_HOLDOUT = build_query(
    HISTORY_CTE,
    build_ranked_cte("drawn", "history", "outer"),
    "SELECT stratum, draw_rank, user_id, movie_id, rating, rated_at, held_out FROM drawn",
)

FOLD_ASSIGNMENT = build_query(
    HISTORY_CTE,
    build_ranked_cte("drawn", "history", "fold"),
    "SELECT * EXCLUDE (draw_rank, held_out), ((draw_rank - 1) % 5 + 1)::INT AS fold FROM drawn",
)

VALIDATION_SPLIT = build_query(
    PREPARED_CTE, build_holdout_ctes("prepared"), "SELECT * FROM outer_split"
)

TRAIN_TEST_SPLIT = build_query(
    PREPARED_CTE, build_holdout_ctes("prepared"), "SELECT * FROM inner_split"
)

SPLIT_BALANCE_REPORT = build_query(
    HISTORY_CTE,
    build_holdout_ctes("history"),
    """flagged AS (
        SELECT *, user_id IN (SELECT user_id FROM train)
                AND movie_id IN (SELECT movie_id FROM train) AS warm,
            EXISTS (FROM train t WHERE t.user_id = s.user_id AND t.movie_id = s.movie_id) AS paired
        FROM (FROM inner_split UNION ALL SELECT *, 'validation' FROM validation) s)""",
    """SELECT subset, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
        count(*) FILTER (NOT warm) AS n_cold, count(*) FILTER (paired) AS n_pair_in_train
    FROM flagged GROUP BY subset""",
)

COLD_START_SCREEN = build_query(
    HISTORY_CTE,
    MESSAGES_CTE,
    """SELECT message_id, user_id, movie_id,
        if(user_id IN (SELECT user_id FROM history),
            if(movie_id IN (SELECT movie_id FROM history), 'warm', 'new_movie'),
            if(movie_id IN (SELECT movie_id FROM history), 'new_user', 'both_new')) AS status,
        EXISTS (FROM history h WHERE h.user_id = m.user_id AND h.movie_id = m.movie_id) AS pair_seen
    FROM messages m""",
)
