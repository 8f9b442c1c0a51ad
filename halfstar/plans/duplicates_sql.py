"""DuckDB SQL for the movie deduplication report."""

from halfstar.plans.common_sql import HISTORY_CTE, build_query

MERGE_DUPLICATE_MOVIES = build_query(
    HISTORY_CTE,
    """named AS (
        SELECT movie_id,
            regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g') AS name,
            (SELECT count(*) FROM history h WHERE h.movie_id = m.movie_id) AS n_ratings
        FROM movies m)""",
    r"""grouped AS (
        SELECT movie_id, first(movie_id) OVER alike AS kept_id,
            count(*) OVER alike AS group_size, n_ratings
        FROM named
        WINDOW alike AS (
            PARTITION BY name, if(regexp_matches(name, '\([0-9]{4}\)$'), NULL, movie_id)
            ORDER BY n_ratings DESC, movie_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))""",
    """merged AS (
        SELECT kept_id, count(rating) AS merged_ratings, count(DISTINCT user_id) AS merged_users,
            avg(rating) AS merged_mean
        FROM grouped LEFT JOIN history USING (movie_id) GROUP BY kept_id)""",
    "SELECT * FROM grouped JOIN merged USING (kept_id)",
)
