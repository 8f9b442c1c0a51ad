"""DuckDB reference queries for the curation jobs."""

from halfstar.plans.common_sql import (
    HISTORY_CTE,
    MESSAGES_CTE,
    PREPARED_CTE,
    RELEASE_YEAR,
    build_query,
)
from halfstar.plans.ingest_sql import ACCEPTED_MOVIE_LINES_CTE

PREPARE_RATINGS = build_query(PREPARED_CTE, "SELECT * EXCLUDE (rated_at) FROM prepared")

RATING_QUALITY_AUDIT = build_query(
    """pairs AS (
        SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
    findings (finding, n_rows) AS (
        SELECT 'all_rows', count(*) FROM ratings
        UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
        UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
        UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
        UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
        UNION ALL SELECT 'off_scale', count(*) FROM ratings
            WHERE isnan(rating) OR rating < 0.5 OR rating > 5
        UNION ALL SELECT 'off_step', count(*) FROM ratings
            WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2)
        UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings
            ANTI JOIN movies USING (movie_id)
        UNION ALL SELECT 'extra_copy', count(*)
            FROM (FROM ratings EXCEPT ALL SELECT DISTINCT * FROM ratings)
        UNION ALL SELECT 'extra_for_pair', count(*)
            FROM (FROM pairs EXCEPT ALL SELECT DISTINCT * FROM pairs))""",
    "SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS share FROM findings",
)

CATALOG_GAPS = build_query(
    HISTORY_CTE,
    "rated AS (SELECT movie_id, count(*) AS n FROM history GROUP BY 1)",
    f"""gaps (movie_id, gap) AS (
        SELECT movie_id, 'unlisted' FROM rated ANTI JOIN movies USING (movie_id)
        UNION ALL SELECT movie_id, 'unrated' FROM movies ANTI JOIN rated USING (movie_id)
        UNION ALL SELECT movie_id, 'no_year' FROM movies WHERE {RELEASE_YEAR} IS NULL
        UNION ALL SELECT movie_id, 'no_genres' FROM movies WHERE genres IS NULL OR genres = '')""",
    "SELECT movie_id, gap, coalesce(n, 0) AS n_ratings FROM gaps LEFT JOIN rated USING (movie_id)",
)

UPSERT_RATINGS = build_query(
    HISTORY_CTE,
    MESSAGES_CTE,
    """SELECT user_id, movie_id, rating, rated_at, origin
    FROM (SELECT *, 'history' AS origin FROM history
          UNION ALL BY NAME SELECT *, 'feed' AS origin FROM messages)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, origin, message_id DESC, rating DESC) = 1""",
)

_MERGED_CATALOG_CTE = f"""{ACCEPTED_MOVIE_LINES_CTE},
    winners AS (
        SELECT movie_id, title, genres FROM accepted_movies
        QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)),
    merged AS (FROM winners UNION ALL FROM movies ANTI JOIN winners USING (movie_id))"""

UPSERT_MOVIE_CATALOG = build_query(
    _MERGED_CATALOG_CTE,
    """SELECT m.*, CASE
        WHEN o.movie_id IS NULL THEN 'inserted'
        WHEN m.title IS DISTINCT FROM o.title OR m.genres IS DISTINCT FROM o.genres THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM merged m LEFT JOIN movies o ON m.movie_id = o.movie_id""",
)

RESTATE_PREPARED_RATINGS = build_query(
    PREPARED_CTE,
    _MERGED_CATALOG_CTE,
    f"""SELECT user_id, movie_id, rating, rating_year,
        p.genres AS old_genres, m.genres AS new_genres,
        release_year AS old_release_year, {RELEASE_YEAR} AS new_release_year
    FROM prepared p LEFT JOIN merged m USING (movie_id)
    WHERE old_genres IS DISTINCT FROM new_genres
        OR old_release_year IS DISTINCT FROM new_release_year""",
)
