"""DuckDB SQL for rating statistics per movie, user, genre and year."""

from halfstar.plans.common_sql import (
    GENRE_NAMES,
    HISTORY_CTE,
    PREPARED_CTE,
    build_query,
)

MOVIE_RATING_STATS = build_query(
    HISTORY_CTE,
    """SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
        avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
        rank() OVER (ORDER BY count(*) DESC) AS place
    FROM history LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title""",
)

USER_RATING_STATS = build_query(
    HISTORY_CTE,
    """SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
        avg(rating) AS mean_rating, median(rating) AS median_rating,
        min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
    FROM history GROUP BY user_id""",
)

GENRE_RATING_STATS = build_query(
    PREPARED_CTE,
    """SELECT genres, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
        count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
        count(*) / (SELECT count(*) FROM history) AS share
    FROM prepared GROUP BY genres""",
)

YEAR_CUBE = build_query(
    PREPARED_CTE,
    """cells (grain, release_year, rating_year, user_id, rating) AS (
        SELECT 'both', release_year, rating_year, user_id, rating FROM prepared
        UNION ALL SELECT 'release_year', release_year, NULL, user_id, rating FROM prepared
        UNION ALL SELECT 'rating_year', NULL, rating_year, user_id, rating FROM prepared
        UNION ALL SELECT 'total', NULL, NULL, user_id, rating FROM prepared)""",
    """SELECT grain, release_year, rating_year, count(*) AS n_ratings,
        count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
    FROM cells GROUP BY ALL""",
)

POPULARITY_CONCENTRATION = build_query(
    HISTORY_CTE,
    """sizes (side, n) AS (
        SELECT 'movie', count(*) FROM history GROUP BY movie_id
        UNION ALL SELECT 'user', count(*) FROM history GROUP BY user_id),
    placed AS (
        SELECT *, ceil(100 * row_number() OVER (PARTITION BY side ORDER BY n DESC)
            / count(*) OVER (PARTITION BY side))::INT AS top_percent
        FROM sizes)""",
    """SELECT side, top_percent, count(*) AS n_ids, sum(n)::BIGINT AS n_ratings,
        sum(sum(n)) OVER (PARTITION BY side ORDER BY top_percent)
            / (SELECT count(*) FROM history) AS cumulative_share
    FROM placed GROUP BY side, top_percent""",
)

SINGLE_GENRE_TRENDS = build_query(
    PREPARED_CTE,
    f"""years AS (SELECT rating_year, count(*) AS total FROM prepared GROUP BY 1),
    trends AS (
        SELECT genre, rating_year, count(*) AS n_ratings, avg(rating) AS mean_rating,
            count(*) / any_value(total) AS share_of_year
        FROM (SELECT *, unnest({GENRE_NAMES}) AS genre FROM prepared)
        JOIN years USING (rating_year) GROUP BY ALL)""",
    """SELECT t.*, t.share_of_year - p.share_of_year AS share_change
    FROM trends t LEFT JOIN trends p ON t.genre = p.genre AND t.rating_year = p.rating_year + 1""",
)
