"""DuckDB SQL for the top-N movie rankings and the additive model's recommendations."""

from halfstar.plans.common_sql import HISTORY_CTE, PREPARED_CTE, fit, build_query, score

TOP_MOVIES_PER_GENRE = build_query(
    HISTORY_CTE,
    """scores AS (
        SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
            mu + sum(rating - mu) / (count(*) + 5) AS score
        FROM history, (SELECT avg(rating) AS mu FROM history) GROUP BY movie_id, mu)""",
    """SELECT genres,
        row_number() OVER (PARTITION BY genres
            ORDER BY round(score, 9) DESC, movie_id)::INT AS place,
        movie_id, title, n_ratings, mean_rating, score
    FROM scores JOIN movies USING (movie_id) WHERE genres IS NOT NULL QUALIFY place <= 10""",
)

RECOMMEND_UNSEEN_MOVIES = build_query(
    PREPARED_CTE,
    fit("m", "prepared", "5"),
    """candidates AS (
        FROM (SELECT DISTINCT user_id FROM prepared)
        CROSS JOIN (SELECT DISTINCT movie_id, genres, release_year FROM prepared)
        CROSS JOIN (SELECT max(rating_year) AS rating_year, NULL AS rating FROM prepared)
        ANTI JOIN history USING (user_id, movie_id))""",
    score("scored", "m", "candidates"),
    """SELECT user_id, row_number() OVER (
            PARTITION BY user_id ORDER BY round(b1 + b3 + b4, 9) DESC, movie_id)::INT AS place,
        movie_id, prediction
    FROM scored QUALIFY place <= 10""",
)

RECOMMENDATION_BACKTEST = build_query(
    HISTORY_CTE,
    """users AS (
        SELECT user_id, (10 ** floor(log10(count(*))))::BIGINT AS user_band
        FROM history GROUP BY user_id)""",
    "audiences AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM history GROUP BY movie_id)",
    f"""lists AS (
        SELECT 'model' AS method, user_id, place, movie_id FROM ({RECOMMEND_UNSEEN_MOVIES})
        UNION ALL
        SELECT 'popular', user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS place, movie_id
        FROM users CROSS JOIN audiences ANTI JOIN history USING (user_id, movie_id)
        QUALIFY place <= 10)""",
    """likes AS (
        SELECT user_id, movie_id, true AS hit FROM rating_feed
        WHERE rating BETWEEN 4 AND 5 AND movie_id IS NOT NULL
        EXCEPT SELECT user_id, movie_id, true FROM history)""",
    """by_user AS (
        SELECT method, user_band, list(movie_id) AS listed, count(hit) AS hits,
            coalesce(1 / min(place) FILTER (hit), 0) AS reciprocal,
            (SELECT count(*) FROM likes l WHERE l.user_id = u.user_id) AS n_likes
        FROM users u CROSS JOIN (VALUES ('model'), ('popular')) methods(method)
        LEFT JOIN lists USING (method, user_id) LEFT JOIN likes USING (user_id, movie_id)
        GROUP BY method, user_band, u.user_id)""",
    """SELECT method, user_band, count(*) AS n_users,
        len(list_distinct(flatten(list(listed)))) AS n_movies,
        count(*) FILTER (n_likes > 0) AS n_judged, sum(hits)::BIGINT AS n_hits,
        avg(hits / nullif(n_likes, 0)) AS recall, avg(reciprocal) FILTER (n_likes > 0) AS mrr
    FROM by_user GROUP BY method, user_band""",
)
