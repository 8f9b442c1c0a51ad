"""DuckDB reference queries for the model diagnostics."""

from halfstar.plans.common_sql import SCORED_CTE, fit, build_query, rmse, score

FALLBACK_POLICY_COMPARISON = build_query(
    SCORED_CTE,
    """rules AS (
        FROM (VALUES ('mean'), ('partial')) p(policy), (VALUES (false), (true)) c(clipped)),
    errors AS (
        SELECT policy, clipped,
            if(policy = 'mean', prediction, list_sum([b0, b1, b2, b3, b4, b5])) AS p,
            rating - if(clipped AND p IS NOT NULL, least(5, greatest(0.5, p)), p) AS e, message_id
        FROM rules, scored)""",
    """SELECT policy, clipped, count(message_id) AS n_scored, sqrt(avg(e * e)) AS rmse,
        avg(abs(e)) AS mae
    FROM rules LEFT JOIN errors USING (policy, clipped) GROUP BY ALL""",
)

ERROR_BY_SEGMENT = build_query(
    SCORED_CTE,
    """segments AS (
        SELECT 'genres' AS dimension, genres AS segment, * FROM scored
        UNION ALL SELECT 'release_year', release_year::VARCHAR, * FROM scored
        UNION ALL SELECT 'rating_year', rating_year::VARCHAR, * FROM scored)""",
    f"""SELECT dimension, segment, count(*) AS n_scored, count(*) FILTER (fell_back) AS n_fallback,
        avg(error) AS mean_error, avg(abs(error)) AS mae, {rmse()} AS rmse
    FROM segments GROUP BY ALL""",
)

ERROR_BY_SUPPORT = build_query(
    SCORED_CTE,
    fit("plain", "prepared", "0"),
    score("plain_scored", "plain", "feed"),
    f"""SELECT coalesce(10 ** floor(log10(s.n2)), 0)::BIGINT AS user_band,
        coalesce(10 ** floor(log10(s.n1)), 0)::BIGINT AS movie_band, count(*) AS n_scored,
        {rmse("p.error")} AS rmse_plain, {rmse("s.error")} AS rmse_shrunk
    FROM scored s JOIN plain_scored p USING (message_id) GROUP BY ALL""",
)

PREDICTION_CALIBRATION = build_query(
    SCORED_CTE,
    """SELECT predicted_stars, count(*) AS n_scored, avg(prediction) AS mean_prediction,
        avg(rating) AS mean_rating, median(rating) AS median_rating,
        avg((abs(rating - predicted_stars) <= 0.5)::INT) AS close_share
    FROM (SELECT *, floor(2 * prediction + 0.5) / 2 AS predicted_stars FROM scored)
    WHERE NOT fell_back GROUP BY predicted_stars""",
)

RANKING_QUALITY = build_query(
    SCORED_CTE,
    """kept AS (
        FROM scored QUALIFY message_id = max(message_id) OVER (PARTITION BY user_id, movie_id)),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal,
            row_number() OVER (PARTITION BY user_id
                ORDER BY round(prediction, 9) DESC, movie_id) AS place
        FROM kept)""",
    """SELECT user_id, count(*) AS n_movies,
        sum(rating / log2(place + 1)) FILTER (place <= 10)
            / sum(rating / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg,
        avg((rating >= 4)::INT) FILTER (place <= 10) AS liked_share
    FROM placed GROUP BY user_id HAVING count(*) >= 2""",
)
