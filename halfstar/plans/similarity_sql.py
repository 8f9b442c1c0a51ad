"""DuckDB SQL for movie similarity and item-based rating predictions."""

from halfstar.plans.common_sql import HISTORY_CTE, MESSAGES_CTE, build_query

_NEIGHBORS_CTE = f"""{HISTORY_CTE},
    kept AS MATERIALIZED (
        FROM history QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
            corr(a.rating, b.rating) AS similarity
        FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY 1, 2
        HAVING n_common >= 10 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)),
    partners AS (
        SELECT movie_id, row_number() OVER (
                PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS place,
            similar_id, n_common, similarity
        FROM pairs WHERE similarity > 1e-9 QUALIFY place <= 20)"""

SIMILAR_MOVIES = build_query(_NEIGHBORS_CTE, "SELECT * FROM partners")

NEIGHBOR_PREDICTIONS = build_query(
    _NEIGHBORS_CTE,
    MESSAGES_CTE,
    """means AS (SELECT movie_id, avg(rating) AS mean FROM kept GROUP BY 1),
    neighbors AS (
        SELECT message_id, count(*) AS n,
            sum(similarity * (k.rating - mean)) / sum(similarity) AS shift
        FROM messages m JOIN partners p USING (movie_id)
        JOIN kept k ON k.user_id = m.user_id AND k.movie_id = similar_id
        JOIN means ON means.movie_id = similar_id GROUP BY 1)""",
    """SELECT message_id, rating, coalesce(n, 0)::INT AS n_neighbors,
        coalesce(mean, (SELECT avg(rating) FROM kept)) + coalesce(shift, 0) AS prediction
    FROM messages LEFT JOIN means USING (movie_id) LEFT JOIN neighbors USING (message_id)""",
)
