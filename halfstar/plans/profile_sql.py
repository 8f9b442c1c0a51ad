"""DuckDB SQL for the summary counts and histograms."""

from halfstar.plans.common_sql import (
    HISTORY_CTE,
    PREPARED_CTE,
    build_holdout_ctes,
    build_query,
    union_all,
)

_CHART_VALUE_QUERIES = {
    "movie": "SELECT log10(count(*)) FROM {} GROUP BY movie_id",
    "user": "SELECT log10(count(*)) FROM {} GROUP BY user_id",
    "genres": "SELECT log10(count(*)) FROM {} GROUP BY genres",
    "release_year": "SELECT release_year FROM {}",
    "rating_year": "SELECT rating_year FROM {}",
    "rating": "SELECT rating FROM {}",
}


def _build_bin_ctes(source: str, *charts: str) -> str:
    value_queries = [
        f"SELECT '{chart}' AS chart, x::DOUBLE AS x FROM ({_CHART_VALUE_QUERIES[chart].format(source)}) v(x)"
        for chart in charts
    ]
    return f"""points AS (FROM ({union_all(value_queries)}) WHERE x IS NOT NULL),
    axes AS (
        SELECT chart,
            if(max(x) = min(x), 0.1, (max(x) - min(x)) / if(chart = 'rating', 9, 49)) AS w,
            w / 2 + floor((min(x) - w / 2) / w) * w AS origin
        FROM points GROUP BY chart),
    filled AS (
        SELECT chart, greatest(0, ceil((x - origin) / w - 1e-8) - 1)::INT AS bin, count(*) AS n
        FROM points JOIN axes USING (chart) GROUP BY ALL),
    bins AS (
        SELECT chart, bin::INT AS bin, origin + bin * w AS lower_edge, lower_edge + w AS upper_edge,
            coalesce(n, 0) AS n
        FROM (SELECT chart, unnest(range(max(bin) + 1)) AS bin FROM filled GROUP BY chart)
        JOIN axes USING (chart) LEFT JOIN filled USING (chart, bin))"""


DATASET_SUMMARY = build_query(
    PREPARED_CTE,
    """SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
        count(*) AS n_ratings, count(DISTINCT [genres]) AS n_genres,
        count(DISTINCT [release_year]) AS n_release_years,
        count(DISTINCT [rating_year]) AS n_rating_years
    FROM prepared""",
)
POPULARITY_HISTOGRAMS = build_query(
    PREPARED_CTE,
    _build_bin_ctes("prepared", "movie", "user", "genres"),
    "SELECT * FROM bins",
)
YEAR_HISTOGRAMS = build_query(
    PREPARED_CTE,
    _build_bin_ctes("prepared", "release_year", "rating_year"),
    "SELECT * FROM bins",
)
RATING_HISTOGRAM = build_query(
    HISTORY_CTE,
    _build_bin_ctes("history", "rating"),
    "SELECT * EXCLUDE (chart), (SELECT avg(rating) FROM history) AS mean_rating FROM bins",
)
EXPLORATION_REPORT = build_query(
    PREPARED_CTE,
    build_holdout_ctes("prepared"),
    _build_bin_ctes("working", *_CHART_VALUE_QUERIES),
    "SELECT * FROM bins",
)
