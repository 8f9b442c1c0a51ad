"""Building blocks for the DuckDB reference queries that the jobs are tested against.

Each rule is deliberately implemented naively, with global windows and cross joins, so that the
queries share no optimizations with the Spark code.
"""

from __future__ import annotations

from collections.abc import Sequence

from halfstar.plans.splits import DEFAULT_SETTINGS, Settings

FACTOR_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "release_year": "release_year",
    "genres": "genres",
    "rating_year": "rating_year",
}
STANDARD_ORDER = tuple(FACTOR_COLUMNS.values())
IS_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"
RELEASE_YEAR = (
    "CASE WHEN regexp_full_match(title, '(?s).*[0-9]{4}.') THEN title[-5:-2]::INT END"
)
RATING_DAY = "make_timestamp(rated_at * 1000000)::DATE"
RATING_YEAR = f"year({RATING_DAY})::INT"
GENRE_NAMES = "list_distinct([lower(trim(g, ' ')) FOR g IN string_split(genres, '|') IF trim(g, ' ') <> ''])"


def build_query(*parts: str) -> str:
    """Build a query from common table expressions (CTEs) and a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def with_features(name: str, source: str) -> str:
    """Build a CTE that adds genres, release year and rating year to ``source``."""
    return f"""{name} AS MATERIALIZED (
        SELECT s.*, genres, {RELEASE_YEAR} AS release_year, {RATING_YEAR} AS rating_year
        FROM {source} s LEFT JOIN movies USING (movie_id))"""


HISTORY_CTE = f"history AS (SELECT * FROM ratings WHERE {IS_VALID})"
MESSAGES_CTE = f"messages AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID})"
PREPARED_CTE = f"{HISTORY_CTE}, {with_features('prepared', 'history')}"
PREPARED_MESSAGES_CTE = f"{MESSAGES_CTE}, {with_features('feed', 'messages')}"


def build_ranked_cte(
    name: str, source: str, salt: str, settings: Settings = DEFAULT_SETTINGS
) -> str:
    """Build CTEs that add ``stratum``, ``draw_rank`` and ``held_out`` to ``source``."""
    seed = settings.seed
    percent = settings.holdout_percent
    rows_per_fold = f"(SELECT count(*) FROM {source}) // {settings.n_folds}"
    n_breakpoints = f"least(5, greatest(2, {rows_per_fold}))" if salt == "fold" else "5"
    return f"""{name}_breaks AS (
        SELECT list_distinct(CASE {n_breakpoints}
            WHEN 2 THEN quantile_cont(rating, [0, 1])
            WHEN 3 THEN quantile_cont(rating, [0, 1 / 2, 1])
            WHEN 4 THEN quantile_cont(rating, [0, 1 / 3, 2 / 3, 1])
            ELSE quantile_cont(rating, [0, 1 / 4, 1 / 2, 3 / 4, 1]) END) AS breaks
        FROM {source}),
    {name} AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY
                md5(concat('{seed}|{salt}|', user_id, '|', movie_id, '|', rated_at)), rating)
                    AS draw_rank,
            draw_rank <= (count(*) OVER (PARTITION BY stratum) * {percent} + 99) // 100 AS held_out
        FROM (SELECT s.*, greatest(1, len([b FOR b IN breaks IF b < rating]))::INT AS stratum
              FROM {source} s, {name}_breaks))"""


def build_holdout_ctes(source: str, settings: Settings = DEFAULT_SETTINGS) -> str:
    """Build the ``outer_split`` and ``inner_split`` CTEs of ``source``, plus their subset CTEs."""

    def seen_in_training(ranked_cte: str) -> str:
        return " AND ".join(
            f"{key} IN (SELECT {key} FROM {ranked_cte} WHERE NOT held_out)"
            for key in ("user_id", "movie_id")
        )

    return f"""{build_ranked_cte("outer_draw", source, "outer", settings)},
    outer_split AS MATERIALIZED (
        SELECT * EXCLUDE (stratum, draw_rank, held_out),
            if(held_out AND {seen_in_training("outer_draw")}, 'validation', 'working') AS subset,
            held_out AND NOT ({seen_in_training("outer_draw")}) AS returned
        FROM outer_draw),
    working AS (SELECT * EXCLUDE (subset, returned) FROM outer_split WHERE subset = 'working'),
    validation AS (
        SELECT * EXCLUDE (subset, returned) FROM outer_split WHERE subset = 'validation'),
    {build_ranked_cte("inner_draw", "working", "inner", settings)},
    inner_split AS MATERIALIZED (
        SELECT * EXCLUDE (stratum, draw_rank, held_out),
            CASE WHEN NOT held_out THEN 'train' WHEN {seen_in_training("inner_draw")} THEN 'test'
                ELSE 'dropped' END AS subset
        FROM inner_draw),
    train AS (SELECT * EXCLUDE (subset) FROM inner_split WHERE subset = 'train'),
    test AS (SELECT * EXCLUDE (subset) FROM inner_split WHERE subset = 'test')"""


def fit(
    model: str,
    source: str,
    lam: str,
    order: Sequence[str] = STANDARD_ORDER,
    trial: str = "0",
) -> str:
    """Build effect CTEs ``<model>_b<i>`` and residual CTEs ``<model>_r<i>``, fitted per ``trial``."""
    ctes = [
        f"{model}_rows AS (SELECT {trial} AS t, {lam} AS penalty, * FROM {source})",
        f"""{model}_b0 AS MATERIALIZED (
            SELECT t, count(*) AS n, avg(rating) AS b FROM {model}_rows GROUP BY t)""",
        f"""{model}_r0 AS (
            SELECT r.*, rating - b AS residual FROM {model}_rows r JOIN {model}_b0 USING (t))""",
    ]
    for i, key in enumerate(order, 1):
        ctes += [
            f"""{model}_b{i} AS MATERIALIZED (
                SELECT t, {key} AS v, count(*) AS n,
                    sum(residual) / (count(*) + any_value(penalty)) AS b
                FROM {model}_r{i - 1} GROUP BY t, v)""",
            f"""{model}_r{i} AS (
                SELECT r.* REPLACE (residual - b AS residual)
                FROM {model}_r{i - 1} r JOIN {model}_b{i} e
                    ON r.t = e.t AND r.{key} IS NOT DISTINCT FROM e.v)""",
        ]
    return ",\n".join(ctes)


def score(
    name: str,
    model: str,
    source: str,
    order: Sequence[str] = STANDARD_ORDER,
    trial: str = "0",
) -> str:
    """Build a CTE that scores ``source`` with ``model``.

    Adds effects ``b<i>``, support counts ``n<i>``, cumulative predictions ``p<i>`` and the final
    ``prediction``.
    """
    stage_columns = [
        f"e{i}.b AS b{i}, e{i}.n AS n{i}, {' + '.join(f'e{j}.b' for j in range(i + 1))} AS p{i}"
        for i in range(len(order) + 1)
    ]
    joins = [
        f"LEFT JOIN {model}_b{i} e{i} ON s.t = e{i}.t AND s.{key} IS NOT DISTINCT FROM e{i}.v"
        for i, key in enumerate(order, 1)
    ]
    return f"""{name} AS (
        SELECT s.*, {", ".join(stage_columns)}, coalesce(p{len(order)}, p0) AS prediction,
            p{len(order)} IS NULL AS fell_back, rating - prediction AS error
        FROM (SELECT {trial} AS t, * FROM {source}) s
        LEFT JOIN {model}_b0 e0 ON s.t = e0.t {" ".join(joins)})"""


SCORED_CTE = f"{PREPARED_CTE}, {PREPARED_MESSAGES_CTE}, {fit('m', 'prepared', '5')}, {score('scored', 'm', 'feed')}"


def rmse(error: str = "error") -> str:
    """Build a root mean squared error expression that is null if any error is null."""
    return f"CASE WHEN count({error}) = count(*) THEN sqrt(avg(({error}) ** 2)) END"


def union_all(selects: Sequence[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)
