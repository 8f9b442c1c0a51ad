"""DuckDB SQL for the report on drift between the feed and the history."""

from halfstar.plans.common_sql import (
    FACTOR_COLUMNS,
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    build_query,
    union_all,
)

_FEATURE_VALUE_SELECTS = [
    f"SELECT received_month, is_new, '{name}' AS feature, {column}::VARCHAR AS v FROM compared"
    for name, column in {**FACTOR_COLUMNS, "rating": "rating"}.items()
]

FEED_DRIFT_REPORT = build_query(
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    """dated AS (
        SELECT *, true AS is_new,
            date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month
        FROM feed)""",
    """compared AS (
        FROM dated UNION ALL BY NAME
        SELECT *, false AS is_new FROM prepared, (SELECT DISTINCT received_month FROM dated))""",
    f"""counts AS (
        SELECT received_month, feature, count(*) FILTER (is_new) AS n,
            count(*) FILTER (NOT is_new) AS n_past
        FROM ({union_all(_FEATURE_VALUE_SELECTS)}) GROUP BY received_month, feature, v)""",
    """shares AS (
        SELECT *, n_past / nullif(sum(n_past) OVER own, 0) AS p, n / sum(n) OVER own AS q
        FROM counts WINDOW own AS (PARTITION BY received_month, feature))""",
    """SELECT received_month, feature, sum(n)::BIGINT AS n_messages,
        count(*) FILTER (n_past = 0) AS n_new_values,
        sum(if(n_past = 0, n, 0))::BIGINT AS n_unknown,
        sum(if(p = 0, 0, p * log2(2 * p / (p + q)))
            + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2 AS divergence
    FROM shares GROUP BY received_month, feature""",
)
