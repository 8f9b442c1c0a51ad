"""DuckDB SQL for parsing and validating input lines and listing the rejected ones."""

from halfstar.plans.common_sql import build_query

CHECKED_RATING_LINES_CTE = r"""checked_lines AS (
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'rating_format'
        WHEN try_cast(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'rating_range'
        WHEN NOT regexp_full_match(f[4], '[0-9]{0,11}') THEN 'rated_at' END AS reason
    FROM (SELECT *, [trim(x, ' ')
        FOR x IN string_split(replace(raw_line, '::', chr(9)), chr(9))] AS f
          FROM rating_lines))"""

ACCEPTED_MOVIE_LINES_CTE = """accepted_movies AS (
    SELECT line_id, try_cast(trim(f[1], ' ') AS BIGINT) AS movie_id, coalesce(f[2], '') AS title,
        coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_id, string_split(raw_line, '::') AS f FROM movie_lines)
    WHERE regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}'))"""

RATING_LINE_REJECTS = build_query(
    CHECKED_RATING_LINES_CTE,
    "SELECT line_id, file_name, raw_line, reason FROM checked_lines WHERE reason IS NOT NULL",
)
