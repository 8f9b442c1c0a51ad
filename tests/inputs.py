"""Builders for small test datasets. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_RATING_SCHEMA = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "rating": pa.float64(),
    "rated_at": pa.int64(),
}
ARROW_SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "movies": {"movie_id": pa.int64(), "title": pa.string(), "genres": pa.string()},
    "rating_feed": {
        "message_id": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
        **_RATING_SCHEMA,
    },
    "rating_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "raw_line": pa.string(),
    },
    "movie_lines": {"line_id": pa.int64(), "raw_line": pa.string()},
    "rating_archives": {"archive_id": pa.int64(), "zip_bytes": pa.binary()},
}

YEAR_2000 = 946_684_800
YEAR_2001 = 978_307_200
YEAR_2002 = 1_009_843_200
BIG_ID = 2**62 + 1

EDGE_CASE_MOVIES = [
    (1, "Alpha (1995)", "Comedy|Drama"),
    (2, "Beta: The Return (1995)", "Action"),
    (3, "Gamma, The (Le Gamma) (2001)", "Comedy|Drama"),
    (4, "Délta (2001)", "Drama|Comedy"),
    (5, '"Epsilon" Rising (1984)', "(none)"),
    (6, "No Year", " drama |Drama||"),
    (7, "Padded (1999) ", ""),
    (8, None, None),
    (9, "\U0001f3ac (2003\U0001f3ac", "ÉPOPÉE"),
    (10, "Wide Digits (１９９９)", "Action "),
    (11, "1999", "Action"),
    (12, "0007)", None),
    (99, "Never Rated (2010)", "Western"),
]

EDGE_CASE_RATING_LINES = {
    "1::2::3.5::946684800": None,
    "001\t2::05.00\t0": None,
    " 7 :: 8 :: 0.5 ::  ": None,
    "999999999999999999::2::5::99999999999": None,
    "": "blank",
    "   ": "blank",
    "\t": "field_count",
    "1,2,3,4": "field_count",
    "1::2::3": "field_count",
    "1::2::3::4::": "field_count",
    "user::movie::rating::time": "user_id",
    '"1"::2::3::4': "user_id",
    "1234567890123456789::2::3::4": "user_id",
    "1:::2::3::4": "movie_id",
    "1::-2::3::4": "movie_id",
    "1::2::NaN::4": "rating_format",
    "1::2::４::4": "rating_format",
    "1::2::4.::4": "rating_format",
    "1::2::::4": "rating_format",
    "1::2::0.49::4": "rating_range",
    "1::2::" + "9" * 400 + "::4": "rating_range",
    "1::2::3::123456789012": "rated_at",
    "1::2::3::4\u2028": "rated_at",
    "1::2::3::\u00a04": "rated_at",
}

EDGE_CASE_MOVIE_LINES = [
    "1::Alpha, Restored (1995)::Comedy|Drama",
    "2::Beta (1996)::Action",
    "2::Beta (1997)::Action::Extra",
    ' 3 ::"Gamma (2001)::comedy|drama',
    "4::De\u0301lta (2001)::Drama|Comedy",
    "6::No Year:: drama |Drama||",
    "8",
    "13:::Newly Listed (2020):::Drama",
    "",
    "movie::title::genres",
    "::No Id (2000)::Drama",
    "5\t::Tabbed (2000)::Drama",
]


def utc_timestamp(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the named input table."""
    columns = ARROW_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_zip_archive(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive of the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables with nulls, duplicates, huge IDs, boundary times and off-step ratings."""
    rng = random.Random(7)
    user_ids = [*range(1, 31), BIG_ID, -4]
    movie_ids = [*range(1, 15), BIG_ID]
    timestamps = [None, 0, -1, YEAR_2000 - 1, YEAR_2000, YEAR_2001 - 1, YEAR_2001]

    def random_rating() -> float:
        return rng.choice([rng.randint(1, 10) / 2] * 4 + [rng.uniform(0.5, 5)])

    ratings = [
        (
            rng.choice(user_ids),
            rng.choice(movie_ids),
            random_rating(),
            rng.choice(timestamps),
        )
        for _ in range(600)
    ]
    ratings += [(1, 1, 4.0, YEAR_2000)] * 150
    ratings += [(100 + n, 1, random_rating(), YEAR_2000 + n) for n in range(60)]
    ratings += [(2, 200 + n, random_rating(), YEAR_2001 + n) for n in range(40)]
    invalid_ratings = [
        (None, 1, 3.0, 5),
        (1, None, 3.0, 5),
        (None, None, None, None),
        (None, None, None, None),
    ]
    invalid_ratings += [
        (500, 1, value, 5)
        for value in (None, float("nan"), float("inf"), 0.25, -1.0, 45.0)
    ]

    offsets = [0, 1, 1799, 1800, 1801, 3600, 3601, 86_399, 86_400, 7 * 86_400]
    event_times = [
        *timestamps,
        *[start + offset for start in (YEAR_2001, YEAR_2002) for offset in offsets],
    ]
    feed_ratings = [
        (
            rng.choice([*user_ids[:8], 900]),
            rng.choice([*movie_ids, 99]),
            random_rating(),
            rng.choice(event_times),
        )
        for _ in range(300)
    ]
    delays = [-7200, 0, 3599.999, 3600, 3601, 89_999.5, 90_000]
    feed = [
        (n, utc_timestamp((row[3] or YEAR_2001) + rng.choice(delays)), *row)
        for n, row in enumerate(feed_ratings + invalid_ratings)
    ]
    feed += feed[::7]
    rng.shuffle(feed)

    file_names = ["ratings 1+2%.dat", "_hidden/déjà.gz"]
    lines = [*EDGE_CASE_RATING_LINES, *EDGE_CASE_RATING_LINES, "1::1::1::1"]
    return {
        "ratings": ratings + invalid_ratings,
        "movies": EDGE_CASE_MOVIES,
        "rating_feed": feed,
        "rating_lines": [
            (n, rng.choice(file_names), line) for n, line in enumerate(lines)
        ],
        "movie_lines": list(enumerate(EDGE_CASE_MOVIE_LINES)),
    }
