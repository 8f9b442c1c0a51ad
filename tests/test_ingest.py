"""Tests for text file and zip archive ingestion. All data, including corruption, is synthetic."""

from __future__ import annotations

import io
import itertools
import zipfile
from unittest.mock import Mock, patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.plans import ingest
from halfstar.sources import archives
from halfstar.storage.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.inputs import EDGE_CASE_MOVIE_LINES, EDGE_CASE_RATING_LINES, make_zip_archive


def test_rating_lines_are_loaded_or_quarantined_unchanged(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b+c%.dat").write_bytes(
        "\r\n".join(EDGE_CASE_RATING_LINES).encode()
    )
    for _ in range(2):
        ratings_df = ingest.load_rating_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert collect_sorted_rows(ratings_df) == [
        (1, 2, 3.5, 946684800),
        (1, 2, 5.0, 0),
        (7, 8, 0.5, None),
        (999999999999999999, 2, 5.0, 99999999999),
    ]
    expected_rejects = sorted(
        ("a b+c%.dat", line, reason)
        for line, reason in EDGE_CASE_RATING_LINES.items()
        if reason
    )
    assert (
        collect_sorted_rows(
            read_table(spark, f"{tmp_path}/out/quarantine/rating_lines")
        )
        == expected_rejects
    )


def test_movie_parsing_preserves_quotes_and_colons(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "movies.dat").write_bytes(
        "\n".join(EDGE_CASE_MOVIE_LINES).encode()
    )
    assert collect_sorted_rows(
        ingest.load_movie_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ) == [
        (1, "Alpha, Restored (1995)", "Comedy|Drama", 1995),
        (2, "Beta (1996)", "Action", 1996),
        (2, "Beta (1997)", "Action::Extra", 1997),
        (3, '"Gamma (2001)', "comedy|drama", 2001),
        (4, "De\u0301lta (2001)", "Drama|Comedy", 2001),
        (6, "No Year", " drama |Drama||", None),
        (8, "", "", None),
        (13, ":Newly Listed (2020)", ":Drama", 2020),
    ]
    assert read_table(spark, f"{tmp_path}/out/quarantine/movie_lines").count() == 4


@pytest.fixture
def volumes(tmp_path, monkeypatch):
    """Write valid and corrupt archives, and shrink the block size so members span several blocks."""
    monkeypatch.setattr(archives, "BLOCK_CHARS", 7)
    uncompressed_zip = make_zip_archive(
        {"ratings.dat": "9::9::1::1\n", "notes.txt": "checked"}, zipfile.ZIP_STORED
    )
    files = {
        "volume 2.zip": make_zip_archive(
            {
                "set/": "",
                "set/ratings.dat": "1::1::4::10\r\n\r\n1::2::3::\r2::3::5::30",
                "set/movies.dat": "1::Old (1990)::A\n2::First (1991)::B\n2::Last (1992)::C\nbad\n",
                "old_ratings.dat": "8::8::1::1\n",
                "empty.txt": "",
            }
        ),
        "volume-10.zip": make_zip_archive(
            {"movies.dat": b"1::New \xff (1993)::D\n", "ratings.dat": "1::1::4::10\n"}
        ),
        "3.zip": b"",
        "4.zip": uncompressed_zip[:-10],
        "5.zip": uncompressed_zip.replace(b"checked", b"chocked"),
        "page.zip": b"<html>not found</html>",
        "6.zip": make_zip_archive({}),
        "readme.txt": b"not an archive",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    return f"{tmp_path}/in"


def test_manifest_lists_members_and_flags_corrupt_archives(spark, volumes):
    assert collect_sorted_rows(ingest.archive_manifest(spark, volumes)) == [
        (None, None, False, None, None),
        (2, "empty.txt", True, 0, 0),
        (2, "old_ratings.dat", True, 11, 1),
        (2, "set/movies.dat", True, 58, 4),
        (2, "set/ratings.dat", True, 36, 4),
        *[(archive_id, None, False, None, None) for archive_id in (3, 4, 5)],
        (10, "movies.dat", True, 19, 1),
        (10, "ratings.dat", True, 12, 1),
    ]


def test_ingest_joins_latest_movie_record_and_quarantines_corrupt_archives(
    spark, volumes, tmp_path
):
    assert collect_sorted_rows(
        ingest.ingest_archives(spark, volumes, f"{tmp_path}/out")
    ) == [
        (1, 1, 4.0, 10, "New \ufffd (1993)", "D"),
        (1, 1, 4.0, 10, "New \ufffd (1993)", "D"),
        (1, 2, 3.0, None, "Last (1992)", "C"),
        (2, 3, 5.0, 30, None, None),
    ]
    corrupt_archives_df = read_table(spark, f"{tmp_path}/out/quarantine/archives")
    assert collect_sorted_rows(corrupt_archives_df, "archive_name") == [
        ("3.zip",),
        ("4.zip",),
        ("5.zip",),
        ("page.zip",),
    ]
    rejected_lines_df = read_table(spark, f"{tmp_path}/out/quarantine/archive_lines")
    assert collect_sorted_rows(
        rejected_lines_df, "archive_id", "member_name", "raw_line"
    ) == [
        (2, "set/movies.dat", "bad"),
        (2, "set/ratings.dat", ""),
    ]


def test_splitting_large_archive_across_tasks_preserves_results(
    spark, tmp_path, monkeypatch
):
    members = {}
    for part in range(12):
        members[f"{part}/ratings.dat"] = f"{part}::1::4::{part}\n" * 100
        members[f"{part}/movies.dat"] = f"1::Listing {part} (1999)::Drama"
    valid_zip = make_zip_archive(members, zipfile.ZIP_STORED)
    # Simulate corruption: two members read by different tasks fail their checksums.
    corrupt_zip = valid_zip.replace(b"3::1::4::3", b"3::1::5::3").replace(
        b"9::1::4::9", b"9::1::5::9"
    )
    for archive_id, content in enumerate(
        [valid_zip, corrupt_zip, b"no archive", make_zip_archive({})], 1
    ):
        (tmp_path / f"{archive_id}.zip").write_bytes(content)
    input_dir = str(tmp_path)
    out_dir = f"{tmp_path}-out"
    unsplit_manifest = collect_sorted_rows(ingest.archive_manifest(spark, input_dir))

    monkeypatch.setattr(archives, "ZIP_BYTES_PER_TASK", 2000)
    chunks_df = archives.read_archives(spark, input_dir).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert len({row.task for row in chunks_df.collect() if row.archive_id == 1}) > 1
    manifest_df = ingest.archive_manifest(spark, input_dir)
    assert collect_sorted_rows(manifest_df) == unsplit_manifest
    expected_statuses = [(1, True)] * len(members) + [(2, False), (3, False)]
    assert (
        collect_sorted_rows(manifest_df, "archive_id", "readable") == expected_statuses
    )
    expected = [
        (part, 1, 4.0, part, "Listing 11 (1999)", "Drama") for part in range(12)
    ]
    assert sorted(
        collect_sorted_rows(ingest.ingest_archives(spark, input_dir, out_dir))
    ) == sorted(expected * 100)
    corrupt_archives_df = read_table(spark, f"{out_dir}/quarantine/archives")
    assert collect_sorted_rows(corrupt_archives_df, "archive_id") == [(2,), (3,)]


def test_manifest_tolerates_truncation_or_corruption_at_any_offset(spark, tmp_path):
    compression_methods = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2)
    valid_zips = [
        make_zip_archive({"ratings.dat": "1::1::4::10\n" * 20}, method)
        for method in compression_methods
    ]
    corrupt_zips = [
        content[:offset] + suffix
        for content in valid_zips
        for offset in range(len(content))
        for suffix in (
            b"",
            b"\x00" + content[offset + 1 :],
            b"\xff" + content[offset + 1 :],
        )
    ]
    for archive_id, content in enumerate(corrupt_zips):
        (tmp_path / f"{archive_id}.zip").write_bytes(content)
    manifest_df = ingest.archive_manifest(spark, str(tmp_path))
    assert set(collect_sorted_rows(manifest_df, "readable", "n_lines")) == {
        (False, None),
        (True, 20),
    }


def test_ingests_archive_larger_than_2_gib(spark, tmp_path):
    with open(tmp_path / "déjà + 100% 7.zip", "wb") as file:
        # Seeking creates a sparse file, so the gap uses no disk space.
        file.seek(3 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("ratings.dat", "1::2::3::4\n")
    assert collect_sorted_rows(ingest.ingest_archives(spark, str(tmp_path))) == [
        (1, 2, 3.0, 4, None, None)
    ]


def test_archive_ingest_matches_file_ingest_for_very_long_lines(spark, tmp_path):
    title = "é" * 18_000_000 + " (1999)"
    long_rating_lines = ["5::77::4::" + " " * 18_000_000 + "9", "6::77::3::9" * 100_000]
    members = {
        "ratings": "\r\n".join(
            [*EDGE_CASE_RATING_LINES, *long_rating_lines, "", "1::1::1::1"]
        ),
        "movies": "\n".join(
            ["x" * 1_000_000, *EDGE_CASE_MOVIE_LINES, f"77::{title}::Epic"]
        ),
    }
    (tmp_path / "1.zip").write_bytes(
        make_zip_archive({f"{n}.dat": text for n, text in members.items()})
    )
    for name, text in members.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.dat").write_bytes(text.encode())
    out_dir = f"{tmp_path}/out"
    archive_df = ingest.ingest_archives(spark, str(tmp_path), out_dir)
    ratings_df = ingest.load_rating_files(spark, f"{tmp_path}/ratings", out_dir)
    movies_df = ingest.load_movie_files(spark, f"{tmp_path}/movies", out_dir)

    def collect_rejects(*table_names):
        quarantine_dfs = [
            read_table(spark, f"{out_dir}/quarantine/{table_name}")
            for table_name in table_names
        ]
        return sorted(
            row
            for df in quarantine_dfs
            for row in collect_sorted_rows(df, "raw_line", "reason")
        )

    assert collect_sorted_rows(archive_df, *ratings_df.columns) == collect_sorted_rows(
        ratings_df
    )
    for df in (archive_df, movies_df):
        assert collect_sorted_rows(df.filter("movie_id = 77"), "title", "genres") == [
            (title, "Epic")
        ]
    assert collect_rejects("archive_lines") == collect_rejects(
        "rating_lines", "movie_lines"
    )


@given(st.text("aé\r\n", max_size=40) | st.text("abcdefghi\n", min_size=30))
def test_member_chunks_are_bounded_and_reassemble_into_original_lines(text):
    archive = zipfile.ZipFile(io.BytesIO(make_zip_archive({"lines": text})))
    with patch.object(archives, "BLOCK_CHARS", 3):
        chunks = list(archives._read_member_chunks(frozenset(["lines"]), archive))
    blocks = itertools.groupby(chunks, lambda chunk: chunk["block"])
    block_texts = ["".join(chunk["text"] for chunk in block) for _, block in blocks]
    assert [
        line for block in block_texts for line in block.split("\n")
    ] == text.splitlines()
    assert all(len(chunk["text"]) <= 6 for chunk in chunks)


def test_storage_read_error_is_not_treated_as_archive_corruption():
    mock_file = Mock(
        **{"size.return_value": 100, "read_at.side_effect": OSError("connection reset")}
    )
    with pytest.raises(archives.StorageReadError) as exc_info:
        zipfile.ZipFile(io.BufferedReader(archives._StorageStream(mock_file)))
    assert not isinstance(exc_info.value, archives.CORRUPTION_ERRORS)


def test_empty_input_directory_returns_empty_tables(spark, tmp_path):
    for job in (
        ingest.archive_manifest,
        ingest.ingest_archives,
        ingest.load_rating_files,
    ):
        assert job(spark, str(tmp_path)).count() == 0
