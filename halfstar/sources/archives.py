"""Read a directory of zip archives, extracting them on the executors.

Spark has no zip codec, so tasks receive archive paths. The members of a large archive are
distributed across tasks. Each task streams members of any size through ``zipfile`` and emits the
text in blocks of complete lines; a block with a very long line is split into numbered chunks.
Concatenation, line splitting and parsing run in the JVM, after a shuffle that distributes the
blocks of a large member across the cluster. The directory must be on a file system that PyArrow
supports.
"""

from __future__ import annotations

import io
import itertools
import lzma
import posixpath
import re
import string
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    posexplode_outer,
    regexp_extract,
    sort_array,
    split,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.text import percent_decode
from halfstar.session import get_shuffle_partitions
from halfstar.storage import files

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CHARS = 1 << 18
BATCH_CHARS = 1 << 24
READ_BUFFER_BYTES = 1 << 20
ZIP_BYTES_PER_TASK = 1 << 25
BLOCK_NUMBERS_PER_MEMBER = 1 << 32
ALL_MEMBERS = slice(None)
# Raised by zipfile and its decompressors for truncated, corrupt, encrypted or unsupported files.
CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Unpacker = Callable[[zipfile.ZipFile, slice], Iterator[dict]]


class StorageReadError(Exception):
    """A storage read failed. This does not imply corruption, so the task fails and is retried."""


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``*.zip`` files in ``folder`` as ``archive_id, archive_name, uri, first, end``.

    The ID is the file name's numeric suffix, as in ``volume-0042.zip``, or null. Each row covers
    the member index range ``[first, end)``, where null means unbounded. A large archive is split
    into several rows so that separate tasks can extract it.
    """
    uris, total_bytes = files.list_files(spark, folder, "*.zip")
    archive_name = percent_decode(substring_index("uri", "/", -1))
    archive_id = regexp_extract(archive_name, r"((?:^-)?[0-9]+)\.zip$", 1).try_cast(
        "long"
    )
    bounds = [lit(None).cast("int").alias(bound) for bound in ("first", "end")]
    archives = uris.select(
        archive_id.alias("archive_id"),
        archive_name.alias("archive_name"),
        "uri",
        *bounds,
    )
    if total_bytes <= ZIP_BYTES_PER_TASK:
        return archives
    num_partitions = max(
        total_bytes // ZIP_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    split_ranges = partial(_split_member_ranges, ZIP_BYTES_PER_TASK)
    ranges = _unpack_archives(
        archives, split_ranges, "uri STRING, first INT, end INT"
    ).select(*archives.columns)
    return ranges.repartition(num_partitions, "uri", "first")


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per file in each archive, with its size and line count.

    A corrupt archive has at least one row with ``readable`` false; its other rows must be
    discarded.
    """
    return _unpack_archives(
        archives,
        _describe_members,
        "member_name STRING, n_bytes BIGINT, n_lines BIGINT",
    )


def read_member_lines(archives: DataFrame, base_names: Collection[str]) -> DataFrame:
    """Return each ``raw_line`` of the members named in ``base_names``, in any directory.

    Lines are never truncated, and ``block`` and ``line`` give their order within an archive.
    Corruption may be detected after some lines have been read: the archive then also has a row
    with ``readable`` false, and its lines must be discarded.
    """
    unpacker = partial(_read_member_chunks, frozenset(base_names))
    chunks = _unpack_archives(
        archives, unpacker, "member_name STRING, block BIGINT, piece INT, text STRING"
    )
    # An explicit count stops AQE from coalescing partitions, which are small but slow to parse.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(archives.sparkSession), "archive_name", "block"
    )
    sorted_chunks = sort_array(collect_list(F.struct("piece", "text")))["text"]
    blocks = repartitioned.groupBy(*chunks.drop("piece", "text").columns).agg(
        when(col("readable"), array_join(sorted_chunks, "")).alias("text")
    )
    lines = posexplode_outer(split("text", "\n")).alias("line", "raw_line")
    return blocks.select("*", lines).drop("text")


def _unpack_archives(
    archives: DataFrame, unpacker: Unpacker, columns: str
) -> DataFrame:
    schema = StructType.fromDDL(
        f"archive_id BIGINT, archive_name STRING, readable BOOLEAN, {columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_chars = [], 0
            for source in batch.to_pylist():
                members = slice(source["first"], source["end"])
                for row in _read_until_corruption(source["uri"], members, unpacker):
                    rows.append({**source, "readable": True, **row})
                    buffered_chars += len(row.get("text", ""))
                    if buffered_chars >= BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return archives.mapInArrow(unpack_partition, schema)


def _read_until_corruption(
    uri: str, members: slice, unpacker: Unpacker
) -> Iterator[dict]:
    # PyArrow uses the s3 scheme instead of Hadoop's s3a/s3n, and only accepts ASCII URIs.
    ascii_uri = quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    file_system, path = FileSystem.from_uri(ascii_uri)
    with file_system.open_input_file(path) as file:
        try:
            archive = zipfile.ZipFile(
                io.BufferedReader(_StorageStream(file), READ_BUFFER_BYTES)
            )
            yield from unpacker(archive, members)
        except CORRUPTION_ERRORS:
            yield {"readable": False}


class _StorageStream(io.RawIOBase):
    """A seekable stream that wraps read errors so they aren't mistaken for archive corruption."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.size = file.size()
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (0, self.position, self.size)[whence] + offset
        if not 0 <= position <= self.size:
            raise OSError("position outside the file")
        self.position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self.file.read_at(
                min(len(buffer), self.size - self.position), self.position
            )
        except OSError as error:
            raise StorageReadError(str(error)) from error
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)


def _open_text(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> io.TextIOWrapper:
    """Open a member as UTF-8 text, normalizing CR and CRLF line endings to LF."""
    return io.TextIOWrapper(archive.open(member), encoding="utf-8", errors="replace")


def _count_lines(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> int:
    newline_count, last_char = 0, "\n"
    with _open_text(archive, member) as text:
        while chunk := text.read(BLOCK_CHARS):
            newline_count, last_char = newline_count + chunk.count("\n"), chunk[-1]
    return newline_count + (last_char != "\n")


def _split_member_ranges(
    run_bytes: int, archive: zipfile.ZipFile, members: slice
) -> Iterator[dict]:
    """Split members into index ranges, ending each once its compressed size reaches ``run_bytes``.

    Only the zip central directory is read.
    """
    first, range_bytes = members.start or 0, 0
    for index, member in enumerate(archive.infolist()[members], first):
        if range_bytes >= run_bytes:
            yield {"first": first, "end": index}
            first, range_bytes = index, 0
        range_bytes += member.compress_size
    yield {"first": first, "end": members.stop}


def _describe_members(archive: zipfile.ZipFile, members: slice) -> Iterator[dict]:
    for member in archive.infolist()[members]:
        line_count = _count_lines(archive, member)
        if not member.filename.endswith("/"):
            yield {
                "member_name": member.filename,
                "n_bytes": member.file_size,
                "n_lines": line_count,
            }


def _read_member_chunks(
    base_names: frozenset[str], archive: zipfile.ZipFile, members: slice = ALL_MEMBERS
) -> Iterator[dict]:
    block_numbers = itertools.count((members.start or 0) * BLOCK_NUMBERS_PER_MEMBER)
    for member in archive.infolist()[members]:
        if posixpath.basename(member.filename) not in base_names:
            # Read skipped members to EOF so that their checksums are still verified.
            _count_lines(archive, member)
            continue
        with _open_text(archive, member) as text:
            while start := text.read(BLOCK_CHARS):
                block = {"member_name": member.filename, "block": next(block_numbers)}
                for index, chunk in enumerate(_read_to_line_end(start, text)):
                    yield {**block, "piece": index, "text": chunk}


def _read_to_line_end(start: str, text: io.TextIOWrapper) -> Iterator[str]:
    """Yield ``start`` and the rest of its last line in bounded chunks, minus the final newline."""
    chunk = start + text.readline(BLOCK_CHARS)
    while chunk:
        yield chunk.removesuffix("\n")
        chunk = "" if chunk.endswith("\n") else text.readline(BLOCK_CHARS)
