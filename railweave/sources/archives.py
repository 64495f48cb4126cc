"""Transformations on DataFrames of ZIP archives.

Each row holds an archive as bytes in ``content`` or references a file in ``path``; other columns pass
through. Archives are untrusted input: corruption is reported and never fails a job, members are streamed in
bounded chunks, and member names cannot escape the feed's folder through path traversal.
"""

import errno
import hashlib
import io
import lzma
import posixpath
import shutil
import struct
import zlib
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.schema import TABLE_TO_FILE, GTFS_COLUMNS, REQUIRED_FILES, FILE_TO_TABLE
from railweave.sources.csv_blocks import BLOCK_SCHEMA, CsvBlock, split_into_blocks
from railweave.sources.row_io import flat_map_rows
from railweave.storage.task_files import (
    COPY_BUFFER_BYTES,
    appearing_at,
    create_file,
    path_exists,
    open_file,
    escape_file_name,
)

ArchiveSource = bytes | str | None

# Exceptions that the ZIP reader raises for truncated, corrupt or encrypted archives.
_CORRUPTION_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    ValueError,
    OverflowError,
    RuntimeError,
)

# Error codes that a file system returns for invalid or conflicting file names.
_INVALID_NAME_ERRNOS = (
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.EINVAL,
    errno.EILSEQ,
)

_INSPECTION_SCHEMA = "status string, n_bytes bigint"
_MEMBER_FIELDS = "file_name: string, n_bytes: bigint, path: string, refusal: string"


def inspect_archives(archives: DataFrame, keep_content: bool = False) -> DataFrame:
    """Add each archive's ``n_bytes`` and its ``status``: unreadable, missing_file or ready.

    Only GTFS files at the archive root are checked for corruption; other members are ignored.
    """

    def inspect_archive(source: ArchiveSource) -> Iterator[tuple]:
        with _open_archive(source) as archive:
            yield _get_archive_status(archive), _get_source_size(source)

    drop_columns = [] if keep_content else ["content"]
    return flat_map_rows(
        archives,
        inspect_archive,
        [_source_column(archives)],
        _INSPECTION_SCHEMA,
        drop_columns,
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per file in each archive, with the size and SHA-256 of its uncompressed content.

    ``table_name`` is set for GTFS files at the archive root. An unreadable archive produces a single row
    with a null ``member_name``, and a corrupt member has a null ``sha256``.
    """

    def describe_members(source: ArchiveSource) -> Iterator[tuple]:
        with _open_archive(source) as archive:
            if archive is None:
                yield None, None, None
                return
            for member in archive.infolist():
                if not member.is_dir():
                    yield member.orig_filename, member.file_size, _read_unless_corrupt(
                        _hash_member, archive, member
                    )

    output_schema = "member_name string, n_bytes bigint, sha256 string"
    members = flat_map_rows(
        archives,
        describe_members,
        [_source_column(archives)],
        output_schema,
        drop=["content"],
    )
    name = F.col("member_name")
    return members.withColumn(
        "table_name", F.when(name.isin(*FILE_TO_TABLE), F.substring_index(name, ".", 1))
    )


def store_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive unchanged as ``<feed>.zip`` and add its ``path``. Existing files are not overwritten."""

    def store_archive(feed: str, source: ArchiveSource) -> Iterator[tuple]:
        path = None if source is None else f"{folder}/{escape_file_name(feed)}.zip"
        if path and not path_exists(path):
            with (
                appearing_at(path) as temp_path,
                _open_source(source) as stream,
                create_file(temp_path) as target,
            ):
                shutil.copyfileobj(stream, target, COPY_BUFFER_BYTES)
        yield (path,)

    return flat_map_rows(
        archives,
        store_archive,
        ["feed", _source_column(archives)],
        "path string",
        drop=["content"],
    )


def extract_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Inspect all archives and extract the ready ones into folders named by ``feed``, in a single pass.

    Adds ``status`` and ``n_bytes`` as in :func:`inspect_archives`. Ready archives also get ``members``, each
    with ``file_name`` and ``n_bytes``. A member has either its output ``path`` or a rejection reason in
    ``refusal``: ``unsafe_name`` for path traversal, ``damaged`` if it is corrupt, or ``unstorable`` if its name
    is invalid on the file system or conflicts with another member. For duplicate names, the last member is used.
    A feed's folder becomes visible only once it is complete, and existing folders are not overwritten.
    """

    def extract_members(archive: ZipFile, feed_dir: str) -> list[tuple]:
        members = {
            member.filename: member
            for member in archive.infolist()
            if not member.is_dir()
        }
        results = []
        with appearing_at(feed_dir) as temp_dir:
            for name in sorted(members, key=lambda name: (name.count("/"), name)):
                if (
                    rejection_reason := _extract_member(archive, name, temp_dir)
                ) == "damaged" and name in FILE_TO_TABLE:
                    raise BadZipFile(name)
                path = (
                    None
                    if rejection_reason
                    else f"{feed_dir}/{posixpath.normpath(name)}"
                )
                results.append((name, members[name].file_size, path, rejection_reason))
        return results

    def extract_archive(feed: str, source: ArchiveSource) -> Iterator[tuple]:
        with _open_archive(source) as archive:
            if _has_required_files(archive):
                members = _read_unless_corrupt(
                    extract_members, archive, f"{folder}/{escape_file_name(feed)}"
                )
                yield "ready" if members else "unreadable", _get_source_size(
                    source
                ), members
            else:
                yield _get_archive_status(archive), _get_source_size(source), None

    output_schema = f"{_INSPECTION_SCHEMA}, members array<struct<{_MEMBER_FIELDS}>>"
    return flat_map_rows(
        archives,
        extract_archive,
        ["feed", _source_column(archives)],
        output_schema,
        drop=["content"],
    )


def read_archive_blocks(
    archives: DataFrame, tables: Collection[str], whole_feeds: bool = True
) -> DataFrame:
    """Split the tables' files into CSV blocks and inspect the archives, decompressing each member once.

    Each archive yields block rows with a ``file_name``, followed by one row with its ``status`` and ``n_bytes``.
    A checksum can only be verified at the end of a member, so that row also flags invalidated blocks in ``withdrawn``.
    With ``whole_feeds``, the status matches :func:`inspect_archives`. Otherwise only the tables' files are checked.
    """

    def read_blocks(source: ArchiveSource) -> Iterator[tuple]:
        with _open_archive(source) as archive:
            is_usable = (
                _has_required_files(archive) if whole_feeds else archive is not None
            )
            names = [
                TABLE_TO_FILE[table]
                for table in tables
                if is_usable and TABLE_TO_FILE[table] in archive.namelist()
            ]
            try:
                for name in names:
                    columns = list(GTFS_COLUMNS[FILE_TO_TABLE[name]])
                    for block in split_into_blocks(
                        partial(archive.open, name), columns
                    ):
                        yield name, *block, None, None, False
                status = (
                    _get_archive_status(archive, intact=names)
                    if whole_feeds or archive is None
                    else "ready"
                )
            except (*_CORRUPTION_ERRORS, OSError) as error:
                _raise_unless_corruption(error)
                status = "unreadable"
        yield None, *[None] * len(CsvBlock._fields), status, _get_source_size(
            source
        ), bool(names) and status != "ready"

    output_schema = (
        f"file_name string, {BLOCK_SCHEMA}, {_INSPECTION_SCHEMA}, withdrawn boolean"
    )
    return flat_map_rows(
        archives,
        read_blocks,
        [_source_column(archives)],
        output_schema,
        drop=["content"],
    )


def read_member_ranges(ranges: DataFrame) -> DataFrame:
    """Read ``n_bytes`` at offset ``start`` of the member ``file_name`` into ``data``, for ZIPs written by this library."""

    def read_range(
        path: str, file_name: str, start: int, n_bytes: int
    ) -> Iterator[tuple]:
        with (
            open_file(path) as stream,
            ZipFile(stream) as archive,
            archive.open(file_name) as member,
        ):
            member.seek(start)
            yield (member.read(n_bytes),)

    return flat_map_rows(
        ranges,
        read_range,
        ["path", "file_name", "start", "n_bytes"],
        "data binary",
        drop=["path"],
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and ``sha256`` of the file at each ``path``."""

    def fingerprint_file(path: str) -> Iterator[tuple]:
        with open_file(path) as stream:
            yield stream.size(), hashlib.file_digest(stream, "sha256").hexdigest()

    return flat_map_rows(
        files, fingerprint_file, ["path"], "n_bytes bigint, sha256 string"
    )


def _source_column(archives: DataFrame) -> str:
    return "content" if "content" in archives.columns else "path"


def _open_source(source: bytes | str) -> BinaryIO:
    return open_file(source) if isinstance(source, str) else io.BytesIO(source)


def _get_source_size(source: ArchiveSource) -> int | None:
    if source is None:
        return None
    with _open_source(source) as stream:
        return stream.seek(0, io.SEEK_END)


@contextmanager
def _open_archive(source: ArchiveSource) -> Iterator[ZipFile | None]:
    """Yield the archive, or None if the content is null, truncated or not a ZIP."""
    with _open_source(b"" if source is None else source) as stream:
        archive = _read_unless_corrupt(ZipFile, stream)
        is_start_truncated = archive is not None and any(
            member.header_offset < 0 for member in archive.infolist()
        )
        yield None if is_start_truncated else archive


def _get_archive_status(archive: ZipFile | None, intact: Collection[str] = ()) -> str:
    """Return the archive's load status. Members already known to be ``intact`` are not read again."""
    if archive is None or not _members_are_intact(
        archive, (FILE_TO_TABLE.keys() & archive.namelist()).difference(intact)
    ):
        return "unreadable"
    return "ready" if _has_required_files(archive) else "missing_file"


def _has_required_files(archive: ZipFile | None) -> bool:
    return archive is not None and set(REQUIRED_FILES) <= set(archive.namelist())


def _read_unless_corrupt[T](read_fn: Callable[..., T], *args) -> T | None:
    """Return the result of ``read_fn``, or None if it fails on corrupt archive data."""
    try:
        return read_fn(*args)
    except (*_CORRUPTION_ERRORS, OSError) as error:
        _raise_unless_corruption(error)
        return None


def _raise_unless_corruption(error: Exception) -> None:
    """Re-raise storage errors to fail the task, but not the ``OSError`` that the bzip2 codec raises for corrupt data."""
    if not isinstance(error, _CORRUPTION_ERRORS) and "Invalid" not in str(error):
        raise error


def _members_are_intact(archive: ZipFile, names: Collection[str]) -> bool:
    """Return whether all the named members decompress and match their checksums."""

    def verify_member(name: str) -> bool:
        with archive.open(name) as member:
            while member.read(COPY_BUFFER_BYTES):
                pass
        return True

    return all(_read_unless_corrupt(verify_member, name) for name in names)


def _hash_member(archive: ZipFile, member: ZipInfo) -> str:
    with archive.open(member) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def _extract_member(archive: ZipFile, name: str, folder: str) -> str | None:
    """Extract one member into a folder. Return the rejection reason, or None on success."""
    if name.startswith("/") or ".." in name.split("/"):
        return "unsafe_name"
    path = f"{folder}/{posixpath.normpath(name)}"

    def write_member() -> bool:
        with (
            appearing_at(path) as temp_path,
            archive.open(name) as member,
            create_file(temp_path) as target,
        ):
            shutil.copyfileobj(member, target, COPY_BUFFER_BYTES)
        return True

    try:
        if posixpath.normpath(name) == "." or path_exists(path):
            return "unstorable"
        return None if _read_unless_corrupt(write_member) else "damaged"
    except OSError as error:
        if error.errno not in _INVALID_NAME_ERRNOS:
            raise
        return "unstorable"
