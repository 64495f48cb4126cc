"""Executor-side file I/O for archives and other binary data that Spark's writers cannot produce."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

COPY_BUFFER_BYTES = 1 << 20
MAX_NAME_BYTES = 200

_URI_RE = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    uri = _URI_RE.fullmatch(path)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else path
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    return fs.FileSystem.from_uri(f"{scheme}://{uri['host'] or ''}{quote(uri['path'])}")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, fs_path = resolve_arrow_path(path)
    return file_system.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a file for writing, creating parent folders as needed."""
    file_system, fs_path = resolve_arrow_path(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    return file_system.open_output_stream(fs_path, compression=None)


def path_exists(path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, fs_path = resolve_arrow_path(path)
    return file_system.get_file_info(fs_path).type != fs.FileType.NotFound


def list_file_sizes(path: str) -> list[int]:
    """List the size in bytes of a single file, or of every file under a folder recursively."""
    file_system, fs_path = resolve_arrow_path(path)
    file_infos = [file_system.get_file_info(fs_path)]
    if file_infos[0].type == fs.FileType.Directory:
        file_infos = file_system.get_file_info(fs.FileSelector(fs_path, recursive=True))
    return [file_info.size for file_info in file_infos if file_info.is_file]


@contextmanager
def appearing_at(target: str) -> Iterator[str]:
    """Yield a unique hidden temporary path for a file or folder and move it to ``target`` on success.

    If another attempt of the same task finishes first, that attempt's output is kept.
    """
    temp_path = posixpath.join(
        posixpath.dirname(target), f".partial-{uuid.uuid4().hex}"
    )
    file_system, temp_fs_path = resolve_arrow_path(temp_path)
    try:
        yield temp_path
        if not path_exists(target):
            file_system.move(temp_fs_path, resolve_arrow_path(target)[1])
    finally:
        file_type = file_system.get_file_info(temp_fs_path).type
        if file_type == fs.FileType.Directory:
            file_system.delete_dir(temp_fs_path)
        elif file_type == fs.FileType.File:
            file_system.delete_file(temp_fs_path)


def escape_file_name(feed_code: str) -> str:
    """Encode a feed code as a single non-hidden file name. Distinct codes map to distinct names.

    Dots, slashes and other punctuation are escaped to prevent path traversal.
    """
    name = re.sub(r"\A_|[^\w -]", lambda match: f"~{ord(match[0]):x}~", feed_code)
    if not name or len(name.encode()) > MAX_NAME_BYTES:
        return f"~~{hashlib.sha256(feed_code.encode()).hexdigest()}"
    return name
