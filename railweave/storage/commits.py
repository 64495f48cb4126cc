"""Marker-file commit protocol that is safe on object stores.

Each job writes to its own hidden attempt folder. On file systems with atomic directory renames, the marker is written
there and the folder is renamed to the target. Object stores rename by copying each file, which can fail partway, so
there the data files stay in the attempt folder and only the marker, which points to them, is moved to the target.

Readers locate output with :func:`get_committed_location`. Files left by a killed job have no marker at the target,
so they are never read and never block a retry.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from railweave.storage.folders import (
    exists,
    list_names,
    resolve_hadoop_path,
    qualify_path,
    read_bytes,
    rename,
    write_bytes,
)

COMMIT_MARKER = "_COMMITTED"

# URI schemes of file systems that support atomic directory renames.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs")


@contextmanager
def committed_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a unique output path and commit its contents as ``target`` on success.

    Raises:
        FileExistsError: If ``target`` is already in use or a concurrent job commits first. Output is never overwritten.
    """
    require_target_available(spark, target)
    target = qualify_path(spark, target)
    parent, name = posixpath.split(target)
    attempt_name = f".attempt-{uuid.uuid4().hex}"
    has_atomic_rename = _renames_folders(target)
    attempt_path = posixpath.join(parent, attempt_name)
    output_path = attempt_path if has_atomic_rename else f"{attempt_path}/{name}"
    try:
        yield output_path
        marker = {"folder": name if has_atomic_rename else f"{attempt_name}/{name}"}
        write_bytes(
            spark, f"{attempt_path}/{COMMIT_MARKER}", json.dumps(marker).encode()
        )
        require_target_available(spark, target)
        rename(
            spark,
            *(
                (attempt_path, target)
                if has_atomic_rename
                else (f"{attempt_path}/{COMMIT_MARKER}", f"{target}/{COMMIT_MARKER}")
            ),
        )
    except BaseException:
        # The marker may have been committed even though the call failed, so check before cleaning up.
        if get_committed_location(spark, target) != output_path:
            file_system, hadoop_path = resolve_hadoop_path(spark, attempt_path)
            file_system.delete(hadoop_path, True)
        raise


def get_committed_location(spark: SparkSession, target: str) -> str | None:
    """Return the folder containing the files committed as ``target``, or None if there is no commit."""
    if not exists(spark, f"{target}/{COMMIT_MARKER}"):
        return None
    marker = json.loads(read_bytes(spark, f"{target}/{COMMIT_MARKER}"))
    return posixpath.join(
        posixpath.dirname(qualify_path(spark, target)), marker["folder"]
    )


def list_committed(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each committed name in ``root`` to its data folder, sorted by name."""
    locations = {
        name: get_committed_location(spark, f"{root}/{name}")
        for name in list_names(spark, root)
    }
    return {name: folder for name, folder in locations.items() if folder}


def require_target_available(spark: SparkSession, target: str) -> None:
    """Raise ``FileExistsError`` if ``target`` is not available for a new commit."""
    if exists(
        spark,
        (
            target
            if _renames_folders(qualify_path(spark, target))
            else f"{target}/{COMMIT_MARKER}"
        ),
    ):
        raise FileExistsError(target)


def _renames_folders(path: str) -> bool:
    return path.partition(":")[0] in _ATOMIC_RENAME_SCHEMES
