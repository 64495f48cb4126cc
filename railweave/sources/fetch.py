"""Fetch a manifest's archives into shared storage, distributing the transfers across executors."""

import hashlib
import shutil
import time
from collections.abc import Callable, Iterator
from http.client import HTTPException, IncompleteRead
from typing import BinaryIO
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.parallel import hash_repartition
from railweave.sources.manifest import (
    archive_location,
    drop_incomplete,
    split_by_source,
)
from railweave.sources.row_io import flat_map_rows
from railweave.storage.folders import qualify_path
from railweave.storage.task_files import (
    COPY_BUFFER_BYTES,
    appearing_at,
    create_file,
    path_exists,
    open_file,
)
from railweave.storage.workspace import materialize, new_scratch_path

TIMEOUT_S = 60
RETRY_DELAYS_S = (1, 5)


def fetch_deliveries(
    manifest: DataFrame, source_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Fetch each distinct location in the manifest once.

    Returns the deliveries, whose ``path`` points to the staged copy, and the failed locations,
    each with its ``error``.
    """
    spark = manifest.sparkSession
    staging_path = qualify_path(spark, new_scratch_path(spark, "downloads"))
    source_folder = qualify_path(spark, source_folder)
    url_entries, file_entries = split_by_source(drop_incomplete(manifest))
    fetched = materialize(
        fetch_url_feeds(url_entries, staging_path).unionByName(
            load_file_feeds(file_entries, source_folder, staging_path)
        )
    )
    deliveries = (
        fetched.filter("path IS NOT NULL")
        .dropDuplicates(["location"])
        .withColumns(
            {
                "delivery_id": F.xxhash64("location"),
                "published_at": F.lit(None).cast("timestamp"),
            }
        )
        .select("delivery_id", "location", "published_at", "received_at", "path")
    )
    return deliveries, fetched.filter("path IS NULL").select("location", "error")


def fetch_url_feeds(entries: DataFrame, staging_path: str) -> DataFrame:
    """Download each distinct URL and return its ``location`` with either the staged ``path`` or an ``error``."""
    return _fetch_locations(entries, staging_path, download)


def load_file_feeds(
    entries: DataFrame, source_folder: str, staging_path: str
) -> DataFrame:
    """Stage each distinct file, as in :func:`fetch_url_feeds`. Relative paths resolve against ``source_folder``."""

    def copy_file(location: str, target: BinaryIO) -> None:
        is_absolute = location.startswith("/") or ":/" in location
        with open_file(
            location if is_absolute else f"{source_folder}/{location}"
        ) as source:
            shutil.copyfileobj(source, target, COPY_BUFFER_BYTES)

    return _fetch_locations(entries, staging_path, copy_file)


def download(url: str, target: BinaryIO) -> None:
    """Stream a URL to a file, raising ``IncompleteRead`` if the body is shorter than its Content-Length."""
    with urlopen(url, timeout=TIMEOUT_S) as response:
        shutil.copyfileobj(response, target, COPY_BUFFER_BYTES)
        content_length = int(response.headers.get("Content-Length", 0))
    if target.tell() < content_length:
        raise IncompleteRead(b"", content_length - target.tell())


def fetch_with_retries(
    location: str, staging_path: str, copy: Callable[[str, BinaryIO], None]
) -> tuple[str | None, ...]:
    """Stage a complete copy, retrying only transient errors. Return ``(path, None)`` or ``(None, last_error)``."""
    path = f"{staging_path}/{hashlib.sha256(location.encode()).hexdigest()}.zip"
    retry_delays = list(RETRY_DELAYS_S)
    while not path_exists(path):
        try:
            with appearing_at(path) as temp_path, create_file(temp_path) as target:
                copy(location, target)
        except (OSError, ValueError, HTTPException) as error:
            if not retry_delays or not _is_transient_error(error):
                return None, f"{type(error).__name__}: {error}"
            time.sleep(retry_delays.pop(0))
    return path, None


def _fetch_locations(
    entries: DataFrame, staging_path: str, copy: Callable[[str, BinaryIO], None]
) -> DataFrame:
    def fetch(location: str) -> Iterator[tuple]:
        yield fetch_with_retries(location, staging_path, copy)

    locations = hash_repartition(
        entries.select(archive_location().alias("location")), "location"
    ).distinct()
    fetched = flat_map_rows(locations, fetch, ["location"], "path string, error string")
    return fetched.withColumn("received_at", F.current_timestamp())


def _is_transient_error(error: Exception) -> bool:
    """Return whether an error is likely transient and worth retrying."""
    if isinstance(error, HTTPError):
        return error.code == 429 or error.code >= 500
    cause = error.reason if isinstance(error, URLError) else error
    return isinstance(cause, (TimeoutError, ConnectionError, IncompleteRead))
