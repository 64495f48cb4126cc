"""Extract a run's feeds to a temporary folder, delete the files after use and report on every archive member."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from railweave.jobs.acquire import (
    RECORDS,
    recorded,
    report_entries,
    store_newest_archives,
    unpacked_files,
)
from railweave.parallel import hash_repartition
from railweave.sources.archives import extract_archives
from railweave.sources.row_io import flat_map_rows
from railweave.storage.folders import find_subfolder, passing_folder
from railweave.storage.task_files import list_file_sizes, escape_file_name
from railweave.storage.workspace import materialize, scratch_space


def process_archives_with_cleanup(
    manifest: DataFrame,
    deliveries: DataFrame,
    folder: str,
    callback: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Store a run's archives in ``folder``, pass the extracted file list to ``callback``, then delete those files.

    Returns one row per ready feed with the number of rejected members, the number of files and bytes deleted,
    and the size of the retained archive. Rejection reasons are saved in the run's ``cleared`` record. Feeds are
    extracted to a uniquely named temporary folder, which is deleted even if the job fails. Nothing else is
    deleted. Rerunning a completed run skips extraction and returns the same summary.

    Raises:
        ValueError: If ``folder`` contains files extracted by another job. This job must not delete them,
            and must not report the run as cleaned up while they remain.
    """
    spark = manifest.sparkSession
    if unexpected_folder := find_subfolder(spark, folder, other_than=RECORDS):
        raise ValueError(
            f"{unexpected_folder} was unpacked by another job, and this one removes only its own files"
        )

    def extract_and_clean_up() -> DataFrame:
        entries, stored_archives = store_newest_archives(manifest, deliveries, folder)
        with passing_folder(spark, folder) as temp_folder:
            extracted = materialize(extract_archives(stored_archives, temp_folder))
            if callback:
                callback(unpacked_files(extracted))
            return report_entries(
                entries, materialize(_add_file_stats(extracted, temp_folder))
            )

    def get_archive_size(path: str) -> Iterator[tuple]:
        yield (sum(list_file_sizes(path)),)

    with scratch_space():
        ready_entries = recorded(spark, folder, "cleared", extract_and_clean_up).filter(
            "status = 'ready'"
        )
    rejected_count_expr = "bigint(size(array_compact(members.refusal))) AS n_refused"
    summary = ready_entries.selectExpr(
        "feed", rejected_count_expr, "n_removed", "bytes_removed", "path"
    )
    return flat_map_rows(
        hash_repartition(summary, "feed"),
        get_archive_size,
        ["path"],
        "kept_bytes bigint",
        drop=["path"],
    )


def _add_file_stats(feeds: DataFrame, folder: str) -> DataFrame:
    def get_file_stats(feed: str) -> Iterator[tuple]:
        sizes = list_file_sizes(f"{folder}/{escape_file_name(feed)}")
        yield len(sizes), sum(sizes)

    return flat_map_rows(
        hash_repartition(feeds, "feed"),
        get_file_stats,
        ["feed"],
        "n_removed bigint, bytes_removed bigint",
    )
