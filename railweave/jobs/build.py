"""End-to-end job that merges a manifest's zipped feeds and publishes one rail feed with shared stations."""

import operator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from railweave.config import DEFAULTS, Settings
from railweave.functions.times import format_run_label
from railweave.jobs.acquire import (
    read_record,
    ready_archives,
    recorded,
    report_entries,
    store_newest_archives,
)
from railweave.jobs.publish import (
    describe_members,
    read_archive_records,
    write_snapshot,
)
from railweave.operators.merge import merge_feeds
from railweave.operators.stations import consolidate_stops
from railweave.parallel import run_concurrently, hash_repartition
from railweave.sources.fetch import fetch_deliveries
from railweave.sources.gtfs import load_archives
from railweave.storage.commits import get_committed_location, require_target_available
from railweave.storage.workspace import (
    materialize,
    retain_in_parent_scope,
    scratch_space,
)


class BuildResult(NamedTuple):
    """A build's output folder, manifest entry statuses, published file statistics and quarantined records."""

    folder: str
    entries: DataFrame
    members: DataFrame
    faults: DataFrame


def build_from_manifest(
    manifest: DataFrame,
    source_folder: str,
    out: str,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> BuildResult:
    """Download or copy the listed archives, then run :func:`build_feed`. Failed transfers are recorded with the run."""
    sources_path, _ = _resolve_run_folders(manifest.sparkSession, out, run_time)
    deliveries, failures = fetch_deliveries(manifest, source_folder)
    recorded(manifest.sparkSession, sources_path, "failed_transfers", lambda: failures)
    return build_feed(manifest, deliveries, out, run_time, settings)


def build_feed(
    manifest: DataFrame,
    deliveries: DataFrame,
    out: str,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> BuildResult:
    """Merge the manifest's ready feeds and publish the result.

    ``<out>/sources/<run label>/`` stores the source archives, the entry status report and the quarantined records.
    ``<out>/exports/<run label>/`` is committed last and atomically, so an interrupted run publishes
    nothing and can be retried with the same ``run_time``. Intermediate tables are cleaned up.

    Raises:
        FileExistsError: If the run is already published.
    """
    spark = manifest.sparkSession
    sources_path, export_path = _resolve_run_folders(spark, out, run_time)
    entries, stored_archives = store_newest_archives(manifest, deliveries, sources_path)
    previous_report = read_record(spark, sources_path, "report")
    with scratch_space():
        # Materialize between writing and reading. Pipelined in one task, each step would hold a Python worker per core.
        archives = (
            hash_repartition(materialize(stored_archives), "path")
            if previous_report is None
            else ready_archives(previous_report)
        )
        loaded = load_archives(archives, settings=settings)
        merged = merge_feeds(loaded.feeds, loaded.files, settings, store_calls=True)
        steps = [
            lambda: consolidate_stops(merged, settings),
            lambda: recorded(
                spark,
                sources_path,
                "report",
                lambda: report_entries(entries, loaded.archives),
            ),
            lambda: recorded(spark, sources_path, "quarantine", lambda: loaded.faults),
        ]
        feed, report, quarantined = run_concurrently(spark, operator.call, steps)
        index = write_snapshot(feed, f"{out}/exports", run_time)
        member_stats = retain_in_parent_scope(
            materialize(
                describe_members(read_archive_records(index), with_ids=True).drop(
                    "archive"
                )
            )
        )
    return BuildResult(
        get_committed_location(spark, export_path), report, member_stats, quarantined
    )


def _resolve_run_folders(
    spark: SparkSession, out: str, run_time: datetime
) -> tuple[str, str]:
    """Return a run's sources and export paths, raising if the export already exists."""
    sources_path, export_path = (
        f"{out}/{subfolder}/{format_run_label(run_time)}"
        for subfolder in ("sources", "exports")
    )
    require_target_available(spark, export_path)
    return sources_path, export_path
