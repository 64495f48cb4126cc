"""Dry-run a rebuild from the latest releases and report the changes without publishing."""

from datetime import date

from pyspark.sql import DataFrame

from railweave.feeds import union_feeds
from railweave.jobs.acquire import report_entries
from railweave.network import RailNetwork
from railweave.operators.impact import rebuild_impact, map_old_to_new_stations
from railweave.parallel import run_concurrently
from railweave.sources.gtfs import load_archives
from railweave.sources.manifest import resolve_entries, attach_archives
from railweave.storage.folders import write_parquet_tables
from railweave.storage.workspace import materialize

# Agencies and shapes are skipped because they do not affect stations or their trips.
_TIMETABLE_TABLES = (
    "routes",
    "trips",
    "stop_times",
    "stops",
    "calendar",
    "calendar_dates",
)


def preview_rebuild(
    old_network: RailNetwork,
    manifest: DataFrame,
    deliveries: DataFrame,
    day: date,
    folder: str,
) -> DataFrame:
    """Compare a network before and after fully replacing each ready feed with its latest release.

    Returns the station groups with their change type and their trips on ``day``. Creates ``folder`` and writes
    ``station_succession`` (old-to-new id mapping), ``rejected_entries`` and ``quarantine`` (invalid records) to it.
    """
    entries = materialize(resolve_entries(manifest, deliveries))
    loaded = load_archives(
        attach_archives(entries.drop("status"), deliveries),
        _TIMETABLE_TABLES,
        old_network.settings,
    )
    report = materialize(report_entries(entries, loaded.archives))

    def exclude_replaced_feeds(df: DataFrame) -> DataFrame:
        return df.join(report.filter("status = 'ready'"), "feed", "left_anti")

    feeds = union_feeds(old_network.feeds.map(exclude_replaced_feeds), loaded.feeds)
    new_network = RailNetwork(
        feeds,
        exclude_replaced_feeds(old_network.files).unionByName(loaded.files),
        old_network.settings,
    )
    calls = run_concurrently(
        manifest.sparkSession,
        lambda network: network.calls_on(day),
        (old_network, new_network),
    )
    crosswalks = old_network.stations.crosswalk, new_network.stations.crosswalk
    tables = {
        "station_succession": map_old_to_new_stations(*crosswalks),
        "rejected_entries": report.filter("status <> 'ready'"),
        "quarantine": loaded.faults,
    }
    return rebuild_impact(
        write_parquet_tables(tables, folder)["station_succession"],
        crosswalks,
        tuple(calls),
    )
