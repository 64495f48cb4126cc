"""Individual pipeline steps, for tracing where a row was modified or dropped."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave import feeds as feed_sets
from railweave.config import DEFAULTS
from railweave.feeds import FeedSet
from railweave.functions import text
from railweave.jobs.acquire import acquire_feeds, recorded, unpacked_files
from railweave.jobs.tables import quarantine_invalid_records
from railweave.network import RailNetwork
from railweave.operators import catalog, merge, normalize, proximity
from railweave.schema import TABLES
from railweave.sinks import csv_text
from railweave.sources import manifest
from railweave.sources.gtfs import load_archives, load_files, scan_archives
from railweave.sources.warehouse import (
    read_feeds,
    read_inbox,
    read_table,
    read_trimmed_feeds,
)
from railweave.storage.workspace import new_scratch_path


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest entries that have no missing values."""
    return manifest.drop_incomplete(read_table(spark, data_dir, "feed_manifest"))


def split_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete manifest entries to download or copy, with their archive locations."""
    url_entries, file_entries = manifest.split_by_source(
        drop_incomplete(spark, data_dir)
    )
    entries = feed_sets.union_with_label(
        {"download": url_entries, "copy": file_entries}, "transfer"
    )
    return entries.select(
        "entry_id", "feed", "transfer", manifest.archive_location().alias("location")
    )


def expand_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract the ready feeds and list each archive member with its size and rejection reason, if any."""
    return _unzip(spark, data_dir, out).select(
        "feed", "file_name", "n_bytes", "refusal"
    )


def scan_required(
    spark: SparkSession, data_dir: str, out: str | None = None, table: str = "trips"
) -> DataFrame:
    """Extract the ready feeds and read a required table from the extracted files.

    If ``out`` is set, the table's invalid records are also quarantined there.
    """
    loaded = load_files(_unzip(spark, data_dir, out), [table])
    if out:
        recorded(spark, out, f"quarantine_{table}", lambda: loaded.faults)
    return loaded.feeds[table]


def scan_optional(
    spark: SparkSession, data_dir: str, out: str | None = None, table: str = "calendar"
) -> DataFrame:
    """Extract the ready feeds and read an optional table from those that have it."""
    return scan_required(spark, data_dir, out, table)


def apply_types(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read every delivery's shape points and cast numeric columns. Invalid records are quarantined in ``out``."""
    loaded = scan_archives(
        read_table(spark, data_dir, "feed_archives").select("delivery_id", "content"),
        "shapes",
    )
    return quarantine_invalid_records(loaded, out)["shapes"]


def union_feeds(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Union the stored feeds with any new ready feeds and return row counts per feed and table.

    Invalid records from the new feeds are quarantined in ``out``.
    """
    stored_feeds = read_feeds(spark, data_dir)
    stored_codes = feed_sets.get_feed_codes(stored_feeds)
    loaded = load_archives(
        manifest.get_latest_archives(*read_inbox(spark, data_dir)).join(
            stored_codes, "feed", "left_anti"
        )
    )
    return feed_sets.count_rows(
        n_rows=feed_sets.union_feeds(
            stored_feeds, quarantine_invalid_records(loaded, out)
        )
    )


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop times with strings trimmed and blanks converted to null."""
    return normalize.trim_strings(read_table(spark, data_dir, "stop_times"))


def column_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed declares ``agency_id`` in its agency and routes tables."""
    return catalog.column_presence(
        read_table(spark, data_dir, "feed_files"), "agency_id", ["agency", "routes"]
    )


def resolve_agency_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agencies with the resolved ids used to join them to routes."""
    feeds = read_trimmed_feeds(spark, data_dir)
    return merge.resolve_agency_ids(
        feeds["agency"], feeds["routes"], read_table(spark, data_dir, "feed_files")
    )[0]


def feeds_with_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds that have at least one shape point."""
    return catalog.feeds_with_shapes(read_table(spark, data_dir, "shapes"))


def default_shape_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips, with ``shape_id`` cleared for feeds that have no shapes."""
    return merge.default_shape_ids(
        read_trimmed_feeds(spark, data_dir)["trips"], feeds_with_shapes(spark, data_dir)
    )


def filter_route_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with a rail route type, before name rules are applied."""
    return merge.filter_route_types(
        read_trimmed_feeds(spark, data_dir)["routes"], DEFAULTS.route_types
    )


def filter_route_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rail routes that pass the name rules, with their source ids."""
    return merge.filter_route_prefix(
        filter_route_types(spark, data_dir), DEFAULTS.name_rules
    )


def prune_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips on rail routes, with their source ids."""
    return _read_rail_service(spark, data_dir)["trips"]


def prune_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop times of rail trips, with their source ids."""
    return _read_rail_service(spark, data_dir)["stop_times"]


def prune_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops served by rail trips, with their source ids."""
    return _read_rail_service(spark, data_dir)["stops"]


def prune_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agencies that operate rail routes, with their source ids and the publisher's URL."""
    return _read_rail_service(spark, data_dir)["agency"]


def unlocated_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rail stops with no station because their coordinates are missing or outside the coverage area."""
    return RailNetwork.open(spark, data_dir).stations.unlocated


def buffer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1 km grid cells that each rail stop's buffer may overlap."""
    points = RailNetwork.open(spark, data_dir).stations.points
    return (
        proximity.buffer_points(points, DEFAULTS.radius_m, 1000.0)
        .select("stop_id", *proximity.CELL_KEY)
        .distinct()
    )


def dissolve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres of the circular buffers that make up each station's footprint."""
    return RailNetwork.open(spark, data_dir).stations.support.select(
        "station_id", "x", "y"
    )


def build_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk mapping each stop to the lowest intersecting station id instead of its own cluster."""
    return RailNetwork.open(
        spark, data_dir, replace(DEFAULTS, prefer="min_id")
    ).stations.crosswalk


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop name in the title case used for station names."""
    stops = read_trimmed_feeds(spark, data_dir)["stops"]
    return stops.select(
        "feed", "stop_id", text.title_case(F.col("stop_name")).alias("stop_name")
    )


def write_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each merged table as a folder of CSV part files, then read them back and return row counts."""
    output_dir = out or new_scratch_path(spark, "csv")
    csv_text.write_csv_tables(RailNetwork.open(spark, data_dir).merged, output_dir)
    written_tables = {
        table: csv_text.read_csv_table(spark, output_dir, table) for table in TABLES
    }
    row_counts = {
        table: df.selectExpr("count(*) AS n_rows")
        for table, df in written_tables.items()
    }
    return feed_sets.union_with_label(row_counts).select("table_name", "n_rows")


def _unzip(spark: SparkSession, data_dir: str, out: str | None) -> DataFrame:
    return unpacked_files(
        acquire_feeds(
            *read_inbox(spark, data_dir), out or new_scratch_path(spark, "sources")
        )
    )


def _read_rail_service(spark: SparkSession, data_dir: str) -> FeedSet:
    return merge.select_service(
        read_trimmed_feeds(spark, data_dir), read_table(spark, data_dir, "feed_files")
    )
