"""Plans for each table of the merged rail feed, before stops are clustered into stations."""

from pyspark.sql import DataFrame, SparkSession

from railweave.config import DEFAULTS, Settings
from railweave.jobs.repair import write_repaired_feed
from railweave.jobs.tables import write_merged_feeds, write_pruned_tables
from railweave.network import RailNetwork
from railweave.operators import catalog, merge
from railweave.sources.warehouse import read_feeds, read_table, read_trimmed_feeds
from railweave.storage.workspace import new_scratch_path


def merge_feeds(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the eight merged tables and return input and output row counts per feed."""
    feed_files = read_table(spark, data_dir, "feed_files")
    return write_merged_feeds(
        read_feeds(spark, data_dir),
        feed_files,
        out or new_scratch_path(spark, "merged"),
        settings,
    )


def merged_agency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the agencies that operate rail routes, identified by feed code and with the publisher's URL."""
    return RailNetwork.open(spark, data_dir, settings).merged["agency"]


def merged_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rail routes that pass their feed's name rule."""
    return RailNetwork.open(spark, data_dir, settings).merged["routes"]


def merged_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trips on rail routes, with ``shape_id`` cleared for feeds that have no shapes."""
    return RailNetwork.open(spark, data_dir, settings).merged["trips"]


def merged_stop_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stop times of rail trips."""
    return RailNetwork.open(spark, data_dir, settings).merged["stop_times"]


def merged_stops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stops served by rail trips."""
    return RailNetwork.open(spark, data_dir, settings).merged["stops"]


def merged_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weekly calendars of all feeds."""
    return RailNetwork.open(spark, data_dir, settings).merged["calendar"]


def merged_calendar_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the calendar exceptions of all feeds."""
    return RailNetwork.open(spark, data_dir, settings).merged["calendar_dates"]


def merged_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the shape points of all feeds."""
    return RailNetwork.open(spark, data_dir, settings).merged["shapes"]


def prune_unused_rows(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the calendars and shapes referenced by rail trips and return counts of the dropped rows."""
    return write_pruned_tables(
        RailNetwork.open(spark, data_dir, settings).merged,
        out or new_scratch_path(spark, "pruned"),
    )


def repair_merged_feed(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a feed with unique keys and referential integrity, and return the quarantined trips with reasons."""
    return write_repaired_feed(
        RailNetwork.open(spark, data_dir, settings),
        out or new_scratch_path(spark, "repaired"),
    )


def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files each feed has, whether it contains shape points, and where it declares agency ids."""
    return catalog.feed_catalog(
        read_table(spark, data_dir, "feed_files"), read_table(spark, data_dir, "shapes")
    )


def route_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's original operator, which the merged feed does not preserve."""
    feeds = read_trimmed_feeds(spark, data_dir)
    return merge.route_operators(
        feeds["agency"], feeds["routes"], read_table(spark, data_dir, "feed_files")
    )
