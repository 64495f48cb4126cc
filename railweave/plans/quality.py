"""Data quality checks on the source feeds, across all transport modes, before merging."""

from pyspark.sql import DataFrame, SparkSession

from railweave.jobs.upkeep import quarantine_stop_times
from railweave.operators import catalog, quality
from railweave.sources.warehouse import read_feeds, read_table, read_trimmed_feeds
from railweave.storage.workspace import new_scratch_path


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, extra and whitespace-padded columns in each GTFS file header."""
    return catalog.header_drift(read_table(spark, data_dir, "feed_files"))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that a feed references but never defines."""
    return quality.dangling_references(read_trimmed_feeds(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each feed, whether their rows are identical or conflicting."""
    return quality.duplicate_keys(read_trimmed_feeds(spark, data_dir))


def prefix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids from different feeds that collide after being prefixed with the feed code."""
    return quality.prefix_collisions(read_trimmed_feeds(spark, data_dir))


def validate_stop_times(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine and return stop times with missing keys, invalid sequence numbers or invalid times."""
    return quarantine_stop_times(
        read_table(spark, data_dir, "stop_times"),
        out or new_scratch_path(spark, "validated"),
    )


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops and shape points with missing, misplaced or placeholder coordinates."""
    feeds = read_trimmed_feeds(spark, data_dir)
    return quality.validate_coordinates(feeds["stops"], feeds["shapes"])


def validate_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and conflicting calendar rows by feed and error type."""
    feeds = read_trimmed_feeds(spark, data_dir)
    return quality.validate_calendars(feeds["calendar"], feeds["calendar_dates"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's string columns: missing values, padding, distinct values and maximum length."""
    return quality.column_profile(read_feeds(spark, data_dir))


def route_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each feed the rail filter keeps and why it drops the rest."""
    return quality.route_filter_audit(read_trimmed_feeds(spark, data_dir))


def approx_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of trips, stops and departures in each feed's stop times."""
    return quality.approx_feed_counts(read_trimmed_feeds(spark, data_dir)["stop_times"])
