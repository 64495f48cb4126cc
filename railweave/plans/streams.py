"""Streaming jobs that process all available input and stop. Reusing ``out`` resumes from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from railweave.network import RailNetwork
from railweave.sources.warehouse import read_table, stream_table
from railweave.storage.workspace import new_scratch_path
from railweave.streaming.deliveries import FeedIngestJob, LatestArchivesJob
from railweave.streaming.edits import (
    CurrentStopsJob,
    EditSessionsJob,
    StopAssignmentJob,
)


def stream_newest_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream deliveries and keep the latest release per location, handling late and duplicate deliveries."""
    job = LatestArchivesJob(spark, out or new_scratch_path(spark, "newest-archives"))
    return job.catch_up(stream_table(spark, data_dir, "feed_archives"))


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream deliveries and update the merged rail tables to each feed's latest valid release."""
    job = FeedIngestJob(
        spark,
        out or new_scratch_path(spark, "feed-ingest"),
        read_table(spark, data_dir, "feed_manifest"),
    )
    return job.catch_up(stream_table(spark, data_dir, "feed_archives"))


def stream_current_stops(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream stop changes and maintain the current state of each changed stop."""
    job = CurrentStopsJob(spark, out or new_scratch_path(spark, "current-stops"))
    return job.catch_up(stream_table(spark, data_dir, "stop_changes"))


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream stop changes and group them into sessions, so that a feed is rebuilt once per session."""
    job = EditSessionsJob(spark, out or new_scratch_path(spark, "edit-sessions"))
    return job.catch_up(stream_table(spark, data_dir, "stop_changes"))


def stream_stop_assignment(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream stop changes and match each new or moved stop to an existing station nearby."""
    positions = RailNetwork.open(spark, data_dir).stations.positions
    job = StopAssignmentJob(
        spark, out or new_scratch_path(spark, "stop-assignment"), positions
    )
    return job.catch_up(stream_table(spark, data_dir, "stop_changes"))
