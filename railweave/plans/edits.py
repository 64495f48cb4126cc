"""Batch queries that apply the publishers' stop change log."""

from pyspark.sql import DataFrame, SparkSession

from railweave.jobs.upkeep import CrosswalkStore, write_edited_stops, write_stop_history
from railweave.operators import changes
from railweave.operators.merge import namespace_ids, prune_stops, select_service
from railweave.operators.normalize import trim_strings
from railweave.operators.stations import Stations
from railweave.parallel import run_concurrently
from railweave.sources.warehouse import read_table, read_trimmed_feeds
from railweave.storage.workspace import materialize, new_scratch_path


def apply_stop_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the stops table with the change log applied, and quarantine invalid changes."""
    stops = read_table(spark, data_dir, "stops")
    change_log = read_table(spark, data_dir, "stop_changes")
    return write_edited_stops(
        stops, change_log, out or new_scratch_path(spark, "edited")
    )


def stop_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the version history of each edited stop, with validity intervals."""
    return write_stop_history(
        read_table(spark, data_dir, "stop_changes"),
        out or new_scratch_path(spark, "history"),
    )


def update_station_crosswalk(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the stored crosswalk from the change log, and return the stops whose station changed.

    The log is append-only, so its row count determines the version: rerunning on the same log gives the same result.
    """
    feeds = read_trimmed_feeds(spark, data_dir)
    change_log = read_table(spark, data_dir, "stop_changes")
    updated_stops = changes.apply_stop_changes(feeds["stops"], trim_strings(change_log))
    stop_times = select_service(feeds, read_table(spark, data_dir, "feed_files"))[
        "stop_times"
    ]
    served_stops = materialize(stop_times.select("feed", "stop_id").distinct())

    def build_crosswalk(stops: DataFrame) -> DataFrame:
        return Stations(namespace_ids(prune_stops(stops, served_stops))).crosswalk

    old_crosswalk, new_crosswalk = run_concurrently(
        spark, build_crosswalk, [feeds["stops"], updated_stops]
    )
    store = CrosswalkStore(spark, out or new_scratch_path(spark, "crosswalk"))
    store.seed(old_crosswalk)
    return store.update(new_crosswalk, version=change_log.count() + 1)
