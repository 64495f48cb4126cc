"""The merged rail network, with the views that most analyses start from."""

import operator
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from railweave.config import DEFAULTS, Settings
from railweave.feeds import FeedSet
from railweave.operators.calendars import SERVICE_KEY, service_days
from railweave.operators.links import station_links
from railweave.operators.merge import merge_feeds, namespace_ids
from railweave.operators.normalize import trim_strings
from railweave.operators.ordered import Ordering
from railweave.operators.stations import Stations
from railweave.operators.timetable import TRIP_ORDERING, placed_calls, timed_calls
from railweave.parallel import run_concurrently
from railweave.sources.warehouse import read_feeds, read_table
from railweave.storage.workspace import materialize


class RailNetwork:
    """Merged tables, stations and calls of a set of feeds. Each is computed once, so analyses can share them."""

    def __init__(self, feeds: FeedSet, files: DataFrame, settings: Settings = DEFAULTS):
        self.feeds = feeds
        self.files = files
        self.settings = settings
        self.merged = merge_feeds(feeds, files, settings)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "RailNetwork":
        """Load the network from the unpacked feed tables in ``data_dir``."""
        return cls(
            read_feeds(spark, data_dir),
            read_table(spark, data_dir, "feed_files"),
            settings,
        )

    def merged_with_stored_calls(self) -> FeedSet:
        """Return ``merged`` with calls materialized, so a job writing stops and timetable prunes the calls only once."""
        return merge_feeds(self.feeds, self.files, self.settings, store_calls=True)

    @cached_property
    def stations(self) -> Stations:
        """The merged stops, clustered into stations."""
        return Stations(self.merged["stops"], self.settings)

    @property
    def stop_times(self) -> DataFrame:
        """The stop times of all modes, trimmed and with prefixed ids."""
        return namespace_ids(
            trim_strings(self.feeds["stop_times"]), self.settings.id_separator
        )

    def timed_calls(self) -> DataFrame:
        """Return the timetable as a lazy DataFrame, with times in seconds and stops mapped to stations."""
        # The join with the merged trips drops other modes anyway, so the largest table is not pruned first.
        return timed_calls(
            self.stop_times, self.merged["trips"], self.stations.crosswalk
        )

    def placed_calls(self, only: DataFrame | None = None) -> tuple[DataFrame, Ordering]:
        """Return the calls and their ordering for a single-pass analysis, reusing materialized calls if available.

        ``only`` filters the result to the given trips, routes or services, keyed by feed and id.
        """
        if "calls" not in vars(self):
            return placed_calls(
                self.stop_times, self.merged["trips"], self.stations.crosswalk, only
            )
        filtered_calls = (
            self.calls
            if only is None
            else self.calls.join(only, only.columns, "left_semi")
        )
        return filtered_calls, TRIP_ORDERING.checked(self.calls)

    @cached_property
    def calls(self) -> DataFrame:
        """The materialized result of :meth:`timed_calls`."""
        return materialize(self.timed_calls())

    def calls_and_positions(self) -> tuple[DataFrame, DataFrame]:
        """Compute the calls and station positions concurrently from their shared crosswalk."""
        spark = self.stations.crosswalk.sparkSession
        calls, positions = run_concurrently(
            spark, operator.call, [lambda: self.calls, lambda: self.stations.positions]
        )
        return calls, positions

    @property
    def links(self) -> DataFrame:
        """The directed links between successive stations."""
        return station_links(*self.placed_calls())

    def service_days(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Return the days on which each service runs within the date range."""
        return service_days(
            self.merged["calendar"], self.merged["calendar_dates"], start_date, end_date
        )

    def calls_on(self, day: date) -> DataFrame:
        """Return all calls of trips running on the given service day, including those after midnight."""
        return self.calls.join(
            materialize(self.service_days(day, day)), SERVICE_KEY, "left_semi"
        )
