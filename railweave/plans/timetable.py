"""Plans for the merged rail timetable: calls, service days, trips and service levels."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from railweave.functions.times import DAY_S, MAX_TIME_S
from railweave.jobs.upkeep import write_compact_calendars, write_regional_extracts
from railweave.network import RailNetwork
from railweave.operators import calendars, patterns, service, timetable
from railweave.sources.warehouse import read_trimmed_feeds
from railweave.storage.workspace import materialize, new_scratch_path

# Default date for service metrics: an ordinary Wednesday.
TYPICAL_WEEKDAY = date(2025, 3, 12)


def timed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per call, with station, route, service and times in seconds."""
    return RailNetwork.open(spark, data_dir).timed_calls()


def collapse_repeated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive calls at the same station, which arise when platforms are clustered together."""
    return timetable.collapse_repeated_calls(
        *RailNetwork.open(spark, data_dir).placed_calls()
    )


def interpolate_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing times in ``stop_times``, across all transport modes."""
    return timetable.interpolate_stop_times(
        read_trimmed_feeds(spark, data_dir)["stop_times"]
    )


def implausible_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hops with an implied speed above 250 km/h."""
    return timetable.implausible_speeds(
        *RailNetwork.open(spark, data_dir).calls_and_positions()
    )


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rail trip's origin, destination, duration, distance and average speed."""
    return timetable.trip_summaries(
        *RailNetwork.open(spark, data_dir).calls_and_positions()
    )


def approx_run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of run times between consecutive stations for each feed."""
    return timetable.approx_run_time_quantiles(RailNetwork.open(spark, data_dir).calls)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that are duplicated in the merged feed because several feeds publish them."""
    return patterns.duplicate_trips(RailNetwork.open(spark, data_dir).calls)


def stopping_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's distinct station sequences, most frequent first."""
    return patterns.stopping_patterns(RailNetwork.open(spark, data_dir).calls)


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes from different feeds that serve nearly the same stations."""
    return patterns.similar_routes(RailNetwork.open(spark, data_dir).timed_calls())


def regional_extracts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the timetable by one-degree region without splitting trips, and return each region's size."""
    network = RailNetwork.open(spark, data_dir)
    calls, _ = network.calls_and_positions()
    return write_regional_extracts(
        calls, network.stations.as_stops(), out or new_scratch_path(spark, "regions")
    )


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand weekly calendars and their exceptions into the dates on which each service runs."""
    return RailNetwork.open(spark, data_dir).service_days()


def compact_calendars(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite every service as one weekly pattern with few exceptions."""
    service_dates = RailNetwork.open(spark, data_dir).service_days()
    return write_compact_calendars(
        service_dates, out or new_scratch_path(spark, "calendars")
    )


def feed_validity(
    spark: SparkSession, data_dir: str, day: date = TYPICAL_WEEKDAY
) -> DataFrame:
    """Report whether each feed's rail timetable is valid on ``day``, and its longest service gap in days."""
    network = RailNetwork.open(spark, data_dir)
    return calendars.feed_validity(network.merged["trips"], network.service_days(), day)


def daily_train_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train counts and train-kilometres per feed and day."""
    network = RailNetwork.open(spark, data_dir)
    return timetable.daily_train_km(
        *network.calls_and_positions(), network.service_days()
    )


def departure_board(
    spark: SparkSession, data_dir: str, day: date = TYPICAL_WEEKDAY
) -> DataFrame:
    """Return each station's departures on the given calendar day, across all carriers."""
    network = RailNetwork.open(spark, data_dir)
    service_dates = network.service_days(day - timedelta(days=MAX_TIME_S // DAY_S), day)
    return service.departure_board(network.calls, materialize(service_dates), day)


def station_service_levels(
    spark: SparkSession, data_dir: str, day: date = TYPICAL_WEEKDAY
) -> DataFrame:
    """Compute each station's service level on ``day``, including stations with no trains."""
    network = RailNetwork.open(spark, data_dir)
    return service.station_service_levels(network.calls_on(day), network.stations.ids)


def route_headways(
    spark: SparkSession, data_dir: str, day: date = TYPICAL_WEEKDAY
) -> DataFrame:
    """Compute headways per route, station and direction on ``day``."""
    return service.route_headways(RailNetwork.open(spark, data_dir).calls_on(day))


def cross_feed_transfers(
    spark: SparkSession, data_dir: str, day: date = TYPICAL_WEEKDAY
) -> DataFrame:
    """Compute transfer metrics between different carriers at shared stations on ``day``."""
    network = RailNetwork.open(spark, data_dir)
    calls, ordering = network.placed_calls(
        only=materialize(network.service_days(day, day)).select(*calendars.SERVICE_KEY)
    )
    return service.cross_feed_transfers(calls, ordering=ordering)
