"""Daily passenger service metrics: departures, frequencies and transfers.

Calls can be heavily skewed towards hub stations. They are therefore aggregated to distinct seconds before
any window function, which bounds the window partition size by the length of a service day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railweave.functions.aggregates import lower_median
from railweave.functions.times import DAY_S, HOUR_S
from railweave.operators.calendars import SERVICE_KEY, SERVICE_DAY_KEY
from railweave.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from railweave.operators.timetable import (
    TRIP_ORDERING,
    CALL_KEY,
    TRIP_KEY,
    build_hops,
    get_trip_endpoints,
)
from railweave.parallel import SharedPartitioning
from railweave.storage.workspace import materialize

# The minimum time needed to change trains, and the longest wait that still counts as a transfer.
MIN_TRANSFER_S = 300
MAX_TRANSFER_S = 1800

# An interval spans about five buckets, so about one departure in five is replicated to the preceding period.
_BUCKETS_PER_PERIOD = 24


def departure_board(calls: DataFrame, service_days: DataFrame, day: date) -> DataFrame:
    """Return each station's ordered departures on a calendar day, including night trains from earlier service days.

    ``service_days`` must cover those earlier days.
    """
    active_calls = calls.join(service_days, SERVICE_KEY, "left_semi")
    departures = (
        active_calls.join(
            get_trip_endpoints(active_calls).select(*TRIP_KEY, "last"), TRIP_KEY
        )
        .filter("stop_sequence < last.stop_sequence")
        .withColumn(
            "service_date",
            F.expr(f"date_sub(DATE '{day}', int(departure_s div {DAY_S}))"),
        )
        .join(service_days, SERVICE_DAY_KEY, "left_semi")
        .selectExpr(
            "station_id",
            f"departure_s % {DAY_S} AS clock_s",
            *CALL_KEY,
            "service_date",
            "last.station_id AS destination_id",
        )
    )
    time_ordering = Ordering(
        ("station_id",), "clock_s", ties=tuple(CALL_KEY), width=300
    )
    return with_row_number(materialize(departures), time_ordering).selectExpr(
        "station_id", "int(position) AS board_position", *departures.columns[1:]
    )


def station_service_levels(calls: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Compute each station's daily call, trip and feed counts, service span, longest gap and peak-hour calls.

    Stations without service are included with zero counts.
    """
    trip_counts = calls.groupBy("station_id").agg(
        F.count_distinct(*TRIP_KEY).alias("n_trips"),
        F.count_distinct("feed").alias("n_feeds"),
    )
    station_window = Window.partitionBy("station_id").orderBy("departure_s")
    frequency_stats = (
        calls.groupBy("station_id", "departure_s")
        .count()
        .withColumn(
            "gap", F.col("departure_s") - F.lag("departure_s").over(station_window)
        )
        .withColumn(
            "in_hour", F.sum("count").over(station_window.rangeBetween(0, HOUR_S - 1))
        )
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("n_calls"),
            F.min("departure_s").alias("first_s"),
            F.max("departure_s").alias("last_s"),
            F.max("gap").alias("longest_gap_s"),
            F.max("in_hour").alias("peak_calls"),
        )
    )
    return (
        station_ids.join(
            trip_counts.join(frequency_stats, "station_id"), "station_id", "left"
        )
        .fillna(0, ["n_calls", "n_trips", "n_feeds", "peak_calls"])
        .select(
            "station_id",
            "n_calls",
            "n_trips",
            "n_feeds",
            "first_s",
            "last_s",
            "longest_gap_s",
            "peak_calls",
        )
    )


def route_headways(calls: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum headway per route, station and next station."""
    segment_key = ["feed", "route_id", "station_id", "next_station_id"]
    headway = F.col("departure_s") - F.lag("departure_s").over(
        Window.partitionBy(*segment_key).orderBy("departure_s")
    )
    return (
        build_hops(calls)
        .selectExpr(
            "feed",
            "route_id",
            "from_station AS station_id",
            "to_station AS next_station_id",
            "departure_s",
        )
        .distinct()
        .withColumn("headway", headway)
        .groupBy(*segment_key)
        .agg(
            F.count("*").alias("n_departures"),
            F.min("headway").alias("min_headway_s"),
            lower_median("headway").alias("median_headway_s"),
            F.max("headway").alias("max_headway_s"),
        )
        .filter("n_departures > 1")
    )


def cross_feed_transfers(
    calls: DataFrame,
    min_wait: int = MIN_TRANSFER_S,
    max_wait: int = MAX_TRANSFER_S,
    ordering: Ordering = TRIP_ORDERING,
) -> DataFrame:
    """Count arrivals that have a connection and summarize the wait for the first one, per station and feed pair.

    Each departure is the first connection to its feed for one interval of arrival times, which does not
    overlap the interval of that feed's next departure. Arrivals are matched to intervals with a bucketed
    range join, so each joins to about one departure per feed. Both sides are shuffled once, by station
    and, for hubs, also by time *period*. Intervals are exploded into buckets only after the shuffle.
    """
    bucket_s = max(1, (max_wait - min_wait) // 5)
    period_s = _BUCKETS_PER_PERIOD * bucket_s
    stop_sequence = F.col("stop_sequence")
    calls_with_bounds = with_running_aggregates(
        calls,
        ordering,
        first=RunningAggregate(F.min, stop_sequence),
        last=RunningAggregate(F.max, stop_sequence, ahead=True),
    )
    events = materialize(
        calls_with_bounds.selectExpr(
            "station_id",
            "feed",
            "if(stop_sequence > first, arrival_s, NULL) AS arrival_s",
            "if(stop_sequence < last, departure_s, NULL) AS departure_s",
        )
    ).withColumn("period", F.expr(f"coalesce(arrival_s, departure_s) div {period_s}"))
    partitioning = SharedPartitioning(events, "station_id", "period")
    partition_keys = ["station_id", "period", *partitioning.keys]

    arrivals = (
        partitioning.place(events.filter("arrival_s IS NOT NULL"))
        .groupBy(*partition_keys, F.col("feed").alias("from_feed"), "arrival_s")
        .count()
    )
    earliest_sql = f"greatest(departure_s - {max_wait}, 0)"
    latest_sql = f"(departure_s - {min_wait})"
    periods = F.explode(
        F.expr(f"sequence({earliest_sql} div {period_s}, {latest_sql} div {period_s})")
    )
    prev_departure = F.lag("departure_s").over(
        Window.partitionBy(*partition_keys, "to_feed").orderBy("departure_s")
    )
    intervals = (
        partitioning.place(
            events.filter(f"{earliest_sql} <= {latest_sql}").withColumn(
                "period", periods
            )
        )
        .selectExpr(*partition_keys, "feed AS to_feed", "departure_s")
        .distinct()
        .withColumns(
            {
                "opens": F.greatest(
                    F.expr(earliest_sql), prev_departure - min_wait + 1
                ),
                "closes": F.expr(latest_sql),
            }
        )
    )
    buckets = F.explode(
        F.expr(f"sequence(opens div {bucket_s}, closes div {bucket_s})")
    )
    wait = F.col("departure_s") - F.col("arrival_s")
    return (
        arrivals.withColumn("bucket", F.expr(f"arrival_s div {bucket_s}"))
        .hint("shuffle_hash")
        .join(intervals.withColumn("bucket", buckets), [*partition_keys, "bucket"])
        .filter("from_feed <> to_feed AND arrival_s BETWEEN opens AND closes")
        .groupBy("station_id", "from_feed", "to_feed")
        .agg(
            F.sum("count").alias("n_arrivals"),
            F.min(wait).alias("min_wait_s"),
            (F.sum(wait * F.col("count")) / F.sum("count")).alias("mean_wait_s"),
        )
    )
