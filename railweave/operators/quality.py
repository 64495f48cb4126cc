"""Data quality checks on the source feeds: referential integrity, duplicate keys and invalid values.

All checks expect trimmed tables, except :func:`column_profile`, which measures whitespace padding.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railweave.config import DEFAULTS, Settings
from railweave.feeds import FeedSet, union_with_label, union_all
from railweave.functions.geo import is_within_bounds
from railweave.functions.text import trim_to_null
from railweave.functions.times import parse_gtfs_date
from railweave.operators.merge import passes_name_rules
from railweave.operators.ordered import RunningAggregate, with_running_aggregates
from railweave.operators.timetable import (
    TRIP_ORDERING,
    CALL_KEY,
    TRIP_KEY,
    with_seconds,
)
from railweave.parallel import SharedPartitioning
from railweave.schema import EXTENDED_RAIL_TYPES, WEEKDAYS, text_columns
from railweave.storage.workspace import materialize

# Relation name -> (key column, referencing table, referenced tables).
FOREIGN_KEYS = {
    "route_agency": ("agency_id", "routes", ["agency"]),
    "trip_route": ("route_id", "trips", ["routes"]),
    "trip_service": ("service_id", "trips", ["calendar", "calendar_dates"]),
    "trip_shape": ("shape_id", "trips", ["shapes"]),
    "call_trip": ("trip_id", "stop_times", ["trips"]),
    "call_stop": ("stop_id", "stop_times", ["stops"]),
}

# The columns that should uniquely identify a row within its feed.
PRIMARY_KEYS = {
    "agency": ("agency_id", None),
    "routes": ("route_id", None),
    "trips": ("trip_id", None),
    "stop_times": ("trip_id", "stop_sequence"),
    "stops": ("stop_id", None),
    "calendar": ("service_id", None),
    "calendar_dates": ("service_id", "date"),
    "shapes": ("shape_id", "shape_pt_sequence"),
}

# HyperLogLog precision: 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def dangling_references(feeds: FeedSet) -> DataFrame:
    """Return ids that a feed references but never defines, with the number of referencing rows.

    All foreign keys are checked in a single shuffle.
    """
    key_occurrences = union_all(
        feeds[table].selectExpr(
            "feed",
            f"'{relation}' AS relation",
            f"{column} AS missing_id",
            f"{table == child_table} AS uses",
        )
        for relation, (column, child_table, parent_tables) in FOREIGN_KEYS.items()
        for table in [child_table, *parent_tables]
    )
    return (
        key_occurrences.filter("missing_id IS NOT NULL")
        .groupBy("feed", "relation", "missing_id")
        .agg(F.count("*").alias("n_rows"), F.bool_and("uses").alias("undefined"))
        .filter("undefined")
        .drop("undefined")
    )


def duplicate_keys(feeds: FeedSet) -> DataFrame:
    """Return primary keys that occur more than once within a feed.

    ``n_versions`` is 1 for exact duplicates and higher for conflicting rows.
    """

    def count_row_versions(table: str) -> DataFrame:
        id_column, sub_key = PRIMARY_KEYS[table]
        df = feeds[table].dropna(subset=[name for name in PRIMARY_KEYS[table] if name])
        sub_key_text = F.col(sub_key).cast("string") if sub_key else F.lit("")
        row_counts = df.groupBy(*df.columns).count()
        return row_counts.select(
            "feed",
            F.col(id_column).alias("item_id"),
            sub_key_text.alias("sub_key"),
            "count",
        )

    return (
        union_with_label({table: count_row_versions(table) for table in PRIMARY_KEYS})
        .groupBy("feed", "table_name", "item_id", "sub_key")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter("n_rows > 1")
    )


def prefix_collisions(feeds: FeedSet) -> DataFrame:
    """Return ids from different feeds that collide when prefixed with the feed code without a separator."""
    ids = union_all(
        feeds[table].selectExpr(
            f"'{column.removesuffix('_id')}' AS kind", "feed", f"{column} AS source_id"
        )
        for column, _, parent_tables in FOREIGN_KEYS.values()
        for table in parent_tables
        if table != "agency"
    )
    # Each colliding feed code is a prefix of the merged id, so the id's length bounds the window partition size.
    return (
        ids.filter("source_id IS NOT NULL")
        .distinct()
        .selectExpr("kind", "concat(feed, source_id) AS merged_id", "feed", "source_id")
        .withColumn(
            "n_feeds", F.count("*").over(Window.partitionBy("merged_id", "kind"))
        )
        .filter("n_feeds > 1")
    )


def flag_stop_times(stop_times: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each row's first failed check, or null if the row is valid.

    The checks are, in order: missing_key, bad_sequence, bad_time, negative_dwell, backwards.
    Cross-row checks run on one row per call and are joined back, so duplicates of a call never
    inflate a window partition. The per-call aggregation runs in tasks of bounded size.
    """
    row_fault = _first_fault(
        missing_key="trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL",
        bad_sequence="stop_sequence < 0",
        bad_time="arrival_time IS NOT NULL AND arrival IS NULL OR departure_time IS NOT NULL AND departure IS NULL",
        negative_dwell="departure < arrival",
    )
    partitioning = SharedPartitioning(stop_times, *TRIP_KEY)
    trip_ordering = replace(
        TRIP_ORDERING.checked(stop_times),
        keys=(*TRIP_ORDERING.keys, *partitioning.keys),
    )
    flagged = with_seconds(stop_times).withColumn("fault", row_fault)
    calls = (
        partitioning.place(flagged.dropna(subset=CALL_KEY))
        .groupBy(*CALL_KEY, *partitioning.keys)
        .agg(
            F.expr("count(*) > 1 AS shared"),
            F.min("arrival").alias("arrival"),
            F.expr(
                "if(count(*) = 1 AND count(fault) = 0, min(departure), NULL) AS sound_departure"
            ),
        )
    )
    previous = RunningAggregate(
        F.max,
        F.expr("if(sound_departure IS NULL, NULL, (stop_sequence, sound_departure))"),
    )
    invalid_calls = (
        with_running_aggregates(calls, trip_ordering, previous=previous)
        .selectExpr(*CALL_KEY, "shared", "arrival < previous.sound_departure AS early")
        .filter("shared OR early")
    )
    fault_sql = """CASE WHEN shared AND stop_id IS NOT NULL THEN 'bad_sequence'
                    ELSE coalesce(fault, if(early, 'backwards', NULL)) END AS fault"""
    return flagged.join(materialize(invalid_calls), CALL_KEY, "left").selectExpr(
        *stop_times.columns, fault_sql
    )


def validate_coordinates(stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return stops and shape points whose coordinates are missing, zero, swapped, out of bounds or whole degrees."""
    coordinates = {
        "stops": stops.selectExpr(
            "feed", "stop_id AS item_id", "stop_lat AS lat", "stop_lon AS lon"
        ),
        "shapes": shapes.selectExpr(
            "feed",
            "shape_id AS item_id",
            "shape_pt_lat AS lat",
            "shape_pt_lon AS lon",
            "shape_pt_sequence",
        ),
    }
    in_bounds = is_within_bounds("lat", "lon")
    fault = _first_fault(
        missing="lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)",
        zero="lat = 0 AND lon = 0",
        swapped=~in_bounds & is_within_bounds("lon", "lat"),
        outside=~in_bounds,
        whole_degrees="lat = rint(lat) AND lon = rint(lon)",
    )
    return (
        union_with_label(coordinates)
        .withColumnRenamed("shape_pt_sequence", "point_sequence")
        .select("table_name", "feed", "item_id", "point_sequence", fault.alias("fault"))
        .filter("fault IS NOT NULL")
    )


def validate_calendars(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Count malformed or conflicting calendar rows, and the affected services, per feed, table and fault."""
    start = parse_gtfs_date("start_date")
    end = parse_gtfs_date("end_date")
    weekly_fault = _first_fault(
        missing_id="service_id IS NULL",
        bad_date=start.isNull() | end.isNull(),
        reversed=start > end,
        bad_flag=" OR ".join(
            f"{day} IS NULL OR {day} NOT IN (0, 1)" for day in WEEKDAYS
        ),
    )
    weekly = calendar.select(
        "feed", "service_id", weekly_fault.alias("fault"), F.lit(1).alias("n_rows")
    )

    exception_fault = _first_fault(
        missing_id="service_id IS NULL",
        bad_date=parse_gtfs_date("date").isNull(),
        bad_type="NOT known_type",
        conflict="mixed",
    )
    exceptions = (
        calendar_dates.groupBy(
            "feed",
            "service_id",
            "date",
            F.expr("(exception_type IN (1, 2)) IS TRUE AS known_type"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("min(exception_type) <> max(exception_type) AS mixed"),
        )
        .select("feed", "service_id", exception_fault.alias("fault"), "n_rows")
    )
    return (
        union_with_label({"calendar": weekly, "calendar_dates": exceptions})
        .filter("fault IS NOT NULL")
        .groupBy("feed", "table_name", "fault")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("service_id").alias("n_services"),
        )
    )


def column_profile(feeds: FeedSet) -> DataFrame:
    """Compute missing, padded and distinct counts and the maximum length per text column of each untrimmed feed."""
    unpivoted = union_with_label(
        {
            table: df.unpivot("feed", text_columns(table), "column_name", "written")
            for table, df in feeds.items()
        }
    )
    column_key = ["feed", "table_name", "column_name"]
    return (
        unpivoted.withColumn("value", trim_to_null("written"))
        .groupBy(*column_key, "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(written <> value) AS n_padded"),
        )
        .groupBy(*column_key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(if(value IS NULL, n_rows, 0)) AS n_missing"),
            F.sum("n_padded").alias("n_padded"),
            F.count("value").alias("n_distinct"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def route_filter_audit(feeds: FeedSet, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the routes, trips and calls that the merge keeps or drops, per feed and filter outcome."""
    is_allowed_type = F.col("route_type").isin(list(settings.route_types))
    outcome = (
        F.when(
            F.bool_or(is_allowed_type & passes_name_rules(settings.name_rules)), "kept"
        )
        .when(F.bool_or(is_allowed_type), "name_rule")
        .when(
            F.bool_or(F.col("route_type").between(*EXTENDED_RAIL_TYPES)),
            "extended_rail",
        )
        .when(F.count("route_type") > 0, "other_mode")
        .otherwise("no_type")
    )
    routes = (
        feeds["routes"]
        .filter("route_id IS NOT NULL")
        .groupBy("feed", "route_id")
        .agg(outcome.alias("outcome"))
    )
    call_counts = (
        feeds["stop_times"]
        .groupBy("feed", "trip_id")
        .agg(F.count("*").alias("n_calls"))
    )
    trip_counts = (
        feeds["trips"]
        .filter("trip_id IS NOT NULL")
        .join(routes, ["feed", "route_id"])
        .select("feed", "trip_id", "outcome")
        .distinct()
        .join(call_counts, ["feed", "trip_id"], "left")
        .groupBy("feed", "outcome")
        .agg(F.count("*").alias("n_trips"), F.sum("n_calls").alias("n_stop_times"))
    )
    route_counts = routes.groupBy("feed", "outcome").agg(F.count("*").alias("n_routes"))
    return route_counts.join(trip_counts, ["feed", "outcome"], "left").fillna(0)


def approx_feed_counts(stop_times: DataFrame) -> DataFrame:
    """Return each feed's row count and approximate distinct counts of trips, stops and departures.

    Only HyperLogLog sketches are shuffled, not the distinct values.
    """

    def approx_distinct(*columns: str) -> Column:
        all_non_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in columns)
        )
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS)
        )

    return stop_times.groupBy("feed").agg(
        F.count("*").alias("n_rows"),
        approx_distinct("trip_id").alias("approx_trips"),
        approx_distinct("stop_id").alias("approx_stops"),
        approx_distinct("stop_id", "departure_time").alias("approx_departures"),
    )


def _first_fault(**conditions: Column | str) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *(
            F.when(F.expr(cond) if isinstance(cond, str) else cond, fault)
            for fault, cond in conditions.items()
        )
    )
