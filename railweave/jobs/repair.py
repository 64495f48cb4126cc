"""Repair the merged feed for journey planners: enforce unique keys and referential integrity, and drop invalid trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.functions.times import format_gtfs_time
from railweave.network import RailNetwork
from railweave.operators.calendars import (
    SERVICE_KEY,
    build_calendar_tables,
    compact_calendars,
)
from railweave.operators.normalize import conform_to_schema
from railweave.operators.ordered import Ordering, with_lead
from railweave.operators.shapes import SHAPE, shape_points, usable_shapes
from railweave.operators.timetable import CALL_KEY, TRIP_KEY, collapse_repeated_calls
from railweave.parallel import bloom_anti_join, run_concurrently
from railweave.storage.folders import write_or_verify_tables
from railweave.storage.workspace import materialize, scratch_space

# Primary key of each table. Keys must be unique across feeds because they are published as a single feed.
_PRIMARY_KEYS = {
    "agency": ["agency_id"],
    "routes": ["route_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "stops": ["stop_id"],
    "calendar": ["service_id"],
    "calendar_dates": ["service_id", "date"],
    "shapes": ["shape_id", "shape_pt_sequence"],
}

# (table, foreign key column, parent tables). Each non-null value must exist in one of the parent tables.
_FOREIGN_KEYS = [
    ("routes", "agency_id", ["agency"]),
    ("trips", "route_id", ["routes"]),
    ("trips", "service_id", ["calendar", "calendar_dates"]),
    ("trips", "shape_id", ["shapes"]),
    ("stop_times", "trip_id", ["trips"]),
    ("stop_times", "stop_id", ["stops"]),
]


def write_repaired_feed(network: RailNetwork, folder: str) -> DataFrame:
    """Write the eight repaired tables, the per-trip ``outcomes`` and a ``quarantine`` table of rejected trips.

    Returns the outcomes. The job is idempotent: a rerun returns the existing result in ``folder``.

    Raises:
        ValueError: If the output has a duplicate primary key or an unresolved foreign key. Nothing is written.
    """
    spark = network.stations.positions.sparkSession
    timed_calls, ordering = network.placed_calls()
    with scratch_space():
        collapsed = _collapse_stop_times(timed_calls, ordering)
        inputs = [
            collapsed,
            network.service_days(),
            shape_points(network.merged["shapes"], network.settings.grid),
        ]
        calls, days, points = run_concurrently(spark, materialize, inputs)
        trip_outcomes = materialize(
            _with_shape(_validate_trips(network, calls, days), network, points)
        )
        tables = _select_referenced_rows(network, trip_outcomes, calls, days, points)
        tables = dict(
            zip(tables, run_concurrently(spark, materialize, tables.values()))
        )
        if violation := find_integrity_violations(tables).first():
            raise ValueError(
                f"the repaired feed has {violation.fault}: {violation.value}"
            )
        outcomes = trip_outcomes.select(*TRIP_KEY, "outcome", "n_calls", "shape_id")
        audit_tables = {
            "outcomes": outcomes,
            "quarantine": outcomes.filter("outcome <> 'kept'").drop("shape_id"),
        }
        return write_or_verify_tables(tables | audit_tables, folder)["outcomes"]


def find_integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the ``fault`` and ``value`` of each duplicate primary key and unresolved foreign key in a feed."""
    duplicate_keys = (
        tables[table]
        .groupBy(*key)
        .count()
        .filter("count > 1")
        .select(F.lit(f"a repeated key in {table}"), key[0])
        for table, key in _PRIMARY_KEYS.items()
    )
    orphaned_keys = (
        tables[table]
        .select(F.lit(f"an unknown {column} in {table}").alias("fault"), column)
        .dropna()
        .distinct()
        .join(
            union_all(tables[name].select(column) for name in parent_tables),
            column,
            "left_anti",
        )
        .select("fault", column)
        for table, column, parent_tables in _FOREIGN_KEYS
    )
    return union_all(
        violations.toDF("fault", "value")
        for violations in (*duplicate_keys, *orphaned_keys)
    )


def _collapse_stop_times(calls: DataFrame, ordering: Ordering) -> DataFrame:
    """Collapse repeated calls, keeping their route and service, and flag out-of-order times in ``back``."""
    trip_columns = ["route_id", "service_id"]
    collapsed = collapse_repeated_calls(
        calls, ordering, carried=[*ordering.keys, *trip_columns]
    )
    collapsed = collapsed.withColumnRenamed("call_number", "stop_sequence")
    with_next_arrival = with_lead(
        collapsed if ordering.is_short else materialize(collapsed),
        ordering,
        "arrival_s",
    )
    backwards_expr = "departure_s NOT BETWEEN arrival_s AND next_arrival_s AS back"
    return with_next_arrival.selectExpr(
        *CALL_KEY,
        "station_id",
        *trip_columns,
        "arrival_s",
        "departure_s",
        backwards_expr,
    )


def _validate_trips(
    network: RailNetwork, calls: DataFrame, days: DataFrame
) -> DataFrame:
    """Assign each trip a validation ``outcome``.

    If valid trips from different feeds share a prefixed id, the feed that sorts first keeps the id.
    """
    trip_stats = calls.groupBy(*TRIP_KEY, "route_id", "service_id").agg(
        F.count("*").alias("n_calls"), F.bool_or("back").alias("back")
    )
    fault_expr = """CASE WHEN n_calls < 2 THEN 'too_short' WHEN back THEN 'backwards'
                    WHEN runs IS NULL THEN 'no_service' END"""
    trips = materialize(
        network.merged["trips"]
        .select(*TRIP_KEY)
        .dropna()
        .distinct()
        .join(trip_stats, TRIP_KEY, "left")
        .join(
            days.select(*SERVICE_KEY).distinct().withColumn("runs", F.lit(True)),
            SERVICE_KEY,
            "left",
        )
        .fillna({"n_calls": 0})
        .withColumn("fault", F.expr(fault_expr))
    )
    valid_trips = trips.filter("fault IS NULL")
    ids = valid_trips.selectExpr(
        *TRIP_KEY, "posexplode(array(trip_id, route_id, service_id)) AS (kind, id)"
    )
    owners = ids.groupBy("kind", "id").agg(
        F.min("feed").alias("owner"), F.max("feed").alias("last")
    )
    conflicts = (
        ids.join(owners.filter("owner < last"), ["kind", "id"])
        .filter("feed > owner")
        .select(*TRIP_KEY)
        .distinct()
    )
    flagged_trips = trips.join(
        conflicts.withColumn("clash", F.lit("id_clash")), TRIP_KEY, "left"
    )
    return flagged_trips.withColumn(
        "outcome", F.coalesce("fault", "clash", F.lit("kept"))
    )


def _with_shape(trips: DataFrame, network: RailNetwork, points: DataFrame) -> DataFrame:
    """Assign each kept trip its lowest ``shape_id`` that forms a line and does not appear in another feed."""
    shared = (
        network.merged["shapes"]
        .groupBy("shape_id")
        .agg(F.expr("min(feed) < max(feed) AS shared"))
        .filter("shared")
    )
    valid = usable_shapes(points).join(shared, "shape_id", "left_anti")
    chosen = (
        network.merged["trips"]
        .join(valid, SHAPE, "left_semi")
        .groupBy(*TRIP_KEY)
        .agg(F.min("shape_id").alias("chosen"))
    )
    return trips.join(chosen, TRIP_KEY, "left").withColumn(
        "shape_id", F.expr("if(outcome = 'kept', chosen, NULL)")
    )


def _select_referenced_rows(
    network: RailNetwork,
    outcomes: DataFrame,
    calls: DataFrame,
    days: DataFrame,
    points: DataFrame,
) -> dict[str, DataFrame]:
    """Build the eight GTFS tables from only the rows that kept trips reference.

    A feed without an agency gets a placeholder agency named after its feed code.
    """
    merged = network.merged
    valid_trips = outcomes.filter("outcome = 'kept'")
    calls = bloom_anti_join(
        calls.drop("route_id", "service_id"),
        outcomes.filter("outcome <> 'kept' AND n_calls > 0"),
        TRIP_KEY,
    )
    days = materialize(days.join(valid_trips, SERVICE_KEY, "left_semi"))
    calendar, calendar_dates = build_calendar_tables(
        materialize(compact_calendars(days)), days
    )
    stations = network.stations.as_stops().withColumn(
        "feed", F.lit(None).cast("string")
    )
    stop_times = calls.withColumns(
        {
            f"{event}_time": format_gtfs_time(f"{event}_s")
            for event in ("arrival", "departure")
        }
    )
    stop_times = stop_times.withColumnRenamed("station_id", "stop_id")
    agency_columns = {
        "agency_id": F.col("feed"),
        "agency_name": F.coalesce("agency_name", "feed"),
        "agency_url": F.lit(network.settings.publisher_url),
    }
    agencies = (
        valid_trips.select("feed")
        .distinct()
        .join(_deduplicate_by_key(merged["agency"], ["feed"]), "feed", "left")
    )
    tables = {
        "agency": agencies.withColumns(agency_columns),
        "routes": _deduplicate_by_key(merged["routes"], ["feed", "route_id"]).join(
            valid_trips, ["feed", "route_id"], "left_semi"
        ),
        "trips": valid_trips.join(
            _deduplicate_by_key(
                merged["trips"].select(*TRIP_KEY, "trip_headsign"), TRIP_KEY
            ),
            TRIP_KEY,
        ),
        "stop_times": stop_times,
        "stops": stations.join(
            stop_times.select("stop_id").distinct(), "stop_id", "left_semi"
        ),
        "calendar": calendar,
        "calendar_dates": calendar_dates,
        "shapes": points.join(
            valid_trips.select(*SHAPE).distinct(), SHAPE, "left_semi"
        ),
    }
    return {name: conform_to_schema(df, name) for name, df in tables.items()}


def _deduplicate_by_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep the maximum row per key in struct order, which ranks non-null values above nulls."""
    return (
        df.groupBy(*key_columns)
        .agg(F.max(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )
