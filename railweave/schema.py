"""Schemas for the GTFS tables and the tables that describe feed deliveries and stop changes."""

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# GTFS columns included in a merged feed, in output order.
GTFS_COLUMNS: dict[str, dict[str, str]] = {
    "agency": {
        "agency_id": "string",
        "agency_name": "string",
        "agency_url": "string",
        "agency_timezone": "string",
    },
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
    },
    "trips": {
        "route_id": "string",
        "service_id": "string",
        "trip_id": "string",
        "trip_headsign": "string",
        "shape_id": "string",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "string",
        "stop_sequence": "int",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "int"),
        "start_date": "string",
        "end_date": "string",
    },
    "calendar_dates": {
        "service_id": "string",
        "date": "string",
        "exception_type": "int",
    },
    "shapes": {
        "shape_id": "string",
        "shape_pt_lat": "double",
        "shape_pt_lon": "double",
        "shape_pt_sequence": "int",
    },
}

# The basic GTFS route type for rail, and the range of extended rail route types.
RAIL_TYPE = 2
EXTENDED_RAIL_TYPES = (100, 199)

TABLES = tuple(GTFS_COLUMNS)
REQUIRED_TABLES = ("agency", "routes", "trips", "stop_times", "stops")
TABLE_TO_FILE = {table: f"{table}.txt" for table in TABLES}
FILE_TO_TABLE = {file_name: table for table, file_name in TABLE_TO_FILE.items()}
REQUIRED_FILES = tuple(TABLE_TO_FILE[table] for table in REQUIRED_TABLES)

# Keys, coordinates and the route type: without them, rows cannot be joined, located or classified.
REQUIRED_COLUMNS = {
    "agency": (),
    "routes": ("route_id", "route_type"),
    "trips": ("route_id", "service_id", "trip_id"),
    "stop_times": ("trip_id", "stop_id", "stop_sequence"),
    "stops": ("stop_id", "stop_lat", "stop_lon"),
    "calendar": ("service_id",),
    "calendar_dates": ("service_id", "date"),
    "shapes": ("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"),
}

SCHEMAS = {
    **{
        table: ", ".join(
            [
                "feed string",
                *(f"{name} {data_type}" for name, data_type in columns.items()),
            ]
        )
        for table, columns in GTFS_COLUMNS.items()
    },
    "feed_files": "feed string, file_name string, header array<string>",
    "feed_manifest": "entry_id bigint, feed string, source_type string, address string, carrier string",
    "feed_archives": (
        "delivery_id bigint, location string, published_at timestamp, received_at timestamp, content binary"
    ),
    "stop_changes": (
        "change_id bigint, feed string, stop_id string, change_type string, stop_name string, "
        "stop_lat double, stop_lon double, changed_at timestamp, received_at timestamp"
    ),
    "stop_survey": "survey_id bigint, feed string, stop_id string, site_id bigint, held_out boolean",
}


def text_columns(table: str) -> list[str]:
    """Return the names of a GTFS table's string columns."""
    return [
        name for name, data_type in GTFS_COLUMNS[table].items() if data_type == "string"
    ]
