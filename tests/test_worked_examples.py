"""Test queries on small synthetic feeds against hand-computed expected rows."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railweave.jobs.repair import find_integrity_violations
from railweave.operators.calendars import service_days
from railweave.plans.index import QUERIES
from railweave.schema import SCHEMAS
from railweave.sources.warehouse import read_feeds
from tests.compare import assert_same_rows
from tests.datasets import read_rows, collect_rows

WEDNESDAY = date(2025, 3, 12)
THURSDAY = date(2025, 3, 13)


def timestamp_at(hour: int) -> datetime:
    return datetime(2025, 1, 1, hour, tzinfo=UTC)


def write_tables(output_dir, **tables: list[tuple]) -> str:
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def line_dir(spark, tmp_path_factory) -> str:
    """Write feeds with stations n_A1, n_A2 and n_A3 spaced 11.119 km apart on a meridian, and n_AB4 556 m past n_A3."""
    calls_by_trip = {
        ("A", "t1"): [
            ("1", "8:00", "8:00"),
            ("2", "8:10", "8:11"),
            ("2b", "8:12", "8:13"),
            ("3", "8:20", None),
        ],
        ("A", "t2"): [
            ("1", None, "8:30"),
            ("9", "8:31", "8:31"),
            ("2", "8:32", "8:61"),
            ("3", None, None),
        ],
        ("A", "t3"): [("1", "24:00", "24:00"), ("2", "24:20", "24:20")],
        ("A", "t4"): [("2", "9:00", "9:00"), ("1", "8:50", "8:50")],
        ("AB", "u1"): [("3", "10:00", "10:00"), ("4", "10:01", "10:01")],
        ("AB", "u2"): [("4", "11:00", "11:00"), ("3", "11:01", "11:01")],
    }
    return write_tables(
        tmp_path_factory.mktemp("line"),
        routes=[("A", "Br", None, "R", None, 2), ("AB", "r", None, "R", None, 2)],
        trips=[
            *(
                ("A", "Br", "wed", trip_id, None, "s")
                for trip_id in ("t1", "t2", "t3", "t5")
            ),
            ("A", "Br", "thu", "t4"),
            ("AB", "r", "wed", "u1"),
            ("AB", "r", None, "u2"),
        ],
        stop_times=[
            (
                *trip_key,
                arrival and f"{arrival}:00",
                departure and f" {departure}:00",
                stop_id,
                10 * i,
            )
            for trip_key, calls in calls_by_trip.items()
            for i, (stop_id, arrival, departure) in enumerate(calls)
        ]
        + [("A", "t3", "24:00:00", "24:05:00", "3", 0)],
        stops=[
            ("A", "1", "Łódź", 52.0, 19.0),
            ("A", "2", "Zgierz", 52.1, 19.0),
            ("A", "2b", "ZGIERZ!", 52.1, 19.0),
            ("A", "3", "Łęczyca", 52.2, 19.0),
            ("A", "9", "Nowhere", 0.0, 0.0),
            ("AB", "3", "Leczyca 1", 52.2, 19.0),
            ("AB", "4", "LECZYCA II", 52.205, 19.0),
        ],
        calendar_dates=[
            ("A", "wed", "20250312", 1),
            ("A", "thu", "20250313", 1),
            ("AB", "wed", "20250312", 1),
        ],
        shapes=[
            ("A", "s", lat, 19.0, seq)
            for lat, seq in [(52.2, 7), (52.0, 1), (52.05, 2), (52.06, 2), (0.0, 3)]
        ],
        stop_survey=[
            (entry_id, *entry)
            for entry_id, entry in enumerate(
                [
                    ("A", " 1", 1),
                    ("A", "2", 2),
                    ("A", "2b", 3),
                    ("A", "3", 4),
                    ("AB", "4", 4),
                    ("A", "9", 5),
                ]
                + [
                    ("AB", "3", 6),
                    ("AB", "3", 7),
                    ("A", "1", None),
                    ("A", "unknown", 8),
                ]
            )
        ],
    )


@pytest.fixture(scope="module")
def faulty_dir(spark, tmp_path_factory) -> str:
    weekday_flags = (1, 1, 1, 1, 1, 0, 0)
    return write_tables(
        tmp_path_factory.mktemp("faulty"),
        feed_files=[
            (
                "A",
                "agency.txt",
                ["agency_id ", "agency_name", "agency_url", "phone", ""],
            ),
            (
                "A",
                "routes.txt",
                [
                    "route_type",
                    "route_id",
                    "agency_id",
                    "route_short_name",
                    "route_long_name",
                ],
            ),
            (
                "SKMW",
                "shapes.txt",
                ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"],
            ),
        ],
        agency=[
            ("A", "1", "Rail"),
            ("A", "1", " Bus "),
            ("A", None, " "),
            ("SKMW", "x", "City"),
        ],
        routes=[
            ("A", "r", "1", None, None, 109),
            ("A", "q", "2", None, None, None),
            ("SKMW", "s", "y", "S1", None, 2),
            ("SKMW", "r", None, "R1", None, 2),
        ],
        trips=[
            ("A", "r", "d", "t"),
            ("A", "r ", "d", "t"),
            ("A", "R", "gone", "u", None, "s"),
        ],
        stop_times=[
            ("A", "t", "8:00:00", "8:10:00", "1", 1),
            ("A", "t", "9:00:00", "8:59:00", "1", 2),
            ("A", "t", "8:05:00", "8:06:00", "1", 3),
            ("A", "t", "8:07:00", None, "1", 4),
            ("A", "t", "8:60:00", None, "1", 5),
            ("A", "t", None, None, "01", 6),
            ("A", "t", None, None, " ", 6),
            ("A", "t", "25:00:00", "25:00:00", "1", 7),
        ],
        stops=[
            ("A", "1", "", 52.1, 19.1),
            ("A", "B1", "", 19.1, 52.1),
            ("AB", " 1", "", 52.0, 19.0),
            ("AB", "2", "", 0.0, 0.0),
            ("AB", "3", "", 80.5, 19.0),
            ("AB", "", "", float("nan"), 19.0),
        ],
        calendar=[
            ("A", "d", *weekday_flags, "20250101", "20250230"),
            ("A", "e", *weekday_flags, "20250201", "20250101"),
            ("A", "f", 2, *weekday_flags[1:], "20250101", "20250201"),
            ("A", None, *weekday_flags, "20250101", "20250201"),
        ],
        calendar_dates=[
            ("A", "d", "20250101", 1),
            ("A", "d", "20250101", 2),
            ("A", "e", "20250101", 3),
        ],
        stop_changes=[
            (
                change_id,
                "A",
                "1",
                change_type,
                name,
                None,
                None,
                timestamp_at(hour),
                timestamp_at(23),
            )
            for change_id, (change_type, name, hour) in enumerate(
                [("upsert", "late", 9), ("upsert", "lost", 1), ("upsert", "first", 1)]
                + [("delete", "", 5), ("UPSERT", "", 3)]
            )
        ],
    )


EXPECTED_ON_DIRTY_DATA = {
    "feed_catalog": (
        "*",
        [
            ("A", False, False, False, False, False, "both"),
            ("SKMW", False, False, False, True, False, "neither"),
        ],
    ),
    "route_operators": (
        "*",
        [
            ("A", "r", "1", 2, "Bus"),
            ("A", "q", "2", 0, None),
            ("SKMW", "s", "SKMW", 1, "City"),
        ]
        + [("SKMW", "r", "SKMW", 1, "City")],
    ),
    "header_drift": (
        "column_name, finding",
        [("agency_id", "padded"), ("agency_timezone", "missing"), ("phone", "extra")],
    ),
    "dangling_references": (
        "relation, missing_id, n_rows",
        [("route_agency", "2", 1), ("route_agency", "y", 1), ("trip_route", "R", 1)]
        + [("trip_service", "gone", 1), ("trip_shape", "s", 1), ("call_stop", "01", 1)],
    ),
    "duplicate_keys": (
        "* EXCEPT (feed)",
        [
            ("agency", "1", "", 2, 2),
            ("trips", "t", "", 2, 1),
            ("stop_times", "t", "6", 2, 2),
        ]
        + [("calendar_dates", "d", "20250101", 2, 2)],
    ),
    "prefix_collisions": (
        "*",
        [("stop", "AB1", "A", "B1", 2), ("stop", "AB1", "AB", "1", 2)],
    ),
    "validate_stop_times": (
        "stop_sequence, fault",
        [
            (2, "negative_dwell"),
            (3, "backwards"),
            (5, "bad_time"),
            (6, "bad_sequence"),
            (6, "missing_key"),
        ],
    ),
    "validate_coordinates": (
        "item_id, fault",
        [
            ("B1", "swapped"),
            ("1", "whole_degrees"),
            ("2", "zero"),
            ("3", "outside"),
            (None, "missing"),
        ],
    ),
    "validate_calendars": (
        "fault, n_rows, n_services",
        [
            ("bad_date", 1, 1),
            ("reversed", 1, 1),
            ("bad_flag", 1, 1),
            ("missing_id", 1, 0),
        ]
        + [("conflict", 2, 1), ("bad_type", 1, 1)],
    ),
    "column_profile": (
        "* WHERE feed = 'A' AND column_name = 'agency_name'",
        [("A", "agency", "agency_name", 3, 1, 1, 2, 4)],
    ),
    "route_filter_audit": (
        "*",
        [("A", "extended_rail", 1, 1, 8), ("A", "no_type", 1, 0, 0)]
        + [("SKMW", "kept", 1, 0, 0), ("SKMW", "name_rule", 1, 0, 0)],
    ),
    "stop_history": (
        "version, stop_name, valid_from, valid_to",
        [
            (1, "first", timestamp_at(1), timestamp_at(5)),
            (2, "late", timestamp_at(9), None),
        ],
    ),
}


def test_repair_keeps_only_valid_trips_and_referenced_rows(spark, line_dir, tmp_path):
    valid_trips = [
        ("A", "At1", "kept", 3, "As"),
        ("A", "At2", "kept", 2, "As"),
        ("A", "At3", "kept", 2, "As"),
    ]
    quarantined_trips = [
        ("A", "At4", "backwards", 2, None),
        ("A", "At5", "too_short", 0, None),
    ]
    quarantined_trips += [
        ("AB", "ABu1", "id_clash", 2, None),
        ("AB", "ABu2", "no_service", 2, None),
    ]
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                QUERIES["repair_merged_feed"](spark, line_dir, f"{tmp_path}/out")
            ),
            valid_trips + quarantined_trips,
        )

    feed = read_feeds(spark, f"{tmp_path}/out")
    expected_counts = {
        "agency": 1,
        "routes": 1,
        "trips": 3,
        "stop_times": 7,
        "stops": 3,
        "shapes": 3,
        "quarantine": 4,
    }
    assert {
        table: len(read_rows(f"{tmp_path}/out", table)) for table in expected_counts
    } == expected_counts
    assert ("A", "At1", "08:10:00", "08:13:00", "n_A2", 2) in collect_rows(
        feed["stop_times"]
    )
    assert collect_rows(service_days(feed["calendar"], feed["calendar_dates"])) == [
        ("A", "Awed", WEDNESDAY)
    ]

    corrupted_feed = {
        **feed,
        "routes": feed["routes"].union(feed["routes"]),
        "stops": feed["stops"].where("stop_id <> 'n_A3'"),
    }
    expected_violations = [
        ("a repeated key in routes", "ABr"),
        ("an unknown stop_id in stop_times", "n_A3"),
    ]
    assert_same_rows(
        collect_rows(find_integrity_violations(corrupted_feed)), expected_violations
    )
