"""Test timetable analyses on synthetic calls, covering boundary conditions and very long trips."""

import itertools
import random
from datetime import date

import pytest

from railweave.operators.calendars import compact_calendars, service_days
from railweave.operators.links import direct_connections
from railweave.operators.normalize import trim_strings
from railweave.operators.rides import find_fastest_rides
from railweave.operators.routing import compute_earliest_arrivals
from railweave.operators.service import cross_feed_transfers, departure_board
from railweave.operators.timetable import interpolate_stop_times
from tests.compare import assert_same_rows
from tests.datasets import CALLS_SCHEMA, make_df, collect_rows


def make_trip_calls(
    feed: str, trip_id: str, *stop_times: tuple[str, int], step: int = 1
) -> list[tuple]:
    """Build a trip's call rows from (station, time) pairs, using the trip ID as the route ID."""
    return [
        (feed, trip_id, step * n, station, trip_id, "d", time, time)
        for n, (station, time) in enumerate(stop_times)
    ]


@pytest.mark.parametrize("jitter_s", [0, 400, 900])
def test_direct_connections_on_loop_route(spark, jitter_s):
    rng = random.Random(jitter_s)
    stop_times = [
        (f"s{rng.randrange(9)}", 1000 + 100 * n + rng.randint(-jitter_s, jitter_s))
        for n in range(300)
    ]
    min_durations = {}
    for (origin, departure_s), (dest, arrival_s) in itertools.combinations(
        stop_times, 2
    ):
        if origin != dest and arrival_s >= departure_s:
            min_durations[origin, dest] = min(
                arrival_s - departure_s, min_durations.get((origin, dest), arrival_s)
            )
    shifted_stop_times = [(station, time + 77) for station, time in stop_times]
    calls = (
        make_trip_calls("F", "1", *stop_times, step=200)
        + make_trip_calls("F", "2", *shifted_stop_times)
        + make_trip_calls("G", "1", *stop_times)
    )
    expected = [(*pair, 3, 2, duration_s) for pair, duration_s in min_durations.items()]
    assert_same_rows(
        collect_rows(direct_connections(make_df(spark, CALLS_SCHEMA, calls))), expected
    )


def test_fastest_rides_match_brute_force_for_unordered_times(spark):
    rng = random.Random(3)
    time_generators = {
        "random": lambda n: rng.randrange(90_000),
        "tied": lambda n: rng.randrange(3),
        "backwards": lambda n: 90_000 - 60 * n,
        "wrapping": lambda n: 977 * n % 86_400,
    }
    calls, min_durations = [], {}
    for (name, make_time), n_calls in itertools.product(
        time_generators.items(), (1, 32, 33, 64, 65, 300)
    ):
        stop_times = [
            (f"s{rng.randrange(25)}", time := make_time(n), time + rng.randrange(3))
            for n in range(n_calls)
        ]
        calls += [
            (name, str(n_calls), 70 * n, station, "r", "d", *times)
            for n, (station, *times) in enumerate(stop_times)
        ]
        for (origin, _, departure_s), (dest, arrival_s, _) in itertools.combinations(
            stop_times, 2
        ):
            if origin != dest and arrival_s >= departure_s:
                ride_key = name, str(n_calls), origin, dest
                min_durations[ride_key] = min(
                    arrival_s - departure_s, min_durations.get(ride_key, arrival_s)
                )
    expected = [
        (*ride_key, duration_s) for ride_key, duration_s in min_durations.items()
    ]
    assert_same_rows(
        collect_rows(find_fastest_rides(make_df(spark, CALLS_SCHEMA, calls))), expected
    )


def test_fastest_rides_scale_to_large_trip_with_unordered_times(spark):
    # All times at station k equal k modulo 10. The trip has five billion pairs of calls.
    time_expr = "int(10 * pmod(xxhash64(id), 8640) + id % 4)"
    calls_df = spark.range(100_000).selectExpr(
        "'F' AS feed",
        "'1' AS trip_id",
        "int(id) AS stop_sequence",
        "string(id % 4) AS station_id",
        f"{time_expr} AS arrival_s",
        f"{time_expr} AS departure_s",
    )
    expected = [
        ("F", "1", str(a), str(b), (b - a) % 10)
        for a, b in itertools.permutations(range(4), 2)
    ]
    assert_same_rows(collect_rows(find_fastest_rides(calls_df)), expected)


def test_transfer_window_bounds_are_inclusive(spark):
    calls = make_trip_calls("IN", "1", ("a", 0), ("hub", 1000))
    for wait_s in (299, 300, 1800, 1801):
        calls += make_trip_calls(
            f"OUT{wait_s}", "1", ("hub", 1000 + wait_s), ("z", 9000)
        )
    calls += make_trip_calls(
        "OUT300", "2", ("hub", 1500), ("z", 9000)
    ) + make_trip_calls("ENDS", "1", ("b", 0), ("hub", 7000))
    transfers_df = cross_feed_transfers(make_df(spark, CALLS_SCHEMA, calls)).select(
        "to_feed", "n_arrivals", "mean_wait_s"
    )
    assert sorted(collect_rows(transfers_df)) == [
        ("OUT1800", 1, 1800.0),
        ("OUT300", 1, 300.0),
    ]


def test_departure_board_includes_overnight_trips_from_earlier_service_days(spark):
    times = [600, 86400, 86400 + 4200, 2 * 86400 + 5, 3 * 86400 + 1, 3 * 86400 + 2]
    calls_df = make_df(
        spark, CALLS_SCHEMA, make_trip_calls("F", "1", *(("a", time) for time in times))
    )
    service_day_rows = [("F", "d", date(2025, 3, day)) for day in (9, 11)]
    service_days_df = make_df(
        spark, "feed string, service_id string, service_date date", service_day_rows
    )
    board_df = departure_board(calls_df, service_days_df, date(2025, 3, 12)).select(
        "board_position", "clock_s"
    )
    assert sorted(collect_rows(board_df)) == [(1, 0), (2, 1), (3, 4200)]


def test_routing_requires_five_minutes_to_transfer_and_breaks_ties_by_fewest_legs(
    spark,
):
    calls = make_trip_calls(
        "F", "1", ("a", 100), ("b", 200), ("d", 900)
    ) + make_trip_calls("F", "gone", ("a", 99), ("c", 150))
    calls += make_trip_calls("F", "tight", ("b", 499), ("c", 550)) + make_trip_calls(
        "F", "2", ("b", 500), ("x", 10), ("c", 600), ("d", 900)
    )
    arrivals_df = compute_earliest_arrivals(
        make_df(spark, CALLS_SCHEMA, calls),
        make_df(spark, "station_id string", [("a",)]),
        100,
    )
    assert sorted(collect_rows(arrivals_df)) == [
        ("a", 100, 0),
        ("b", 200, 1),
        ("c", 600, 2),
        ("d", 900, 1),
    ]


def test_interpolation_uses_row_position_not_sequence_number(spark):
    times = {
        1: None,
        2: "23:59:00",
        3: " ",
        50: "bad",
        51: "24:00:40",
        52: None,
        53: "0:05:00",
        54: None,
    }
    stop_times_df = make_df(
        spark,
        "stop_times",
        [("F", "t", time, None, "s", seq) for seq, time in times.items()],
    )
    actual = sorted(
        row[2:]
        for row in collect_rows(interpolate_stop_times(trim_strings(stop_times_df)))
    )
    assert actual == [(3, 86373, "23:59:33"), (50, 86406, "24:00:06"), (52, None, None)]


def test_expands_and_compacts_calendar_spanning_centuries(spark):
    calendar_df = make_df(
        spark,
        "calendar",
        [("F", "d", 0, 0, 1, 0, None, 2, 0, "20250101", "23991231")] * 2,
    )
    exceptions = [
        ("F", "d", "20250108", 1),
        ("F", "d", "20250108", 2),
        ("F", "d", "20250104", 1),
    ]
    service_days_df = service_days(
        calendar_df, make_df(spark, "calendar_dates", exceptions)
    )
    assert (
        service_days_df.count() == (date(2399, 12, 31) - date(2025, 1, 1)).days // 7 + 1
    )
    assert collect_rows(compact_calendars(service_days_df)) == [
        ("F", "d", date(2025, 1, 1), date(2399, 12, 29), "0010000", 1, 1)
    ]
