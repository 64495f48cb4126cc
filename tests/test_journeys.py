"""Compare journeys with a brute-force search and validate their legs against the timetable."""

import itertools
import math
import random
from collections import defaultdict
from railweave.operators.journeys import MAX_WALK_M, WALKING_M_PER_S, search_journeys
from railweave.operators.service import MIN_TRANSFER_S
from tests.compare import assert_same_rows
from tests.datasets import CALLS_SCHEMA, make_df, make_random_calls


class ReferenceTimetable:
    """Brute-force reference that enumerates every possible ride and walk."""

    def __init__(self, calls: list[tuple], positions: list[tuple]):
        valid_calls = defaultdict(list)
        latest_time = defaultdict(int)
        for feed, trip, _, station, _, _, arrival, departure in sorted(
            calls, key=lambda call: call[:3]
        ):
            if latest_time[feed, trip] <= arrival <= departure:
                valid_calls[feed, trip].append((station, arrival, departure))
            latest_time[feed, trip] = max(latest_time[feed, trip], arrival, departure)
        self.rides = defaultdict(set)
        for trip, stops in valid_calls.items():
            for (a, _, departure), (b, arrival, _) in itertools.combinations(stops, 2):
                self.rides[a].add((*trip, a, b, departure, arrival))
        distances_m = {
            (a[0], b[0]): math.dist(a[1:], b[1:])
            for a, b in itertools.product(positions, repeat=2)
        }
        self.walks = {
            pair: math.ceil(distance / WALKING_M_PER_S)
            for pair, distance in distances_m.items()
            if distance <= MAX_WALK_M
        }

    def journeys_from(self, origin: str, start_time: int):
        """Yield (destination, arrival, train count) for each journey that arrives before any with fewer trains."""
        best_arrivals, reached = {}, {origin: start_time}
        for n_trains in itertools.count():
            walk_arrivals = sorted(
                (reached[a] + walk_s, b)
                for (a, b), walk_s in self.walks.items()
                if a in reached
            )[::-1]
            improved = {
                station: time
                for time, station in walk_arrivals
                if time < best_arrivals.get(station, math.inf)
            }
            if not improved:
                return
            best_arrivals |= improved
            yield from (
                (station, time, n_trains)
                for station, time in improved.items()
                if n_trains
            )
            earliest_boarding = {
                station: time + bool(n_trains) * MIN_TRANSFER_S
                for station, time in improved.items()
            }
            ride_arrivals = [
                (arrival, b)
                for a in earliest_boarding
                for *_, b, departure, arrival in self.rides[a]
                if departure >= earliest_boarding[a]
            ]
            reached = {
                station: time for time, station in sorted(ride_arrivals, reverse=True)
            }

    def good_journeys(self, origin: str) -> list[tuple]:
        """Return the Pareto-optimal journeys, trying every start time that catches a train with no wait."""
        start_times = {
            ride[4] - walk_s
            for (a, b), walk_s in self.walks.items()
            if a == origin
            for ride in self.rides[b]
        }
        pareto_sets = defaultdict(list)
        for start_time in sorted(start_times, reverse=True):
            for station, arrival, n_trains in self.journeys_from(origin, start_time):
                if not any(
                    other_arrival <= arrival and other_n_trains <= n_trains
                    for _, other_arrival, other_n_trains in pareto_sets[station]
                ):
                    pareto_sets[station].append((start_time, arrival, n_trains))
        return [
            (origin, station, *journey)
            for station, journeys in pareto_sets.items()
            for journey in journeys
        ]

    def assert_can_be_travelled(self, journey) -> None:
        station = journey.origin_id
        time = journey.departure_s
        has_ridden = False
        for leg in journey.legs:
            assert leg.from_station == station
            if leg.trip_id:
                assert (
                    tuple(leg) in self.rides[station]
                    and leg.departure_s >= time + has_ridden * MIN_TRANSFER_S
                )
            else:
                assert (leg.departure_s, leg.arrival_s) == (
                    time,
                    time + self.walks[station, leg.to_station],
                )
            station = leg.to_station
            time = leg.arrival_s
            has_ridden = has_ridden or bool(leg.trip_id)
        assert (station, time) == (journey.destination_id, journey.arrival_s)
        assert sum(bool(leg.trip_id) for leg in journey.legs) == journey.n_trains


def test_search_returns_exactly_the_pareto_optimal_journeys(spark):
    express_calls = [
        ("F", "express", 1, "s00", "r", "d", 27000, 27000),
        ("F", "express", 2, "s24", "r", "d", 27060, 27060),
    ]
    calls = make_random_calls(seed=11) + express_calls
    rng = random.Random(0)
    positions = [
        (f"s{i:02d}", rng.uniform(0, 6000), rng.uniform(0, 6000)) for i in range(25)
    ]
    positions_df = make_df(spark, "station_id string, x double, y double", positions)
    timetable = ReferenceTimetable(calls, positions)
    expected = [
        journey
        for origin, *_ in positions
        for journey in timetable.good_journeys(origin)
    ]
    assert (
        max(journey[-1] for journey in expected) >= 3
        and ("s00", "s24", 27000, 27060, 1) in expected
    )

    actual = search_journeys(
        make_df(spark, CALLS_SCHEMA, calls), positions_df, positions_df
    ).collect()
    assert_same_rows([journey[:5] for journey in actual], expected)
    for journey in actual:
        timetable.assert_can_be_travelled(journey)
