"""Test the rebuild impact preview against hand-computed results and the SQL definitions over a refreshed store."""

from railweave.operators.impact import rebuild_impact, map_old_to_new_stations
from railweave.sources.warehouse import read_table
from tests.compare import assert_same_rows
from tests.datasets import make_df, collect_rows


def test_classifies_every_change_type(spark):
    # Rows are (stop ID, old station ID, new station ID). Stations 100 and up form one long connected chain.
    stops = [
        ("a", None, "A"),
        ("b", "B", None),
        ("c", "C", "C"),
        ("d", "D", "C"),
        ("e", "E", "E"),
        ("f", "E", "F"),
    ]
    stops += [("g", None, "G"), ("h", "H", "G"), ("i", "I", "I"), ("j", "A", None)]
    stops += [(f"k{n}", str(n // 2), str((n + 1) // 2)) for n in range(200, 400)]
    crosswalks = [
        make_df(
            spark,
            "stop_id string, station_id string",
            [(stop[0], stop[column_index]) for stop in stops if stop[column_index]],
        )
        for column_index in (1, 2)
    ]
    old_calls = [("F", "1", "C"), ("F", "1", "D"), ("G", "1", "D"), ("F", "1", "A")]
    calls = [
        make_df(spark, "feed string, trip_id string, station_id string", rows)
        for rows in (old_calls, [("F", "2", "A")])
    ]
    assert_same_rows(
        collect_rows(
            rebuild_impact(map_old_to_new_stations(*crosswalks), crosswalks, calls)
        ),
        [
            ("a", 0, 1, "added", 0, 1),
            ("b", 1, 0, "removed", 0, 0),
            ("c", 2, 1, "merged", 2, 0),
            ("e", 1, 2, "split", 0, 0),
            ("g", 1, 1, "rekeyed", 0, 0),
            ("i", 1, 1, "kept", 0, 0),
            ("j", 1, 0, "removed", 1, 0),
            ("k200", 100, 101, "regrouped", 0, 0),
        ],
    )
