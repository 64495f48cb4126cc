"""Test row filtering and ID prefixing when merging feeds."""

import pytest

from railweave.config import Settings
from railweave.feeds import FeedSet, union_feeds
from railweave.operators.merge import merge_feeds, prune_unused_rows
from railweave.operators.normalize import cast_columns, conform_to_schema
from railweave.schema import GTFS_COLUMNS
from tests.datasets import make_df, collect_rows


def make_feed_set(spark, **tables):
    return FeedSet.of(
        spark, **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def merged(spark, settings=Settings(), files=(), **tables):
    return merge_feeds(
        make_feed_set(spark, **tables),
        make_df(spark, "feed_files", list(files)),
        settings,
    )


def column(df, name):
    return sorted((row[0] for row in collect_rows(df.select(name))), key=str)


ROUTES = [
    ("SKMW", "1", None, " S1", None, 2),
    ("SKMW", "2", None, "s2", None, 2),
    ("SKMW", "3", None, None, None, 2),
    ("SKMW", "4", None, "S4", None, 3),
    ("KM", "5", None, None, None, 2),
    ("KM", "6", None, "R6", None, 109),
    ("KM", "7", None, "R7", None, None),
]


def test_keeps_only_basic_rail_routes_matching_name_rule(spark):
    assert column(merged(spark, routes=ROUTES)["routes"], "route_id") == [
        "KM5",
        "SKMW1",
    ]


def test_route_types_and_name_rules_are_configurable(spark):
    settings = Settings(route_types=(2, 109), name_rules={"KM": "R"})
    assert column(merged(spark, settings, routes=ROUTES)["routes"], "route_id") == [
        "KM6",
        "SKMW1",
        "SKMW2",
        "SKMW3",
    ]


@pytest.mark.parametrize(
    ("in_routes", "in_agency", "kept"),
    [
        (True, True, ["Rail"]),
        (True, False, ["Bus", "Rail"]),
        (False, True, ["Bus", "Rail"]),
        (False, False, ["Bus", "Rail"]),
    ],
)
def test_filters_by_agency_id_only_if_both_files_declare_it(
    spark, in_routes, in_agency, kept
):
    files = [
        ("F", "routes.txt", [" agency_id"] * in_routes),
        ("F", "agency.txt", ["agency_id"] * in_agency),
    ]
    agency_df = merged(
        spark,
        Settings(publisher_url="https://merged.example/"),
        files,
        agency=[
            ("F", "1", "Rail", "u", "z"),
            ("F", "2", "Bus", "u", "z"),
            ("G", "1", "No routes", "u", "z"),
        ],
        routes=[
            ("F", "a", "1", None, None, 2),
            ("F", "b", "1", None, None, 2),
            ("F", "c", "2", None, None, 3),
        ],
    )["agency"]
    assert sorted(collect_rows(agency_df)) == [
        ("F", "F", name, "https://merged.example/", "z") for name in kept
    ]


def test_blank_agency_ids_match_each_other(spark):
    files = [("F", name, ["agency_id"]) for name in ("routes.txt", "agency.txt")]
    feeds = merged(
        spark,
        files=files,
        agency=[("F", " ", "Only", "u", "z")],
        routes=[("F", "a", None, None, None, 2)],
    )
    assert column(feeds["agency"], "agency_name") == ["Only"]


@pytest.mark.parametrize(
    ("separator", "trips"), [("", ["KML1", "KML1"]), (":", ["KM:L1", "KML:1"])]
)
def test_rows_are_joined_before_prefixed_ids_can_collide(spark, separator, trips):
    feeds = merged(
        spark,
        Settings(id_separator=separator),
        routes=[
            ("KM", "L9", None, None, None, 2),
            ("KML", "8", None, None, None, 2),
            ("KML", "9", None, None, None, 3),
        ],
        trips=[
            ("KM", "L9", "d", "L1", None, None),
            ("KML", "8", "d", "1", None, None),
            ("KML", "9", "d", "bus", None, None),
        ],
    )
    assert column(feeds["trips"], "trip_id") == trips


def test_nulls_dangling_shape_ids_and_prunes_unused_shapes(spark):
    feeds = merged(
        spark,
        routes=[(feed, "r", None, None, None, 2) for feed in "AB"],
        trips=[
            ("A", "r", None, "1", None, "x"),
            ("A", "r", None, "2", None, " "),
            ("B", "r", None, "3", None, "x"),
        ],
        shapes=[("A", shape_id, 52.0, 19.0, 1) for shape_id in ("x", "unused", None)],
    )
    assert dict(collect_rows(feeds["trips"].select("trip_id", "shape_id"))) == {
        "A1": "Ax",
        "A2": None,
        "B3": None,
    }
    assert column(feeds["shapes"], "shape_id") == ["Aunused", "Ax", None]
    assert column(
        prune_unused_rows(prune_unused_rows(feeds))["shapes"], "shape_id"
    ) == ["Ax"]


def test_missing_tables_are_empty_with_expected_schema(spark):
    for table, df in merged(spark).items():
        assert df.dtypes == [("feed", "string"), *GTFS_COLUMNS[table].items()]
        assert df.isEmpty()


def test_union_preserves_duplicates(spark):
    feeds = make_feed_set(spark, routes=ROUTES[:1])
    assert (
        collect_rows(union_feeds(feeds, make_feed_set(spark), feeds)["routes"])
        == ROUTES[:1] * 2
    )


def test_cast_preserves_strings_except_null_tokens(spark):
    raw_df = make_df(
        spark,
        "feed string, extra string, stop_name string, stop_id string",
        [("F", "x", "NA", "007")],
    )
    conformed_df = conform_to_schema(raw_df, "stops")
    assert collect_rows(cast_columns(conformed_df, "stops")) == [
        ("F", "007", "NA", None, None)
    ]
    assert collect_rows(cast_columns(conformed_df, "stops", ["NA"])) == [
        ("F", "007", None, None, None)
    ]
