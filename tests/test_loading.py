"""Test that all readers agree on long records, parse faults and corruption. All feeds and defects are synthetic."""

import random
import zipfile

import pytest

from railweave.config import Settings
from railweave.feeds import FeedSet
from railweave.schema import TABLES
from railweave.sources import archives
from railweave.sources.gtfs import load_archives
from tests import plain_ingest as plain
from tests.compare import assert_same_rows
from tests.datasets import (
    CARRIER_FEED,
    CITY_FEED,
    make_df,
    make_inbox,
    make_zip,
    collect_rows,
)
from tests.test_physical_plans import plan_of

LONG_LINES = ("x" * 1023 + "\n") * 6144


def make_archives_df(spark, contents: dict[str, bytes]):
    return make_df(spark, "feed string, content binary", list(contents.items()))


def write_dataset(spark, output_dir, contents: dict[str, bytes]) -> str:
    """Write a dataset in which each feed has a delivered archive and one existing route."""
    existing_feeds = FeedSet.of(
        spark,
        routes=make_df(
            spark, "routes", [(feed, "old", None, None, None, 2) for feed in contents]
        ),
    )
    for name, df in [
        *existing_feeds.items(),
        *zip(("feed_manifest", "feed_archives"), make_inbox(spark, contents)),
    ]:
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_malformed_records_produce_expected_faults(spark):
    stops = '1,52,"two\nlines",-2e-05\n\n2," 19,25 "\n3,nan,,1e999,more\n4, ,,NA\n'
    shapes = f's,"{LONG_LINES}",n/a,1\ns,"{LONG_LINES}"\n' + "s,,1\n" * 400_000 + "s"
    files = {
        "stops.txt": f"stop_id,stop_lat,note,stop_lon\n{stops}",
        "routes.txt": 'route_id,route_type\na,2.0\nb,2.5\nb,2.5\nc,4000000000\nd,x,"open\ne,y\n',
        "trips.txt": 'route_id,"trip_id\na,b\n',
        "stop_times.txt": "",
        "shapes.txt": f"shape_id,note,shape_pt_sequence\n{shapes}",
    }
    loaded = load_archives(
        make_archives_df(spark, {"F": make_zip(CITY_FEED | files)}),
        settings=Settings(null_tokens=("NA",)),
    )
    assert_same_rows(
        collect_rows(loaded.faults.drop("feed", "record")),
        [
            ("stops", 2, "short_record", None, None),
            ("stops", 2, "bad_number", "stop_lat", "19,25"),
            ("stops", 3, "long_record", None, None),
            ("stops", 3, "bad_number", "stop_lat", "nan"),
            ("stops", 3, "bad_number", "stop_lon", "1e999"),
            ("routes", 2, "bad_number", "route_type", "2.5"),
            ("routes", 3, "bad_number", "route_type", "2.5"),
            ("routes", 4, "bad_number", "route_type", "4000000000"),
            ("routes", 5, "open_quote", None, None),
            ("trips", 0, "open_quote", None, None),
            ("shapes", 1, "long_record", None, None),
            ("shapes", 1, "bad_number", "shape_pt_sequence", "n/a"),
            ("shapes", 2, "short_record", None, None),
            ("shapes", 400_003, "short_record", None, None),
        ],
    )


def test_rows_and_faults_match_reference_on_random_text(spark):
    rng = random.Random(8)
    bodies = [
        "".join(rng.choices(',,,"\r\n\n 1234.-ex', k=rng.randrange(120)))
        for _ in range(300)
    ]
    header = "shape_pt_sequence,shape_id, shape_pt_lat,note\n"
    contents = {
        str(n): make_zip(CITY_FEED | {"shapes.txt": header + body})
        for n, body in enumerate(bodies)
    }
    loaded = load_archives(make_archives_df(spark, contents), ["shapes"])
    for actual_df, reference_reader in [
        (loaded.feeds["shapes"], plain.read_table),
        (loaded.faults, plain.read_faults),
    ]:
        expected = [
            (feed, *row)
            for feed, content in contents.items()
            for row in reference_reader(content, "shapes")
        ]
        assert_same_rows(collect_rows(actual_df.drop("table_name", "record")), expected)


def test_tables_are_parsed_once_without_python_or_a_shuffle(spark):
    loaded = load_archives(
        make_archives_df(spark, {"AA": make_zip(CARRIER_FEED)}), TABLES
    )
    for df in (
        loaded.feeds["routes"].filter("route_type = 2 AND route_id IS NOT NULL"),
        loaded.faults,
    ):
        plan = plan_of(df)
        assert (
            plan.count("split(record") == 1
            and "Exchange" not in plan
            and "Arrow" not in plan
        )
