"""Edge-case tests for column expressions."""

import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from railweave.functions.numbers import parse_double, parse_int, format_plain_decimal
from railweave.functions.text import (
    WHITE_SPACE,
    trim_to_null,
    normalize_name,
    prefixed_id,
    title_case,
)
from railweave.functions.times import (
    parse_gtfs_date,
    format_run_label,
    parse_gtfs_time,
    format_gtfs_time,
)
from railweave.operators.projection import project_valid_points, unproject_points
from tests.datasets import RUN_LABEL, RUN_TIME, make_df, collect_rows


def evaluate(spark, expression, values, dtype="string"):
    input_df = make_df(spark, f"v {dtype}", [(value,) for value in values])
    return dict(collect_rows(input_df.select("v", expression.alias("result"))))


def test_trim_to_null_matches_python_strip(spark):
    assert len(WHITE_SPACE) == 29
    samples = ["", "a", "~", "~a", "Łódź", "a b", "\u200b", "😀", "'\\"]
    values = [
        text
        for space in WHITE_SPACE
        for sample in samples
        for text in (sample, space + sample, sample + space * 2)
    ]
    expected = {None: None} | {text: text.strip() or None for text in values}
    assert evaluate(spark, trim_to_null("v"), expected) == expected


def test_title_case_matches_python_title(spark):
    names = ["BIELSKO-BIAŁA GŁÓWNA", "warszawa zach.(peron 9a)", "KOSTRZYN N/ODRĄ"]
    names += ["o'hare", "", "a\nb", "große straße"]
    names += ["МОСКВА-сити", "東京abc", unicodedata.normalize("NFD", "ŁÓDŹ żabieniec")]
    expected = {None: None} | {name: name.title() for name in names}
    assert evaluate(spark, title_case(F.col("v")), expected) == expected


def test_normalize_name_ignores_case_accents_and_punctuation(spark):
    names = [
        "Łódź Żabieniec 2",
        "LODZ-ZABIENIEC (2)",
        unicodedata.normalize("NFD", "łódź, żabieniec 2"),
    ]
    assert set(evaluate(spark, normalize_name(F.col("v")), names).values()) == {
        "lodzzabieniec2"
    }


def test_prefixed_id_preserves_nulls_and_leading_zeros(spark):
    assert evaluate(
        spark, prefixed_id(F.lit("KM"), F.col("v"), ":"), ["007", None]
    ) == {"007": "KM:007", None: None}


def test_parses_and_formats_gtfs_times(spark):
    valid = {"0:00:00": 0, "7:05:09": 25509, "25:10:00": 90600, "99:59:59": 359999}
    invalid = dict.fromkeys(["7:60:00", "7:00:60", "100:00:00", "7:5", "-1:00:00"])
    invalid |= dict.fromkeys(["07.00.00", "7:00:00\n", "٧:00:00", None])
    assert evaluate(spark, parse_gtfs_time("v"), valid | invalid) == valid | invalid
    assert evaluate(spark, format_gtfs_time("v"), [90609, 5, None], "int") == {
        90609: "25:10:09",
        5: "00:00:05",
        None: None,
    }


def test_parses_gtfs_dates_and_formats_run_label(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "99991231": date.max,
        "15821010": date(1582, 10, 10),
    }
    invalid = dict.fromkeys(
        ["20250229", "20251301", "2025011", "2025-01-01", "00000101", "+2025011", None]
    )
    assert evaluate(spark, parse_gtfs_date("v"), valid | invalid) == valid | invalid
    assert format_run_label(RUN_TIME) == RUN_LABEL


def test_parses_doubles_and_integers(spark):
    invalid = dict.fromkeys(
        [
            "19,25",
            "nan",
            "Infinity",
            "1e999",
            "n/a",
            "1d",
            "0x10",
            "1_0",
            ".",
            "-",
            None,
        ]
    )
    doubles = {"52.25": 52.25, "-1.5e-05": -1.5e-05, "+.5": 0.5, "7.": 7.0} | invalid
    integers = {
        "2.0": 2,
        "007": 7,
        "-1": -1,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "2.5": None,
    } | invalid
    assert evaluate(spark, parse_double(F.col("v")), doubles) == doubles
    assert evaluate(spark, parse_int(F.col("v")), integers) == integers


def test_formatted_decimals_have_no_exponent_and_round_trip(spark):
    rng = random.Random(1)
    values = [0.0, 1e-4, -1e-7, 1e7, 12345678.25, 5e-324, 1.7e308]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(300)]
    for value, text in evaluate(
        spark, format_plain_decimal("v"), values, "double"
    ).items():
        assert float(text) == value and "e" not in text.lower()
    assert list(
        evaluate(
            spark, format_plain_decimal("v"), [float("nan"), None], "double"
        ).values()
    ) == [None, None]


def test_projection_matches_control_points(spark):
    control_points = {
        (52.0, 19.0): (500000.000, 459309.209),
        (52.2289, 21.0032): (636770.254, 486651.242),
        (53.4186, 14.5517): (204542.975, 626279.506),
        (49.7833, 22.7767): (771765.472, 219726.502),
    }
    invalid_points = [
        (None, 19.0),
        (float("nan"), 19.0),
        (0.0, 0.0),
        (19.0, 52.0),
        (70.01, 19.0),
    ]
    projected = collect_rows(
        project_valid_points(
            make_df(
                spark,
                "stop_lat double, stop_lon double",
                [*control_points, *invalid_points],
            )
        )
    )
    assert {row[:2]: row[2:] for row in projected} == {
        key: pytest.approx(xy, abs=0.002) for key, xy in control_points.items()
    }


def test_projection_round_trips_across_supported_area(spark):
    grid = [
        (float(lat), float(lon)) for lat in range(35, 71, 5) for lon in range(0, 41, 5)
    ]
    round_tripped = collect_rows(
        unproject_points(
            project_valid_points(
                make_df(spark, "stop_lat double, stop_lon double", grid)
            )
        )
    )
    assert len(round_tripped) == len(grid)
    assert (
        max(max(abs(lat - y), abs(lon - x)) for lat, lon, x, y in round_tripped) < 1e-9
    )
