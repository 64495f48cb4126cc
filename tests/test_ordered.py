"""Test that range-bucketed windows match native window functions for any bucket boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railweave.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_lead,
    with_row_number,
    with_rank,
    with_running_aggregates,
)
from tests.compare import assert_same_rows
from tests.datasets import make_df, collect_rows


@pytest.fixture
def plain(spark):
    return Window.partitionBy("key").orderBy("place", "tie")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    sort_values = [-(2**31), 2**31 - 1, *range(-40, 40), *range(1000, 1020)]
    records = [
        (
            key,
            rng.choice(sort_values),
            tiebreaker,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for key, size in {"hot": 200, "few": 4, "one": 1}.items()
        for tiebreaker in range(size)
    ]
    records += [("short", sort_value, 0, sort_value) for sort_value in range(3)]
    return make_df(spark, "key string, place int, tie int, value int", records)


@pytest.fixture(params=[1, 7, 2**20])
def ordering(request):
    return Ordering(("key",), "place", ties=("tie",), width=request.param)


def test_lead_matches_native_window(rows, ordering, plain):
    expected_df = rows.withColumns(
        {
            "next_value": F.lead("value").over(plain),
            "next_place": F.lead("place").over(plain),
        }
    )
    assert_same_rows(
        collect_rows(with_lead(rows, ordering, "value", "place")),
        collect_rows(expected_df),
    )


def test_row_number_matches_native_window(rows, ordering, plain):
    expected_df = rows.withColumn("position", F.row_number().over(plain))
    assert_same_rows(
        collect_rows(with_row_number(rows, ordering)), collect_rows(expected_df)
    )


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rank_splits_hot_key_across_partitions_by_string_tiebreaker(
    spark, unmerged_partitions
):
    skewed_df = spark.range(8000).selectExpr(
        "if(id < 7000, -1, id % 50) AS key", "0 AS place", "string(id) AS tie"
    )
    ranked_df = with_rank(skewed_df, ["key"], ["place", "tie"])
    expected_df = skewed_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY tie) AS position"
    )
    assert_same_rows(collect_rows(ranked_df), collect_rows(expected_df))
    range_sizes_df = (
        spark.read.parquet(*ranked_df.inputFiles()).groupBy("_range").count()
    )
    assert max(size for _, size in collect_rows(range_sizes_df)) < 2000


def test_running_aggregates_match_native_window_in_both_directions(
    rows, ordering, plain
):
    value = F.col("value")
    preceding = plain.rowsBetween(Window.unboundedPreceding, -1)
    following = plain.rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.withColumns(
        {
            "total": F.sum(value).over(preceding),
            "most": F.max(value).over(preceding),
            "least": F.min(value).over(following),
        }
    )
    actual_df = with_running_aggregates(
        rows,
        ordering,
        total=RunningAggregate(F.sum, value),
        most=RunningAggregate(F.max, value),
        least=RunningAggregate(F.min, value, ahead=True),
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
