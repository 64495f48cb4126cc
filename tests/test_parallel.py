"""Test that skew joins match native joins and spread hot keys across tasks when broadcasting is disabled."""

import pytest
from pyspark.sql import functions as F

from railweave import parallel
from railweave.operators import stations
from railweave.parallel import join_salted, skew_join
from tests.compare import assert_same_rows
from tests.datasets import collect_rows

pytestmark = pytest.mark.usefixtures("nothing_is_small")


def count_rows_per_partition(df) -> list[int]:
    return [
        n_rows
        for _, n_rows in collect_rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]


@pytest.mark.parametrize("scatter_m", [0, 100])
def test_proximity_pairs_of_dense_stop_cluster_are_balanced_across_tasks(
    spark, monkeypatch, scatter_m
):
    pairs_within = stations.pairs_within
    captured_joins = []
    monkeypatch.setattr(
        stations,
        "pairs_within",
        lambda *args, **kwargs: captured_joins.append(pairs_within(*args, **kwargs))
        or captured_joins[-1],
    )
    x_expr = f"if(id < 2000, 500 + {scatter_m} * sin(id), 1000D * id) AS x"
    points_df = spark.range(6000).selectExpr("string(id) AS stop_id", x_expr, "0D AS y")
    assert stations.proximity_pairs(points_df, 260.0).count() == 2000 * 2000 + 4000
    partition_sizes = count_rows_per_partition(*captured_joins)
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(300, 300), (3000, 6), (6, 3000), (0, 50)]
)
def test_skew_join_matches_native_join(spark, monkeypatch, n_left, n_right):
    monkeypatch.setattr(parallel, "MIN_TILED_PAIRS", 10)
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 40) END AS key"
    left_df = spark.range(n_left).selectExpr(key_expr, "id AS a")
    right_df = spark.range(n_right).selectExpr(key_expr, "id AS b")
    joined_df = skew_join(left_df, right_df, ["key"])
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert not n_left or max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    lookup_df = spark.range(1000).selectExpr("id % 500 AS key", "id AS value")
    assert_same_rows(
        collect_rows(join_salted(skewed_df, lookup_df, ["key"], "id", how=how)),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_skewed_keys_are_split_in_proportion_to_row_count(spark, monkeypatch):
    monkeypatch.setattr(parallel, "shuffle_partitions", lambda _: 1000)
    key_counts_df = spark.range(101_501).selectExpr(
        "id", "if(id = 0, 250000, if(id <= 1500, 300, 1)) AS work"
    )
    splits_per_key = {
        row.id: row.n_shares
        for row in parallel._find_skewed_keys(key_counts_df, parallel.MIN_SALTED_ROWS)
    }
    assert splits_per_key == {0: 2500} | dict.fromkeys(range(1, 1501), 3)
