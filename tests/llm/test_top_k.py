"""Test threshold-based top-k search against brute-force scoring of all pairs."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from railweave.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from railweave.llm.top_k import ThresholdSearch, quantize, top_k_search
from tests.compare import assert_same_table
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        others = (candidate for candidate in candidates if candidate[0] != query_id)
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("largest", "n_lists"), [(1, 2), (100, 3), (3 * 10**8, 7)])
def test_search_over_many_blocks_is_exact(spark, largest, n_lists):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(6)] for _ in range(200)]
    rows = list(zip(rng.sample(range(-100, 1000), 300), vectors + vectors[:1] * 100))
    result = top_k_search(
        table(spark, rows[::3], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        n_lists,
        block_size=40,
    )
    assert sorted(result.collect()) == reference_top_k(rows[::3], rows, 5)


def test_cutoff_prunes_most_partial_scores(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [round(rng.gauss(0, 50)) for _ in range(8)]) for vec_id in range(6000)
    ]
    search = ThresholdSearch(
        table(spark, rows[:40], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        block_size=300,
    )
    assert sorted(search.results().collect()) == reference_top_k(rows[:40], rows, 5)
    assert 0.8 < search.skipped_share() < 1


@pytest.mark.parametrize(("hidden", "skipped"), [([60, 60], 0), ([90, 20], 0.5)])
def test_finds_best_match_not_ranked_first_in_any_list(spark, hidden, skipped):
    rows = list(enumerate([[100, 0]] * 10 + [[0, 100]] * 2 + [hidden]))
    search = ThresholdSearch(
        table(spark, [(-1, [1, 1])], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        1,
    )
    assert search.results().collect() == [(-1, 1, 12, sum(hidden))]
    assert search.skipped_share() == skipped


def test_overflowing_scores_saturate_and_tie(spark):
    rows = [(vec_id, [2**62 - vec_id, 2**61 + vec_id % 7]) for vec_id in range(30)]
    queries = table(spark, [(-1, [-8, -8]), (-2, [8, 80])], VECTORS_SCHEMA)
    score_limits = {-2: 2**63 - 1, -1: 1 - 2**63}
    expected = [
        (query_id, vec_id + 1, vec_id, limit)
        for query_id, limit in score_limits.items()
        for vec_id in range(2)
    ]
    assert (
        sorted(top_k_search(queries, table(spark, rows, VECTORS_SCHEMA), 2).collect())
        == expected
    )


def test_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [-1] * 5000), (7, [2**60])]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (1, [0, 9]),
        (None, [1]),
        (5, None),
        (6, [1, None]),
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA, clashing="score rank cutoff")
    assert sorted(top_k_search(vectors, vectors, 5).collect()) == reference_top_k(
        valid_rows, valid_rows, 5
    )


def test_high_dimensional_outlier_does_not_inflate_block_width(spark):
    rng = random.Random(0)
    rows = [(vec_id, [rng.randint(-9, 9) for _ in range(3)]) for vec_id in range(9000)]
    candidates = table(spark, rows, VECTORS_SCHEMA).union(
        spark.sql("SELECT -1L, array_repeat(10L, 3000000)")
    )
    result = top_k_search(table(spark, rows[:20], VECTORS_SCHEMA), candidates, 5)
    assert sorted(result.collect()) == reference_top_k(
        rows[:20], [*rows, (-1, [10] * 3)], 5
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        top_k_search(empty_df, single_row_df, 5).collect()
        == top_k_search(single_row_df, empty_df, 5).collect()
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding = [0.5, -0.001, float("nan"), float("-inf"), None]
    quantized = table(spark, [(embedding,)], "embedding array<float>").select(
        quantize(F.col("embedding"))
    )
    assert quantized.first()[0] == [128, -1, None, None, None]


def test_search_on_stored_embeddings_matches_duckdb(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_table(
            nearest_vectors(spark, small_dir),
            connection.sql(NEAREST_VECTORS_SQL).to_arrow_table(),
        )


def test_quantize_clamps_to_int64_range(spark):
    embeddings = table(spark, [([3e38, -3e38],)], "embedding array<float>")
    assert embeddings.select(quantize(F.col("embedding"))).first()[0] == [
        2**63 - 1,
        -(2**63),
    ]
