"""Tests for product quantization against a brute-force implementation of Lloyd's algorithm."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from railweave.llm import queries
from railweave.llm.vector_codes import compress_vectors, update_assignments
from tests.datasets import collect_rows
from tests.llm.corpus import read_stored_rows, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_product_quantization(
    rows: list[tuple],
    n_parts: int = 4,
    n_entries: int = 256,
    n_iterations: int = 4,
    scale: int = 1024,
):
    """Return (row, code, error) tuples for the valid rows, sorted by ID, along with the codebooks."""
    valid_rows = sorted(
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    )
    subvectors = np.array(
        [[math.floor(scale * x) for x in row[1]] for row in valid_rows]
    ).reshape(len(valid_rows), n_parts, -1)
    codebooks = subvectors[:n_entries].swapaxes(0, 1).copy()
    for iteration in range(n_iterations + 1):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, centroid_id in (
            np.ndindex(codebooks.shape[:2]) if iteration < n_iterations else ()
        ):
            if len(members := subvectors[codes[:, subspace] == centroid_id, subspace]):
                codebooks[subspace, centroid_id] = members.sum(axis=0) // len(members)
    return (
        list(
            zip(
                valid_rows,
                map(bytes, codes.tolist()),
                distances.min(axis=2).sum(axis=1).tolist(),
            )
        ),
        codebooks,
    )


def assert_query_matches_reference(spark, data_dir: str) -> None:
    encoded_rows, codebooks = reference_product_quantization(
        read_stored_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    )
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    for (_, _, label), _, error in encoded_rows:
        error_by_label[label] += error
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest, False)
        for row, code, error in encoded_rows
    ]
    assert (
        collect_rows(queries.vector_codes(spark, data_dir).sort("vec_id")) == expected
    )


def test_codes_match_reference_on_stored_embeddings(spark, small_dir):
    assert_query_matches_reference(spark, small_dir)


def test_handles_invalid_vectors_duplicates_null_labels_and_extra_columns(
    spark, tmp_path
):
    rng = random.Random(12)
    rows = [
        (n, [rng.gauss(0, 1) for _ in range(8)], rng.choice([None, 1, 1, 2]))
        for n in range(600, 0, -1)
    ]
    invalid_rows = [
        (-n, vector and [vector[0], *[0.5] * 7], 1)
        for n, vector in enumerate([None, [None], [math.nan], [-math.inf]])
    ]
    embeddings = table(
        spark,
        rows + rows[-5:] + invalid_rows,
        EMBEDDINGS_SCHEMA,
        clashing="vector code error entries carried n",
    )
    embeddings.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_query_matches_reference(spark, str(tmp_path))


@pytest.mark.parametrize("size", [1, 2**27])
def test_breaks_ties_by_lowest_centroid_id_even_beyond_double_precision(spark, size):
    rng = random.Random(size)
    rows = [
        (vec_id, [rng.randint(-1, 1) * size + rng.randint(0, 1) for _ in range(6)])
        for vec_id in range(300)
    ]
    settings = {"n_parts": 2, "n_entries": 20, "n_iterations": 3, "scale": 1}
    encoded_rows, codebooks = reference_product_quantization(rows, **settings)
    compressed = compress_vectors(
        table(spark, rows, "vec_id long, embedding array<long>"), **settings
    )
    assert (compressed.codebooks == codebooks).all()
    assert collect_rows(compressed.codes.sort("vec_id").select("code", "error")) == [
        row[1:] for row in encoded_rows
    ]
    assert compressed.codes.agg(F.min("n_compared")).first()[0] < 2 * 20


def test_subvectors_with_unchanged_centroid_are_compared_only_to_moved_centroids():
    rng = np.random.default_rng(3)
    subvectors = rng.integers(-3, 4, (500, 2))
    codebook = rng.integers(-3, 4, (30, 2))
    assignments = np.zeros(500, int)
    distances = np.zeros(500, int)
    for move_probability in (1, 0.5, 0.1, 0.1, 0):
        moved_mask = rng.random(30) < move_probability
        codebook[moved_mask] = rng.integers(-3, 4, (moved_mask.sum(), 2))
        expected_comparisons = np.where(moved_mask[assignments], 30, moved_mask.sum())
        assert (
            update_assignments(subvectors, assignments, distances, codebook, moved_mask)
            == expected_comparisons
        ).all()
        all_distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
        assert (assignments == all_distances.argmin(axis=1)).all() and (
            distances == all_distances.min(axis=1)
        ).all()


def test_small_input_round_trips_regardless_of_vector_length(spark):
    rows = [
        (1, [0.5, -0.25, 1.0, 2.0, 3.0], 0),
        (None, [1.0], 0),
        (3, [], 0),
        (4, [3e38], 0),
    ]
    compressed = compress_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), n_parts=2)
    decoded = compressed.codes.select(
        "vec_id", compressed.decoded(F.col("code")), "error", "clipped"
    )
    actual = {vec_id: rest for vec_id, *rest in decoded.collect()}
    assert actual.pop(4)[1:] == [0, True]
    assert actual == {
        vec_id: [(vector + [0.0] * 6)[:6], 0, False] for vec_id, vector, _ in rows[:3]
    }


@pytest.mark.parametrize(
    ("rows", "codes"), [([], []), ([(1, None, 1)], []), ([(1, [], 1)], [(bytes(4), 0)])]
)
def test_handles_empty_table_and_null_or_empty_vectors(spark, rows, codes):
    assert (
        collect_rows(
            compress_vectors(table(spark, rows, EMBEDDINGS_SCHEMA)).codes.select(
                "code", "error"
            )
        )
        == codes
    )
