"""Test min-max hashing, connected components and near-duplicate clustering against all-pairs references."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from railweave.llm.components import find_connected_components
from railweave.llm.minmax import (
    SimilarityConfig,
    fold_bitmap,
    compute_parity_bitmaps,
    compute_shingle_sets,
    compute_signatures,
)
from railweave.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from railweave.llm.queries import duplicate_clusters
from tests.llm.corpus import read_stored_rows, table, words


def reference_shingles(text: str | None, width: int) -> set:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_clusters(rows, width: int) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text, width) for doc_id, text in rows}
    edges = (
        (left, right)
        for left, right in combinations(shingles, 2)
        if 100 * len(shingles[left] & shingles[right])
        >= 80 * len(shingles[left] | shingles[right])
        > 0
    )
    return sorted(
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_components(shingles, edges).items()
    )


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = original[:]
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = words(rng, 1)[0]
    return edited


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_shingle_counts_match_reference(width):
    rng = random.Random(width)
    parts = [
        "a",
        "A",
        "é",
        "É",
        "\0",
        "abcdefgh",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    sizes = [len(reference_shingles(text, width)) for text in texts]
    assert np.diff(compute_shingle_sets(pa.array(texts), width)[1]).tolist() == sizes
    assert [
        len(SimilarityConfig(width).shingles(text.encode())) for text in texts
    ] == sizes


def test_minmax_hash_estimates_jaccard_with_lower_variance_than_two_minhashes():
    texts = [
        " ".join(f"w{pair}-{word}" for word in range(shift, shift + 9))
        for pair in range(500)
        for shift in (0, 3)
    ]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 1), 144)
    matches = signatures[0::2] == signatures[1::2]
    assert matches.mean(axis=(0, 1)) == pytest.approx([0.5, 0.5], abs=0.01)
    assert matches.mean(axis=2).var() < 0.5 * 0.5 / 2


def test_parity_bitmap_distance_is_lower_bound_on_symmetric_difference():
    rng = random.Random(0)
    original = words(rng, 300)
    texts = [
        " ".join(
            apply_random_edits(
                rng, original[: rng.randint(200, 300)], rng.randrange(20)
            )
        )
        for _ in range(30)
    ]
    bitmaps = compute_parity_bitmaps(
        *compute_shingle_sets(pa.array(texts), 2)
    ).to_pylist()
    assert len(set(map(len, bitmaps))) == 2
    for (left_text, left_bits), (right_text, right_bits) in combinations(
        zip(texts, bitmaps), 2
    ):
        width = min(len(left_bits), len(right_bits))
        hamming_distance = np.bitwise_count(
            fold_bitmap(left_bits, width) ^ fold_bitmap(right_bits, width)
        ).sum()
        assert hamming_distance <= len(
            reference_shingles(left_text, 2) ^ reference_shingles(right_text, 2)
        )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        (7000, 7000),
        (2**62, -(2**62)),
    ]
    edges += [(leaf, 2500) for leaf in range(2000, 3000)]
    edges += [tuple(rng.sample(range(4000, 5000), 2)) for _ in range(500)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        table(spark, edges, "doc_id long, other_id long"), edges_per_share=200
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_skewed_buckets_split_into_small_blocks_match_reference(spark):
    rng = random.Random(1)
    original = words(rng, 120)
    shared_prefix = words(rng, 100)
    edit_chain = [words(rng, 100)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(12)) for _ in range(450)),
        *(shared_prefix + words(rng, rng.randint(8, 30)) for _ in range(150)),
        *edit_chain,
        *[words(rng, 40)] * 300,
    ]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), map(" ".join, texts)))
    clusters = cluster_near_duplicates(
        table(spark, rows), SimilarityConfig(shingle_words=2), block_size=16
    )
    assert sorted(clusters.collect()) == reference_clusters(rows, 2)


def test_edge_case_rows_and_threshold_boundary(spark):
    long_doc = words(random.Random(2), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "Word"),
        (6, "word\t"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [(10, "a b c d e"), (11, "a b c d e f"), (12, "p q r s"), (13, "p q r s t")]
    rows += [
        (20, " ".join(long_doc)),
        (21, " ".join(long_doc[5000:])),
        (22, " ".join(long_doc[:70_000])),
    ]
    docs = table(
        spark,
        [*rows, (None, "Word"), rows[4]],
        clashing="component_id kept n_shingles bucket",
    )
    actual = sorted(
        cluster_near_duplicates(docs, SimilarityConfig(shingle_words=2)).collect()
    )
    assert actual == reference_clusters(rows, 2)
    assert [row.doc_id for row in actual if not row.kept] == [6, 11, 21]


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    rows = [
        (3, "one text"),
        (3, "one text"),
        (4, "One text"),
        (4, "another"),
        (5, "another"),
        (None, "x"),
        (6, None),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, rows, clashing="kept").select("kept", "text", "doc_id")
    )
    assert sorted(deduplicated.collect(), key=lambda row: row.doc_id) == [
        ("extra", "one text", 3),
        ("extra", None, 6),
    ]


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    rows = [
        (1, None, {}),
        (1, "short", {}),
        (1, "the longest", {}),
        (2, "tied", {"a": 1}),
        (2, "tied", {"b": 2}),
    ]
    schema = "doc_id long, text string, row map<string, int>"
    forward_result, reversed_result = (
        drop_near_duplicates(spark.createDataFrame(rows[::step], schema))
        .sort("doc_id")
        .collect()
        for step in (1, -1)
    )
    assert forward_result == reversed_result and [
        row.text for row in forward_result
    ] == ["the longest", "tied"]


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


def test_stored_document_clusters_match_reference(spark, small_dir):
    expected = reference_clusters(
        read_stored_rows(small_dir, "documents", "doc_id", "text"), 2
    )
    assert sorted(duplicate_clusters(spark, small_dir).collect()) == expected
