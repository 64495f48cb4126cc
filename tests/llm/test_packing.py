"""Test document splitting, genetic operators and island-model sequence packing."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from railweave.llm import packing
from railweave.llm.genetic import Island
from railweave.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from railweave.llm.queries import packed_pieces
from tests.llm.corpus import make_prose, read_stored_rows, table


def make_triplet_lengths(n_bins: int, seed: int) -> list[int]:
    """Generate triplets of lengths that exactly fill bins of capacity 100, an optimum that greedy packing misses."""
    rng, lengths = random.Random(seed), []
    for _ in range(n_bins):
        first = rng.randint(38, 49)
        second = rng.randint(25, (100 - first) // 2)
        lengths += [first, second, 100 - first - second]
    return lengths


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def count_sequences(pieces, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(3))
def test_evolution_beats_best_fit_decreasing(seed):
    lengths = make_triplet_lengths(100, seed)
    island = Island(np.array(lengths), 100, np.random.default_rng(seed))
    initial_population = island.found(4)
    bin_loads = island.fills(island.evolve(initial_population, 4, 200)[0])
    assert (
        len(island.fills(initial_population[0]))
        == best_fit_decreasing(lengths, 100)
        > len(bin_loads)
    )
    assert (
        0 < bin_loads.min()
        and bin_loads.max() <= 100
        and bin_loads.sum() == sum(lengths)
    )


def test_crossover_injects_donor_bin_and_unassigns_items_in_conflicting_bins():
    island = Island(np.array([6, 4, 3, 5, 2]), 10, np.random.default_rng(0))
    child = island.cross(
        receiver=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 1, 2])
    )
    assert child.tolist() == [3, 3, -1, -1, 2]
    assert island.fills(island.best_fit(child)).tolist() == [10, 10]


def test_sharded_packing_assigns_every_piece(spark):
    lengths = make_triplet_lengths(200, 1) + [50] * 300 + [100] * 20
    pieces = table(
        spark,
        enumerate(lengths),
        "number long, length long",
        "row piece_key shard offset sequence_id",
    )
    packed = pack_pieces(
        pieces, 100, EvolutionConfig(shard_size=450, n_children=150)
    ).collect()
    assert sorted((piece.number, piece.length) for piece in packed) == list(
        enumerate(lengths)
    )
    assert {(piece.row, piece.piece_key, piece.shard) for piece in packed} == {
        ("extra",) * 3
    }
    assert count_sequences(packed, 100) < best_fit_decreasing(lengths, 100)


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    packed = pack_pieces(table(spark, [(None,), (0,), (11,)], "length long"), 10)
    assert packed.select("sequence_id", "offset").collect() == [(None, None)] * 3


def test_evolution_solves_most_small_instances_optimally():
    @cache
    def min_bins(lengths: tuple[int, ...], free_space: int = 0) -> int:
        choices = (
            (length, lengths[:index] + lengths[index + 1 :])
            for index, length in enumerate(lengths)
        )
        bin_counts = (
            (
                min_bins(rest, free_space - n)
                if n <= free_space
                else 1 + min_bins(rest, 100 - n)
            )
            for n, rest in choices
        )
        return min(bin_counts, default=0)

    n_greedy_optimal = n_evolved_optimal = 0
    for seed in range(40):
        lengths = [length - seed % 2 for length in make_triplet_lengths(3, seed)]
        island = Island(np.array(lengths), 100, np.random.default_rng(seed))
        initial_population = island.found(4)
        n_greedy_optimal += island.cost(initial_population[0])[0] == min_bins(
            tuple(lengths)
        )
        n_evolved_optimal += island.cost(island.evolve(initial_population, 4, 100)[0])[
            0
        ] == min_bins(tuple(lengths))
    assert n_greedy_optimal <= 20 and n_evolved_optimal >= 36


def test_ring_migration_advances_elite_one_island_per_epoch(spark):
    lengths = make_triplet_lengths(5, seed=0)
    optimal = [item // 3 for item in range(15)]
    one_per_bin = list(range(15))
    rows = [
        (0, island, one_per_bin, lengths, [one_per_bin if island else optimal])
        for island in range(3)
    ]
    islands = table(spark, rows, packing._ISLAND_SCHEMA)
    for epoch in range(3):
        islands = packing._run_epoch(islands, 100, EvolutionConfig(n_children=0), epoch)
        island_states = islands.filter("lengths IS NOT NULL").collect()
        assert {
            state.island for state in island_states if state.population[0] == optimal
        } == set(range(epoch + 1))


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, tokenizer, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a b"),
        (3, "a b"),
        (4, " a" * 15),
        (5, " a" * 16),
    ]
    rows.append((6, make_prose(random.Random(0), 20_000)))
    packed = pack_pieces(
        tokenize_and_split(table(spark, rows, clashing="ids length"), tokenizer, 16, 2),
        16,
    )
    assembled = assemble_sequences(packed, 16).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert (
        len(sequences) == len(assembled)
        and assemble_sequences(packed.limit(0), 16).isEmpty()
    )
    pieces = sorted(packed.collect(), key=lambda piece: piece.piece)

    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        actual[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    for doc_id, text in rows:
        expected[doc_id] += [*library_ids(text), 2]
    assert actual == expected
    assert count_sequences(pieces, 16) == len(sequences)
    boundary_pieces = sorted(piece[:4] for piece in pieces if piece.doc_id in (4, 5))
    assert boundary_pieces == [(4, 0, 0, 16), (5, 0, 0, 1), (5, 1, 1, 16)]


def test_empty_table(spark, tokenizer):
    assert (
        pack_pieces(
            tokenize_and_split(table(spark, []), tokenizer, 16, 2), 16
        ).collect()
        == []
    )


def test_stored_documents_need_no_more_sequences_than_best_fit(
    spark, small_dir, library_ids
):
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = np.array([*library_ids(text), 2], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces = packed_pieces(spark, small_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert count_sequences(pieces, 1024) <= best_fit_decreasing(
        [piece[3] for piece in expected], 1024
    )
