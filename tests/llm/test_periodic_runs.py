"""Test periodic run detection against a brute-force search over all periods and positions."""

import hashlib
import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railweave.llm import suffix_automaton
from railweave.llm.periodic_runs import (
    find_periodic_runs,
    find_maximal_runs,
    find_runs_in_text,
)
from railweave.llm.queries import periodic_run_digests
from tests.datasets import collect_rows
from tests.llm.corpus import table, words
from tests.test_physical_plans import plan_of


def reference_runs(
    tokens: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    codes = np.unique(tokens, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(tokens) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[bounds[:, 1] - bounds[:, 0] >= period].tolist():
            min_periods.setdefault((start, end - start + period), period)
    runs = [
        (*span, period)
        for span, period in min_periods.items()
        if span[1] >= max(min_words, min_repeats * period)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapsed_text(tokens: list[bytes], runs: list[tuple]) -> bytes:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return b" ".join(
        word for index, word in enumerate(tokens) if index not in dropped_indices
    )


def reference_digests(doc_id: int | None, tokens: list[bytes]) -> tuple:
    runs = reference_runs(tokens)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (serialized, reference_collapsed_text(tokens, runs))
    ]
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def fibonacci_word(n_steps: int) -> str:
    previous, current = "a", "ab"
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


def make_repetitive_text(rng: random.Random, depth: int = 2) -> list[str]:
    """Generate a list of random words with nested repetitions."""
    if not depth:
        return words(rng, rng.randint(1, 3))
    parts = [
        make_repetitive_text(rng, depth - 1) * rng.choice([1, 3, 4, 13])
        for _ in range(rng.randint(1, 3))
    ]
    return [
        word for part in parts for word in part[: rng.randint(len(part) - 1, len(part))]
    ]


@settings(database=None, deadline=None, derandomize=True, max_examples=600)
@given(
    st.text("ab", max_size=70) | st.text("abcd", max_size=70),
    st.integers(2, 8),
    st.integers(2, 4),
)
def test_suffix_automaton_runs_match_brute_force(text, min_words, min_repeats):
    assert find_maximal_runs(list(text), min_words, min_repeats) == reference_runs(
        list(text), min_words, min_repeats
    )


@pytest.mark.parametrize(
    "text",
    [
        fibonacci_word(13),
        "".join("a" * n + "b" for n in range(50)),
        "a" * 90 + "ba" * 90,
    ],
)
@pytest.mark.parametrize("words_in_lists", [0, 10_000])
def test_texts_with_many_tandem_repeats_match_reference(
    monkeypatch, text, words_in_lists
):
    monkeypatch.setattr(suffix_automaton, "_WORDS_IN_LISTS", words_in_lists)
    assert find_maximal_runs(list(text), 2, 2) == reference_runs(list(text), 2, 2)


@pytest.mark.parametrize(
    "text", ["a" * 20_000, ("a" * 5000 + "b") * 4, fibonacci_word(19)], ids=len
)
def test_rotation_count_is_bounded_for_deep_suffix_link_chains(monkeypatch, text):
    rotate = suffix_automaton.ColouredPaths._rotate
    rotations = []
    monkeypatch.setattr(
        suffix_automaton.ColouredPaths,
        "_rotate",
        lambda *args: rotations.append(rotate(*args)),
    )
    assert find_maximal_runs(list(text), 24, 3)
    assert 0 < len(rotations) < len(text) * np.log2(len(text))


def test_peak_memory_per_word_is_bounded_for_long_run():
    text = b"and so on " * 25_000
    tracemalloc.start()
    try:
        assert find_runs_in_text(text, 24, 3) == (
            75_000,
            [(0, 75_000, 3)],
            b"and so on",
        )
        assert tracemalloc.get_traced_memory()[1] < 80 * 75_000
    finally:
        tracemalloc.stop()


def test_very_long_words_and_separators_are_not_split():
    word = b"x" * 100_000
    assert find_runs_in_text((word + b"\x0b" * 70_000) * 3, 2, 3) == (
        3,
        [(0, 3, 1)],
        word,
    )


def test_digests_match_reference(spark):
    rng = random.Random(11)
    texts = [
        rng.choice([" ", "\t\r\n", "\x0b\x0c"]).join(make_repetitive_text(rng))
        for _ in range(150)
    ]
    expected = [
        reference_digests(doc_id, text.encode().split())
        for doc_id, text in enumerate(texts)
    ]
    assert max(row[1] for row in expected) > 10
    assert (
        collect_rows(
            periodic_run_digests(table(spark, enumerate(texts))).sort("doc_id")
        )
        == expected
    )


def test_first_run_is_reported_when_repeat_counts_tie(spark):
    docs = table(spark, [(1, "a b c " * 12 + "x " + "d e " * 12)])
    assert collect_rows(periodic_run_digests(docs))[0][1:6] == (2, 0, 36, 3, 12_000)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "ż " * 24),
        (4, "a A " * 12),
        (4, "a A " * 12),
        (5, "x " * 30),
    ]
    result = find_periodic_runs(
        table(spark, [*rows, (6, "no " * 23)], clashing="runs collapsed n_words top")
    )
    assert [
        (doc_id, n, [tuple(run) for run in runs], text)
        for doc_id, n, runs, text in result.collect()
    ] == [
        *[(doc_id, 0, [], "") for doc_id in (1, 2, 3)],
        (None, 24, [(0, 24, 1)], "ż"),
        *[(4, 24, [(0, 24, 2)], "a A")] * 2,
        (5, 1, [], "x " * 30),
        (6, 23, [], " ".join(["no"] * 23)),
    ]
    assert periodic_run_digests(
        table(spark, [])
    ).isEmpty() and "Exchange" not in plan_of(result)


def test_detects_run_at_end_of_very_long_text(spark):
    prefix = " ".join(map(str, range(300_000)))
    (result,) = find_periodic_runs(
        table(spark, [(1, prefix + " and on" * 100_000)])
    ).collect()
    assert [tuple(run) for run in result.runs] == [(300_000, 200_000, 2)]
    assert result.collapsed == prefix + " and on"
