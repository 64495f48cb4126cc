"""Compile BPE merges into a deterministic finite automaton (DFA) whose arcs are labelled with tokens.

The automaton accepts exactly the token sequences that BPE can produce (Berglund, Martens and van der
Merwe, "Constructing a BPE Tokenization DFA", 2024), so each word matches exactly one path, which is
its encoding. No merges are applied at encoding time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_START_STATE = 0

# Words up to this length are vectorized, one byte position per step. Longer words are encoded individually.
_LOCKSTEP_BYTES = 512


class Automaton(NamedTuple):
    """Token transition tables and a byte scanner that finds the candidate arcs ending at each byte."""

    target: np.ndarray  # Token -> target state of all its arcs.
    column: np.ndarray  # Token -> bit index in a row of ``missing``.
    missing: (
        np.ndarray
    )  # State -> packed bitmask of the labels that have no outgoing arc.
    size: np.ndarray  # Token -> label length in bytes.
    shorter: np.ndarray  # Token -> longest token that is a proper suffix of it.
    longest: np.ndarray  # Scanner node -> longest token that ends at the node.
    by_high_bits: np.ndarray  # (Scanner node, high nibble) -> row of ``by_low_bits``.
    by_low_bits: np.ndarray  # (Row, low nibble) -> next scanner node.


def compile_merges(
    labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> Automaton:
    """Build an automaton from vocabulary labels and ``(left, right, merged)`` token ids in priority order.

    Raises:
        ValueError: Unless every single byte is a token and each merge creates a new token from earlier ones.
    """
    defined_tokens = {token for token, label in enumerate(labels) if len(label) == 1}
    if len(defined_tokens) != 256:
        raise ValueError("the vocabulary must hold each single byte once")
    for left, right, merged in merges:
        if (
            left not in defined_tokens
            or right not in defined_tokens
            or merged in defined_tokens
        ):
            raise ValueError(
                f"the merge into {labels[merged]!r} is repeated or precedes one of its parts"
            )
        defined_tokens.add(merged)
    *transitions, unreachable = _apply_gadgets(merges, len(labels))
    scanner = _build_scanner(
        {labels[token]: token for token in defined_tokens - unreachable}, len(labels)
    )
    return Automaton(
        *transitions, np.array([len(label) for label in labels], np.int32), *scanner
    )


def find_paths(
    automaton: Automaton, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words delimited by ``offsets``, returning a token per byte and a mask of the tokens on the paths.

    The token at each byte is the last arc of the unique path for the word's prefix ending at that byte. It is
    the only token ending there that has an arc from the state before its first byte.
    """
    arcs = np.zeros(len(data), np.int32)
    on_path = np.zeros(len(data), bool)
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_long = lengths > _LOCKSTEP_BYTES
    _backtrack_vectorized(
        automaton, data, starts[~is_long], lengths[~is_long], arcs, on_path
    )
    for start, end in zip(starts[is_long], offsets[1:][is_long]):
        _backtrack_single_word(
            automaton, data[start:end].tobytes(), arcs[start:end], on_path[start:end]
        )
    return arcs, on_path


def _backtrack_vectorized(
    tables: Automaton, data, starts, lengths, arcs, on_path
) -> None:
    sorted_starts = starts[np.argsort(-lengths.astype(np.int16), kind="stable")]
    nodes = np.zeros(len(starts), np.int32)
    for step, n_words in enumerate(len(starts) - np.cumsum(np.bincount(lengths))[:-1]):
        positions = sorted_starts[:n_words] + step
        byte = data[positions]
        nodes = tables.by_low_bits[
            tables.by_high_bits[nodes[:n_words], byte >> 4], byte & 15
        ]
        tokens = tables.longest[nodes]
        while len(positions):
            arcs[positions] = tokens
            sizes = tables.size[tokens]
            columns = tables.column[tokens]
            states = np.where(
                sizes > step, _START_STATE, tables.target[arcs[positions - sizes]]
            )
            rejected = np.flatnonzero(
                tables.missing[states, columns >> 3] >> (columns & 7) & 1
            )
            positions = positions[rejected]
            tokens = tables.shorter[tokens[rejected]]

    positions = starts + lengths - 1
    while len(positions):
        on_path[positions] = True
        positions = positions - tables.size[arcs[positions]]
        active = np.flatnonzero(positions >= starts)
        positions = positions[active]
        starts = starts[active]


def _backtrack_single_word(automaton: Automaton, word: bytes, arcs, on_path) -> None:
    tables = Automaton(*map(memoryview, automaton))
    arcs = memoryview(arcs)
    node = 0
    for position, byte in enumerate(word):
        node = tables.by_low_bits[tables.by_high_bits[node, byte >> 4], byte & 15]
        token = tables.longest[node]
        while (previous_end := position - tables.size[token]) >= 0:
            column = tables.column[token]
            if (
                not tables.missing[tables.target[arcs[previous_end]], column >> 3]
                >> (column & 7)
                & 1
            ):
                break
            token = tables.shorter[token]
        arcs[position] = token

    position = len(word) - 1
    while position >= 0:
        on_path[position] = True
        position -= tables.size[arcs[position]]


def _apply_gadgets(merges: Sequence[tuple[int, int, int]], n_tokens: int) -> tuple:
    """Build the transition tables by applying each merge's gadget, starting from one state that accepts all bytes.

    The gadget for ``left + right`` adds a ``merged`` arc alongside each ``left`` arc, with the same target as
    ``right``. It then redirects the ``left`` arcs to a copy of their target state without the ``right`` arc.
    Each state is represented by its set of missing arcs, which deduplicates equivalent states.

    Returns ``target``, ``column``, ``missing``, and the tokens that have no arc because their parts are never adjacent.
    """
    columns, removed_ranges = _assign_arc_columns(merges, n_tokens)
    missing_after, unreachable = [0] * n_tokens, set()
    for (left, right, merged), (start, end) in zip(merges, removed_ranges.tolist()):
        if (
            left in unreachable
            or right in unreachable
            or missing_after[left] >> start & 1
        ):
            unreachable.add(merged)
            continue
        missing_after[merged] = missing_after[right]
        missing_after[left] |= (1 << end) - (1 << start)

    states = {0: _START_STATE}
    targets = np.array(
        [states.setdefault(mask, len(states)) for mask in missing_after], np.int32
    )
    width = int(columns.max()) // 8 + 1
    missing = np.frombuffer(
        b"".join(mask.to_bytes(width, "little") for mask in states), np.uint8
    )
    return targets, columns, missing.reshape(len(states), width), unreachable


def _assign_arc_columns(
    merges: Sequence[tuple[int, int, int]], n_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's table column and the column range that each merge's gadget removes.

    A state that is missing an arc never gets the arcs that later gadgets add alongside it. Ordering each token
    before the tokens derived from it, latest merge first, makes them a contiguous range. Tokens that are not
    separated by a range boundary share a column.
    """
    subtree_sizes = [1] * n_tokens
    positions = [0] * n_tokens
    widths = []
    for left, right, merged in reversed(merges):
        positions[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    offset = 0
    for token in sorted(set(range(n_tokens)) - {merged for *_, merged in merges}):
        positions[token], offset = offset, offset + subtree_sizes[token]
    for left, _, merged in merges:
        positions[merged] += positions[left]

    ranges = np.array(
        [
            (positions[right], positions[right] + n)
            for (_, right, _), n in zip(merges, reversed(widths))
        ]
    )
    boundaries = np.unique(ranges)
    return np.searchsorted(boundaries, positions, "right").astype(
        np.int32
    ), np.searchsorted(boundaries, ranges, "right")


def _build_scanner(tokens: dict[bytes, int], n_tokens: int) -> tuple[np.ndarray, ...]:
    """Build an Aho-Corasick automaton over the labels. Nodes share identical rows of 16 transitions."""
    prefixes = sorted(
        {label[:end] for label in tokens for end in range(len(label) + 1)},
        key=lambda p: (len(p), p),
    )
    children: dict[bytes, list[int]] = {}
    for node, prefix in enumerate(prefixes[1:], 1):
        children.setdefault(prefix[:-1], []).append(node)

    high, low = np.zeros((2, len(prefixes), 16), np.int32)
    failure_links = [0] * len(prefixes)
    longest = [0] * len(prefixes)
    shorter = [0] * n_tokens
    for node, prefix in enumerate(prefixes):
        longest[node] = tokens.get(prefix, longest[failure_links[node]])
        if prefix in tokens:
            shorter[tokens[prefix]] = longest[failure_links[node]]
        high[node] = high[failure_links[node]]
        for child in children.get(prefix, ()):
            high_nibble, low_nibble = divmod(prefixes[child][-1], 16)
            low[child] = low[high[node, high_nibble]]
            failure_links[child] = int(low[child, low_nibble])
            low[child, low_nibble] = high[node, high_nibble] = child
    return np.array(shorter, np.int32), np.array(longest, np.int32), high, low
