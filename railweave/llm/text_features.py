"""Language-agnostic document features that distinguish prose from spam, lists and repetitive text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from railweave.llm.batches import flatten_to_bytes
from railweave.llm.words import hash_words

# Each group yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "marks": b"!?",
    "symbols": b"#*$%&@^~+=_\\",
    "separators": b"|<>/-",
    "brackets": b"()[]{}\"'",
    "blanks": b" \t",
    "line_breaks": b"\n",
}
_PLAIN_BYTES = b"abcdefghijklmnopqrstuvwxyz .,\n" + bytes(range(0x80, 0x100))

FEATURE_NAMES = (
    *_BYTE_GROUPS,
    "plain_bytes",
    "distinct_words",
    "commonest_word",
    "echoed_words",
    "distinct_word_pairs",
    "one_byte_words",
    "distinct_lines",
    "log_word_length",
    "few_words",
)

# Pseudocounts of ordinary bytes and words smooth the ratios, so one unusual character does not skew a short text.
_PRIOR_BYTES = 20
_PRIOR_WORDS = 4

# Long texts naturally repeat words, so measure lexical diversity per segment of this many words to avoid length bias.
_SEGMENT_WORDS = 128


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Texts may be empty but not null."""
    data, offsets = flatten_to_bytes(texts)
    words = hash_words(data, offsets)
    group_masks = np.array(
        [
            np.isin(np.arange(256), list(group))
            for group in (*_BYTE_GROUPS.values(), _PLAIN_BYTES)
        ]
    )
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ],
        float,
    )
    byte_counts[:, ord("e")] += _PRIOR_BYTES
    byte_ratios = byte_counts @ group_masks.T / byte_counts.sum(axis=1, keepdims=True)
    word_features = [
        _extract_word_features(
            data[start:end].tobytes(),
            words.hashes[first:last],
            words.lengths[first:last],
        )
        for (start, end), (first, last) in zip(
            pairwise(offsets), pairwise(words.bounds)
        )
    ]
    return np.hstack([byte_ratios, word_features])


def _extract_word_features(
    text: bytes, word_hashes: np.ndarray, word_lengths: np.ndarray
) -> list[float]:
    n_words = len(word_hashes) + _PRIOR_WORDS
    segment_salted_hashes = (
        word_hashes + np.arange(len(word_hashes), dtype=np.uint64) // _SEGMENT_WORDS
    )
    lines = text.splitlines()
    return [
        (len(_frequencies(segment_salted_hashes)) + _PRIOR_WORDS) / n_words,
        _frequencies(word_hashes).max(initial=0) / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        (
            len(_frequencies(3 * word_hashes[1:] + segment_salted_hashes[:-1]))
            + _PRIOR_WORDS
        )
        / n_words,
        np.count_nonzero(word_lengths == 1) / n_words,
        (len(set(lines)) + 1) / (len(lines) + 1),
        np.log1p(word_lengths.sum() / max(len(word_hashes), 1)),
        _PRIOR_WORDS / n_words,
    ]


def _frequencies(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    run_offsets = np.flatnonzero(is_boundary)
    return run_offsets[1:] - run_offsets[:-1]
