"""Tokenize a batch of texts on ASCII whitespace and hash each word to 64 bits."""

from typing import NamedTuple

import numpy as np

from railweave.llm.batches import sizes_to_offsets, enumerate_runs

# The odd constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The ``hashes`` and byte ``lengths`` of all words. ``bounds`` holds each text's offsets into these arrays."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash the words of the texts delimited by ``offsets``, lowercasing ASCII letters first."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # Words are read eight bytes at a time; a shift drops the bytes beyond a word's end.
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )
    n_blocks = (lengths + 7) >> 3
    word_index, block_index = enumerate_runs(n_blocks)
    remaining = (lengths[word_index] - 8 * block_index).astype(np.uint64)
    blocks = uint64_view[starts[word_index] + 8 * block_index] << 64 - 8 * np.minimum(
        remaining, 8
    )
    hashes = np.add.reduceat(
        mix64(blocks + remaining * GOLDEN_RATIO_64), sizes_to_offsets(n_blocks)[:-1]
    )
    return Words(hashes, lengths, np.searchsorted(starts, offsets))
