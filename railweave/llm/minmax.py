"""Shingle sets and their sketches: min-max signatures for candidate generation, parity bitmaps for pruning.

Min-max hashing keeps the minimum and maximum value under each permutation (Ji et al., ICDM 2013).
Each matches between two sets with probability equal to their Jaccard similarity, so a signature needs
half the permutations of MinHash. The two are sampled without replacement, which also lowers the variance.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from railweave.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    enumerate_runs,
    flatten_to_bytes,
)
from railweave.llm.words import GOLDEN_RATIO_64, hash_words, mix64

_MIN_PARITY_BITS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``min_percent`` percent. They become candidates if they match in any band, which holds the minimum and
    maximum of ``band_permutations`` permutations. With the defaults, the false negative rate is about one in
    two million at similarity 0.8 and one in seven billion at 0.85. A lower threshold needs more bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 48
    band_permutations: int = 3

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. A text with fewer than ``shingle_words`` words forms a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold. An empty set never matches."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def may_link(self, min_difference: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return which pairs could meet the threshold, given a lower bound on their symmetric difference."""
        return (100 + self.min_percent) * min_difference <= (
            100 - self.min_percent
        ) * size_sums


def compute_sketches(
    texts: pa.Array, resemblance: SimilarityConfig
) -> dict[str, pa.Array]:
    """Compute ``n_shingles``, a 128-bit ``set_id``, the LSH ``buckets`` and the ``parity`` bitmap of each text."""
    shingles, offsets = compute_shingle_sets(texts, resemblance.shingle_words)
    signatures = compute_signatures(
        shingles, offsets, resemblance.n_bands * resemblance.band_permutations
    )
    bands = signatures.view(np.uint64).reshape(
        len(texts), resemblance.n_bands, resemblance.band_permutations
    )
    buckets = np.arange(1, resemblance.n_bands + 1, dtype=np.uint64)
    for permutation in range(resemblance.band_permutations):
        buckets = mix64(buckets * GOLDEN_RATIO_64 + bands[:, :, permutation])
    band_offsets = np.arange(len(texts) + 1, dtype=np.int32) * resemblance.n_bands
    return {
        "n_shingles": pa.array(np.diff(offsets)),
        "set_id": pa.array(
            [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
        ),
        "buckets": pa.ListArray.from_arrays(
            band_offsets, buckets.view(np.int64).ravel()
        ),
        "parity": compute_parity_bitmaps(shingles, offsets),
    }


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = hash_words(*flatten_to_bytes(texts))
    n_words = np.diff(words.bounds)
    text_idx, position = enumerate_runs(n_words)
    n_remaining = n_words[text_idx] - position - 1
    hashes = words.hashes
    for shift in range(1, shingle_words):
        hashes = mix64(
            hashes * GOLDEN_RATIO_64
            + np.roll(words.hashes, -shift) * (n_remaining >= shift)
        )
    is_shingle = (n_remaining >= shingle_words - 1) | (position == 0)
    hashes = hashes[is_shingle]
    text_idx = text_idx[is_shingle]

    for start, end in pairwise(np.searchsorted(text_idx, np.arange(len(texts) + 1))):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return hashes[is_first], np.searchsorted(
        text_idx[is_first], np.arange(len(texts) + 1)
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute the minimum and maximum hash of each set under each permutation. Empty sets get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    signatures = np.zeros((len(offsets) - 1, n_permutations, 2), np.uint32)
    coefficients = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    permuted = np.empty_like(values)
    for permutation, (multiplier, increment) in enumerate(coefficients):
        np.multiply(values, multiplier | 1, out=permuted)
        permuted += increment
        signatures[non_empty, permutation, 0] = np.minimum.reduceat(permuted, starts)
        signatures[non_empty, permutation, 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap per set in which every shingle flips one bit, sized at four to eight bits per shingle.

    Shared shingles cancel, so the Hamming distance is a lower bound on the size of the symmetric difference
    (Sandes, Teodoro and Melo, Information Systems 88, 2020). Widths are powers of two; see ``fold_bitmap``.
    """
    sizes = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(4 * sizes, _MIN_PARITY_BITS))).astype(
        np.int64
    )
    bit_offsets = sizes_to_offsets(widths)
    bit_idx = np.repeat(bit_offsets[:-1], sizes) + (
        (shingles >> 32).astype(np.int64) & np.repeat(widths - 1, sizes)
    )
    flip_counts = np.bincount(bit_idx, minlength=bit_offsets[-1]).astype(np.uint8)
    return to_binary_array(np.packbits(flip_counts & 1), bit_offsets // 8)


def fold_bitmap(bitmap: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold a bitmap into the one its set would have at width ``n_bytes``, returned as 64-bit words."""
    words = np.frombuffer(bitmap, np.uint64)
    return (
        words
        if len(bitmap) == n_bytes
        else np.bitwise_xor.reduce(words.reshape(-1, n_bytes // 8))
    )
