"""The gap-weighted subsequence kernel on words (Lodhi et al., JMLR 2002), and its Nyström approximation.

Two words are similar if they share three-character subsequences, counting the start and end markers as
characters. Each occurrence is weighted by a factor of ``decay`` per skipped character, so an insertion, substitution
or deletion reduces similarity without eliminating it. The kernel is normalised so that self-similarity is 1.

A *term* is a word or a *phrase* (two space-separated words). The similarity of two phrases is the product of their
word similarities (Cancedda et al., JMLR 2003), so both words must match. A phrase and a word have zero similarity.

The Nyström method (Williams and Seeger, NIPS 2000) represents a term by its similarity to a few *landmarks*.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from itertools import batched, combinations, compress
from typing import NamedTuple

import numpy as np
import pandas as pd

from railweave.llm.batches import sizes_to_offsets, enumerate_runs

# Code points fit in 21 bits, so three pack into a 64-bit key without collisions.
_CODE_BITS = 21
_SUBSEQUENCES_PER_BLOCK = 1 << 16
_LIKENESSES_AT_ONCE = 1 << 22
_MIN_EIGENVALUE = 1e-6


class _SubsequenceBlock(NamedTuple):
    """A block of equal-length words, with one row of subsequence ``keys`` per word.

    ``places`` holds the words' input indices, ``weights`` the per-column gap weights, and ``scales`` the
    per-row normalisation factors.
    """

    places: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    scales: np.ndarray


class Landmarks:
    """The landmark ``terms`` that other terms are compared against, ordered with words first, then ``phrases``."""

    def __init__(self, terms: Collection[str], decay: float):
        _, words, self.phrases = _split_words_and_phrases(sorted(set(terms)))
        self._words = _LandmarkWordIndex(words, decay)
        self._phrase_words = _LandmarkWordIndex(_split_phrases(self.phrases), decay)
        self._phrase_places = (
            pd.Index(self._phrase_words.words)
            .get_indexer(_split_phrases(self.phrases))
            .reshape(-1, 2)
        )
        self.terms = [*self._words.words, *self.phrases]

    def likeness(self, terms: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``terms`` and the landmarks."""
        is_phrase, words, phrases = _split_words_and_phrases(terms)
        kernel = np.zeros((len(terms), len(self.terms)))
        n_words = len(self._words.words)
        word_kernel, (first, second) = (
            self._phrase_words.likeness(_split_phrases(phrases)),
            self._phrase_places.T,
        )
        kernel[~is_phrase, :n_words] = self._words.likeness(words)
        kernel[is_phrase, n_words:] = (
            word_kernel[::2, first] * word_kernel[1::2, second]
        )
        return kernel

    def weigh(self, terms: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``likeness(terms) @ coefficients`` without holding the full kernel matrix in memory."""
        is_phrase, words, phrases = _split_words_and_phrases(terms)
        word_coefs, phrase_coefs = np.split(coefficients, [len(self._words.words)])
        batches = batched(
            phrases, _LIKENESSES_AT_ONCE // (len(self._phrase_words.words) + 1)
        )
        sums = np.zeros(len(terms))
        sums[~is_phrase] = self._words.weigh(words, word_coefs)
        sums[is_phrase] = np.concatenate(
            [[], *(self._weigh_phrases(batch, phrase_coefs) for batch in batches)]
        )
        return sums

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps landmark similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.likeness(self.terms))
        above_cutoff = eigenvalues > _MIN_EIGENVALUE
        return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])

    def _weigh_phrases(
        self, phrases: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute weighted kernel sums for phrases, deduplicating shared words so each is evaluated once."""
        word_ids, words = pd.factorize(np.array(_split_phrases(phrases), object))
        kernel = self._phrase_words.likeness(words)
        sums = np.zeros(len(phrases))
        for (first, second), coefficient in zip(self._phrase_places, coefficients):
            sums += (
                coefficient
                * kernel[:, first].take(word_ids[::2])
                * kernel[:, second].take(word_ids[1::2])
            )
        return sums


class _LandmarkWordIndex:
    """An inverted index from each subsequence to the ``words`` that contain it and its weight in each."""

    def __init__(self, words: Collection[str], decay: float):
        self.words = sorted(set(words), key=lambda word: (len(word), word))
        self.decay = decay
        blocks = list(_iter_subsequence_blocks(self.words, decay))
        keys = np.concatenate(
            [np.zeros(0, np.int64), *(block.keys.ravel() for block in blocks)]
        )
        weights = np.concatenate(
            [[], *(np.outer(block.scales, block.weights).ravel() for block in blocks)]
        )
        word_ids, _ = enumerate_runs(
            np.array([math.comb(len(word) + 2, 3) for word in self.words], int)
        )
        order, (unique_keys, sizes) = keys.argsort(kind="stable"), np.unique(
            keys, return_counts=True
        )
        # Unknown subsequences map to -1, so arrays keyed by this index need a trailing sentinel entry.
        self._index = pd.Index(unique_keys)
        self._sizes = np.append(sizes, 0)
        self._owners = word_ids[order]
        self._weights = weights[order]

    def likeness(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the indexed words from their shared subsequences."""
        kernel = np.zeros((len(words), len(self.words)), order="F")
        starts = sizes_to_offsets(self._sizes)
        for block in _iter_subsequence_blocks(words, self.decay):
            subsequence_ids = self._find(block).ravel()
            occurrence, offset = enumerate_runs(self._sizes[subsequence_ids])
            postings = starts[subsequence_ids[occurrence]] + offset
            shape = (len(block.places), len(self.words))
            flat_indices = (
                occurrence // len(block.weights) * len(self.words)
                + self._owners[postings]
            )
            products = (
                np.outer(block.scales, block.weights).ravel()[occurrence]
                * self._weights[postings]
            )
            kernel[block.places] = np.bincount(
                flat_indices, products, math.prod(shape)
            ).reshape(shape)
        return kernel

    def weigh(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``likeness(words) @ coefficients`` at a per-word cost independent of the index size."""
        subsequence_ids, _ = enumerate_runs(self._sizes)
        subsequence_coefs = np.bincount(
            subsequence_ids,
            self._weights * coefficients[self._owners],
            len(self._sizes),
        )
        sums = np.zeros(len(words))
        for block in _iter_subsequence_blocks(words, self.decay):
            sums[block.places] = (
                subsequence_coefs[self._find(block)] @ block.weights * block.scales
            )
        return sums

    def _find(self, block: _SubsequenceBlock) -> np.ndarray:
        return self._index.get_indexer(block.keys.ravel()).reshape(block.keys.shape)


def _split_words_and_phrases(
    terms: Sequence[str],
) -> tuple[np.ndarray, list[str], list[str]]:
    """Return a boolean mask of the terms that are phrases, the list of words, and the list of phrases."""
    is_phrase = np.array([" " in term for term in terms], bool)
    return (
        is_phrase,
        list(compress(terms, ~is_phrase)),
        list(compress(terms, is_phrase)),
    )


def _split_phrases(phrases: Sequence[str]) -> list[str]:
    return " ".join(phrases).split()


def _iter_subsequence_blocks(
    words: Sequence[str], decay: float
) -> Iterator[_SubsequenceBlock]:
    """Yield the words' subsequences in blocks of bounded size, shortest words first."""
    lengths = np.fromiter(map(len, words), int, len(words))
    for length in np.unique(lengths):
        first, second, third = np.array(list(combinations(range(length + 2), 3))).T
        bucket = np.flatnonzero(lengths == length)
        for indices in np.array_split(
            bucket,
            min(len(bucket), 1 + len(bucket) * len(first) // _SUBSEQUENCES_PER_BLOCK),
        ):
            padded = "".join([f" {words[i]}\n" for i in indices.tolist()])
            codes = (
                np.frombuffer(padded.encode("utf-32-le"), "<u4")
                .reshape(len(indices), -1)
                .astype(np.int64)
            )
            keys = (
                (codes << 2 * _CODE_BITS)[:, first]
                | (codes << _CODE_BITS)[:, second]
                | codes[:, third]
            )
            yield _SubsequenceBlock(
                indices,
                keys,
                decay ** (third - first - 2),
                1 / _kernel_norms(codes, decay),
            )


def _kernel_norms(codes: np.ndarray, decay: float) -> np.ndarray:
    """Compute ``sqrt(K(word, word))`` for each word.

    Each pair of equal middle characters contributes the product of the weighted matches before and after it.
    """
    gaps = np.subtract.outer(*[np.arange(codes.shape[1])] * 2) - 1
    weights = np.tril(decay ** np.abs(gaps), -1)
    matches = (codes[:, :, None] == codes[:, None, :]).astype(float)
    return np.sqrt(
        np.einsum(
            "wij,wij,wij->w",
            matches,
            weights @ matches @ weights.T,
            weights.T @ matches @ weights,
        )
    )
