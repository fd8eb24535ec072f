"""Shingle sets for a batch of texts, with min-max hash signatures and exact intersection sizes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from shelfrank.llm.words import (
    LOWERCASE_TABLE,
    WordIndex,
    splitmix64,
    offsets,
    concat_ranges,
)

SHINGLE_BATCH_SIZE = 1024
FREQUENT_FRACTION = (
    1 / 500
)  # above this fraction of all pairs, a matrix product counts a shingle faster than listing pairs


class ShingleSets:
    """The sorted, distinct 64-bit hashes of each text's lowercased ``width``-word n-grams.

    A text with fewer than ``width`` words forms a single shingle, and a text without words has none.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        words = WordIndex(texts, LOWERCASE_TABLE)
        hashes = words.sequence_hashes(width)
        for text_index in np.flatnonzero((words.counts > 0) & (words.counts < width)):
            first_word, end_word = words.bounds[text_index : text_index + 2]
            hashes[first_word] = xxhash.xxh3_64_intdigest(
                words.hashes[first_word:end_word]
            )
        text_indices, window_starts = words.windows(words.counts.clip(1, width))
        hashes = hashes[window_starts]
        for start, stop in pairwise(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        ):
            hashes[start:stop].sort()
        is_first_occurrence = np.ones(len(hashes), bool)
        is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        self.hashes = hashes[is_first_occurrence]
        self.owners = text_indices[is_first_occurrence]
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def signatures(self, n_permutations: int, seed: int) -> np.ndarray:
        """Return the minimum and maximum of each set under each permutation, with shape (sets, permutations, 2).

        Each value matches between two sets with probability equal to their Jaccard similarity. Since the minimum
        and maximum are two draws without replacement, their mean has lower variance than that of two minima, at
        half the hashing cost (Ji et al., "Min-max hash for Jaccard similarity"). Empty sets get zeros.
        """
        multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=n_permutations, dtype=np.uint32
            )
            | 1
        )
        values = self.hashes.astype(np.uint32)
        nonempty_sets = np.flatnonzero(self.sizes)
        starts = self.bounds[nonempty_sets]
        min_max = np.zeros((len(self.sizes), n_permutations, 2), np.uint32)
        for permutation, multiplier in enumerate(multipliers):
            permuted = (
                values * multiplier
            )  # multiplying by an odd number permutes the 32-bit integers
            min_max[nonempty_sets, permutation, 0] = np.minimum.reduceat(
                permuted, starts
            )
            min_max[nonempty_sets, permutation, 1] = np.maximum.reduceat(
                permuted, starts
            )
        return min_max

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the matrix of intersection sizes between these sets and the sets in ``other``.

        Shingles shared by many pairs are counted with a product of incidence matrices, and the rest pair by pair.
        """
        left, right = self._postings(), other._postings()
        _, left_indices, right_indices = np.intersect1d(
            left.shingles, right.shingles, assume_unique=True, return_indices=True
        )
        overlap_counts = np.zeros((len(self.sizes), len(other.sizes)), np.int32)
        is_frequent = (
            left.counts[left_indices] * right.counts[right_indices]
            > FREQUENT_FRACTION * overlap_counts.size
        )
        for batch in _iter_index_batches(is_frequent):
            overlap_counts += (
                left.incidence(left_indices[batch])
                @ right.incidence(right_indices[batch]).T
            ).astype(np.int32)
        for batch in _iter_index_batches(~is_frequent):
            repeated_right = np.repeat(
                right_indices[batch], left.counts[left_indices[batch]]
            )
            rows = np.repeat(
                left.holders(left_indices[batch]), right.counts[repeated_right]
            )
            np.add.at(
                overlap_counts.ravel(),
                rows * len(other.sizes) + right.holders(repeated_right),
                np.int32(1),
            )
        return overlap_counts

    def _postings(self) -> "_Postings":
        order = np.argsort(self.hashes)
        shingles, counts = np.unique(self.hashes[order], return_counts=True)
        return _Postings(
            shingles, offsets(counts)[:-1], counts, self.owners[order], len(self.sizes)
        )


class _Postings(NamedTuple):
    """Inverted index from each distinct shingle to the slice of ``owners`` listing the sets that contain it."""

    shingles: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    n_sets: int

    def holders(self, shingle_indices: np.ndarray) -> np.ndarray:
        return self.owners[
            concat_ranges(self.starts[shingle_indices], self.counts[shingle_indices])
        ]

    def incidence(self, shingle_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_sets, len(shingle_indices)), np.float32)
        matrix[
            self.holders(shingle_indices),
            np.repeat(np.arange(len(shingle_indices)), self.counts[shingle_indices]),
        ] = 1
        return matrix


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per set and band, hashing the band number and the min and max of its permutations."""
    packed_min_max = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for permutation in range(packed_min_max.shape[2]):
        keys = splitmix64(keys ^ packed_min_max[:, :, permutation])
    return keys.view(np.int64)


def _iter_index_batches(mask: np.ndarray) -> Iterator[np.ndarray]:
    indices = np.flatnonzero(mask)
    return (
        indices[start : start + SHINGLE_BATCH_SIZE]
        for start in range(0, len(indices), SHINGLE_BATCH_SIZE)
    )
