"""Bounding cones that cluster vectors by direction and bound each cluster's cosine similarity to a query."""

from typing import NamedTuple

import numpy as np

from shelfrank.kernels.arrays import iter_slices, normalize_rows

ROW_BATCH_SIZE = 1024
ANGLE_TOLERANCE = (
    1e-6  # absorbs rounding error for cosines near 1, where arccos is most sensitive
)


class ConeIndex(NamedTuple):
    """Each cone's unit axis, angular radius, and the block ids of its first, middle and last vectors."""

    axes: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    def home_blocks(self, queries: np.ndarray) -> np.ndarray:
        return self.blocks[find_nearest_axes(queries, self.axes)[0], 1]

    def further_blocks(
        self, queries: np.ndarray, min_cosines: np.ndarray
    ) -> list[np.ndarray]:
        """For each query, return the blocks of all cones that could contain a vector meeting its cosine threshold."""
        blocks_per_query = []
        for batch in iter_slices(len(queries), ROW_BATCH_SIZE):
            min_angles = (
                cosines_to_angles(normalize_rows(queries[batch]) @ self.axes.T)
                - self.radii
            )
            for is_in_range in (
                min_angles
                <= cosines_to_angles(min_cosines[batch, None]) + ANGLE_TOLERANCE
            ):
                first, _, last = self.blocks[is_in_range].T
                n_bins = self.blocks[-1, -1] + 2
                cone_counts = (
                    np.bincount(first, minlength=n_bins)
                    - np.bincount(last + 1, minlength=n_bins)
                ).cumsum()
                blocks_per_query.append(np.flatnonzero(cone_counts).astype("int32"))
        return blocks_per_query


def choose_axes(sample: np.ndarray, n_axes: int) -> np.ndarray:
    """Compute unit centroids from farthest-point seeds, greedily ordered so that adjacent axes are similar."""
    sample = normalize_rows(sample)
    seeds = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(n_axes):
        seeds.append(sample[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, sample @ seeds[-1])
    sums = np.array(seeds)
    np.add.at(sums, find_nearest_axes(sample, sums)[0], sample)
    axes = np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), seeds)
    for i in range(1, n_axes):
        nearest = i + (axes[i:] @ axes[i - 1]).argmax()
        axes[[i, nearest]] = axes[[nearest, i]]
    return axes


def find_nearest_axes(
    vectors: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest axis and its cosine similarity to that axis."""
    unit_vectors = normalize_rows(vectors)
    axis_indices = np.zeros(len(vectors), "int32")
    for batch in iter_slices(len(vectors), ROW_BATCH_SIZE):
        axis_indices[batch] = (unit_vectors[batch] @ axes.T).argmax(axis=1)
    return axis_indices, np.vecdot(unit_vectors, axes[axis_indices])


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
