"""A cheap upper bound on dot products, used for pruning (based on Li, Chan, Yiu and Mamoulis, SIGMOD 2017).

A vector's *sketch* is its projection onto the data's principal directions, plus the norm of the residual. By the
Cauchy-Schwarz inequality, the dot product of two sketches is at least that of their vectors, for any orthonormal basis.
"""

import numpy as np

from shelfrank.kernels.arrays import iter_slices, normalize_rows

SKETCH_FRACTION = 0.28  # sketch size as a fraction of the vector dimension
MIN_DIMS = 48  # below this dimension, sketching costs more than it saves
SAMPLE_SIZE = 2048
TRIAL_SIZE = 2**14  # warm-up checks before the filter's pass rate is evaluated
ROW_BATCH_SIZE = 4096


class SketchFilter:
    """Pre-filter over sketches of a tile's candidates. Tracks its pass rate to determine whether it is worthwhile."""

    def __init__(self, candidates: np.ndarray, queries: np.ndarray):
        sample = np.vstack(
            [
                normalize_rows(side[:: 1 + len(side) // SAMPLE_SIZE])
                for side in (candidates, queries)
            ]
        )
        n_components = round(SKETCH_FRACTION * sample.shape[1]) - 1
        self._basis = (
            np.linalg.eigh(sample.T @ sample).eigenvectors[:, -n_components:].copy()
        )
        self._sketches = np.vstack(
            [
                self.sketch(candidates[batch])
                for batch in iter_slices(len(candidates), ROW_BATCH_SIZE)
            ]
        )
        self._n_tested = self._n_passed = 0

    @property
    def pays(self) -> bool:
        return self._n_tested < TRIAL_SIZE or 2 * self._n_passed < self._n_tested

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype("float64")
        projected = vectors @ self._basis
        residual_norms = np.sqrt(
            (np.vecdot(vectors, vectors) - np.vecdot(projected, projected)).clip(min=0)
        )
        return np.column_stack([projected, residual_norms]).astype("float32")

    def may_beat(
        self,
        query_sketches: np.ndarray,
        candidate_indices: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """For each query sketch, return whether any of the given candidates could score above its threshold."""
        passed = (query_sketches @ self._sketches[candidate_indices].T).max(
            axis=1
        ) > thresholds
        self._n_tested += len(passed)
        self._n_passed += np.count_nonzero(passed)
        return passed
