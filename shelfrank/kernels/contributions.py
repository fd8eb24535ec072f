"""Contribution of each rated book to a recommendation score (Hu, Koren and Volinsky, ICDM 2008, section 5).

A user's vector is W times the confidence-weighted sum of their liked books' vectors, where W inverts the left-hand
side of their normal equations (see ``least_squares``). A score therefore decomposes into one term per liked book.
"""

import numpy as np
import pyarrow as pa


def compute_gramian_update(
    ratings: pa.StructArray, vectors: np.ndarray, reg: float
) -> np.ndarray:
    """Compute the Gramian update for a subset of a user's rated books, given their double-precision ``vectors``."""
    ridge = reg * ratings.field("n_liked").to_numpy().sum() * np.eye(vectors.shape[1])
    return vectors.T @ (ratings.field("weight").to_numpy()[:, None] * vectors) + ridge


def find_top_contributions(
    ratings: pa.StructArray,
    vectors: np.ndarray,
    recommended_vectors: np.ndarray,
    lhs: np.ndarray,
) -> dict[str, np.ndarray]:
    """For each recommended vector, return the top-contributing liked book, its contribution and the total.

    Books must be sorted by label, so ties go to the smaller label. At least one book must be liked.
    """
    is_liked = ratings.field("n_liked").to_numpy() > 0
    liked = ratings.filter(is_liked)
    weighted_vectors = np.linalg.solve(lhs, recommended_vectors.T).T.copy()
    # Compute each dot product separately so that identical vectors give identical results regardless of position.
    contributions = np.vecdot(weighted_vectors[:, None], vectors[is_liked])
    contributions *= liked.field("confidence").to_numpy()
    top_indices = contributions.argmax(axis=1)
    return {
        "because_book_id": liked.field("book_id").to_numpy()[top_indices],
        "because_label": liked.field("book_label").to_numpy()[top_indices],
        "contribution": contributions.max(axis=1),
        "total_contribution": contributions.sum(axis=1),
    }
