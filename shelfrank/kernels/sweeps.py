"""Scan orders for a tile's candidates that allow early termination without losing results.

A query at angle ``a`` to an axis scores at most ``norm * cos(a - b)`` against a candidate at angle ``b`` to that axis.
Queries with similar directions therefore share an axis and scan in order of this bound, which also prunes high-norm
vectors that point in other directions.
"""

from typing import NamedTuple

import numpy as np

from shelfrank.kernels.arrays import normalize_rows
from shelfrank.kernels.cones import cosines_to_angles, choose_axes

QUERIES_PER_GROUP = 512
MAX_GROUPS = 64
SAMPLED_PER_GROUP = 64
N_SECTORS = 24  # number of bins for the angle between a query and its axis


class Sweep(NamedTuple):
    """Candidate indices in scan order (``places``) and, per query and step, bounds on remaining scores (``ceilings``)."""

    places: np.ndarray
    ceilings: np.ndarray

    def of(self, query_slice: slice) -> "Sweep":
        return Sweep(self.places, self.ceilings[query_slice])


def group_by_direction(queries: np.ndarray) -> list[np.ndarray]:
    """Return the query indices clustered by direction. Small inputs form a single group."""
    n_groups = min(MAX_GROUPS, len(queries) // QUERIES_PER_GROUP)
    nonzero_rows = np.flatnonzero(queries.any(axis=1))
    if n_groups < 2 or not len(nonzero_rows) or not np.isfinite(queries).all():
        return [np.arange(len(queries))]
    axes = choose_axes(
        queries[
            nonzero_rows[:: 1 + len(nonzero_rows) // (SAMPLED_PER_GROUP * n_groups)]
        ],
        n_groups,
    )
    group_ids = (queries @ axes.astype(queries.dtype).T).argmax(axis=1)
    return [np.flatnonzero(group_ids == group_id) for group_id in np.unique(group_ids)]


def sweep_by_angle(
    queries: np.ndarray,
    candidates: np.ndarray,
    norms: np.ndarray,
    errors: np.ndarray,
    step_size: int,
) -> Sweep:
    """Build a sweep around the mean query direction. ``errors`` bounds each candidate's dot product rounding error."""
    unit_queries = normalize_rows(queries)
    axis = normalize_rows(unit_queries.sum(axis=0, keepdims=True))[0]
    parallel = (candidates @ axis.astype("float32")).astype("float64")
    orthogonal = np.sqrt(
        ((norms + errors) ** 2 - (np.abs(parallel) - errors).clip(min=0) ** 2).clip(
            min=0
        )
    )
    angles = cosines_to_angles(unit_queries @ axis)
    median_angle = np.median(angles)
    order = np.argsort(
        -np.cos(median_angle) * parallel - np.sin(median_angle) * orthogonal
    )

    edges, width = np.linspace(0, np.pi, N_SECTORS + 1, retstep=True)
    weights = np.column_stack([np.cos(edges), np.sin(edges), np.full_like(edges, 3)])
    terms = np.array([parallel, orthogonal, errors]).take(order, axis=1)
    step_bounds = [
        (weights @ terms[:, start : start + step_size]).max(axis=1)
        for start in range(0, len(order), step_size)
    ]
    edge_bounds = np.maximum.accumulate(step_bounds[::-1])[::-1].T
    # A query is a non-negative combination of its sector's two edges, so the same combination of their bounds applies.
    sector = (angles // width).astype("int64").clip(max=N_SECTORS - 1)
    lower_coef, upper_coef = np.sin(
        [edges[sector + 1] - angles, angles - edges[sector]]
    )[:, :, None].clip(min=0) / np.sin(width)
    return Sweep(
        order, lower_coef * edge_bounds[sector] + upper_coef * edge_bounds[sector + 1]
    )
