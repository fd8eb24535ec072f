"""Brute-force NumPy reference implementations of the library's algorithms, for small inputs."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from shelfrank.model import ALSParams

Vectors = dict[int, np.ndarray]
Triples = list[tuple[int, int, int]]


def collect_vectors(df: DataFrame, key: str = "id") -> Vectors:
    rows = df.select(key, "features").toArrow().to_pylist()
    return {row[key]: np.array(row["features"]) for row in rows}


def als_half_step(triples: Triples, fixed: Vectors, params: ALSParams) -> Vectors:
    """Solve for the factors of the first id in each triple, holding the factors of the second ids fixed."""
    fixed_matrix = np.array(list(fixed.values()))
    gramian = fixed_matrix.T @ fixed_matrix
    ratings_by_id = defaultdict(list)
    for dst_id, src_id, rating in triples:
        ratings_by_id[dst_id].append((fixed[src_id], rating))
    factors = {}
    for dst_id, pairs in ratings_by_id.items():
        lhs = gramian + sum(params.alpha * abs(r) * np.outer(y, y) for y, r in pairs)
        rhs_terms = [(1 + params.alpha * r) * y for y, r in pairs if r > 0]
        ridge = params.reg * len(rhs_terms) * np.eye(len(gramian))
        factors[dst_id] = (
            np.linalg.solve(lhs + ridge, sum(rhs_terms))
            if rhs_terms
            else np.zeros(len(gramian))
        )
    return factors


def transpose_triples(triples: Triples) -> Triples:
    return [(book, user, rating) for user, book, rating in triples]


def run_als(
    triples: Triples, users: Vectors, params: ALSParams, iterations: int
) -> tuple[Vectors, Vectors]:
    users = {user: users[user] for user, _, _ in triples}
    for _ in range(iterations):
        books = als_half_step(transpose_triples(triples), users, params)
        users = als_half_step(triples, books, params)
    return users, books


def compute_loss(
    triples: Triples, users: Vectors, books: Vectors, params: ALSParams
) -> float:
    total = (
        (np.array(list(users.values())) @ np.array(list(books.values())).T) ** 2
    ).sum()
    for user, book, rating in triples:
        x, y = users[user], books[book]
        total += (1 + params.alpha * abs(rating)) * ((rating > 0) - x @ y) ** 2 - (
            x @ y
        ) ** 2
        total += params.reg * (x @ x + y @ y) * (rating > 0)
    return total


def top_k(
    queries: Vectors,
    candidates: Vectors,
    k: int,
    metric: str = "dot",
    barred=frozenset(),
) -> dict:
    """Return the ids and scores of the top-k candidates for each query, excluding ``barred`` pairs."""
    if metric == "cosine":
        queries, candidates = (
            {key: v for key, v in side.items() if v.any()}
            for side in (queries, candidates)
        )
    ids = list(candidates)
    vectors = np.array(list(candidates.values()))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    results = {}
    for query_id, query in queries.items():
        scores = (vectors * query).sum(axis=1)
        if metric == "cosine":
            scores = scores / (np.sqrt(query @ query) * norms)
        ranked = sorted(
            (-score, item_id)
            for score, item_id in zip(scores.tolist(), ids)
            if (query_id, item_id) not in barred
        )
        results[query_id] = [item_id for _, item_id in ranked[:k]], [
            -score for score, _ in ranked[:k]
        ]
    return results


def assert_same_vectors(actual: Vectors, expected: Vectors, tolerance: float) -> None:
    """Assert that the ids match and each vector's relative L2 error is within ``tolerance``."""
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert np.linalg.norm(actual[key] - vector) <= tolerance * np.linalg.norm(
            vector
        ), key
