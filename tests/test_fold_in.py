"""Factors of new users and products against searching all sets of free elements."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from shelfrank.operators import fold_in

RANK = 4


def by_search(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The best non-negative solution among those of all subsets of elements."""
    best, least = np.zeros(len(b)), 0.0
    for chosen in product([False, True], repeat=len(b)):
        free, x = np.array(chosen), np.zeros(len(b))
        if free.any():
            x[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
        if (x >= 0).all() and x @ a @ x / 2 - b @ x < least:
            best, least = x, x @ a @ x / 2 - b @ x
    return best


@pytest.mark.parametrize("seed", range(4))
def test_solutions_match_search(seed):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(200, 7, RANK)) if seed % 2 else np.abs(rng.normal(size=(200, 7, RANK)))
    a = np.einsum("nij,nik->njk", v, v) + 0.1 * np.eye(RANK)
    b = np.einsum("nij,ni->nj", v, rng.uniform(-5, 5, (200, 7)))
    assert np.allclose(fold_in.nonnegative_solutions(a, b), [by_search(x, y) for x, y in zip(a, b)], atol=1e-9)
    assert fold_in.nonnegative_solutions(np.zeros((0, RANK, RANK)), np.zeros((0, RANK))).shape == (0, RANK)


@pytest.fixture(scope="module")
def tables(spark):
    """Users 1-8 and products 1-12 known to the model; user 20 rated only an unknown product, user 21 and 22 known ones."""
    rng = np.random.default_rng(1)
    users = {k: np.round(np.abs(rng.normal(size=RANK)), 3) for k in range(1, 9)}
    items = {k: np.round(np.abs(rng.normal(size=RANK)), 3) for k in range(1, 13)}
    ratings = {(u, p): float(rng.integers(1, 6)) for u in (1, 2, 3, 21, 22) for p in (*range(1, 9, u % 3 + 1), 50)} | {(20, 51): 5.0, (21, 99): 1.0}
    factors = lambda side: spark.createDataFrame([(k, v.tolist()) for k, v in side.items()], "id bigint, features array<float>")
    matrix = spark.createDataFrame([(*pair, r) for pair, r in ratings.items()], "user_id int, product_id int, rating float")
    return users, items, ratings, matrix, factors(users), factors(items)


def expected(newcomers, others, rated, candidates):
    """Best five candidates of each newcomer, scored with factors found by search."""
    out = {}
    for one in newcomers:
        known = [(others[o], r) for o, r in rated(one) if o in others]
        if known:
            v = np.array([f for f, _ in known])
            out[one] = by_search(v.T @ v + 0.1 * len(v) * np.eye(RANK), v.T @ np.array([r for _, r in known]))
    return out, candidates


def test_new_users_get_lists(tables):
    _, items, ratings, matrix, users_df, items_df = tables
    factors, _ = expected([20, 21, 22], items, lambda u: [(p, r) for (x, p), r in ratings.items() if x == u], None)
    got = {}
    for row in fold_in.recommend_new_users(matrix, users_df, items_df, RANK).collect():
        got.setdefault(row["user_id"], {})[row["rank"]] = (row["product_id"], row["score"])
    assert got.keys() == factors.keys() == {21, 22}
    for user, x in factors.items():
        best = sorted((-float(v @ x), p) for p, v in items.items() if (user, p) not in ratings)[:5]
        assert [got[user][k + 1][0] for k in range(len(best))] == [p for _, p in best]
        assert np.allclose([got[user][k + 1][1] for k in range(len(best))], [-s for s, _ in best], rtol=1e-4)


def test_known_users_get_new_products(tables):
    users, _, ratings, matrix, users_df, items_df = tables
    factors, _ = expected([50, 51, 99], users, lambda p: [(u, r) for (u, x), r in ratings.items() if x == p], None)
    assert factors.keys() == {50}
    got = {r["user_id"]: (r["rank"], r["product_id"], r["score"]) for r in fold_in.recommend_new_products(matrix, users_df, items_df, RANK).collect()}
    assert got.keys() == {u for u in users if (u, 50) not in ratings}
    for user, (rank, found, score) in got.items():
        assert (rank, found) == (1, 50) and np.isclose(score, users[user] @ factors[50], rtol=1e-4)
