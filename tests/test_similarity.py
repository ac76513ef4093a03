"""Similar products against comparing all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from shelfrank.operators.similarity import _score_blocks, rated_together, similar_products


@pytest.mark.parametrize("block_rows", [None, 7, 1])
def test_equals_all_pairs(spark, block_rows):
    rng = np.random.default_rng(6)
    vectors = {k: rng.normal(size=3).round(3) for k in range(40)} | {100: np.zeros(3), 101: np.array([1.0, 2, 3]), 102: np.array([2.0, 4, 6])}
    df = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], "id bigint, features array<double>")
    got = {}
    for r in similar_products(df, 5, block_rows).collect():
        got.setdefault(r["product_id"], {})[r["rank"]] = (r["similar_id"], r["similarity"])
    unit = {k: v / np.linalg.norm(v) for k, v in vectors.items() if v.any()}
    assert got.keys() == unit.keys()
    for k, v in unit.items():
        best = sorted(((-float(v @ w), other) for other, w in unit.items() if other != k))[:5]
        assert np.allclose([got[k][rank][1] for rank in range(1, 6)], [-s for s, _ in best])
        assert len({other for other, _ in got[k].values()} - {k}) == 5
    assert got[101][1][0] == 102 and got[102][1][0] == 101


def test_few_products(spark):
    one = spark.createDataFrame([(1, [1.0]), (2, [0.0])], "id bigint, features array<double>")
    assert similar_products(one).count() == 0
    assert similar_products(one.limit(0)).count() == 0
    with pytest.raises(ValueError):
        similar_products(one, 0)


@pytest.mark.parametrize("long_history,block_rows", [(1_000, None), (12, None), (12, 7), (1, 5)])
def test_rated_together_equals_all_pairs(spark, long_history, block_rows):
    rng = np.random.default_rng(8)
    # Histories of very different lengths, many ties, repeated rows and rows without a product.
    rated = {(u, int(p)) for u in range(30) for p in rng.choice(40, size=3 + u, replace=False)} | {(99, p) for p in range(40)}
    rows = [*rated, *list(rated)[:20], (1, None)]
    df = spark.createDataFrame(rows, "user_id int, product_id int")
    raters = {p: {u for u, q in rated if q == p} for p in range(40)}
    expected = []
    for p, mine in raters.items():
        both = {q: len(mine & other) for q, other in raters.items() if q != p and len(mine & other) >= 5}
        best = sorted((-n / len(mine | raters[q]), q, n) for q, n in both.items())[:5]
        expected += [(p, k + 1, q, n, -share) for k, (share, q, n) in enumerate(best)]
    got = rated_together(df, long_history=long_history, block_rows=block_rows).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert rated_together(df.limit(0)).count() == 0


def test_memory_of_two_blocks_stays_small():
    rng = np.random.default_rng(5)
    n = 4_000
    group = pd.DataFrame(
        {"i": 0, "j": 1, "side": np.repeat([0, 1], n), "product_id": np.arange(2 * n), "unit": list(rng.random((2 * n, 10)))}
    )
    tracemalloc.start()
    try:
        found = _score_blocks(group, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(found["product_id"]) == set(range(2 * n))
    assert peak < 150_000_000
