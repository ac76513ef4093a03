"""Top-N scoring, nesting and document shaping on fixed factors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from shelfrank.operators.approximate import _top_k_block_pruned
from shelfrank.operators.scoring import top_k_products

FACTORS = "id bigint, features array<float>"


def _fixed(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], FACTORS)
    items = spark.createDataFrame(
        [(10, [4.0, 1.0]), (20, [3.0, 2.0]), (30, [3.0, 2.0]), (40, [2.03125, 5.0])], FACTORS
    )
    matrix = spark.createDataFrame(
        [(1, 10, 5.0), (2, 10, 1.0), (2, 20, 1.0), (2, 40, 1.0), (3, 10, 1.0), (3, 20, 1.0), (3, 30, 1.0), (3, 40, 1.0)],
        "user_id int, product_id int, rating float",
    )
    return users, items, matrix


def _brute_force(user_rows, item_rows, seen, k):
    out = []
    for uid, uf in user_rows:
        scored = []
        for pid, pf in item_rows:
            if (uid, pid) in seen:
                continue
            s = np.float32(np.dot(np.asarray(uf, dtype=np.float64), np.asarray(pf, dtype=np.float64)))
            scored.append((-float(s), pid))
        scored.sort()
        out += [(uid, r + 1, pid, -ns) for r, (ns, pid) in enumerate(scored[:k])]
    return sorted(out)


def test_blocked_scoring_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    # Integer-valued factors make many exact score ties across blocks.
    user_rows = [(u, rng.integers(0, 3, size=4).astype(float).tolist()) for u in range(300)]
    item_rows = [(p, rng.integers(0, 3, size=4).astype(float).tolist()) for p in range(1000, 1130)]
    seen = {(u, p) for u in range(300) for p in range(1000, 1130) if (u * 7 + p) % 5 == 0}
    seen |= {(0, p) for p in range(1000, 1127)}  # one user has seen almost everything
    users = spark.createDataFrame(user_rows, FACTORS)
    items = spark.createDataFrame(item_rows, FACTORS)
    seen_df = spark.createDataFrame(sorted(seen), "user_id int, product_id int")
    expected = _brute_force(user_rows, item_rows, seen, 5)
    got = top_k_products(users, items, 5, seen=seen_df, max_user_block=40, max_item_block=32)
    assert sorted(tuple(r) for r in got.collect()) == expected
    pruned = top_k_products(
        users, items, 5, seen=seen_df, max_user_block=40, max_item_block=32, block_scorer=_top_k_block_pruned
    )
    assert sorted(tuple(r) for r in pruned.collect()) == expected


def test_empty_inputs(spark):
    users = spark.createDataFrame([], FACTORS)
    items = spark.createDataFrame([(1, [1.0])], FACTORS)
    assert top_k_products(users, items, 5).count() == 0


def test_block_plan_bounds_and_balance():
    from shelfrank.operators.scoring import MAX_GROUP_CELLS, plan_blocks

    assert plan_blocks(5000, 1500, 8, 2_000_000, 2_000_000) == (8, 1)
    n_ub, n_ib = plan_blocks(300, 130, 8, 40, 32)
    assert n_ub >= 8 and n_ib >= 5  # memory bounds win over everything else
    users, items = 58_000_000, 15_000_000
    n_ub, n_ib = plan_blocks(users, items, 8000, 2_000_000, 2_000_000)
    assert users * items / (n_ub * n_ib) <= MAX_GROUP_CELLS * 1.01
    balanced = users * n_ib + items * n_ub
    assert balanced < users * (2 * n_ib) + items * (n_ub / 2)
    assert balanced < users * (n_ib / 2) + items * (2 * n_ub)


def _stream(users, items, seen, rows=100):
    """Products, then each user before their seen products, as blocks get them."""
    table = [(None, p, f) for p, f in items]
    for u, f in users:
        table += [(u, None, f), *((u, p, None) for p in sorted(seen.get(u, ())))]
    names = ["user_id", "product_id", "features"]
    types = [pa.int32(), pa.int32(), pa.list_(pa.float32())]
    columns = [pa.array(c, t) for c, t in zip(zip(*table), types)]
    yield from pa.Table.from_arrays(columns, names).to_batches(max_chunksize=rows)


def test_long_lists_leave_a_block_before_all_users_arrived(monkeypatch):
    from shelfrank.functions import top_products
    from shelfrank.operators import scoring

    monkeypatch.setattr(scoring, "_USERS_HELD", 50)
    monkeypatch.setattr(top_products, "_ROWS", 2_000)
    rng = np.random.default_rng(3)
    users = [(u, rng.integers(-2, 3, size=4).astype(float).tolist()) for u in range(400)]
    items = [(p, rng.integers(-2, 3, size=4).astype(float).tolist()) for p in range(150)]
    # One user's seen products go on over several batches.
    seen = {u: set(range(u % 7)) for u in range(400)} | {200: set(range(149))}
    taken = []
    batches = scoring._top_k_block((taken.append(1) or b for b in _stream(users, items, seen, rows=40)), k=140)
    first = next(batches)
    assert len(taken) < 20
    found = [first, *batches]
    assert max(map(len, found)) <= 2_000
    expected = _brute_force(users, items, {(u, p) for u, ps in seen.items() for p in ps}, 140)
    assert sorted(tuple(r.values()) for b in found for r in b.to_pylist()) == expected


class _Counted:
    """Features of products that count how many of them are read."""

    def __init__(self, features):
        self.features, self.read = features, 0

    def __getitem__(self, part):
        self.read += len(self.features[part])
        return self.features[part]


def test_users_look_at_a_small_share_of_a_large_catalog():
    from shelfrank.functions.top_products import Catalog

    rng = np.random.default_rng(9)
    features, users = rng.random((200_000, 6)).astype(np.float32), rng.random((3, 6)).astype(np.float32)
    catalog = Catalog(np.arange(200_000, dtype=np.int32), features)
    catalog.features = counted = _Counted(catalog.features)
    none = np.zeros(0, np.int64)
    for u in range(3):
        (_, _, found, _), = catalog.best(users[u : u + 1], (none, none), 5)
        scores = (features.astype(np.float64) @ users[u].astype(np.float64)).astype(np.float32)
        assert found.tolist() == np.lexsort((np.arange(200_000), -scores))[:5].tolist()
    assert counted.read < 3 * 200_000 / 10


def test_users_skip_short_products_of_many_features():
    from shelfrank.functions.top_products import Catalog

    rng = np.random.default_rng(12)
    # Features of a trained model: many, much alike on average, with few long products.
    features, users = (rng.gamma(3, 0.2, (n, 10)).astype(np.float32) for n in (100_000, 40))
    catalog = Catalog(np.arange(100_000, dtype=np.int32), features)
    catalog.features = counted = _Counted(catalog.features)
    none = np.zeros(0, np.int64)
    for u in range(40):
        (_, _, found, _), = catalog.best(users[u : u + 1], (none, none), 5)
        scores = (features.astype(np.float64) @ users[u].astype(np.float64)).astype(np.float32)
        assert found.tolist() == np.lexsort((np.arange(100_000), -scores))[:5].tolist()
    assert counted.read < 40 * 100_000 / 10


def test_pruned_lists_leave_a_block_before_all_users_arrived(monkeypatch):
    from shelfrank.operators import scoring

    monkeypatch.setattr(scoring, "_USERS_HELD", 50)
    rng = np.random.default_rng(4)
    users = [(u, rng.random(4).astype(np.float32).tolist()) for u in range(400)]
    items = [(p, rng.random(4).astype(np.float32).tolist()) for p in range(600)]
    taken = []
    batches = _top_k_block_pruned((taken.append(1) or b for b in _stream(users, items, {}, rows=40)), k=5)
    first = next(batches)
    assert len(taken) < 20
    assert sorted(tuple(r.values()) for b in [first, *batches] for r in b.to_pylist()) == _brute_force(users, items, set(), 5)
