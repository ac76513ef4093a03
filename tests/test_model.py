"""Prediction, error, hashed splits and ALS training."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfrank.config import RecommenderConfig
from shelfrank.operators import model as model_ops
from tests.conftest import duck

FACTORS = "id bigint, features array<float>"


def _fixed_model(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], FACTORS)
    items = spark.createDataFrame(
        [(10, [4.0, 1.0]), (20, [3.0, 2.0]), (30, [3.0, 2.0]), (40, [2.03125, 5.0])], FACTORS
    )
    return model_ops.FactorModel(users, items, 2)


def test_predict_drops_cold_pairs_and_rmse(spark):
    model = _fixed_model(spark)
    test = spark.createDataFrame(
        [(1, 10, 5.0), (2, 20, 4.0), (9, 10, 3.0)], "user_id int, product_id int, rating float"
    )
    preds = sorted((r.user_id, r.prediction) for r in model_ops.predict(test, model).collect())
    assert preds == [(1, 4.0), (2, 2.0)]
    row = model_ops.rmse(model_ops.predict(test, model)).first()
    assert math.isclose(row.rmse, math.sqrt(2.5)) and row.n_scored == 2
    only_cold = test.where("user_id = 9")
    row = model_ops.rmse(model_ops.predict(only_cold, model)).first()
    assert row.rmse is None and row.n_scored == 0


def test_hash_split_matches_reference_rule(spark, sf001):
    from shelfrank.plans.ratings_queries import SPLIT_RATINGS_SQL, split_ratings

    got = {(r.user_id, r.product_id): r.is_test for r in split_ratings(spark, sf001).collect()}
    ref = {(u, p): t for u, p, _, t in duck(sf001).execute(SPLIT_RATINGS_SQL).fetchall()}
    assert got == ref
    share = sum(got.values()) / len(got)
    assert abs(share - 0.2) < 0.03


def test_split_is_partitioning_independent(spark):
    pairs = spark.range(0, 5000).selectExpr("cast(id % 97 as int) as user_id", "cast(id as int) as product_id", "1.0f as rating")
    a = model_ops.split_ratings(pairs.repartition(3)).where("is_test").select("user_id", "product_id")
    b = model_ops.split_ratings(pairs.repartition(11)).where("is_test").select("user_id", "product_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_config_rejects_bad_values():
    with pytest.raises(ValueError):
        RecommenderConfig(top_n=0)
    with pytest.raises(ValueError):
        RecommenderConfig(test_ratio=1.0)


def _planted(spark, n_users=200, n_items=100, share=0.3, seed=3):
    """Ratings observed from seeded non-negative rank-2 factors (made up for the test)."""
    rng = np.random.default_rng(seed)
    u = rng.random((n_users, 2)) * 1.5
    v = rng.random((n_items, 2)) * 1.5
    rows = [
        (i, j, float(u[i] @ v[j]))
        for i in range(n_users)
        for j in range(n_items)
        if rng.random() < share
    ]
    return spark.createDataFrame(rows, "user_id int, product_id int, rating float")


def test_learning_on_planted_low_rank_data(spark):
    matrix = _planted(spark).persist()
    config = RecommenderConfig(rank=2, max_iter=10, reg_param=0.01)
    model, metrics = model_ops.evaluate_and_refit(matrix, config)
    row = metrics.first()
    assert row.n_train + row.n_test == matrix.count()
    assert 0 < row.n_scored <= row.n_test
    split = model_ops.split_ratings(matrix).persist()
    train_mean = split.where("not is_test").agg({"rating": "avg"}).first()[0]
    baseline = split.where("is_test").selectExpr(f"sqrt(avg(pow(rating - {train_mean}, 2)))").first()[0]
    assert row.rmse < 0.5 * baseline
    factors = model_ops.FactorModel.from_als(model)
    sizes = {len(r.features) for r in factors.user_factors.collect()}
    assert sizes == {2}
    assert min(min(r.features) for r in factors.item_factors.collect()) >= 0


def test_tune_shares_one_split(spark):
    matrix = _planted(spark, n_users=60, n_items=40, share=0.5)
    grid = [
        {"setting_id": 1, "rank": 2, "max_iter": 5, "reg_param": 0.01, "nonnegative": True},
        {"setting_id": 2, "rank": 4, "max_iter": 5, "reg_param": 0.1, "nonnegative": True},
    ]
    rows = model_ops.tune_als(matrix, grid, parallelism=2).collect()
    assert len({r.n_scored for r in rows}) == 1
    assert sum(r.is_best for r in rows) == 1
    best = min(rows, key=lambda r: (r.rmse, r.setting_id))
    assert [r.setting_id for r in rows if r.is_best] == [best.setting_id]


def test_random_split_option(spark):
    pairs = spark.range(0, 4000).selectExpr("cast(id % 50 as int) as user_id", "cast(id as int) as product_id")
    share = model_ops.split_ratings(pairs, 0.25, 7, method="random").where("is_test").count() / 4000
    assert abs(share - 0.25) < 0.05
    with pytest.raises(ValueError):
        model_ops.split_ratings(pairs, 0.25, 7, method="other")
