"""Round trips through the external file formats and the model store."""

from __future__ import annotations

import glob
import json
import os

from shelfrank.operators.model import FactorModel
from shelfrank.sources import model_store

DOCS = "user_id bigint, recommendations array<struct<product_id:int,score:double>>"


def _docs(spark):
    return spark.createDataFrame(
        [(3, []), (1, [(20, 3.0), (30, None)]), (2, [(30, 2.0312)])], DOCS
    )


def test_model_store_is_bit_exact_and_can_be_switched_off(spark, scratch):
    factors = "id bigint, features array<float>"
    users = spark.createDataFrame([(1, [0.1, 1e-30]), (2, [3.4028235e38, 0.0])], factors)
    items = spark.createDataFrame([(7, [0.3333333, 2.0])], factors)
    model = FactorModel(users, items, 2)
    path = f"{scratch}/model"
    assert model_store.save_model(model, path)
    assert model_store.save_model(model, path)  # overwrites
    loaded = model_store.load_model(spark, path)
    assert loaded.rank == 2
    assert loaded.user_factors.exceptAll(users).count() == 0
    assert loaded.item_factors.exceptAll(items).count() == 0
    assert not model_store.save_model(model, f"{scratch}/off", enabled=False)
    assert not os.path.exists(f"{scratch}/off")


def test_trained_model_round_trips_in_the_native_layout(spark, scratch):
    from shelfrank.operators.model import fit_als

    ratings = spark.createDataFrame(
        [(u, p, float(1 + (u + p) % 5)) for u in range(20) for p in range(10)],
        "user_id int, product_id int, rating float",
    )
    als = fit_als(ratings, rank=3, max_iter=3)
    path = f"{scratch}/als"
    assert model_store.save_model(als, path)
    loaded = model_store.load_model(spark, path)
    assert loaded.rank == 3
    original = FactorModel.from_als(als)
    assert loaded.user_factors.exceptAll(original.user_factors).count() == 0
    assert loaded.item_factors.exceptAll(original.item_factors).count() == 0
