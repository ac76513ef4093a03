"""Whole jobs: empty results, reports beside the outputs, and what they refuse."""

from __future__ import annotations

import pytest

from shelfrank.config import RecommenderConfig
from shelfrank.operators.model import FactorModel, factor_blocks, fit_als
from shelfrank.plans import jobs
from shelfrank.sources import model_store
from shelfrank.sources.snapshot import read_snapshot

REVIEWS = "reviewer_id string, asin string, overall double"


def test_missing_columns_are_named(spark):
    with pytest.raises(ValueError, match="product_id, rating"):
        jobs.prepare_ratings(spark.createDataFrame([("1",)], "user_id string"))


def test_line_break_is_no_part_of_a_number(spark):
    raw = spark.createDataFrame([("12\n", "1", "4"), ("1", "1", "4\n"), ("1", "1", "4")], "user_id string, product_id string, rating string")
    done = jobs.prepare_ratings(raw)
    assert (done.n_read, done.n_valid, done.n_pairs) == (3, 1, 1)


def test_end_to_end_reports_and_publishes(spark, scratch):
    rows = [(f"U{u}", f"P{p}", float(1 + (u * p) % 5)) for u in range(12) for p in range(9) if (u + p) % 4]
    docs, metrics, version = jobs.run_end_to_end(
        spark.createDataFrame(rows, REVIEWS), f"{scratch}/run", RecommenderConfig(max_iter=3)
    )
    report = spark.read.json(f"{scratch}/run/training/metrics").first()
    assert report["rmse"] == metrics.first()["rmse"] and report["n_train"] + report["n_test"] == len(rows)
    seen = {(int(u[1:]), int(p[1:])) for u, p, _ in rows}
    # Codes follow the order of the keys as text.
    users, products = sorted({u for u, _, _ in rows}), sorted({p for _, p, _ in rows})
    served = read_snapshot(spark, f"{scratch}/run/served").collect()
    assert len(served) == docs.count() == 12
    for r in served:
        for e in r["recommendations"]:
            assert (int(users[r["user_id"]][1:]), int(products[e["product_id"]][1:])) not in seen

    matrix = spark.createDataFrame([(0, 0, 5.0), (1, 1, 4.0)], "user_id int, product_id int, rating float")
    model = model_store.load_model(spark, f"{scratch}/run/training/model")
    _, n, _ = jobs.refresh_recommendations(matrix, model, f"{scratch}/refresh")
    assert n == spark.read.json(f"{scratch}/refresh/report").first()["n_written"] == 2


def test_either_model_layout_replaces_the_other(spark, scratch):
    matrix = spark.createDataFrame([(u, p, float(u + p)) for u in range(4) for p in range(4)], "user_id int, product_id int, rating float")
    trained, path = fit_als(matrix, rank=2, max_iter=2), f"{scratch}/model"
    tables = FactorModel(*(spark.createDataFrame([(7, [1.0])], "id long, features array<float>") for _ in range(2)), 1)
    for model, users in ((trained, 4), (tables, 1), (trained, 4)):
        model_store.save_model(model, path)
        loaded = model_store.load_model(spark, path)
        assert loaded.user_factors.count() == users and loaded.rank == (2 if users == 4 else 1)


def test_factor_blocks_follow_the_ratings():
    assert factor_blocks(0) == factor_blocks(600_000) == 10
    assert 1_000 < factor_blocks(10**11) < 2_000
