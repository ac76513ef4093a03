"""Preparation of the ratings feed and of raw reviews, on small hand-built inputs."""

from __future__ import annotations

import os

import pytest

from shelfrank.operators import prepare as prep
from shelfrank.plans import jobs
from tests.conftest import assert_same_rows

# A dirty ratings file: padded and reordered headers, a dotted extra column,
# malformed ids, out-of-range ids, empty and non-finite ratings.
DIRTY_CSV = """rating, user_id ,product_id,extra.col
5,1,101,x
3, 1 ,101,x
4,1,203,x
2,abc,101,x
2,1.9,101,x
2,2147483648,101,x
,2,101,x
NaN,2,203,x
Infinity,2,305,x
-1,2,101,x
"""


def _write(scratch: str, name: str, text: str) -> str:
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_coerce_reasons(spark):
    raw = spark.createDataFrame(
        [("1", "2", "5"), ("x", "2", "5"), ("1", "", "5"), ("1", "2", "NaN"), ("x", "y", "z")],
        "user_id string, product_id string, rating string",
    )
    reasons = [r["reason"] for r in prep.coerce_ratings(raw).collect()]
    assert reasons == [None, "bad_user_id", "bad_product_id", "bad_rating", "bad_user_id"]


def test_average_pairs_counts_every_repeat(spark):
    raw = spark.createDataFrame(
        [("1", "9", "5"), ("1", "9", "5"), ("1", "9", "2"), (" 001", "9", "4")],
        "user_id string, product_id string, rating string",
    )
    rows = prep.rating_matrix(raw).collect()
    assert [(r.user_id, r.product_id, r.rating) for r in rows] == [(1, 9, 4.0)]


def test_support_filter_is_one_pass_users_first(spark):
    triples = spark.createDataFrame(
        [("1", "a", 1.0), ("1", "b", 1.0), ("2", "a", 1.0), ("2", "c", 1.0), ("3", "b", 1.0)],
        "reviewer_id string, asin string, overall double",
    )
    kept = prep.support_filter(triples, min_user=2, min_product=2)
    assert sorted((r.reviewer_id, r.asin) for r in kept.collect()) == [("1", "a"), ("2", "a")]


def test_codes_are_dense_and_ordered_across_partitions(spark):
    keys = spark.createDataFrame([(f"K{i:05d}",) for i in range(3000)] + [("K00007",)] * 50, "key string")
    from shelfrank.operators.ordering import dense_codes

    coded = dense_codes(keys, "key", n_partitions=7).collect()
    pairs = sorted((r.key, r.code) for r in coded)
    assert [c for _, c in pairs] == list(range(3000))


def test_prepare_reviews_job_writes_outputs(spark, scratch, sf001):
    from shelfrank.sources import tables

    prepared = jobs.prepare_reviews(tables.reviews(spark, sf001), scratch)
    assert prepared.columns == "user_id,product_id,rating"
    assert prepared.n_rows == prepared.interactions.count()
    summary = spark.read.text(prepared.summary_path).collect()
    assert [r.value.split(": ")[0] for r in summary] == ["users", "products", "interactions", "mean_rating"]
    assert spark.read.parquet(prepared.user_codes_path).count() > 0


def test_concat_batches_aligns_by_name(spark):
    a = spark.createDataFrame([("1", "x")], "user_id string, asin string")
    b = spark.createDataFrame([("y", "2", 4.0)], "asin string, user_id string, overall double")
    rows = prep.concat_batches([a, b]).collect()
    assert [tuple(r) for r in rows] == [("1", "x", None), ("2", "y", 4.0)]
    with pytest.raises(ValueError):
        prep.concat_batches([])


def test_run_recommender_from_a_ratings_file(spark, scratch):
    from shelfrank.config import RecommenderConfig

    # Small made-up ratings file: 30 users x 12 products, a few pairs left unrated.
    lines = ["user_id,product_id,rating"] + [
        f"{u},{p},{1 + (u * p) % 5}" for u in range(30) for p in range(12) if (u + p) % 4
    ]
    path = _write(scratch, "ratings.csv", "\n".join(lines) + "\n")
    run = jobs.run_recommender(spark, path, f"{scratch}/out", RecommenderConfig(max_iter=5, save_model=False))
    assert run.n_written == 30 and run.model_path is None
    docs = run.documents.collect()
    assert all(len(d.recommendations) == 3 for d in docs)
