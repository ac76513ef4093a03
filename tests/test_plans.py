"""Physical plans: filters and column pruning reach the scans, no per-row Python."""

from __future__ import annotations

from shelfrank.operators import serving
from shelfrank.plans import ratings_queries as rq
from shelfrank.plans import review_queries as vq
from shelfrank.sources import snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_pushes_its_filter(spark, scratch):
    docs = spark.createDataFrame(
        [(u, [(u + 1, 1.0)]) for u in range(200)] + [(500, [])],
        "user_id bigint, recommendations array<struct<product_id:int,score:double>>",
    )
    snapshot.publish_snapshot(docs, f"{scratch}/served")
    served = snapshot.read_snapshot(spark, f"{scratch}/served")
    hit = serving.user_document(served, 42)
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,42)]" in _plan(hit)
    assert [(r.user_id, r.recommendations) for r in hit.collect()] == [(42, [(43, 1.0)])]
    assert serving.user_document(served, 500).first().recommendations == []
    assert serving.user_document(served, 9999).count() == 0


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(rq.prepare_ratings(spark, sf001))
    assert "ReadSchema: struct<user_id:string,product_id:string,rating:string>" in plan
    plan = _plan(vq.approx_top_products(spark, sf001))
    assert "ReadSchema: struct<asin:string>" in plan
    assert "PushedFilters: [IsNotNull(asin)]" in plan


def test_scoring_uses_batched_python_only(spark, sf001):
    plan = _plan(rq.recommend_unseen(spark, sf001))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
