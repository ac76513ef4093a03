"""Serving queries over small hand-built document tables."""

from __future__ import annotations

import pytest

from shelfrank.operators import serving
from shelfrank.sources import snapshot

DOC = "_id string, user_id bigint, recommendations array<struct<product_id:int,score:double>>, generated_at string"


def _docs(spark):
    return spark.createDataFrame(
        [
            ("a1", 1, [(20, 3.0), (30, 3.0), (40, 2.0312)], "2014-09-30"),
            ("a2", 2, [(30, 2.0)], None),
            ("a3", 3, [], None),
        ],
        DOC,
    )


def test_lookup_list_and_stats(spark):
    docs = _docs(spark)
    requests = spark.createDataFrame(
        [(1, "/recommendations/{user_id}", " 3 ", None), (2, "/recommendations/{user_id}", "9", None),
         (3, "/recommendations/{user_id}", "abc", None), (1, "/recommendations/{user_id}", " 3 ", None)],
        "request_id bigint, route string, user_id string, limit_param int",
    )
    rows = serving.lookup_user(requests, docs).collect()
    assert [(r.request_id, r.user_id, r.recommendations) for r in rows] == [(1, 3, [])]
    assert [r.user_id for r in serving.list_recommendations(docs, 2).orderBy("position").collect()] == [1, 2]
    assert serving.list_recommendations(docs, 0).count() == 3
    with pytest.raises(ValueError):
        serving.list_recommendations(docs, -1)
    stats = serving.recommendation_stats(docs).first()
    assert (stats.total_users, stats.avg_score_sample) == (3, 2.51)
    assert serving.recommendation_stats(docs, sample=1).first().avg_score_sample == 2.68
    empty = serving.recommendation_stats(docs.where("false")).first()
    assert (empty.total_users, empty.avg_score_sample) == (0, 0.0)


def test_answer_requests_outcomes(spark):
    docs = _docs(spark).unionByName(
        spark.createDataFrame([("a0", 2, None, None)], DOC)  # user 2 stored twice; the first has no list
    )
    requests = spark.createDataFrame(
        [
            (1, "/recommendations/{user_id}", "2", None),
            (2, "/recommendations/{user_id}", "77", None),
            (3, "/recommendations/{user_id}", "1e3", None),
            (4, "/recommendations", None, None),
            (5, "/recommendations", None, 0),
            (6, "/recommendations", None, 2),
            (7, "/recommendations", None, -4),
            (8, "/recommendations/stats", None, None),
            (8, "/recommendations/stats", None, None),
        ],
        "request_id bigint, route string, user_id string, limit_param int",
    )
    got = {r.request_id: (r.status, r.n_documents, r.n_entries) for r in serving.answer_requests(requests, docs).collect()}
    assert got == {
        1: ("ok", 1, 0),
        2: ("not_found", 0, 0),
        3: ("invalid", None, None),
        4: ("ok", 4, 4),
        5: ("ok", 4, 4),
        6: ("ok", 2, 3),
        7: ("invalid", None, None),
        8: ("ok", 4, 4),
    }


def test_audit_counts_each_rule(spark):
    docs = spark.createDataFrame(
        [
            ("a", 1, [(1, 3.0), (2, None), (3, 4.0)], None),
            ("b", 1, None, None),
            ("c", 2, [], None),
            ("d", 3, [(5, 2.0), (5, 1.0)], None),
        ],
        DOC,
    )
    seen = spark.createDataFrame([(1, 2), (3, 5)], "user_id int, product_id int")
    items = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [1.0])], "id bigint, features array<float>")
    got = {r.rule: r.n_violations for r in serving.audit_recommendations(docs, seen, items).collect()}
    assert got == {
        "duplicate_user": 1,
        "null_list": 1,
        "empty_list": 1,
        "null_score": 1,
        "unsorted_list": 1,
        "repeated_product": 1,
        "seen_product": 3,
        "unknown_product": 2,
    }


def test_entries_ranking_and_reach(spark):
    docs = spark.createDataFrame([("a", 1, [(7, None), (5, 2.0), (6, 2.0), (5, 2.0)], None)], DOC)
    ranked = [(r.product_id, r.rank) for r in serving.rank_entries(docs).orderBy("rank").collect()]
    assert ranked == [(5, 1), (5, 2), (6, 3), (7, 4)]
    reach = {r.product_id: (r.n_users, r.n_entries, r.best_position) for r in serving.product_reach(docs).collect()}
    assert reach == {5: (1, 2, 2), 6: (1, 1, 3), 7: (1, 1, 1)}
    hits = serving.lookup_product(docs, 5).collect()
    assert sorted(r.position for r in hits) == [2, 4]


def test_publish_keeps_latest_and_switches_versions(spark, scratch):
    docs = _docs(spark).unionByName(spark.createDataFrame([("a9", 1, [(99, 1.0)], None)], DOC))
    dups = serving.find_duplicate_documents(docs).collect()
    assert [(r.user_id, r.doc_ids, r.kept_id) for r in dups] == [(1, ["a1", "a9"], "a9")]
    latest = serving.latest_documents(docs).select("user_id", serving.conformed_entries().alias("recommendations"))
    with pytest.raises(ValueError):
        snapshot.publish_snapshot(docs.select("user_id", "recommendations"), f"{scratch}/served")
    first = snapshot.publish_snapshot(latest, f"{scratch}/served")
    served = {r.user_id: r.recommendations for r in snapshot.read_snapshot(spark, f"{scratch}/served").collect()}
    assert served[1] == [(99, 1.0)] and served[3] == []
    second = snapshot.publish_snapshot(latest.where("user_id < 3"), f"{scratch}/served")
    assert first != second
    assert snapshot.read_snapshot(spark, f"{scratch}/served").count() == 2
    assert serving.superseded_documents(docs).select("_id").collect()[0]._id == "a1"


def test_popular_fallback_for_cold_users(spark):
    docs = _docs(spark)
    requests = spark.createDataFrame(
        [(1, "/recommendations/{user_id}", "8"), (2, "/recommendations/{user_id}", "1"), (3, "/recommendations/{user_id}", "8")],
        "request_id bigint, route string, user_id string",
    )
    matrix = spark.createDataFrame(
        [(1, 5, 1.0), (2, 5, 1.0), (1, 6, 1.0), (3, 7, 2.0), (4, 7, 2.0), (5, 8, 1.0)],
        "user_id int, product_id int, rating float",
    )
    rows = serving.popular_fallback(requests, docs, matrix, top_n=2).orderBy("rank").collect()
    assert [(r.user_id, r.rank, r.product_id, r.n_raters) for r in rows] == [(8, 1, 5, 2), (8, 2, 7, 2)]


def test_prefixes_follow_user_order(spark):
    docs = _docs(spark).unionByName(
        spark.createDataFrame([(f"b{i}", 10 + i, [(1, 1.0)], None) for i in range(20)], DOC)
    )
    expected = [r.user_id for r in docs.orderBy("user_id", "_id").collect()]
    for limit in (3, 15, 0):
        got = serving.list_recommendations(docs, limit).orderBy("position").collect()
        assert [r.user_id for r in got] == expected[: limit or None]
        assert [r.position for r in got] == list(range(1, len(got) + 1))


def test_null_lists_count_no_entries_in_any_mode(spark):
    docs = spark.createDataFrame([("a", 1, None, None), ("b", 2, [(1, 2.0)], None)], DOC)
    requests = spark.createDataFrame(
        [(1, serving.LOOKUP_ROUTE, "1", None), (2, serving.LISTING_ROUTE, None, 0)],
        "request_id bigint, route string, user_id string, limit_param int",
    )
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert serving.recommendation_stats(docs).first()["avg_score_sample"] == 2.0
            entries = {r.request_id: r.n_entries for r in serving.answer_requests(requests, docs).collect()}
            assert entries == {1: 0, 2: 1}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
