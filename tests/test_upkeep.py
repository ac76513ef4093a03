"""Partial refresh, common ratings, hit rates, the row cap and the bounded top list, on hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import prepare, profile, ranking_quality, serving
from shelfrank.operators.model import FactorModel
from shelfrank.operators.unify import link_reviews, unify_ratings
from shelfrank.plans import jobs
from shelfrank.sources import snapshot

DOCS = "user_id bigint, recommendations array<struct<product_id:int,score:double>>"


def test_second_refresh_changes_no_list(spark, scratch):
    """User 1 is up to date, 2 was listed a rated product, 3 has an empty list, 4 none, 5 isn't rated, 6 has no factors."""
    factors = "id bigint, features array<float>"
    model = FactorModel(
        spark.createDataFrame([(k, [1.0]) for k in range(1, 6)], factors), spark.createDataFrame([(p, [float(p)]) for p in (1, 2, 3)], factors), 1
    )
    stored = [(1, [(2, 0.5)]), (2, [(3, 9.0), (1, 8.0)]), (3, []), (5, None), (6, None)]
    seen = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 1), (4, 2), (4, 3), (6, 1)], "user_id int, product_id int")
    snapshot.publish_snapshot(spark.createDataFrame(stored, DOCS), scratch)
    docs, refreshed, kept = jobs.refresh_stale_documents(seen, model, scratch, 2)
    expected = {1: [(2, 0.5)], 2: [(3, 3.0), (2, 2.0)], 3: [(2, 2.0), (1, 1.0)], 4: [], 5: [], 6: []}
    lists = lambda df: {r["user_id"]: [tuple(e) for e in r["recommendations"]] for r in df.collect()}
    assert lists(docs) == lists(snapshot.read_snapshot(spark, scratch)) == expected
    assert (refreshed, kept) == (4, 2) and {r["user_id"] for r in docs.where("refreshed").collect()} == {2, 3, 4, 6}
    assert len(snapshot.committed_versions(spark, scratch)) == 2
    again, _, _ = jobs.refresh_stale_documents(seen, model, scratch, 2)
    assert lists(again) == lists(snapshot.read_snapshot(spark, scratch)) == expected


def test_lookups_leave_the_served_table_in_place(spark, scratch):
    """Requests of one hot user, of others, and of unknown users, against a table in buckets."""
    docs = spark.createDataFrame([(u, [(u + 1, 1.0)]) for u in range(300)], DOCS)
    snapshot.publish_snapshot(docs, scratch)
    snapshot.publish_snapshot(docs.where("user_id < 200"), scratch, buckets=4)
    served = snapshot.read_snapshot(spark, scratch)
    assert served.count() == 200
    requests = spark.createDataFrame([(k, 7 if k % 3 else k) for k in range(900)], "request_id bigint, user_id bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = serving.bulk_lookup(requests, served, rows_per_task=100)
        got = {r["request_id"]: r["recommendations"][0]["product_id"] for r in found.collect()}
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Final Plan ==")[-1].split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == {r["request_id"]: r["user_id"] + 1 for r in requests.collect() if r["user_id"] < 200}
    # The join reads its buckets as they are: no line between it and the scan shuffles.
    join = plan[plan.index("SortMergeJoin") :]
    scan = join[: join.index("Bucketed: true")].splitlines()
    assert "Exchange" not in "".join(scan[-4:])


def test_sources_weigh_each_row_the_same(spark):
    """Two reviewer keys of one user, an unknown key, and a pair that the feed repeats."""
    triples = spark.createDataFrame([("a", "x", 5.0), ("b", "x", 2.0), ("b", "y", 1.0), ("c", "x", 4.0), ("a", "z", 3.0)], "reviewer_id string, asin string, overall double")
    users = spark.createDataFrame([("a", 1), ("b", 1)], "reviewer_id string, user_id bigint")
    products = spark.createDataFrame([("x", 10), ("y", 10), ("w", 11)], "asin string, product_id bigint")
    linked = link_reviews(triples, users, products)
    assert linked.count() == 5 and linked.where("user_id IS NULL OR product_id IS NULL").count() == 2
    feed = spark.createDataFrame([(1, 10, 4.0), (1, 10, 4.0), (2, 10, 1.0)], "user_id int, product_id int, rating float")
    got = sorted(map(tuple, unify_ratings(linked.dropna(), feed).collect()))
    assert got == [(1, 10, pytest.approx(16 / 5), 3, 2), (2, 10, 1.0, 0, 1)]


def test_hit_rates(spark):
    ranked = spark.createDataFrame([(1, 2, 20), (1, 1, 10), (2, 1, 30)], "user_id int, rank int, product_id int")
    held = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (3, 10)], "user_id int, product_id int")
    got = sorted(map(tuple, ranking_quality.hit_rates(ranked, held, 5).collect()))
    assert got == [(1, [10, 20], 3, 1, 0.2, 1 / 3), (3, [], 1, 0, 0.0, 0.0)]


def test_lists_are_judged_without_held_out_pairs(spark, sf001):
    from shelfrank.operators.model import split_ratings
    from shelfrank.sources import tables

    matrix = prepare.rating_matrix(tables.ratings_feed(spark, sf001))
    rates, means = ranking_quality.evaluate_rankings(matrix)
    split = {(r["user_id"], r["product_id"]): r["is_test"] for r in split_ratings(matrix).collect()}
    in_training = {p for (_, p), is_test in split.items() if not is_test}
    rows = {r["user_id"]: r for r in rates.collect()}
    assert rows.keys() == {u for (u, _), is_test in split.items() if is_test}
    trained = {}
    for (user, item), is_test in split.items():
        if not is_test:
            trained.setdefault(user, set()).add(item)
    for user, row in rows.items():
        listed = row["recommended"]
        assert len(listed) == len(set(listed)) == (min(5, len(in_training - trained[user])) if user in trained else 0)
        assert not trained.get(user, set()) & set(listed)
        assert row["n_hits"] == sum(split.get((user, item), False) for item in listed)
    mean = means.first()
    assert mean["n_users"] == len(rows) and mean["mean_recall"] == pytest.approx(sum(r["recall"] for r in rows.values()) / len(rows))


@pytest.mark.parametrize("n", [0, 1, 4, 5, 9, 24, 25, 31, 32, 40])
@pytest.mark.parametrize("slice_rows", [1, 1_000])
def test_cap_is_exact(spark, n, slice_rows):
    """Many rows of one instant, some of them copies, spread over several files."""
    times = ["2014-01-02 03:04:05.5"] * 4 + ["2014-01-02 03:04:05.45"] + ["2014-03-01 00:00:00"] * 20 + ["2014-03-01 00:00:01"] * 5 + [None] * 2
    rows = [(t, k // 2) for k, t in enumerate(times)]
    df = spark.createDataFrame(rows, "t string, k int").select(F.col("t").cast("timestamp_ntz").alias("loaded_at"), "k").repartition(5)
    kept = prepare.cap_rows(df, n, slice_rows=slice_rows).collect()
    assert len(kept) == min(n, len(rows))
    order = sorted(r["loaded_at"] for r in df.collect() if r["loaded_at"])
    assert sorted(r["loaded_at"] for r in kept if r["loaded_at"]) == order[:n]
    again = prepare.cap_rows(df.repartition(3), n, slice_rows=slice_rows).collect()
    assert n >= len(rows) - 2 or sorted(map(tuple, again)) == sorted(map(tuple, kept))


def test_top_products_in_bounded_memory(spark):
    """Far more products than are followed: counts stay within the promised error."""
    hot = [(f"hot{k}", 3_000 - 200 * k) for k in range(8)]
    rows = spark.createDataFrame(hot, "asin string, n int").select("asin", F.explode(F.sequence(F.lit(1), "n"))).select("asin")
    df = rows.unionByName(spark.range(30_000).select(F.concat(F.lit("cold"), "id").alias("asin"))).repartition(6)
    tracked, total = 2_048, df.count()
    got = profile.approx_top_products(df, 10, tracked).collect()
    assert [r["rank"] for r in got] == list(range(1, 11)) and len({r["asin"] for r in got}) == 10
    exact = dict(hot)
    assert {r["asin"] for r in got[:8]} == exact.keys()
    assert all(abs(r["est_rows"] - exact.get(r["asin"], 1)) <= 3.5 / tracked * total for r in got)
