"""Every query with reference SQL, run on the given tables and on the odd-rows tables.

Trained and approximate queries have no exact answer; they are checked by the
laws their results must obey.
"""

from __future__ import annotations

import math

import pytest

from shelfrank.plans import document_queries as dq
from shelfrank.plans import ratings_queries as rq
from shelfrank.plans import review_queries as vq
from tests.conftest import assert_same_rows, duck

WITH_SQL = [
    (rq.prepare_ratings, rq.RATING_MATRIX_SQL),
    (rq.write_ratings_csv, rq.WRITE_RATINGS_CSV_SQL),
    (rq.entity_counts, rq.ENTITY_COUNTS_SQL),
    (rq.interaction_counts, rq.INTERACTION_COUNTS_SQL),
    (rq.split_ratings, rq.SPLIT_RATINGS_SQL),
    (rq.candidate_budget, rq.CANDIDATE_BUDGET_SQL),
    (rq.predict, rq.PREDICT_SQL),
    (rq.rmse, rq.RMSE_SQL),
    (rq.evaluate_fixed_factors, rq.EVALUATE_FIXED_FACTORS_SQL),
    (rq.top_n_per_user, rq.TOP_N_PER_USER_SQL),
    (rq.generate_candidates, rq.GENERATE_CANDIDATES_SQL),
    (rq.recommend_unseen, rq.RECOMMEND_UNSEEN_SQL),
    (rq.approx_recommend_unseen, rq.RECOMMEND_UNSEEN_SQL),
    (rq.recommend_for_requests, rq.RECOMMEND_FOR_REQUESTS_SQL),
    (rq.model_factors, rq.MODEL_FACTORS_SQL),
    (rq.save_model, rq.SAVE_MODEL_SQL),
    (vq.support_filter, vq.SUPPORT_FILTER_SQL),
    (vq.prepare_reviews, vq.PREPARE_REVIEWS_SQL),
    (vq.encode_ids, vq.ENCODE_IDS_SQL),
    (vq.dataset_summary, vq.DATASET_SUMMARY_SQL),
    (vq.rating_distribution, vq.RATING_DISTRIBUTION_SQL),
    (vq.top_products, vq.TOP_PRODUCTS_SQL),
    (vq.verify_export, vq.VERIFY_EXPORT_SQL),
    (vq.stage_counts, vq.STAGE_COUNTS_SQL),
    (vq.approx_top_products, vq.APPROX_TOP_PRODUCTS_SQL),
    (dq.conform_documents, dq.CONFORM_DOCUMENTS_SQL),
    (dq.count_documents, dq.COUNT_DOCUMENTS_SQL),
    (dq.list_users, dq.LIST_USERS_SQL),
    (dq.find_duplicate_documents, dq.FIND_DUPLICATE_DOCUMENTS_SQL),
    (dq.lookup_product, dq.LOOKUP_PRODUCT_SQL),
    (dq.product_reach, dq.PRODUCT_REACH_SQL),
    (dq.rank_candidates, dq.RANK_CANDIDATES_SQL),
    (dq.exclude_seen, dq.EXCLUDE_SEEN_SQL),
    (dq.list_recommendations, dq.LIST_RECOMMENDATIONS_SQL),
    (dq.recommendation_stats, dq.RECOMMENDATION_STATS_SQL),
    (dq.stamp_documents, dq.STAMP_DOCUMENTS_SQL),
    (dq.publish_snapshot, dq.PUBLISH_SNAPSHOT_SQL),
    (dq.lookup_user, dq.LOOKUP_USER_SQL),
    (dq.popular_fallback, dq.POPULAR_FALLBACK_SQL),
    (dq.audit_recommendations, dq.AUDIT_RECOMMENDATIONS_SQL),
    (dq.answer_requests, dq.ANSWER_REQUESTS_SQL),
    (rq.history_length_distribution, rq.HISTORY_LENGTH_DISTRIBUTION_SQL),
    (vq.monthly_review_activity, vq.MONTHLY_REVIEW_ACTIVITY_SQL),
    (dq.recommendation_coverage, dq.RECOMMENDATION_COVERAGE_SQL),
    (dq.refresh_stale_documents, dq.REFRESH_STALE_DOCUMENTS_SQL),
    (dq.lookup_served_table, dq.LOOKUP_SERVED_TABLE_SQL),
    (dq.rank_drift, dq.RANK_DRIFT_SQL),
    (vq.unify_ratings, vq.UNIFY_RATINGS_SQL),
    (rq.similar_products, rq.SIMILAR_PRODUCTS_SQL),
    (rq.rated_together, rq.RATED_TOGETHER_SQL),
    (dq.export_by_source_key, dq.EXPORT_BY_SOURCE_KEY_SQL),
]


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    got = query(spark, data_dir)
    expected = duck(data_dir).execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows(got.collect(), expected.fetchall())


def _matrix_facts(data_dir):
    con = duck(data_dir)
    users = {r[0] for r in con.execute(f"SELECT DISTINCT user_id FROM ({rq.RATING_MATRIX_SQL})").fetchall()}
    seen = {(u, p) for u, p, _ in con.execute(rq.RATING_MATRIX_SQL).fetchall()}
    return users, seen


def test_train_and_recommend_laws(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = dq.train_and_recommend(spark, data_dir).collect()
    users, seen = _matrix_facts(data_dir)
    products = {p for _, p in seen}
    assert {d.user_id for d in docs} == users and len(docs) == len(users)
    for d in docs:
        unseen = len(products - {p for u, p in seen if u == d.user_id})
        assert len(d.recommendations) == min(5, unseen)
        assert all((d.user_id, e.product_id) not in seen for e in d.recommendations)
        scores = [e.score for e in d.recommendations]
        assert scores == sorted(scores, reverse=True)


def test_fit_als_beats_the_mean(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    factors = rq.fit_als(spark, data_dir).collect()
    users = {r.id: r.features for r in factors if r.side == "user"}
    items = {r.id: r.features for r in factors if r.side == "product"}
    assert all(len(f) == 10 and min(f) >= 0 and all(math.isfinite(x) for x in f) for f in users.values())
    matrix = duck(data_dir).execute(rq.RATING_MATRIX_SQL).fetchall()
    mean = sum(r for _, _, r in matrix) / len(matrix)
    model_se = sum((r - sum(a * b for a, b in zip(users[u], items[p]))) ** 2 for u, p, r in matrix)
    mean_se = sum((r - mean) ** 2 for _, _, r in matrix)
    assert model_se < mean_se


def test_evaluate_and_refit_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    row = rq.evaluate_and_refit(spark, data_dir).first()
    n_pairs = len(duck(data_dir).execute(rq.RATING_MATRIX_SQL).fetchall())
    assert row.n_train + row.n_test == n_pairs
    assert row.n_scored <= row.n_test


def test_approx_entity_counts_within_two_percent(spark, sf001):
    row = vq.approx_entity_counts(spark, sf001).first()
    exact = duck(sf001).execute(vq.APPROX_ENTITY_COUNTS_SQL).fetchone()
    assert row.n_rows == exact[3]
    for est, ref in zip(row[:3], exact[:3]):
        assert abs(est - ref) <= 0.02 * ref


def test_cap_rows_keeps_all_rows_under_the_cap(spark, sf001):
    assert vq.cap_rows(spark, sf001).count() == duck(sf001).execute("SELECT count(*) FROM reviews").fetchone()[0]
    kept = vq.cap_rows(spark, sf001, limit=100)
    assert kept.count() == 100
    latest_kept = kept.agg({"loaded_at": "max"}).first()[0]
    earlier = duck(sf001).execute(
        "SELECT count(*) FROM reviews WHERE loaded_at < ?", [latest_kept]
    ).fetchone()[0]
    assert earlier < 100  # nothing that arrived before a kept row was dropped


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_by_year(spark, data_root, folder):
    got = vq.backtest_by_year(spark, f"{data_root}/{folder}").collect()
    expected = duck(f"{data_root}/{folder}").execute(vq.BACKTEST_BY_YEAR_SQL).fetchall()
    assert_same_rows([(r.year, r.n_train, r.n_test, r.n_scored, r.rmse_baseline) for r in got], expected)
    # Ratings go from one to five, and a sensible model isn't far behind the averages.
    assert all(r.rmse_model is None if r.n_scored == 0 else 0 < r.rmse_model < 2 * r.rmse_baseline + 1 for r in got)
