"""Queries over stored recommendation documents and the serving request log.

Each query takes ``(spark, data_dir)`` where ``data_dir`` holds
``rec_documents`` (plus ``user_requests``, ``ratings_feed`` and
``item_factors`` where noted).  The ``*_SQL`` constants state the expected
answers in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import prepare as prep
from shelfrank.operators import ranking_quality, serving, source_keys
from shelfrank.operators.model import FactorModel
from shelfrank.plans import jobs
from shelfrank.plans.ratings_queries import RATING_MATRIX_SQL, RECOMMEND_UNSEEN_SQL
from shelfrank.session import cut_lineage, new_run_dir, served_root
from shelfrank.sources import files as io_files
from shelfrank.sources import snapshot, tables

# --------------------------------------------------------------- reference SQL

CONFORM_DOCUMENTS_SQL = """
SELECT user_id,
       coalesce(list_transform(recommendations, lambda e: {'product_id': e.product_id, 'score': e.score}), []) AS recommendations
FROM rec_documents
"""

COUNT_DOCUMENTS_SQL = "SELECT count(*)::BIGINT AS total_users FROM rec_documents"

LIST_USERS_SQL = "SELECT user_id, count(*)::BIGINT AS n_documents FROM rec_documents GROUP BY user_id"

FIND_DUPLICATE_DOCUMENTS_SQL = """
SELECT user_id, count(*)::BIGINT AS n_documents, list_sort(list(_id)) AS doc_ids, max(_id) AS kept_id
FROM rec_documents GROUP BY user_id HAVING count(*) > 1
"""

# Every list entry with its document and 1-based position.
_ENTRIES_SQL = """
SELECT _id, user_id, generate_subscripts(recommendations, 1)::INTEGER AS position,
       unnest(recommendations) AS e
FROM rec_documents
"""

LOOKUP_PRODUCT_SQL = f"""
SELECT _id, user_id, position, e.score AS score FROM ({_ENTRIES_SQL}) x WHERE e.product_id = 3
"""

PRODUCT_REACH_SQL = f"""
SELECT e.product_id AS product_id, count(DISTINCT user_id)::BIGINT AS n_users, count(*)::BIGINT AS n_entries,
       min(position)::INTEGER AS best_position, avg(e.score) AS mean_score
FROM ({_ENTRIES_SQL}) x GROUP BY e.product_id
"""

RANK_CANDIDATES_SQL = f"""
SELECT _id, user_id, e.product_id AS product_id, e.score AS score,
       (row_number() OVER (PARTITION BY _id ORDER BY e.score DESC NULLS LAST, e.product_id, position))::INTEGER
         AS rank
FROM ({_ENTRIES_SQL}) x
"""

EXCLUDE_SEEN_SQL = f"""
WITH seen AS (
  SELECT DISTINCT TRY_CAST(trim(user_id) AS INTEGER) AS user_id, TRY_CAST(trim(product_id) AS INTEGER) AS product_id
  FROM ratings_feed
  WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND regexp_full_match(trim(product_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(product_id) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(rating) AS FLOAT)))
SELECT _id, user_id, position, e.product_id AS product_id, e.score AS score
FROM ({_ENTRIES_SQL}) x
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = x.user_id AND s.product_id = x.e.product_id)
"""

LIST_RECOMMENDATIONS_SQL = """
SELECT position::INTEGER AS position, user_id, recommendations FROM (
  SELECT row_number() OVER (ORDER BY user_id, _id) AS position, user_id,
         coalesce(list_transform(recommendations, lambda e: {'product_id': e.product_id, 'score': e.score}), [])
           AS recommendations
  FROM rec_documents)
WHERE position <= 100
"""

RECOMMENDATION_STATS_SQL = """
WITH s AS (SELECT * FROM rec_documents ORDER BY user_id, _id LIMIT 10),
e AS (SELECT coalesce(u.score, 0) AS score FROM (SELECT unnest(recommendations) AS u FROM s))
SELECT (SELECT count(*) FROM rec_documents)::BIGINT AS total_users,
       coalesce((SELECT round_even(sum(score) / nullif(count(*), 0), 2) FROM e), 0.0) AS avg_score_sample
"""

STAMP_DOCUMENTS_SQL = """
SELECT user_id,
       coalesce(list_transform(recommendations, lambda e: {'product_id': e.product_id, 'score': e.score}), []) AS recommendations,
       DATE '2014-10-01' AS generated_at
FROM rec_documents
"""

PUBLISH_SNAPSHOT_SQL = """
SELECT user_id, coalesce(arg_max_null(recommendations, _id), []) AS recommendations
FROM rec_documents GROUP BY user_id
"""

# Users who rated something and have no list, an empty one, or one with a rated product get a new list.
REFRESH_STALE_DOCUMENTS_SQL = f"""
WITH m AS ({RATING_MATRIX_SQL}), served AS ({PUBLISH_SNAPSHOT_SQL}),
new AS (
  SELECT user_id, list({{'product_id': product_id, 'score': round_even(score::DOUBLE, 4)}} ORDER BY rank) AS recs
  FROM ({RECOMMEND_UNSEEN_SQL}) r GROUP BY user_id),
outdated AS (
  SELECT DISTINCT l.user_id FROM (SELECT user_id, unnest(recommendations).product_id AS product_id FROM served) l
  JOIN m ON m.user_id = l.user_id AND m.product_id = l.product_id),
users AS (
  SELECT coalesce(s.user_id, u.user_id)::BIGINT AS user_id, s.recommendations AS stored,
         u.user_id IS NOT NULL AND (coalesce(len(s.recommendations), 0) = 0
           OR s.user_id IN (SELECT user_id FROM outdated)) AS refreshed
  FROM served s FULL JOIN (SELECT DISTINCT user_id FROM m) u ON u.user_id = s.user_id)
SELECT u.user_id, CASE WHEN refreshed THEN coalesce(new.recs, []) ELSE stored END AS recommendations, refreshed
FROM users u LEFT JOIN new ON new.user_id = u.user_id
"""

RANK_DRIFT_SQL = f"""
WITH stored AS (
  SELECT user_id, list_distinct(list_transform(recommendations[:5], lambda e: e.product_id)) AS old
  FROM ({PUBLISH_SNAPSHOT_SQL}) s),
new AS (SELECT user_id, list(product_id) AS new FROM ({RECOMMEND_UNSEEN_SQL}) r GROUP BY user_id)
SELECT s.user_id, len(old)::INTEGER AS n_stored, coalesce(len(new), 0)::INTEGER AS n_new,
       coalesce(len(list_intersect(old, new)), 0)::INTEGER AS n_kept
FROM stored s LEFT JOIN new USING (user_id)
"""

EXPORT_BY_SOURCE_KEY_SQL = """
WITH d AS (SELECT user_id, unnest(range(1, len(recommendations) + 1)) AS place, recommendations
           FROM (SELECT * FROM rec_documents QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _id DESC) = 1)),
k AS (SELECT product_id, list(asin ORDER BY asin) AS asins FROM asin_products GROUP BY product_id),
l AS (SELECT user_id, list({'asins': asins, 'score': recommendations[place].score::DOUBLE} ORDER BY place) AS recommendations
      FROM d JOIN k ON k.product_id = recommendations[place].product_id GROUP BY user_id)
SELECT reviewer_id, coalesce(recommendations, []) AS recommendations
FROM reviewer_users LEFT JOIN l USING (user_id) WHERE user_id IN (SELECT user_id FROM rec_documents)
"""

LOOKUP_USER_SQL = """
WITH req AS (
  SELECT DISTINCT request_id, TRY_CAST(trim(user_id) AS BIGINT) AS user_id FROM user_requests
  WHERE route = '/recommendations/{user_id}' AND regexp_full_match(trim(user_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(user_id) AS BIGINT) IS NOT NULL),
first AS (SELECT user_id, arg_min_null(recommendations, _id) AS recs FROM rec_documents GROUP BY user_id)
SELECT r.request_id, r.user_id, coalesce(f.recs, []) AS recommendations
FROM req r JOIN first f ON f.user_id = r.user_id
"""

# The same lookups, answered with each user's latest document.
LOOKUP_SERVED_TABLE_SQL = LOOKUP_USER_SQL.replace("arg_min_null", "arg_max_null")

POPULAR_FALLBACK_SQL = """
WITH valid AS (
  SELECT DISTINCT TRY_CAST(trim(user_id) AS INTEGER) AS user_id, TRY_CAST(trim(product_id) AS INTEGER) AS product_id
  FROM ratings_feed
  WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND regexp_full_match(trim(product_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(product_id) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(rating) AS FLOAT))),
top AS (
  SELECT product_id, count(*)::BIGINT AS n_raters,
         row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
  FROM valid GROUP BY product_id QUALIFY rank <= 5),
req AS (
  SELECT DISTINCT TRY_CAST(trim(user_id) AS BIGINT) AS user_id FROM user_requests
  WHERE route = '/recommendations/{user_id}' AND regexp_full_match(trim(user_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(user_id) AS BIGINT) IS NOT NULL),
cold AS (SELECT user_id FROM req WHERE user_id NOT IN (SELECT user_id FROM rec_documents))
SELECT c.user_id, t.rank::INTEGER AS rank, t.product_id, t.n_raters FROM cold c, top t
"""

AUDIT_RECOMMENDATIONS_SQL = """
WITH seen AS (
  SELECT DISTINCT TRY_CAST(trim(user_id) AS INTEGER) AS user_id, TRY_CAST(trim(product_id) AS INTEGER) AS product_id
  FROM ratings_feed
  WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND regexp_full_match(trim(product_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(product_id) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(rating) AS FLOAT))),
ent AS (SELECT user_id, unnest(recommendations) AS e FROM rec_documents),
doc AS (SELECT *, list_filter(list_transform(recommendations, lambda e: e.score), lambda s: s IS NOT NULL) AS sc
        FROM rec_documents)
SELECT 'duplicate_user' AS rule,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM rec_documents GROUP BY user_id))::BIGINT
         AS n_violations
UNION ALL SELECT 'null_list', (SELECT count(*) FROM rec_documents WHERE recommendations IS NULL)::BIGINT
UNION ALL SELECT 'empty_list', (SELECT count(*) FROM rec_documents WHERE len(recommendations) = 0)::BIGINT
UNION ALL SELECT 'null_score', (SELECT count(*) FROM ent WHERE e.score IS NULL)::BIGINT
UNION ALL SELECT 'unsorted_list', (SELECT count(*) FROM doc WHERE len(sc) > 1 AND
    len(list_filter(range(1, len(sc)), lambda i: sc[i + 1] > sc[i])) > 0)::BIGINT
UNION ALL SELECT 'repeated_product', (SELECT count(*) FROM rec_documents WHERE
    len(list_distinct(list_transform(recommendations, lambda e: e.product_id))) < len(recommendations))::BIGINT
UNION ALL SELECT 'seen_product', (SELECT count(*) FROM ent x JOIN seen s
    ON s.user_id = x.user_id AND s.product_id = x.e.product_id)::BIGINT
UNION ALL SELECT 'unknown_product', (SELECT count(*) FROM ent x WHERE x.e.product_id NOT IN
    (SELECT id FROM item_factors))::BIGINT
"""
RECOMMENDATION_COVERAGE_SQL = """
WITH e AS (SELECT unnest(recommendations).product_id AS product_id FROM rec_documents),
per AS (SELECT product_id, count(*) AS n FROM e GROUP BY product_id),
cat AS (SELECT DISTINCT id::INTEGER AS product_id FROM item_factors),
top AS (SELECT n FROM per ORDER BY n DESC, product_id LIMIT 10)
SELECT (SELECT count(*) FROM cat)::BIGINT AS n_catalog,
       (SELECT count(*) FROM per)::BIGINT AS n_recommended,
       (SELECT count(*) FROM per WHERE product_id IN (SELECT product_id FROM cat))::BIGINT AS n_in_catalog,
       (SELECT count(*) FROM per WHERE product_id IN (SELECT product_id FROM cat))
         / nullif((SELECT count(*) FROM cat), 0)::DOUBLE AS coverage,
       coalesce((SELECT sum(n) FROM per), 0)::BIGINT AS n_entries,
       coalesce((SELECT sum(n) FROM top), 0) / nullif((SELECT sum(n) FROM per), 0)::DOUBLE AS top_share
"""

# Each distinct request's outcome; prefix answers read running entry totals.
ANSWER_REQUESTS_SQL = """
WITH req AS (SELECT DISTINCT request_id, route, user_id, limit_param FROM user_requests),
pos AS (SELECT row_number() OVER (ORDER BY user_id, _id) AS position,
               sum(coalesce(len(recommendations), 0))
                 OVER (ORDER BY user_id, _id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
        FROM rec_documents),
first AS (SELECT user_id, coalesce(len(arg_min_null(recommendations, _id)), 0) AS len
          FROM rec_documents GROUP BY user_id),
parsed AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(trim(r.user_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.user_id) AS BIGINT) END AS uid,
         coalesce(r.limit_param, 100) AS lim,
         (SELECT count(*) FROM rec_documents) AS n
  FROM req r)
SELECT request_id, route,
  CASE WHEN route = '/recommendations/{user_id}' THEN
         CASE WHEN uid IS NULL THEN 'invalid' WHEN f.len IS NULL THEN 'not_found' ELSE 'ok' END
       WHEN route = '/recommendations' THEN CASE WHEN lim < 0 THEN 'invalid' ELSE 'ok' END
       WHEN route = '/recommendations/stats' THEN 'ok'
       ELSE 'unknown_route' END AS status,
  (CASE WHEN route = '/recommendations/{user_id}' THEN
          CASE WHEN uid IS NULL THEN NULL WHEN f.len IS NULL THEN 0 ELSE 1 END
        WHEN route = '/recommendations' THEN
          CASE WHEN lim < 0 THEN NULL WHEN lim = 0 THEN n ELSE least(lim, n) END
        WHEN route = '/recommendations/stats' THEN n END)::BIGINT AS n_documents,
  (CASE WHEN route = '/recommendations/{user_id}' THEN
          CASE WHEN uid IS NULL THEN NULL ELSE coalesce(f.len, 0) END
        WHEN route = '/recommendations' THEN
          CASE WHEN lim < 0 THEN NULL
               ELSE coalesce((SELECT cum FROM pos WHERE position = CASE WHEN lim = 0 THEN n ELSE least(lim, n) END), 0)
          END
        WHEN route = '/recommendations/stats' THEN
          coalesce((SELECT cum FROM pos WHERE position = least(10, n)), 0) END)::BIGINT AS n_entries
FROM parsed p LEFT JOIN first f ON f.user_id = p.uid
"""


# --------------------------------------------------------------- queries


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rec_documents(spark, data_dir)


def _model(spark: SparkSession, data_dir: str) -> FactorModel:
    return FactorModel(tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir), 10)


def conform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents projected onto the response shape."""
    return serving.conform_documents(_docs(spark, data_dir))


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored documents, reported as total users."""
    return serving.count_documents(_docs(spark, data_dir))


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with a stored document and their document count."""
    return serving.list_users(_docs(spark, data_dir))


def find_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users stored with more than one document."""
    return serving.find_duplicate_documents(_docs(spark, data_dir))


def lookup_product(spark: SparkSession, data_dir: str, product_id: int = 3) -> DataFrame:
    """The users product ``product_id`` is recommended to, with position and score."""
    return serving.lookup_product(_docs(spark, data_dir), product_id)


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recommended product: users, entries, best position, mean score."""
    return serving.product_reach(_docs(spark, data_dir))


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of each stored list re-numbered by score with a fixed tie rule."""
    return serving.rank_entries(_docs(spark, data_dir))


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored list entries the user has never rated."""
    seen = prep.seen_pairs(tables.ratings_feed(spark, data_dir))
    return serving.exclude_seen_entries(_docs(spark, data_dir), seen)


def list_recommendations(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The listing endpoint's answer: first ``limit`` documents by user (0 = all)."""
    return serving.list_recommendations(_docs(spark, data_dir), limit)


def recommendation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total documents and the pooled mean score of the first ten."""
    return serving.recommendation_stats(_docs(spark, data_dir), 10)


def stamp_documents(spark: SparkSession, data_dir: str, run_date: str = "2014-10-01") -> DataFrame:
    """Conformed documents stamped with their generation date."""
    return serving.stamp_documents(_docs(spark, data_dir), run_date)


def lookup_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of the logged single-user lookups."""
    return serving.lookup_user(tables.user_requests(spark, data_dir), _docs(spark, data_dir))


def lookup_served_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of the logged single-user lookups from a served table in buckets of users, which stays in place."""
    root = f"{new_run_dir(spark, 'lookups')}/served"
    latest = serving.latest_documents(_docs(spark, data_dir)).select("user_id", serving.conformed_entries().alias("recommendations"))
    snapshot.publish_snapshot(latest, root, buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    requests = cut_lineage(serving.lookup_requests(tables.user_requests(spark, data_dir)))
    return serving.bulk_lookup(requests, snapshot.read_snapshot(spark, root))


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and answer size of every distinct logged request."""
    return serving.answer_requests(tables.user_requests(spark, data_dir), _docs(spark, data_dir))


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most popular products for requested users without a stored document."""
    matrix = prep.rating_matrix(tables.ratings_feed(spark, data_dir))
    return serving.popular_fallback(tables.user_requests(spark, data_dir), _docs(spark, data_dir), matrix, 5)


def audit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation count of each output rule over the stored documents."""
    seen = prep.seen_pairs(tables.ratings_feed(spark, data_dir))
    return serving.audit_recommendations(_docs(spark, data_dir), seen, tables.item_factors(spark, data_dir))


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog coverage and top-10 concentration of the stored recommendation lists."""
    return serving.recommendation_coverage(_docs(spark, data_dir), tables.item_factors(spark, data_dir), 10)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's latest document as the served table; quarantine the rest."""
    docs = _docs(spark, data_dir)
    out = new_run_dir(spark, "served")
    serving.superseded_documents(docs).write.mode("errorifexists").parquet(f"{out}/quarantine")
    latest = serving.latest_documents(docs).select(
        "user_id", serving.conformed_entries().alias("recommendations")
    )
    return spark.read.parquet(snapshot.publish_snapshot(latest, served_root(spark)))


def write_recommendations_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the served documents as JSON ordered by user and read them back."""
    docs = _docs(spark, data_dir)
    latest = serving.latest_documents(docs).select("user_id", serving.conformed_entries().alias("recommendations"))
    path = new_run_dir(spark, "recommendations_json")
    n_written = io_files.write_recommendations_json(latest, path)
    back = spark.read.schema(
        "user_id bigint, recommendations array<struct<product_id:int,score:double>>"
    ).json(path)
    return back.withColumn("n_written", F.lit(n_written).cast("long"))


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every rated user's document from the given model and publish it."""
    prepared = jobs.prepare_ratings(tables.ratings_feed(spark, data_dir))
    out = new_run_dir(spark, "refresh")
    docs, _, _ = jobs.refresh_recommendations(prepared.matrix, _model(spark, data_dir), out, 5, served_root(spark))
    prepared.matrix.unpersist()
    return docs


def refresh_stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the stored documents, then rebuild only the lists that new ratings have made missing or outdated."""
    out = new_run_dir(spark, "partial_refresh")
    stored = serving.latest_documents(_docs(spark, data_dir))
    snapshot.publish_snapshot(stored, f"{out}/served")
    seen = cut_lineage(prep.seen_pairs(tables.ratings_feed(spark, data_dir)))
    docs, _, _ = jobs.refresh_stale_documents(seen, _model(spark, data_dir), f"{out}/served", 5, f"{out}/report")
    return docs


def rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each served top five the given model would list again."""
    seen = cut_lineage(prep.seen_pairs(tables.ratings_feed(spark, data_dir)))
    model = _model(spark, data_dir)
    return ranking_quality.rank_drift(_docs(spark, data_dir), seen, model.user_factors, model.item_factors)


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ratings feed and export every rated user's unseen top five."""
    prepared = jobs.prepare_ratings(tables.ratings_feed(spark, data_dir))
    run = jobs.train_and_recommend(prepared.matrix, new_run_dir(spark, "training"))
    prepared.matrix.unpersist()
    return run.documents


def export_by_source_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served lists under the shop's own reviewer and product keys, written as JSON documents."""
    keys = [tables.read_table(spark, data_dir, name) for name in ("reviewer_users", "asin_products")]
    path = new_run_dir(spark, "by_source_key")
    io_files.write_recommendations_json(
        source_keys.with_source_keys(tables.rec_documents(spark, data_dir), *keys), path, key="reviewer_id"
    )
    return spark.read.schema(f"reviewer_id string, recommendations {source_keys.KEYED_ENTRIES}").json(path)
