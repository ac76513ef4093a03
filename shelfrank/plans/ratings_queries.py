"""Queries over the ratings feed and a given factor model.

Each query takes ``(spark, data_dir)``: ``data_dir`` holds the Parquet tables
``ratings_feed``, ``user_factors``, ``item_factors``, ``user_requests`` and
``als_grid``.  The ``*_SQL`` constants state what a query returns in DuckDB
SQL over the same tables (registered as views under their names); tests run
them as reference answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import model as model_ops
from shelfrank.operators import fold_in
from shelfrank.operators import prepare as prep
from shelfrank.operators import profile, ranking_quality, similarity
from shelfrank.operators import recommend as rec
from shelfrank.operators.serving import lookup_requests
from shelfrank.session import cut_lineage, new_run_dir
from shelfrank.sources import tables
from shelfrank.sources import files as io_files
from shelfrank.sources import model_store

# --------------------------------------------------------------- reference SQL

# Usable ratings-feed rows: trimmed ids are signed digits within 32 bits and the
# trimmed rating is a finite decimal number.
VALID_RATINGS_SQL = r"""
SELECT TRY_CAST(trim(user_id) AS INTEGER) AS user_id,
       TRY_CAST(trim(product_id) AS INTEGER) AS product_id,
       TRY_CAST(trim(rating) AS FLOAT) AS rating
FROM ratings_feed
WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+')
  AND regexp_full_match(trim(product_id), '[+-]?[0-9]+')
  AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL
  AND TRY_CAST(trim(product_id) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(trim(rating) AS FLOAT))
"""

# The rating matrix: one row per pair, mean rating as float.
RATING_MATRIX_SQL = f"""
SELECT user_id, product_id, avg(rating)::FLOAT AS rating
FROM ({VALID_RATINGS_SQL}) v
GROUP BY user_id, product_id
"""

ENTITY_COUNTS_SQL = f"""
SELECT count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT product_id)::BIGINT AS n_products,
       count(DISTINCT (user_id, product_id))::BIGINT AS n_pairs,
       count(*)::BIGINT AS n_rows
FROM ({VALID_RATINGS_SQL}) v
"""

INTERACTION_COUNTS_SQL = f"""
WITH m AS ({RATING_MATRIX_SQL})
SELECT 'user' AS kind, user_id AS id, count(*)::BIGINT AS n_pairs FROM m GROUP BY user_id
UNION ALL
SELECT 'product' AS kind, product_id AS id, count(*)::BIGINT AS n_pairs FROM m GROUP BY product_id
"""

SPLIT_RATINGS_SQL = f"""
SELECT user_id, product_id, rating,
       (('0x' || substr(md5('42:' || user_id || ':' || product_id), 1, 8))::BIGINT % 10000) < 2000 AS is_test
FROM ({RATING_MATRIX_SQL}) m
"""

CANDIDATE_BUDGET_SQL = f"""
WITH m AS ({RATING_MATRIX_SQL}),
     per_user AS (SELECT user_id, count(*) AS n FROM m GROUP BY user_id)
SELECT (SELECT count(*) FROM item_factors)::BIGINT AS n_products,
       coalesce((SELECT max(n) FROM per_user), 0)::BIGINT AS max_seen,
       least((SELECT count(*) FROM item_factors),
             5 + coalesce((SELECT max(n) FROM per_user), 0))::BIGINT AS budget
"""

PREDICT_SQL = f"""
SELECT m.user_id, m.product_id, m.rating,
       list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])::FLOAT AS prediction
FROM ({RATING_MATRIX_SQL}) m
JOIN user_factors u ON u.id = m.user_id
JOIN item_factors i ON i.id = m.product_id
"""

RMSE_SQL = f"""
WITH p AS ({PREDICT_SQL})
SELECT sqrt(avg((rating::DOUBLE - prediction::DOUBLE) ^ 2)) AS rmse,
       (SELECT count(*) FROM p)::BIGINT AS n_scored,
       (SELECT count(*) FROM ({RATING_MATRIX_SQL}) m)::BIGINT AS n_pairs
FROM p
"""

EVALUATE_FIXED_FACTORS_SQL = f"""
WITH t AS (SELECT * FROM ({SPLIT_RATINGS_SQL}) s WHERE is_test),
     p AS (
       SELECT t.rating, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])::FLOAT AS prediction
       FROM t JOIN user_factors u ON u.id = t.user_id JOIN item_factors i ON i.id = t.product_id)
SELECT (SELECT count(*) FROM t)::BIGINT AS n_test,
       (SELECT count(*) FROM p)::BIGINT AS n_scored,
       (SELECT sqrt(avg((rating::DOUBLE - prediction::DOUBLE) ^ 2)) FROM p) AS rmse
"""

# Every model user's products ranked by score, then product id.
_ALL_SCORES_SQL = """
SELECT u.id::INTEGER AS user_id, i.id::INTEGER AS product_id,
       list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])::FLOAT AS score
FROM user_factors u, item_factors i
"""

TOP_N_PER_USER_SQL = f"""
SELECT user_id, rank::INTEGER AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank
  FROM ({_ALL_SCORES_SQL}) s) r
WHERE rank <= 5
"""

GENERATE_CANDIDATES_SQL = f"""
SELECT user_id, rank::INTEGER AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank
  FROM ({_ALL_SCORES_SQL}) s) r
WHERE rank <= (SELECT budget FROM ({CANDIDATE_BUDGET_SQL}) b)
"""

RECOMMEND_UNSEEN_SQL = f"""
WITH m AS ({RATING_MATRIX_SQL}),
     s AS (
       SELECT u.id::INTEGER AS user_id, i.id::INTEGER AS product_id,
              list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])::FLOAT AS score
       FROM user_factors u, item_factors i
       WHERE u.id IN (SELECT user_id FROM m)
         AND NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = u.id AND m.product_id = i.id))
SELECT user_id, rank::INTEGER AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM s) r
WHERE rank <= 5
"""

RECOMMEND_FOR_REQUESTS_SQL = f"""
WITH m AS ({RATING_MATRIX_SQL}),
     req AS (
       SELECT DISTINCT TRY_CAST(trim(user_id) AS INTEGER) AS user_id FROM user_requests
       WHERE route = '/recommendations/{{user_id}}'
         AND regexp_full_match(trim(user_id), '[+-]?[0-9]+')
         AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL),
     s AS (
       SELECT u.id::INTEGER AS user_id, i.id::INTEGER AS product_id,
              list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])::FLOAT AS score
       FROM user_factors u, item_factors i
       WHERE u.id IN (SELECT user_id FROM req)
         AND NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = u.id AND m.product_id = i.id))
SELECT user_id, rank::INTEGER AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM s) r
WHERE rank <= 5
"""

# Cosine of every two products, each with its five most similar ones.
SIMILAR_PRODUCTS_SQL = """
WITH f AS (SELECT id, features::DOUBLE[] AS f FROM item_factors WHERE list_sum(features) > 0),
s AS (
  SELECT a.id AS product_id, b.id AS similar_id, list_cosine_similarity(a.f, b.f) AS similarity
  FROM f a JOIN f b ON a.id <> b.id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id)::INTEGER AS rank,
       similar_id, similarity
FROM s QUALIFY rank <= 5
"""

RATED_TOGETHER_SQL = f"""
WITH m AS (SELECT user_id, product_id FROM ({RATING_MATRIX_SQL}) r),
n AS (SELECT product_id, count(*) AS n FROM m GROUP BY product_id),
b AS (SELECT a.product_id, b.product_id AS related_id, count(*)::BIGINT AS n_both
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) >= 5),
s AS (SELECT b.*, n_both / (x.n + y.n - n_both)::DOUBLE AS similarity
      FROM b JOIN n x USING (product_id) JOIN n y ON y.product_id = related_id)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_id))::INTEGER AS rank,
       related_id, n_both, similarity
FROM s QUALIFY rank <= 5
"""

MODEL_FACTORS_SQL = """
SELECT 'user' AS side, count(*)::BIGINT AS n_rows, max(len(features))::INTEGER AS rank,
       count(DISTINCT id)::BIGINT AS n_ids FROM user_factors
UNION ALL
SELECT 'product', count(*)::BIGINT, max(len(features))::INTEGER, count(DISTINCT id)::BIGINT FROM item_factors
"""

SAVE_MODEL_SQL = """
SELECT 'user' AS side, id, features FROM user_factors
UNION ALL
SELECT 'product' AS side, id, features FROM item_factors
"""

WRITE_RATINGS_CSV_SQL = RATING_MATRIX_SQL

HISTORY_LENGTH_DISTRIBUTION_SQL = f"""
WITH per_user AS (SELECT user_id, count(*) AS n_pairs FROM ({RATING_MATRIX_SQL}) m GROUP BY user_id)
SELECT n_pairs::BIGINT AS n_pairs, count(*)::BIGINT AS n_users,
       count(*) / (SELECT count(*) FROM per_user) AS share_of_users
FROM per_user GROUP BY n_pairs
"""


# --------------------------------------------------------------- helpers


def _matrix(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """The rating matrix; materialized once when the query reads it several times."""
    matrix = prep.rating_matrix(tables.ratings_feed(spark, data_dir))
    return cut_lineage(matrix) if reused else matrix


def _model(spark: SparkSession, data_dir: str) -> model_ops.FactorModel:
    return model_ops.FactorModel(
        tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir), 10
    )


# --------------------------------------------------------------- preparation


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating matrix: valid rows, one per pair, mean rating as float.

    Runs the preparation job: it counts rows read, valid rows and pairs in the
    same pass and fails when no valid row remains.
    """
    from shelfrank.plans import jobs

    done = jobs.prepare_ratings(tables.ratings_feed(spark, data_dir))
    jobs.write_report(
        spark, new_run_dir(spark, "prepare_ratings"), n_read=done.n_read, n_valid=done.n_valid, n_pairs=done.n_pairs
    )
    return done.matrix


def coerce_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row parsed, with the first reason it is unusable; quarantines the bad ones."""
    coerced = prep.coerce_ratings(tables.ratings_feed(spark, data_dir))
    quarantine = new_run_dir(spark, "ratings_quarantine")
    coerced.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    return coerced


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users, products and pairs, and valid rows, of the ratings feed."""
    return profile.entity_counts(prep.valid_ratings(tables.ratings_feed(spark, data_dir)))


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per user and per product of the rating matrix."""
    return profile.interaction_counts(_matrix(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating matrix with a seeded, partitioning-independent ``is_test`` flag."""
    return model_ops.split_ratings(_matrix(spark, data_dir), 0.2, 42)


def write_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating matrix as headed CSV and read it back with its types."""
    path = new_run_dir(spark, "ratings_csv")
    io_files.write_ratings_csv(_matrix(spark, data_dir), path)
    return io_files.read_rating_matrix_csv(spark, path)


def history_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per history length of the rating matrix, with their share of users."""
    return profile.history_length_distribution(_matrix(spark, data_dir))


# --------------------------------------------------------------- given model


def candidate_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates per user so that removing seen products still leaves the top five."""
    return rec.candidate_budget(_matrix(spark, data_dir), tables.item_factors(spark, data_dir), 5)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating of every rated pair whose user and product have factors."""
    return model_ops.predict(_matrix(spark, data_dir, reused=True), _model(spark, data_dir)).select(
        "user_id", "product_id", "rating", "prediction"
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the given model over every rated pair it can score."""
    matrix = _matrix(spark, data_dir, reused=True)
    scored = model_ops.rmse(model_ops.predict(matrix, _model(spark, data_dir)))
    n_pairs = matrix.agg(F.count(F.lit(1)).alias("n_pairs"))
    return scored.select("rmse", "n_scored", n_pairs.scalar().alias("n_pairs"))


def evaluate_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the given model on the hashed 20% test split."""
    return model_ops.evaluate_fixed_factors(_matrix(spark, data_dir, reused=True), _model(spark, data_dir), 0.2, 42)


def model_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rank and distinct ids of each factor table of the given model."""
    return model_ops.model_factors(_model(spark, data_dir))


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the given model, load it back and return the loaded factor rows."""
    path = new_run_dir(spark, "model")
    model_store.save_model(_model(spark, data_dir), path)
    return model_ops.factor_rows(model_store.load_model(spark, path)).select(
        "side", F.col("id").cast("long").alias("id"), "features"
    )



def top_n_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model user's five best products, seen or not."""
    return rec.top_n_per_user(tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir), 5)


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model user's best products up to the candidate budget, seen or not."""
    budget = candidate_budget(spark, data_dir).select("budget").first()["budget"]
    return rec.generate_candidates(
        tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir), int(budget)
    )


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: each rated user's five best-scoring products they have not rated."""
    return rec.recommend_unseen(
        _matrix(spark, data_dir, reused=True),
        tables.user_factors(spark, data_dir),
        tables.item_factors(spark, data_dir),
        5,
    )


def nest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's unseen top five collected into one list ordered by rank."""
    return rec.nest_recommendations(recommend_unseen(spark, data_dir))


def keep_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated user with their unseen top five, or an empty list."""
    matrix = _matrix(spark, data_dir, reused=True)
    ranked = rec.recommend_unseen(
        matrix, tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir), 5
    )
    return rec.keep_all_users(matrix.select("user_id"), rec.nest_recommendations(ranked))


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export-shaped documents for every rated user: (product_id, score) entries."""
    return rec.to_documents(keep_all_users(spark, data_dir))


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen top five of the users named in the lookup request log only."""
    requested = lookup_requests(tables.user_requests(spark, data_dir), bits=32).select("user_id")
    # Read twice (hot-user count, then the join): materialized once.
    seen = cut_lineage(prep.seen_pairs(tables.ratings_feed(spark, data_dir)))
    return rec.recommend_for_users(
        requested, seen, tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir), 5
    )


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best unrated products of rated users whom the given model does not know."""
    model = _model(spark, data_dir)
    return fold_in.recommend_new_users(_matrix(spark, data_dir, reused=True), model.user_factors, model.item_factors, model.rank)


def recommend_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user of the given model, the five best products that it does not know."""
    model = _model(spark, data_dir)
    return fold_in.recommend_new_products(_matrix(spark, data_dir, reused=True), model.user_factors, model.item_factors, model.rank)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most like each product of the given model."""
    return similarity.similar_products(tables.item_factors(spark, data_dir))


def rated_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that share most of each product's raters: "customers who rated this also rated"."""
    return similarity.rated_together(prep.seen_pairs(tables.ratings_feed(spark, data_dir)))


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five best products after training without the held-out pairs, and how many of those they hit.

    The means over all users are written beside.
    """
    rates, means = ranking_quality.evaluate_rankings(_matrix(spark, data_dir))
    means.coalesce(1).write.json(new_run_dir(spark, "ranking_quality"))
    return rates


def approx_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen top five computed with norm-bound candidate pruning (large catalogs)."""
    from shelfrank.operators.approximate import recommend_unseen_pruned

    return recommend_unseen_pruned(
        _matrix(spark, data_dir, reused=True), tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir), 5
    )


# --------------------------------------------------------------- training


def fit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit non-negative ALS (rank 10, 10 iterations, reg 0.1, seed 42) to the matrix."""
    model = model_ops.fit_als(_matrix(spark, data_dir, reused=True))
    return model_ops.factor_rows(model_ops.FactorModel.from_als(model)).select(
        "side", F.col("id").cast("int").alias("id"), "features"
    )


def evaluate_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE and pair counts; the job's model is refit on all pairs."""
    final, metrics = model_ops.evaluate_and_refit(_matrix(spark, data_dir, reused=True))
    model_store.save_model(final, f"{new_run_dir(spark, 'evaluate_and_refit')}/model")
    return metrics


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of every als_grid setting on one shared split."""
    # The grid is a small fixed parameter table: its rows configure the fits.
    grid = [row.asDict() for row in tables.als_grid(spark, data_dir).collect()]
    return model_ops.tune_als(_matrix(spark, data_dir, reused=True), grid)
