"""Queries over the raw reviews feed: cleaning, coding, profiling and the full job.

Each query takes ``(spark, data_dir)`` where ``data_dir`` holds ``reviews``
(and ``ratings_feed`` for the stage report).  The ``*_SQL`` constants state
the expected answers in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import prepare as prep
from shelfrank.operators import backtest, profile
from shelfrank.plans import jobs
from shelfrank.plans.ratings_queries import VALID_RATINGS_SQL
from shelfrank.session import cut_lineage, new_run_dir, served_root
from shelfrank.sources import files as io_files
from shelfrank.sources import tables

# --------------------------------------------------------------- reference SQL

# Complete, distinct review triples kept by the one-pass 5/5 support filter.
SUPPORT_FILTER_SQL = """
WITH t AS (
  SELECT DISTINCT reviewer_id, asin, overall FROM reviews
  WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL),
u AS (
  SELECT * FROM t WHERE reviewer_id IN (
    SELECT reviewer_id FROM t GROUP BY reviewer_id HAVING count(*) >= 5))
SELECT * FROM u WHERE asin IN (SELECT asin FROM u GROUP BY asin HAVING count(*) >= 5)
"""

# The coded interactions: keys replaced by their 0-based rank in code-point order.
PREPARE_REVIEWS_SQL = f"""
WITH s AS ({SUPPORT_FILTER_SQL}),
uc AS (SELECT reviewer_id, (row_number() OVER (ORDER BY reviewer_id) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT reviewer_id FROM s)),
pc AS (SELECT asin, (row_number() OVER (ORDER BY asin) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT asin FROM s))
SELECT uc.code AS user_id, pc.code AS product_id, s.overall AS rating
FROM s JOIN uc USING (reviewer_id) JOIN pc USING (asin)
"""

ENCODE_IDS_SQL = """
SELECT 'user' AS kind, reviewer_id AS key,
       (row_number() OVER (ORDER BY reviewer_id) - 1)::INTEGER AS code
FROM (SELECT DISTINCT reviewer_id FROM reviews WHERE reviewer_id IS NOT NULL)
UNION ALL
SELECT 'product' AS kind, asin AS key, (row_number() OVER (ORDER BY asin) - 1)::INTEGER AS code
FROM (SELECT DISTINCT asin FROM reviews WHERE asin IS NOT NULL)
"""

DATASET_SUMMARY_SQL = f"""
SELECT count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT product_id)::BIGINT AS n_products,
       count(*)::BIGINT AS n_interactions, round_even(avg(rating), 2) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ({PREPARE_REVIEWS_SQL}) p
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*)::BIGINT AS n_rows FROM ({PREPARE_REVIEWS_SQL}) p GROUP BY rating
"""

TOP_PRODUCTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_rows DESC, product_id))::INTEGER AS rank, product_id, n_rows
FROM (SELECT product_id, count(*)::BIGINT AS n_rows FROM ({PREPARE_REVIEWS_SQL}) p GROUP BY product_id)
QUALIFY rank <= 10
"""

VERIFY_EXPORT_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, 'user_id,product_id,rating' AS columns FROM ({PREPARE_REVIEWS_SQL}) p
"""

STAGE_COUNTS_SQL = r"""
WITH c AS (SELECT reviewer_id, asin, overall FROM reviews
           WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL),
d AS (SELECT DISTINCT * FROM c),
u AS (SELECT * FROM d WHERE reviewer_id IN (SELECT reviewer_id FROM d GROUP BY 1 HAVING count(*) >= 5)),
p AS (SELECT * FROM u WHERE asin IN (SELECT asin FROM u GROUP BY 1 HAVING count(*) >= 5)),
v AS (SELECT TRY_CAST(trim(user_id) AS INTEGER) AS user_id, TRY_CAST(trim(product_id) AS INTEGER) AS product_id
      FROM ratings_feed
      WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND regexp_full_match(trim(product_id), '[+-]?[0-9]+')
        AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(product_id) AS INTEGER) IS NOT NULL
        AND regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(trim(rating) AS FLOAT)))
SELECT 'prepare_reviews' AS job, 'read' AS stage, (SELECT count(*) FROM reviews)::BIGINT AS n_rows
UNION ALL SELECT 'prepare_reviews', 'complete', (SELECT count(*) FROM c)::BIGINT
UNION ALL SELECT 'prepare_reviews', 'distinct', (SELECT count(*) FROM d)::BIGINT
UNION ALL SELECT 'prepare_reviews', 'active_users', (SELECT count(*) FROM u)::BIGINT
UNION ALL SELECT 'prepare_reviews', 'supported_products', (SELECT count(*) FROM p)::BIGINT
UNION ALL SELECT 'prepare_ratings', 'read', (SELECT count(*) FROM ratings_feed)::BIGINT
UNION ALL SELECT 'prepare_ratings', 'valid', (SELECT count(*) FROM v)::BIGINT
UNION ALL SELECT 'prepare_ratings', 'pairs', (SELECT count(*) FROM (SELECT DISTINCT user_id, product_id FROM v))::BIGINT
"""

# Both sources under numeric ids; each review triple and each valid feed row counts once.
UNIFY_RATINGS_SQL = f"""
SELECT user_id, product_id, avg(rating)::FLOAT AS rating,
       count(*) FILTER (is_review)::BIGINT AS n_reviews, count(*) FILTER (NOT is_review)::BIGINT AS n_feed
FROM (
    SELECT u.user_id, p.product_id, s.overall AS rating, true AS is_review
    FROM ({SUPPORT_FILTER_SQL}) s JOIN reviewer_users u USING (reviewer_id) JOIN asin_products p USING (asin)
    UNION ALL SELECT user_id::BIGINT, product_id::BIGINT, rating::DOUBLE, false FROM ({VALID_RATINGS_SQL}) v)
GROUP BY user_id, product_id
"""

# Everything but the model's own error, which no SQL gives.
BACKTEST_BY_YEAR_SQL = """
WITH r AS (SELECT DISTINCT reviewer_id, asin, overall,
             year(DATE '1970-01-01' + CAST(floor(unix_review_time / 86400) AS INTEGER))::INTEGER AS y
           FROM reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND NOT isnan(overall) AND unix_review_time IS NOT NULL),
years AS (SELECT DISTINCT y AS year FROM r WHERE y > (SELECT min(y) FROM r)),
t AS (SELECT DISTINCT year, reviewer_id, asin, overall FROM years JOIN r ON y < year),
u AS (SELECT * FROM t QUALIFY count(*) OVER (PARTITION BY year, reviewer_id) >= 5),
k AS (SELECT * FROM u QUALIFY count(*) OVER (PARTITION BY year, asin) >= 5),
train AS (SELECT year, reviewer_id, asin, avg(overall) AS rating FROM k GROUP BY ALL),
test AS (SELECT y AS year, reviewer_id, asin, avg(overall) AS rating FROM r
         WHERE NOT EXISTS (FROM r e WHERE e.reviewer_id = r.reviewer_id AND e.asin = r.asin AND e.y < r.y) GROUP BY ALL),
means AS (SELECT year, asin, avg(rating) AS mean FROM train GROUP BY ALL),
scored AS (SELECT year, count(*) AS n, sqrt(avg((rating - mean) ** 2)) AS error FROM test JOIN means USING (year, asin)
           WHERE (year, reviewer_id) IN (SELECT (year, reviewer_id) FROM train) GROUP BY year)
SELECT year, (SELECT count(*) FROM train WHERE train.year = years.year)::BIGINT AS n_train,
       (SELECT count(*) FROM test WHERE test.year = years.year)::BIGINT AS n_test,
       coalesce(n, 0)::BIGINT AS n_scored, error AS rmse_baseline
FROM years LEFT JOIN scored USING (year)
"""

APPROX_ENTITY_COUNTS_SQL = """
SELECT count(DISTINCT reviewer_id)::BIGINT AS n_reviewers, count(DISTINCT asin)::BIGINT AS n_products,
       count(DISTINCT CASE WHEN reviewer_id IS NOT NULL AND asin IS NOT NULL THEN (reviewer_id, asin) END)::BIGINT
         AS n_pairs,
       count(*)::BIGINT AS n_rows
FROM reviews
"""

APPROX_TOP_PRODUCTS_SQL = """
SELECT (row_number() OVER (ORDER BY est_rows DESC, asin))::INTEGER AS rank, asin, est_rows
FROM (SELECT asin, count(*)::BIGINT AS est_rows FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
QUALIFY rank <= 10
"""

MONTHLY_REVIEW_ACTIVITY_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + CAST(floor(unix_review_time / 86400) AS INTEGER) AS review_date
           FROM reviews WHERE unix_review_time IS NOT NULL)
SELECT strftime(review_date, '%Y-%m') AS month, count(*)::BIGINT AS n_reviews,
       count(DISTINCT reviewer_id)::BIGINT AS n_reviewers, avg(overall) AS mean_rating,
       count(*) FILTER (WHERE date_diff('day', review_date, loaded_at::DATE) > 30)::BIGINT AS n_late
FROM d GROUP BY 1
"""


# --------------------------------------------------------------- queries


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.reviews(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.clean_reviews(_reviews(spark, data_dir))


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned triples under the interaction column names (codes do not change counts)."""
    return _clean(spark, data_dir).select(
        F.col("reviewer_id").alias("user_id"), F.col("asin").alias("product_id"), F.col("overall").alias("rating")
    )


def support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete distinct review triples of active reviewers, then supported products."""
    return _clean(spark, data_dir)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense code-point-ordered codes of every reviewer and product key, persisted."""
    raw = _reviews(spark, data_dir)
    users, products = prep.encode_ids(raw.select("reviewer_id", "asin"))
    out = new_run_dir(spark, "code_dictionaries")
    users.write.mode("errorifexists").parquet(f"{out}/user_codes")
    products.write.mode("errorifexists").parquet(f"{out}/product_codes")
    return (
        spark.read.parquet(f"{out}/user_codes")
        .select(F.lit("user").alias("kind"), "key", "code")
        .unionByName(spark.read.parquet(f"{out}/product_codes").select(F.lit("product").alias("kind"), "key", "code"))
    )


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and code reviews; writes the ratings file, dictionaries and summary."""
    return jobs.prepare_reviews(_reviews(spark, data_dir), new_run_dir(spark, "prepare_reviews")).interactions


def verify_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and header of the ratings file written by review preparation."""
    prepared = jobs.prepare_reviews(_reviews(spark, data_dir), new_run_dir(spark, "prepare_reviews"))
    return io_files.verify_export(spark, prepared.ratings_path)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, products, interactions and rating figures of the cleaned reviews."""
    return profile.dataset_summary(_interactions(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions per rating value of the cleaned reviews."""
    return profile.rating_distribution(_interactions(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated products of the cleaned reviews."""
    return profile.top_products(_clean(spark, data_dir), 10)


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text report's figures; the report itself is written as a text file."""
    figures = io_files.summary_figures(profile.dataset_summary(_interactions(spark, data_dir)))
    io_files.write_summary(figures, new_run_dir(spark, "summary"))
    return figures


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage of review preparation and of ratings preparation.

    Each raw table is scanned once, into the row counts of its different triples
    or pairs; all stages are counted from those.
    """
    triples = prep.review_interactions(_reviews(spark, data_dir))
    counted = cut_lineage(triples.groupBy(triples.columns).agg(F.count(F.lit(1)).alias("n")))
    complete = F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull() & F.col("overall").isNotNull()
    review_head = counted.agg(F.sum("n").alias("read"), F.sum(F.when(complete, F.col("n"))).alias("complete"))
    distinct = counted.where(complete).drop("n")
    active = cut_lineage(prep.filter_by_support(distinct, "reviewer_id", 5))
    supported = prep.filter_by_support(active, "asin", 5)

    # Invalid rows all fall into one group, whose pair is null.
    typed = prep.coerce_ratings(tables.ratings_feed(spark, data_dir))
    valid = F.col("reason").isNull()
    pair = [F.when(valid, F.col(c)).alias(c) for c in ("user_id", "product_id")]
    rated = cut_lineage(typed.groupBy(*pair).agg(F.count(F.lit(1)).alias("n")))
    pairs = rated.where(F.col("user_id").isNotNull())
    ratings_head = rated.agg(F.sum("n").alias("read"), F.sum(F.when(F.col("user_id").isNotNull(), F.col("n"))).alias("valid"))

    def heads(job: str, head: DataFrame, stages: list[str]) -> DataFrame:
        pairs_expr = ", ".join(f"'{s}', `{s}`" for s in stages)
        return head.selectExpr(f"stack({len(stages)}, {pairs_expr}) as (stage, n_rows)").select(
            F.lit(job).alias("job"), "stage", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
        )

    later = profile.stage_counts(
        [
            ("prepare_reviews", "distinct", distinct),
            ("prepare_reviews", "active_users", active),
            ("prepare_reviews", "supported_products", supported),
            ("prepare_ratings", "pairs", pairs),
        ]
    )
    return (
        heads("prepare_reviews", review_head, ["read", "complete"])
        .unionByName(heads("prepare_ratings", ratings_head, ["read", "valid"]))
        .unionByName(later)
    )


def monthly_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewers, mean rating and late arrivals per review month."""
    return profile.monthly_review_activity(_reviews(spark, data_dir))


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct reviewers, products and pairs of raw reviews."""
    return profile.approx_entity_counts(_reviews(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-reviewed asins of raw reviews with their counts."""
    return profile.approx_top_products(_reviews(spark, data_dir), 10)


def cap_rows(spark: SparkSession, data_dir: str, limit: int = 1_000_000) -> DataFrame:
    """The first ``limit`` raw review rows in arrival order: the ingest bound."""
    return prep.cap_rows(_reviews(spark, data_dir), limit)


def unify_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and ratings feed as one rating matrix under the served numeric ids."""
    keys = [tables.read_table(spark, data_dir, name) for name in ("reviewer_users", "asin_products")]
    feed = tables.ratings_feed(spark, data_dir)
    return jobs.unify_sources(_reviews(spark, data_dir), feed, *keys, new_run_dir(spark, "unified")).matrix


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each year's ratings were foreseeable from all earlier ones, by the model and by product averages."""
    return backtest.backtest_by_year(_reviews(spark, data_dir))


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews, train, recommend five unseen products per user, publish."""
    published, _, _ = jobs.run_end_to_end(
        _reviews(spark, data_dir), new_run_dir(spark, "end_to_end"), root=served_root(spark)
    )
    return published.select(F.col("user_id").cast("int").alias("user_id"), "recommendations")
