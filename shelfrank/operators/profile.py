"""Profiling: counts, summaries and distributions of interaction tables.

Every figure is a (partial + final) aggregation; at most the few rows of
a top list reach the driver.  Distinct counts are exact unless the name says ``approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import cut_lineage

# Registers (as a power of two) of the sketches for approximate distinct counts:
# a standard error of 0.4 % keeps a 2 % error bound five deviations away.
SKETCH_SIZE = 16
# Products that the frequent-items sketch follows: counts are off by 0.02 % of all rows at most.
TRACKED_PRODUCTS = 20_000


def entity_counts(ratings: DataFrame) -> DataFrame:
    """Exact distinct users, products and pairs, plus rows, of typed ratings.

    One row ``(n_users, n_products, n_pairs, n_rows)``.
    """
    return ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("user_id", "product_id").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def interaction_counts(matrix: DataFrame) -> DataFrame:
    """Pairs per user (kind 'user') and per product (kind 'product').

    ``matrix`` has one row per pair, so a row count per key is a pair count.
    """
    per_user = matrix.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n_pairs"))
    per_product = matrix.groupBy(F.col("product_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_pairs")
    )
    return per_user.select(F.lit("user").alias("kind"), "id", "n_pairs").unionByName(
        per_product.select(F.lit("product").alias("kind"), "id", "n_pairs")
    )


def dataset_summary(interactions: DataFrame) -> DataFrame:
    """Users, products, interactions, mean (2 places, half-even), min and max rating."""
    return interactions.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
        F.count(F.lit(1)).alias("n_interactions"),
        F.bround(F.avg(F.col("rating").cast("double")), 2).alias("mean_rating"),
        F.min(F.col("rating").cast("double")).alias("min_rating"),
        F.max(F.col("rating").cast("double")).alias("max_rating"),
    )


def rating_distribution(interactions: DataFrame) -> DataFrame:
    """Rows per distinct rating value: the table behind the rating chart."""
    return interactions.groupBy(F.col("rating").cast("double").alias("rating")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def top_products(interactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` asins with the most rows, under their codes; ties go to the smaller code.

    A product's code is the number of asins that sort before its own, so only
    the ``k`` chosen ones are coded, in one pass over the row counts.
    """
    counts = cut_lineage(interactions.groupBy("asin").agg(F.count(F.lit(1)).alias("n_rows")))
    top = counts.orderBy(F.desc("n_rows"), F.asc("asin")).limit(k).collect()
    codes = counts.agg(F.count(F.lit(1)), *[F.count_if(F.col("asin") < F.lit(row["asin"])) for row in top]).first()[1:]
    rows = [(rank, code, row["n_rows"]) for rank, (code, row) in enumerate(zip(codes, top), 1)]
    return interactions.sparkSession.createDataFrame(rows, "rank int, product_id int, n_rows bigint")


def approx_entity_counts(reviews: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Sketch-based distinct reviewers, products and pairs; exact row count.

    One pass with HyperLogLog sketches of fixed size; suited to profiling
    inputs too large for exact distinct counts.
    """
    pair = F.when(
        F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull(),
        F.concat_ws("\u0000", "reviewer_id", "asin"),
    )

    def estimate(column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_size)), F.lit(0)).cast("long")

    return reviews.agg(
        estimate(F.col("reviewer_id")).alias("n_reviewers"),
        estimate(F.col("asin")).alias("n_products"),
        estimate(pair).alias("n_pairs"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_top_products(reviews: DataFrame, k: int = 10, tracked: int = TRACKED_PRODUCTS) -> DataFrame:
    """The ``k`` most-reviewed asins with estimated row counts, in one pass and bounded memory.

    Spark's frequent-items sketch follows up to ``tracked`` products; its error
    is at most ``3.5 / tracked`` of all rows, and none while there are fewer
    products.  It leaves out products that don't stand out by that much, so the
    list is filled up with any others; their count is given as one.
    """
    code = F.pmod(F.xxhash64("asin"), F.lit(k))
    sketch = reviews.where(F.col("asin").isNotNull()).agg(
        F.expr(f"approx_top_k(asin, {2 * k}, {tracked})").alias("top"),
        F.array_compact(F.array(*[F.min(F.when(code == i, F.col("asin"))) for i in range(k)])).alias("any"),
    )
    entry = lambda asin, count: F.struct((-count).alias("order"), asin.alias("asin"))
    found = F.transform("top", lambda e: entry(e["item"], e["count"]))
    others = F.transform(F.array_except("any", F.col("top.item")), lambda asin: entry(asin, F.lit(1).cast("long")))
    best = F.slice(F.array_sort(F.concat(found, others)), 1, k)
    return sketch.select(F.posexplode(best).alias("place", "e")).select(
        (F.col("place") + 1).alias("rank"), "e.asin", (-F.col("e.order")).alias("est_rows")
    )


def stage_counts(stages: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row count of each (job, stage, frame): one row ``(job, stage, n_rows)``."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(job).alias("job"), F.lit(stage).alias("stage"), "n_rows"
        )
        for job, stage, df in stages
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def history_length_distribution(matrix: DataFrame) -> DataFrame:
    """Users per history length (rated pairs per user) and their share of all users.

    The longest histories set the candidate budget of every user, so this is
    the table to read before choosing scoring block sizes.
    """
    per_user = matrix.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    total = per_user.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (
        per_user.groupBy("n_pairs")
        .agg(F.count(F.lit(1)).alias("n_users"))
        .withColumn("share_of_users", F.col("n_users") / total)
    )


def review_date(unix_seconds: str = "unix_review_time"):
    """Calendar date (UTC) of an epoch-seconds column, by day arithmetic."""
    return F.date_from_unix_date(F.floor(F.col(unix_seconds) / F.lit(86400)).cast("int"))


def monthly_review_activity(reviews: DataFrame, late_days: int = 30) -> DataFrame:
    """Per review month: reviews, distinct reviewers, mean rating and late arrivals.

    A review is late when it arrived (``loaded_at``) more than ``late_days``
    days after its review date.  Rows without a review time are skipped.
    """
    dated = reviews.where(F.col("unix_review_time").isNotNull()).withColumn("_date", review_date())
    late = F.datediff(F.to_date("loaded_at"), F.col("_date")) > F.lit(late_days)
    return dated.groupBy(F.date_format("_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("reviewer_id").alias("n_reviewers"),
        F.avg("overall").alias("mean_rating"),
        F.count_if(late).alias("n_late"),
    )
