"""One rating matrix from reviews and the ratings feed, under the numeric ids of both.

Reviews carry the shop's own keys.  Two key tables lead from those to numeric
ids; several keys may lead to one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import heavy_keys, salted_join


def link_reviews(triples: DataFrame, reviewer_users: DataFrame, asin_products: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``product_id`` to ``(reviewer_id, asin, overall)``, null where a key is unknown.

    The key tables have one row for each key.  A reviewer or product with a
    large share of all reviews is dealt out to several join tasks.
    """
    with_user = salted_join(triples, reviewer_users.select("reviewer_id", "user_id"), ["reviewer_id"], "left")
    products = asin_products.select("asin", "product_id")
    return salted_join(with_user, products, ["asin"], "left", heavy=heavy_keys(triples, ["asin"]))


def unify_ratings(linked: DataFrame, feed: DataFrame) -> DataFrame:
    """``(user_id, product_id, rating, n_reviews, n_feed)`` of every pair in either source.

    ``linked`` comes from ``link_reviews``, without unknown keys; ``feed`` is
    ``(user_id, product_id, rating)``, repeats included.  ``rating`` is the mean
    over all rows of both, each counting the same.
    """
    rows = linked.select("user_id", "product_id", F.col("overall").alias("rating"), F.lit(1).alias("review")).unionByName(
        feed.select(*(F.col(c).cast("long").alias(c) for c in ("user_id", "product_id")), F.col("rating").cast("double"), F.lit(0).alias("review"))
    )
    return rows.groupBy("user_id", "product_id").agg(
        F.avg("rating").cast("float").alias("rating"),
        F.sum("review").alias("n_reviews"), F.sum(1 - F.col("review")).alias("n_feed"),
    )
