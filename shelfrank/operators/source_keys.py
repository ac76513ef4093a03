"""Recommendations under the keys of the shop that the reviews came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.serving import conformed_entries, latest_documents
from shelfrank.operators.skew import salted_join

KEYED_ENTRIES = "array<struct<asins:array<string>,score:double>>"


def with_source_keys(docs: DataFrame, reviewer_users: DataFrame, asin_products: DataFrame) -> DataFrame:
    """``(reviewer_id, recommendations)``: each reviewer's latest list, its entries as ``(asins, score)``.

    ``asins`` holds all keys of the product in ascending order.  Entries whose
    product has no key are left out, and so are users without one; a list
    that is null or has no entries left is ``[]``.
    """
    asins = asin_products.where(F.col("product_id").isNotNull()).groupBy(F.col("product_id").cast("int").alias("product_id")).agg(
        F.sort_array(F.collect_set("asin")).alias("asins")
    )
    latest = latest_documents(docs).select(F.col("user_id").cast("long").alias("user_id"), conformed_entries().alias("recommendations"))
    entries = latest.select("user_id", F.posexplode("recommendations").alias("place", "entry")).select("user_id", "place", "entry.*")
    keyed = salted_join(entries, asins, ["product_id"]).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("place", F.struct("asins", "score").alias("entry"))))["entry"].alias("recommendations")
    )
    lists = latest.select("user_id").join(keyed, "user_id", "left").withColumn(
        "recommendations", F.coalesce("recommendations", F.array().cast(KEYED_ENTRIES))
    )
    reviewers = reviewer_users.select("reviewer_id", F.col("user_id").cast("long").alias("user_id"))
    return salted_join(reviewers, lists, ["user_id"]).select("reviewer_id", "recommendations")
