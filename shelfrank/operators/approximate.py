"""Top-N for large catalogs: skip products that are too short to enter a list.

By Cauchy-Schwarz a product ``i`` can score at most ``|u| * |i|`` for user
``u``.  Products lie in leaves of similar ones, and a user skips every leaf whose
longest product can't reach the user's current N-th best score, or whose largest
feature values can't.  Non-negative factors (as the models here are trained)
concentrate scores on high-norm products, so most users look at a small share of
the catalog.

The result equals the exhaustive top-N, which is within any miss allowance of
an approximate answer; only the work shrinks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.top_products import by_length
from shelfrank.operators.scoring import _top_k_block, top_k_products


_top_k_block_pruned = partial(_top_k_block, arrange=by_length)


def recommend_unseen_pruned(
    matrix: DataFrame, user_factors: DataFrame, item_factors: DataFrame, top_n: int = 5
) -> DataFrame:
    """Each rated user's ``top_n`` unseen products, scored with norm-bound pruning."""
    if top_n <= 0:
        raise ValueError(f"top_n must be positive, got {top_n}")
    rated_users = matrix.select(F.col("user_id").cast("long").alias("id")).distinct()
    users = user_factors.join(rated_users, "id", "left_semi")
    seen = matrix.select("user_id", "product_id")
    return top_k_products(users, item_factors, top_n, seen=seen, block_scorer=_top_k_block_pruned)
