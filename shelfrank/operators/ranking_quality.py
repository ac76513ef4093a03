"""How good ranked lists are: against held-out ratings, and from one run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import RecommenderConfig
from shelfrank.operators.model import FactorModel, fit_als, split_ratings
from shelfrank.operators.recommend import recommend_for_users
from shelfrank.operators.serving import latest_documents
from shelfrank.session import cut_lineage


def hit_rates(ranked: DataFrame, held_out: DataFrame, top_n: int) -> DataFrame:
    """Precision and recall of each user's list against the user's held-out pairs.

    ``ranked`` is ``(user_id, rank, product_id)`` and ``held_out`` ``(user_id,
    product_id)``, each pair once.  Returns ``(user_id, recommended, n_held_out,
    n_hits, precision, recall)`` for every user with a held-out pair;
    ``recommended`` is in rank order and empty for a user without a list.
    Precision is out of ``top_n`` products even where fewer could be listed.
    """
    tested = held_out.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_held_out"))
    marked = ranked.join(held_out.select("user_id", "product_id", F.lit(1).alias("hit")), ["user_id", "product_id"], "left")
    # A list has ``top_n`` entries at most.
    lists = marked.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id")))["product_id"].alias("recommended"),
        F.count("hit").alias("n_hits"),
    )
    n_hits = F.coalesce("n_hits", F.lit(0)).cast("long")
    return tested.join(lists, "user_id", "left").select(
        "user_id", F.coalesce("recommended", F.array().cast("array<int>")).alias("recommended"), "n_held_out",
        n_hits.alias("n_hits"), (n_hits / top_n).alias("precision"), (n_hits / F.col("n_held_out")).alias("recall"),
    )


def evaluate_rankings(matrix: DataFrame, config: RecommenderConfig = RecommenderConfig()) -> tuple[DataFrame, DataFrame]:
    """Train without the held-out pairs, then see how many of them the lists bring back.

    Only training pairs count as seen, so a held-out product can be listed.
    Returns the rows of ``hit_rates`` and one row of means ``(n_users,
    mean_precision, mean_recall)``.  Fails when no training pair is left.
    """
    split = cut_lineage(split_ratings(matrix, config.test_ratio, config.seed))
    train, test = split.where(~F.col("is_test")).drop("is_test"), split.where("is_test").drop("is_test")
    if train.isEmpty():
        raise ValueError("the training set is empty")
    model = FactorModel.from_als(
        fit_als(train, config.rank, config.max_iter, config.reg_param, config.nonnegative, config.seed)
    )
    ranked = recommend_for_users(
        test.select("user_id"), train.select("user_id", "product_id"), model.user_factors, model.item_factors, config.top_n
    )
    rates = cut_lineage(hit_rates(ranked, test.select("user_id", "product_id"), config.top_n))
    means = rates.agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("precision").alias("mean_precision"), F.avg("recall").alias("mean_recall")
    )
    return rates, means


def rank_drift(
    docs: DataFrame, seen: DataFrame, user_factors: DataFrame, item_factors: DataFrame, top_n: int = 5
) -> DataFrame:
    """How many of the first ``top_n`` products served to each user a new model would list again.

    ``docs`` are stored documents, of which each user's latest counts; ``seen``
    holds the rated ``(user_id, product_id)``.  Returns ``(user_id, n_stored,
    n_new, n_kept)``, counting different products.  Users who have rated
    nothing, or whom the new model does not know, get no new list.
    """
    stored = latest_documents(docs).select("user_id", F.slice(F.col("recommendations.product_id"), 1, top_n).alias("stored"))
    rated = seen.select(F.col("user_id").cast("long").alias("user_id")).distinct()
    ranked = recommend_for_users(stored.join(rated, "user_id", "left_semi"), seen, user_factors, item_factors, top_n)
    new = ranked.groupBy(F.col("user_id").cast("long").alias("user_id")).agg(F.collect_set("product_id").alias("new"))
    different = lambda name: F.array_distinct(F.array_compact(F.coalesce(name, F.array().cast("array<int>"))))
    lists = stored.join(new, "user_id", "left").select("user_id", different("stored").alias("stored"), different("new").alias("new"))
    return lists.select(
        "user_id", F.size("stored").alias("n_stored"), F.size("new").alias("n_new"),
        F.size(F.array_intersect("stored", "new")).alias("n_kept"),
    )
