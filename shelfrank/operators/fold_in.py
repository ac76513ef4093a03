"""Factors for users or products that a trained model does not know yet.

With one side's factors held fixed, those of a newcomer follow from its own
ratings alone: they solve a small regularized least-squares problem, here with
no negative element, exactly as one training step does.  So newcomers get
recommendations without training again.

Each problem is summed up by ``rank * (rank + 3) / 2`` numbers, which Spark adds
up map-side.  A user with a third of all ratings is therefore no heavier at the
end than one with a single rating.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.recommend import recommend_for_users
from shelfrank.operators.scoring import top_k_products
from shelfrank.operators.skew import salted_join
from shelfrank.session import cut_lineage

# Exchanges of whole sets that may fail to help before single elements are exchanged.
PATIENCE = 3


def nonnegative_solutions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each positive definite ``a[k]``, the ``x >= 0`` that minimizes ``x a x / 2 - b x``.

    Block principal pivoting, for all problems at once: elements are either
    free or held at zero, and those that break the optimality conditions change
    sides together.  A problem that this does not help for a while exchanges
    only its last offender, which is certain to end.
    """
    n, rank = b.shape
    free = np.zeros((n, rank), bool)
    fewest, patience = np.full(n, rank + 1), np.full(n, PATIENCE)
    x = np.zeros((n, rank))
    scale = 1e-12 * (1 + np.abs(b).max(axis=1, initial=0))[:, None]
    todo = np.arange(n)
    while len(todo):
        held = ~free[todo]
        # Rows and columns of held elements become those of the identity matrix.
        system = np.where(held[:, :, None] | held[:, None, :], np.eye(rank), a[todo])
        found = np.linalg.solve(system, np.where(held, 0, b[todo])[:, :, None])[:, :, 0]
        gradient = np.einsum("kij,kj->ki", a[todo], found) - b[todo]
        wrong = np.where(held, gradient, found) < -scale[todo]
        count = wrong.sum(axis=1)
        x[todo] = np.maximum(found, 0)
        better = count < fewest[todo]
        fewest[todo] = np.minimum(fewest[todo], count)
        patience[todo] = np.where(better, PATIENCE, patience[todo] - 1)
        last = np.arange(rank) == rank - 1 - wrong[:, ::-1].argmax(axis=1)[:, None]
        free[todo] ^= np.where((patience[todo] >= 0)[:, None], wrong, wrong & last)
        todo = todo[count > 0]
    return x


def fit_factors(ratings: DataFrame, known: DataFrame, rank: int, reg_param: float = 0.1) -> DataFrame:
    """``(id, features)`` of every ``id`` in ``ratings (id, other_id, rating)`` from the factors of the other side.

    ``known`` holds ``(id, features)`` of the other side; ratings of others are
    left out, and an ``id`` without any other has no row.  The regularization
    grows with an id's number of ratings, as in training.
    """
    others = known.select(F.col("id").cast("int").alias("other_id"), F.col("features").cast("array<double>").alias("_f"))
    rated = salted_join(ratings, others, ["other_id"])
    cells = [(i, j) for i in range(rank) for j in range(i, rank)]
    f = [F.col("_f")[k] for k in range(rank)]
    sums = rated.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f[i] * f[j]).alias(f"a{i}_{j}") for i, j in cells],
        *[F.sum(f[i] * F.col("rating")).alias(f"b{i}") for i in range(rank)],
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a = np.zeros((len(batch), rank, rank))
            for i, j in cells:
                a[:, i, j] = a[:, j, i] = batch[f"a{i}_{j}"]
            a += reg_param * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
            b = np.stack([batch[f"b{i}"].to_numpy(dtype=float) for i in range(rank)], axis=1)
            yield pd.DataFrame({"id": batch["id"], "features": list(nonnegative_solutions(a, b))})

    return sums.mapInPandas(solve, "id bigint, features array<double>")


def recommend_new_users(
    matrix: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int, top_n: int = 5, reg_param: float = 0.1
) -> DataFrame:
    """The ``top_n`` best unrated products of rated users without factors.

    ``matrix`` is a rating matrix.  Users who rated no product of the model
    can't be placed and get no rows.  Returns ``(user_id, rank, product_id, score)``.
    """
    users = user_factors.select(F.col("id").cast("int").alias("user_id"))
    new = salted_join(matrix, users, ["user_id"], "left_anti")
    ratings = new.select(F.col("user_id").alias("id"), F.col("product_id").alias("other_id"), "rating")
    fitted = cut_lineage(fit_factors(ratings, item_factors, rank, reg_param))
    return recommend_for_users(
        fitted.select(F.col("id").alias("user_id")), matrix.select("user_id", "product_id"), fitted, item_factors, top_n
    )


def recommend_new_products(
    matrix: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int, top_n: int = 5, reg_param: float = 0.1
) -> DataFrame:
    """For every user of the model, the ``top_n`` best products without factors that they have not rated.

    Products that no user of the model has rated can't be placed and are never
    listed.  Returns ``(user_id, rank, product_id, score)``.
    """
    items = item_factors.select(F.col("id").cast("int").alias("product_id"))
    new = cut_lineage(salted_join(matrix, items, ["product_id"], "left_anti"))
    ratings = new.select(F.col("product_id").alias("id"), F.col("user_id").alias("other_id"), "rating")
    fitted = cut_lineage(fit_factors(ratings, user_factors, rank, reg_param))
    return top_k_products(user_factors, fitted, top_n, seen=new.select("user_id", "product_id"))
