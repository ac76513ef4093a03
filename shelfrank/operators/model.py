"""Model operators: splitting, MLlib ALS training, prediction and evaluation.

Training uses MLlib's explicit-feedback ALS (blocked alternating least squares,
regularization scaled by each factor's rating count).  Prediction and error
are plain DataFrame joins and expressions over the factor tables, so a model
given as factor tables and a model just trained are evaluated the same way.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.config import RecommenderConfig
from shelfrank.functions.vectors import dot
from shelfrank.operators.skew import heavy_keys, salted_join
from shelfrank.session import CHECKPOINT_CONF, enable_checkpoints

# ---------------------------------------------------------------- split


def split_bucket(seed: int, user_col: str = "user_id", product_col: str = "product_id"):
    """A pair's bucket in [0, 10000): MD5 of 'seed:user:product', first 8 hex digits."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(user_col).cast("string"), F.col(product_col).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(10000))


def split_ratings(matrix: DataFrame, test_ratio: float = 0.2, seed: int = 42, method: str = "hash") -> DataFrame:
    """Add ``is_test``.

    ``method="hash"`` (default) decides by a seeded hash of the pair, so the
    split is the same under any partitioning or row order.  ``method="random"``
    uses Spark's seeded row sampling, whose outcome depends on partitioning.
    """
    if not 0.0 < test_ratio < 1.0:
        raise ValueError(f"test_ratio must be strictly between 0 and 1, got {test_ratio}")
    if method == "hash":
        threshold = int(round(test_ratio * 10000))
        return matrix.withColumn("is_test", split_bucket(seed) < F.lit(threshold))
    if method == "random":
        return matrix.withColumn("is_test", F.rand(seed) < F.lit(test_ratio))
    raise ValueError(f"unknown split method {method!r}")


# ---------------------------------------------------------------- factors


@dataclass(frozen=True)
class FactorModel:
    """A factorization model as two tables ``(id, features array<float>)``."""

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int

    @classmethod
    def from_als(cls, model: ALSModel) -> FactorModel:
        return cls(
            model.userFactors.select(F.col("id").cast("long").alias("id"), "features"),
            model.itemFactors.select(F.col("id").cast("long").alias("id"), "features"),
            model.rank,
        )


def _checkpointing(spark: SparkSession) -> None:
    if spark.conf.get(CHECKPOINT_CONF, None):
        enable_checkpoints(spark)


def als_estimator(
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.1,
    nonnegative: bool = True,
    seed: int = 42,
    num_blocks: int = 10,
) -> ALS:
    """Explicit-feedback ALS over ``(user_id, product_id, rating)``.

    Cold users and products are dropped at prediction time; the shared
    checkpoint folder, when named, cuts the iteration lineage every 10 steps.
    ``num_blocks`` user blocks and as many product blocks bound the solver's
    parallelism.
    """
    return ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        nonnegative=nonnegative,
        implicitPrefs=False,
        seed=seed,
        userCol="user_id",
        itemCol="product_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
    )


def factor_blocks(n_ratings: int) -> int:
    """User blocks, and as many product blocks, for so many ratings.

    Every task of the solver's first step holds a buffer for each pair of
    blocks, so the count grows with the square root: 10 blocks up to five
    million ratings, about 1,400 for a hundred billion.
    """
    return max(10, math.isqrt(n_ratings // 50_000) + 1)


def fit_als(
    ratings: DataFrame,
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.1,
    nonnegative: bool = True,
    seed: int = 42,
    num_blocks: int | None = None,
) -> ALSModel:
    """Fit ALS to a rating matrix ``(user_id, product_id, rating)``.

    By default the number of factor blocks follows the number of ratings.
    """
    spark = ratings.sparkSession
    _checkpointing(spark)
    blocks = num_blocks or factor_blocks(ratings.count())
    return als_estimator(rank, max_iter, reg_param, nonnegative, seed, blocks).fit(ratings)


def model_factors(model: FactorModel) -> DataFrame:
    """Rows, rank (longest features array) and distinct ids of each side."""

    def side(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.size("features")).cast("int").alias("rank"),
            F.count_distinct("id").alias("n_ids"),
        ).select(F.lit(name).alias("side"), "n_rows", "rank", "n_ids")

    return side("user", model.user_factors).unionByName(side("product", model.item_factors))


def factor_rows(model: FactorModel) -> DataFrame:
    """Both factor tables as ``(side, id, features)``."""
    return model.user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        model.item_factors.select(F.lit("product").alias("side"), "id", "features")
    )


# ---------------------------------------------------------------- prediction


def predict(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``prediction`` (float dot product) to pairs whose user and product have factors.

    Pairs without factors are dropped.  Factor tables are one row per id; the
    heaviest users and products of ``pairs`` are salted so that a user with a
    huge history does not pin one join task.
    """
    users = model.user_factors.select(F.col("id").cast("int").alias("user_id"), F.col("features").alias("_uf"))
    items = model.item_factors.select(F.col("id").cast("int").alias("product_id"), F.col("features").alias("_if"))
    with_user = salted_join(pairs, users, ["user_id"])
    with_both = salted_join(with_user, items, ["product_id"], heavy=heavy_keys(pairs, ["product_id"]))
    return with_both.withColumn("prediction", dot("_uf", "_if", model.rank)).drop("_uf", "_if")


def rmse(predictions: DataFrame) -> DataFrame:
    """One row ``(rmse, n_scored)``; ``rmse`` is null when nothing was scored."""
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.lit(1)).alias("n_scored"),
    )


# ---------------------------------------------------------------- evaluation


def evaluate_and_refit(
    matrix: DataFrame, config: RecommenderConfig = RecommenderConfig()
) -> tuple[ALSModel, DataFrame]:
    """Hold out ``test_ratio`` of pairs, fit, score the hold-out, then refit on all.

    Returns the model fitted on every pair and one metrics row
    ``(rmse, n_train, n_test, n_scored)``.  Fails when the training part is empty.
    """
    split = split_ratings(matrix, config.test_ratio, config.seed).persist()
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    counts = split.agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
    ).first()
    if counts["n_train"] == 0:
        split.unpersist()
        raise ValueError("the training set is empty")
    params = dict(
        rank=config.rank,
        max_iter=config.max_iter,
        reg_param=config.reg_param,
        nonnegative=config.nonnegative,
        seed=config.seed,
    )

    def evaluate():
        held_out = FactorModel.from_als(fit_als(train, **params))
        return rmse(predict(test, held_out)).first()

    # The hold-out fit and the final fit on all pairs are independent Spark
    # jobs; submitting both at once lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=2) as pool:
        scored_future = pool.submit(evaluate)
        final_future = pool.submit(fit_als, matrix, **params)
        scored, final = scored_future.result(), final_future.result()
    spark = matrix.sparkSession
    metrics = spark.createDataFrame(
        [(scored["rmse"], counts["n_train"], counts["n_test"], scored["n_scored"])],
        "rmse double, n_train long, n_test long, n_scored long",
    )
    split.unpersist()
    return final, metrics


def evaluate_fixed_factors(
    matrix: DataFrame, model: FactorModel, test_ratio: float = 0.2, seed: int = 42
) -> DataFrame:
    """Hold-out error of a given model on the hashed test split: ``(n_test, n_scored, rmse)``."""
    test = split_ratings(matrix, test_ratio, seed).where(F.col("is_test")).drop("is_test")
    n_test = test.agg(F.count(F.lit(1)).alias("n_test"))
    scored = rmse(predict(test, model))
    return n_test.select("n_test", scored.select("n_scored").scalar().alias("n_scored"), scored.select("rmse").scalar().alias("rmse"))


def tune_als(matrix: DataFrame, grid: list[dict], test_ratio: float = 0.2, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Hold-out RMSE of each setting of ``grid`` on one shared split.

    ``grid`` rows carry ``setting_id, rank, max_iter, reg_param, nonnegative``.
    Fits run concurrently (``parallelism`` Spark jobs at a time) on the cached
    training part.  Returns ``(setting_id, rmse, n_scored, is_best)``.
    """
    spark = matrix.sparkSession
    split = split_ratings(matrix, test_ratio, seed).persist()
    train = split.where(~F.col("is_test")).drop("is_test").persist()
    test = split.where(F.col("is_test")).drop("is_test").persist()
    if train.isEmpty():
        raise ValueError("the training set is empty")

    def run(setting: dict) -> tuple:
        model = fit_als(
            train,
            rank=int(setting["rank"]),
            max_iter=int(setting["max_iter"]),
            reg_param=float(setting["reg_param"]),
            nonnegative=bool(setting["nonnegative"]),
            seed=seed,
        )
        row = rmse(predict(test, FactorModel.from_als(model))).first()
        return (int(setting["setting_id"]), row["rmse"], int(row["n_scored"]))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, grid))
    for df in (train, test, split):
        df.unpersist()
    scores = spark.createDataFrame(results, "setting_id long, rmse double, n_scored long")
    best = Window.orderBy(F.col("rmse").asc_nulls_last(), F.asc("setting_id"))
    # One row per setting of a small, fixed grid: a single ordered window is fine.
    return scores.withColumn("is_best", F.row_number().over(best) == 1)
