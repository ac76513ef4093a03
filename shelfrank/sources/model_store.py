"""Persisting factor models so later jobs score without retraining.

Two layouts are read and written:

* MLlib's own ``ALSModel`` layout (``metadata/``, ``userFactors/``,
  ``itemFactors/``), written with ``ALSModel.write().overwrite()`` when the
  model was trained here and read with ``ALSModel.load``;
* factor tables given as DataFrames: ``user_factors/`` and ``item_factors/``
  Parquet (``id bigint, features array<float>``) plus a one-line JSON
  ``metadata/`` holding the rank.

Parquet keeps 32-bit floats bit for bit in both.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.model import FactorModel


def save_model(model: FactorModel | ALSModel, path: str, enabled: bool = True) -> bool:
    """Write ``model`` under ``path``, overwriting; a no-op when ``enabled`` is false."""
    if not enabled:
        return False
    root = path.rstrip("/")
    if isinstance(model, ALSModel):
        model.write().overwrite().save(root)
        return True
    spark = model.user_factors.sparkSession
    model.user_factors.select(F.col("id").cast("long").alias("id"), "features").write.mode(
        "overwrite"
    ).parquet(f"{root}/user_factors")
    model.item_factors.select(F.col("id").cast("long").alias("id"), "features").write.mode(
        "overwrite"
    ).parquet(f"{root}/item_factors")
    spark.createDataFrame([(int(model.rank),)], "rank int").coalesce(1).write.mode("overwrite").json(
        f"{root}/metadata"
    )
    return True


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Read a model written by ``save_model`` (either layout)."""
    root = path.rstrip("/")
    # Either layout may have been saved over the other; the metadata is that of the last one.
    about = spark.read.schema("rank int, class string").json(f"{root}/metadata").first()
    if about["class"]:
        return FactorModel.from_als(ALSModel.load(root))
    rank = about["rank"]
    return FactorModel(
        spark.read.parquet(f"{root}/user_factors"),
        spark.read.parquet(f"{root}/item_factors"),
        int(rank),
    )
