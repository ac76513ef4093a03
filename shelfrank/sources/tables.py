"""Parquet tables of one data folder, read by name with a fixed projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ratings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ratings feed: ``user_id, product_id, rating`` (+ extras) as strings."""
    return read_table(spark, data_dir, "ratings_feed")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product reviews."""
    return read_table(spark, data_dir, "reviews")


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User factors of a trained model: ``id, features``."""
    return read_table(spark, data_dir, "user_factors").select("id", "features")


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product factors of a trained model: ``id, features``."""
    return read_table(spark, data_dir, "item_factors").select("id", "features")


def rec_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored recommendation documents."""
    return read_table(spark, data_dir, "rec_documents")


def user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving request log."""
    return read_table(spark, data_dir, "user_requests")


def als_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model settings to compare."""
    return read_table(spark, data_dir, "als_grid")
