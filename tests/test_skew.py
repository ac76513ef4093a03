"""Hot keys: salted joins give the plain join's answer with the hot key spread out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.skew import heavy_keys, salted_join
from tests.conftest import assert_same_rows


def _skewed(spark):
    # One key holds a third of the rows, with exact repeats among them.
    hot = spark.range(0, 3000).select(F.lit(7).alias("k"), (F.col("id") % 100).alias("v"))
    cold = spark.range(0, 6000).select((F.col("id") % 500 + 10).alias("k"), F.col("id").alias("v"))
    return hot.unionByName(cold)


def test_salted_join_equals_plain_join(spark):
    big = _skewed(spark)
    small = spark.range(0, 520).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = big.join(small.where("k % 3 = 1 or k = 7"), "k", how).collect()
        got = salted_join(big, small.where("k % 3 = 1 or k = 7"), ["k"], how, rows_per_task=100).collect()
        assert_same_rows(got, expected)


@pytest.fixture()
def shuffled(spark):
    """Joins go through a shuffle whose partitions are left as they are."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("-1", "false")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_every_hot_key_is_split(spark, shuffled):
    big = spark.range(0, 100_000).select((F.col("id") % 100).alias("k"), "id")
    small = spark.range(0, 100).select(F.col("id").alias("k"))
    assert heavy_keys(big, ["k"], 100).count() == 100
    joined = salted_join(big, small, ["k"], rows_per_task=100).withColumn("part", F.spark_partition_id())
    parts = joined.select("k", "part").distinct().groupBy("k").count()
    assert joined.count() == 100_000
    assert parts.agg(F.min("count")).first()[0] > 1


def test_null_keys_are_spread(spark, shuffled):
    big = spark.range(0, 10_000).select(F.when(F.col("id") < 10, F.col("id")).alias("k"), "id")
    small = spark.range(0, 5).select(F.col("id").alias("k"), F.lit(1).alias("w"))
    joined = salted_join(big, small, ["k"], "left").withColumn("part", F.spark_partition_id())
    rows = joined.where("k is null").groupBy("part").count().collect()
    assert joined.count() == 10_000
    assert len(rows) > 1 and max(r["count"] for r in rows) < 5_000
