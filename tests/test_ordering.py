"""Distributed positions and running totals against a plain in-memory sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.ordering import sorted_positions


@pytest.mark.parametrize("seed,n_rows,n_parts", [(1, 0, 3), (2, 1, 4), (3, 257, 5), (4, 1000, 13)])
def test_positions_and_running_sums_match_a_sort(spark, seed, n_rows, n_parts):
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), rng.randint(0, 50), i, rng.randint(0, 9)) for i in range(n_rows)]
    df = spark.createDataFrame(rows, "g string, k int, uid int, v int")

    got = sorted_positions(df, ["k", "uid"], running_sums={"cum": F.col("v")}, n_partitions=n_parts).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[2]))
    expected, total = {}, 0
    for pos, r in enumerate(ordered, start=1):
        total += r[3]
        expected[r[2]] = (pos, total)
    assert {r.uid: (r.position, r.cum) for r in got} == expected

    grouped = sorted_positions(
        df, ["g", "k", "uid"], running_sums={"cum": F.col("v")}, n_partitions=n_parts, start=0, group_by=["g"]
    ).collect()
    expected_grouped = {}
    for g in "ab":
        total = 0
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            total += r[3]
            expected_grouped[r[2]] = (pos, total)
    assert {r.uid: (r.position, r.cum) for r in grouped} == expected_grouped


def test_group_by_must_lead_the_order(spark):
    df = spark.createDataFrame([("a", 1)], "g string, k int")
    with pytest.raises(ValueError):
        sorted_positions(df, ["k", "g"], group_by=["g"])
