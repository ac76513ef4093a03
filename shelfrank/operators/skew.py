"""Joins that stay balanced when one key holds a large share of the rows.

Interaction tables are heavily skewed: one product or one user can own a third
of all rows.  A plain shuffle join sends every row of such a key to one task.

``heavy_keys`` finds the keys with more rows than a task should get, by a
partial (map-side combined) aggregation.  There are at most ``rows /
rows_per_task`` of them, so the set is small at any size and can be broadcast.
``salted_join`` spreads the rows of each heavy
key over ``ceil(rows / rows_per_task)`` salt values; the one matching row of
the other side is replicated once per salt.  The big side is read once, tagged
through the small broadcast, and shuffled once on ``(key, salt)``; keys that
are not heavy keep salt 0 and join as usual.  Null keys match nothing, so their
rows are spread as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a single join task should receive at most.
ROWS_PER_TASK = 2_000_000
# Salts for rows with a null key.
NULL_SALTS = 4_096


def heavy_keys(df: DataFrame, on: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The keys of ``df`` with more than ``rows_per_task`` rows, with their row count ``_n``."""
    return df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heavy: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``big`` to ``small`` (one row per key) without a hot shuffle partition.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  ``heavy``
    holds candidate hot keys with their row count ``_n`` in ``big`` (default:
    ``heavy_keys(big, on)``); keys of fewer rows than ``rows_per_task`` have no effect.
    """
    on = list(on)
    if heavy is None:
        heavy = heavy_keys(big, on, rows_per_task)
    salts = F.broadcast(
        heavy.select(*on, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_salts")).where(
            F.col("_salts") > 1
        )
    )
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    no_key = F.lit(False)
    for c in on:
        no_key = no_key | F.col(c).isNull()
    tagged = (
        big.join(salts, on, "left")
        .withColumn(
            "_salt",
            F.when(no_key, F.pmod(row_hash, F.lit(NULL_SALTS)))
            .when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts"))).cast("int"),
        )
        .drop("_salts")
    )
    replicated = (
        small.join(salts, on, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    return tagged.join(replicated, on + ["_salt"], how).drop("_salt")
