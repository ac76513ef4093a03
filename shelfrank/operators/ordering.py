"""Global positions in sorted order without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table into a
single task.  Here the rows are range-partitioned on the sort key, sorted
within each partition and numbered locally; the per-partition row counts (one
row per partition) give each partition its starting offset.  Range boundaries
come from a sample, so the partitioned table is checkpointed to the shared
folder before it is used twice: a recomputation after a lost executor must see
the very same partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partition_count(df: DataFrame, n_partitions: int | None) -> int:
    if n_partitions:
        return n_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sorted_positions(
    df: DataFrame,
    order_by: Sequence[str],
    position_col: str = "position",
    running_sums: Mapping[str, Column] | None = None,
    n_partitions: int | None = None,
    start: int = 1,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``position_col``: the row's place in ascending ``order_by`` order.

    Positions start at ``start`` and have no gaps; ``order_by`` must identify
    rows uniquely for the result to be deterministic.  With ``group_by``
    (leading columns of ``order_by``, few distinct values), positions restart
    in every group.  ``running_sums`` maps new column names to numeric
    expressions whose running total (this row included, within the group) in
    that order is added as well.
    """
    order_by = list(order_by)
    group_by = list(group_by)
    if order_by[: len(group_by)] != group_by:
        raise ValueError("group_by must be the leading columns of order_by")
    running_sums = dict(running_sums or {})
    n = _partition_count(df, n_partitions)
    base = df
    for name, expr in running_sums.items():
        base = base.withColumn(f"_v_{name}", expr.cast("long"))
    ranged = (
        base.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    ranged = ranged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )

    # One row per (range partition, group): bounded by partitions x groups.
    stats = ranged.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("_local").alias("_first"),
        *[F.coalesce(F.sum(f"_v_{name}"), F.lit(0)).alias(f"_s_{name}") for name in running_sums],
    )
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part",
        *group_by,
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
        *[
            F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_o_{name}")
            for name in running_sums
        ],
    )
    out = ranged.join(F.broadcast(offsets), ["_part", *group_by])
    out = out.withColumn(
        position_col, (F.col("_row_offset") + F.col("_local") - F.col("_first") + start).cast("long")
    )
    if running_sums:
        within = Window.partitionBy("_part", *group_by).orderBy("_local").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for name in running_sums:
            out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(within))
    drop = ["_mid", "_part", "_local", "_first", "_row_offset"] + [
        c for name in running_sums for c in (f"_v_{name}", f"_o_{name}")
    ]
    return out.drop(*drop)


def dense_codes(
    keys: DataFrame, key_col: str, code_col: str = "code", n_partitions: int | None = None
) -> DataFrame:
    """Map each distinct non-null key to its 0-based place in ascending order.

    String keys sort by code point, so ``'A10'`` precedes ``'A2'``.  Returns
    ``(key_col, code_col int)``.
    """
    distinct = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    coded = sorted_positions(distinct, [key_col], position_col=code_col, n_partitions=n_partitions, start=0)
    return coded.select(key_col, F.col(code_col).cast("int").alias(code_col))


def dense_codes_by_kind(
    keys: DataFrame, kind_col: str = "kind", key_col: str = "key", code_col: str = "code",
    n_partitions: int | None = None,
) -> DataFrame:
    """Like ``dense_codes``, for several key kinds at once: codes restart per kind.

    One range partitioning and one materialization serve every kind.
    Returns ``(kind_col, key_col, code_col int)``.
    """
    distinct = keys.select(kind_col, key_col).where(F.col(key_col).isNotNull()).distinct()
    coded = sorted_positions(
        distinct, [kind_col, key_col], position_col=code_col, n_partitions=n_partitions, start=0,
        group_by=[kind_col],
    )
    return coded.select(kind_col, key_col, F.col(code_col).cast("int").alias(code_col))
