"""Top-k scoring of every user against every product of a factor model.

A user's score for a product is the dot product of their factor vectors.  Users
are hashed into user blocks and products into product blocks, and every two
blocks meet in one partition.  There the products come first and are arranged
for the search of ``shelfrank.functions.top_products``, which finds the exact
top k from a small share of the scores.  The users follow as a stream, each with
their rated (seen) products, so a task holds the products of one block and a
few thousand users at a time, however many it gets and however long the lists
are.  When the catalog spans several product blocks, a final ``row_number``
keeps the overall top k; Spark plans it as a window group limit that also trims
map-side, before the shuffle.

Block counts adapt to the table sizes (two scalar counts, one job).  A few
groups for every core keep all of them busy.  For a given number of groups the
rows moved, ``users * product_blocks + products * user_blocks``, are fewest when
``product_blocks`` is about ``sqrt(groups * products / users)``; every product
block also returns a list of its own for each user, which favours fewer of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.functions.top_products import Catalog, by_length
from shelfrank.schemas import RANKED

# Users x products that meet in one task; most of their scores are never computed.
MAX_GROUP_CELLS = 100_000_000_000
# Bounds of one block; its products are held in memory (rank-10 factors: 2M rows are 80 MB).
MAX_USER_BLOCK = 2_000_000
MAX_ITEM_BLOCK = 2_000_000
# Below these sizes splitting buys nothing.
MIN_USER_BLOCK = 256
MIN_ITEM_BLOCK = 4096
# Tasks for each core, so that none is left waiting for the longest.
TASKS_PER_CORE = 3
# Users, and rows with their seen products, that are held at once.
_USERS_HELD = 32_768
_ROWS_HELD = 2_000_000

_EMPTY_FEATURES = T.ArrayType(T.FloatType())


def _empty_ranked(spark) -> DataFrame:
    return spark.createDataFrame([], RANKED)


def plan_blocks(
    n_users: int, n_items: int, parallelism: int, max_user_block: int, max_item_block: int, k: int = 0
) -> tuple[int, int]:
    """(user blocks, product blocks) for the given table sizes, tasks wanted and length of the lists."""
    groups = max(parallelism, math.ceil(n_users * n_items / MAX_GROUP_CELLS))
    ideal = round(math.sqrt(groups * n_items / (n_users * (1 + k))))
    n_ib = max(math.ceil(n_items / max_item_block), min(ideal, math.ceil(n_items / MIN_ITEM_BLOCK)), 1)
    n_ub = max(math.ceil(n_users / max_user_block), min(math.ceil(groups / n_ib), math.ceil(n_users / MIN_USER_BLOCK)), 1)
    return n_ub, n_ib


def _features(rows: pa.Table) -> np.ndarray:
    values = rows["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), -1)


def _top_k_block(batches: Iterator[pa.RecordBatch], k: int, arrange=by_length) -> Iterator[pa.RecordBatch]:
    """Each user's k best unseen products among one product block.

    Products come first (without ``user_id``), then for each user a row with
    ``features`` and the seen products.
    """
    products, catalog, held, n_users, n_rows = [], None, [], 0, 0

    def ranked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        is_user = rows["product_id"].is_null()
        users, seen = rows.filter(is_user), rows.filter(rows["product_id"].is_valid())
        # Rows are in the order of users; seen products of others than these have no use.
        ids = users["user_id"].to_numpy()
        first, last = (np.searchsorted(seen["user_id"].to_numpy(), ids, side) for side in ("left", "right"))
        rated = np.repeat(np.arange(len(ids)), last - first)
        place = np.arange(len(rated)) - np.repeat(np.cumsum(last - first) - last, last - first)
        for row, rank, product, score in catalog.best(_features(users), (rated, seen["product_id"].to_numpy()[place]), k):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], rank, product, score)], RANKED.fieldNames())

    for batch in batches:
        n_products = batch["user_id"].null_count
        if n_products:
            products.append(batch.slice(0, n_products))
        if n_products == len(batch):
            continue
        if not products:
            return
        if catalog is None:
            table = pa.Table.from_batches(products)
            catalog = Catalog(table["product_id"].to_numpy(), _features(table), arrange)
            del table
            products = [None]
        batch = batch.slice(n_products)
        held.append(batch)
        n_users, n_rows = n_users + batch["product_id"].null_count, n_rows + len(batch)
        if n_users > 1 and (n_users > _USERS_HELD or n_rows > _ROWS_HELD):
            # The last user's seen products may go on in the next batch.
            rows = pa.Table.from_batches(held)
            cut = int(np.flatnonzero(rows["product_id"].is_null().to_numpy())[-1])
            yield from ranked(rows.slice(0, cut))
            held, n_users, n_rows = rows.slice(cut).to_batches(), 1, len(rows) - cut
    if n_users:
        yield from ranked(pa.Table.from_batches(held))


def top_k_products(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int,
    seen: DataFrame | None = None,
    max_user_block: int = MAX_USER_BLOCK,
    max_item_block: int = MAX_ITEM_BLOCK,
    block_scorer=None,
) -> DataFrame:
    """Each user's ``k`` best products by dot-product score, excluding ``seen``.

    ``user_factors``: ``(id, features)``; ``item_factors``: ``(id, features)``;
    ``seen``: optional ``(user_id, product_id)`` pairs never to recommend.
    Returns ``(user_id int, rank int, product_id int, score float)``, ranked by
    score descending, then product id ascending; ties never lengthen a list.
    ``block_scorer`` replaces the selection within a block (same inputs and output).
    """
    spark = user_factors.sparkSession
    users = user_factors.select(F.col("id").cast("int").alias("user_id"), "features")
    items = item_factors.select(F.col("id").cast("int").alias("product_id"), "features")
    # Both table sizes in one job: they decide the block counts.
    sizes = {
        row["side"]: row["n"]
        for row in users.select(F.lit("user").alias("side"))
        .unionByName(items.select(F.lit("item").alias("side")))
        .groupBy("side")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    n_users, n_items = sizes.get("user", 0), sizes.get("item", 0)
    if k <= 0 or n_users == 0 or n_items == 0:
        return _empty_ranked(spark)

    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    n_ub, n_ib = plan_blocks(n_users, n_items, tasks, max_user_block, max_item_block, k)

    def block(c, n):
        return F.pmod(F.xxhash64(c), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    no_id = F.lit(None).cast("int")
    rows = items.select(
        every(n_ub).alias("ub"), block("product_id", n_ib).alias("ib"), no_id.alias("user_id"), "product_id", "features"
    ).unionByName(
        users.select(block("user_id", n_ub).alias("ub"), every(n_ib).alias("ib"), "user_id", no_id.alias("product_id"), "features")
    )
    if seen is not None:
        rows = rows.unionByName(
            seen.dropna(subset=["user_id", "product_id"]).select(
                block(F.col("user_id").cast("int"), n_ub).alias("ub"),
                block(F.col("product_id").cast("int"), n_ib).alias("ib"),
                F.col("user_id").cast("int"),
                F.col("product_id").cast("int"),
                F.lit(None).cast(_EMPTY_FEATURES).alias("features"),
            )
        )
    # One partition for each pair of blocks: products first, then each user before what they have seen.
    ranked = (
        rows.repartitionById(n_ub * n_ib, F.col("ub") * F.lit(n_ib) + F.col("ib"))
        .select("user_id", "product_id", "features")
        .sortWithinPartitions(F.asc_nulls_first("user_id"), F.asc_nulls_first("product_id"))
        .mapInArrow(partial(block_scorer or _top_k_block, k=k), RANKED)
    )
    if n_ib > 1:
        best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("product_id"))
        ranked = (
            ranked.withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select(*RANKED.fieldNames())
        )
    return ranked
