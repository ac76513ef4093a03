"""Products most like each other: by their factors in a model, or by who rated them.

``similar_products`` compares all products of a model.  They are dealt into
blocks, and every two blocks meet once, in one task that multiplies their
vectors and keeps the best partners for the products of *both*, so each score
is computed once and is the same in both directions.  Only ``top_n`` rows for
each product and task leave it.

``rated_together`` compares products by their raters.  The pairs in an ordinary
history are written out and counted.  Users with very long histories would
make too many, so what they have in common is looked up for those pairs, and
products that only such users share meet in blocks like those above.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.prepare import filter_by_support
from shelfrank.operators.skew import ROWS_PER_TASK, salted_join
from shelfrank.session import cut_lineage

# Products in a block: two blocks of vectors and a slice of their scores fit a task.
BLOCK_ROWS = 50_000
# Below this, more tasks cost more than they gain.
MIN_BLOCK_ROWS = 500
# Scores held at once; choosing the best of them takes several times their memory.
CHUNK_CELLS = 2_000_000

SIMILAR = "product_id bigint, similar_id bigint, similarity double"

# Products in a history whose pairs are written out.
LONG_HISTORY = 1_000
# Raters multiplied at once.
RATERS = 1_024
SHARED = "product_id int, related_id int, n_both bigint, n_sum bigint"


def _best(scores: np.ndarray, partners: np.ndarray, top_n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top_n`` highest scores of each row and the partners they are with."""
    if scores.shape[1] <= top_n:
        return scores, partners
    place = np.argpartition(-scores, top_n - 1, axis=1)[:, :top_n]
    return np.take_along_axis(scores, place, axis=1), np.take_along_axis(partners, place, axis=1)


def _score_blocks(group: pd.DataFrame, top_n: int) -> pd.DataFrame:
    """Best partners of all products in two blocks (``side`` 0 and 1), or in one that meets itself."""
    left, right = (group[group["side"] == side] for side in (0, 1))
    alone = bool((group["i"] == group["j"]).all())
    right = left if alone else right
    if left.empty or right.empty:
        return pd.DataFrame({"product_id": [], "similar_id": [], "similarity": []})
    a, b = np.stack(left["unit"].to_numpy()), np.stack(right["unit"].to_numpy())
    a_ids, b_ids = left["product_id"].to_numpy(), right["product_id"].to_numpy()
    step, found = max(1, CHUNK_CELLS // len(b)), []
    # Best partners of the right side so far, over all slices of the left one.
    held = np.full((len(b), 1), -np.inf), np.zeros((len(b), 1), np.int64)
    for at in range(0, len(a), step):
        scores, ids = a[at : at + step] @ b.T, a_ids[at : at + step]
        if alone:
            # Each pair of a block that meets itself counts once, and no product with itself.
            scores[np.arange(len(b)) <= at + np.arange(len(ids))[:, None]] = -np.inf
        found.append((ids, *_best(scores, np.broadcast_to(b_ids, scores.shape), top_n)))
        both = np.hstack([held[0], scores.T]), np.hstack([held[1], np.broadcast_to(ids, scores.T.shape)])
        held = _best(*both, top_n)
    found.append((b_ids, *held))
    rows = []
    for ids, values, partners in found:
        row, place = np.nonzero(np.isfinite(values))
        rows.append(pd.DataFrame({"product_id": ids[row], "similar_id": partners[row, place], "similarity": values[row, place]}))
    return pd.concat(rows, ignore_index=True)


def meet_in_blocks(products: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Deal products into blocks and repeat each for every pair of blocks ``(i, j)`` it is in, on its ``side``."""
    n = products.count()
    if block_rows is None:
        # Enough pairs of blocks for all cores, unless blocks get too small.
        wanted = math.ceil(math.sqrt(2 * products.sparkSession.sparkContext.defaultParallelism))
        block_rows = min(BLOCK_ROWS, max(MIN_BLOCK_ROWS, math.ceil(n / wanted)))
    blocks = max(1, math.ceil(n / block_rows))
    mine = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int")
    return (
        products.withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select(
            F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
            (F.col("mine") > F.col("other")).cast("int").alias("side"), *products.columns,
        )
    )


def similar_products(item_factors: DataFrame, top_n: int = 5, block_rows: int | None = None) -> DataFrame:
    """For every product, the ``top_n`` others with the highest cosine of their factors.

    Returns ``(product_id, rank, similar_id, similarity)``.  Products whose
    factors are all zero have no direction and take no part.  Ties go to the
    smaller id.
    """
    if top_n <= 0:
        raise ValueError(f"top_n must be positive, got {top_n}")
    length = F.sqrt(F.aggregate("f", F.lit(0.0), lambda total, x: total + x * x))
    units = (
        item_factors.select(F.col("id").cast("long").alias("product_id"), F.col("features").cast("array<double>").alias("f"))
        .withColumn("length", length).where("length > 0")
        .select("product_id", F.transform("f", lambda x: x / F.col("length")).alias("unit"))
    )
    meeting = meet_in_blocks(units, block_rows)
    found = meeting.groupBy("i", "j").applyInPandas(partial(_score_blocks, top_n=top_n), SIMILAR)
    # A product has at most ``top_n`` rows for each block it met.
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.asc("similar_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n).select(
        "product_id", "rank", "similar_id", "similarity"
    )


def _incidence(raters: list[np.ndarray], first: int) -> np.ndarray:
    """Which of the ``RATERS`` raters from number ``first`` on rated each product."""
    out = np.zeros((len(raters), RATERS), np.float32)
    for row, codes in enumerate(raters):
        begin, end = np.searchsorted(codes, (first, first + RATERS))
        out[row, codes[begin:end] - first] = 1
    return out


def _share_blocks(group: pd.DataFrame, top_n: int, min_both: int) -> pd.DataFrame:
    """For all products in two blocks, those of the other block that share most of their long-history raters."""
    group = group.sort_values("product_id")
    left, right = (group[group["side"] == side] for side in (0, 1))
    alone = bool((group["i"] == group["j"]).all())
    right = left if alone else right
    names = [c.split()[0] for c in SHARED.split(", ")]
    if left.empty or right.empty:
        return pd.DataFrame({name: [] for name in names})
    known = np.unique(np.concatenate(group["long_raters"].to_list()))
    a, b = ([np.sort(np.searchsorted(known, r)) for r in side["long_raters"]] for side in (left, right))
    (a_ids, a_n), (b_ids, b_n) = ((side["product_id"].to_numpy(), side["n_raters"].to_numpy()) for side in (left, right))

    def best(share: np.ndarray) -> np.ndarray:
        # Partners are in the order of their ids, which a stable sort keeps among equals.
        return np.argsort(-share, axis=1, kind="stable")[:, :top_n]

    step, rows = max(1, CHUNK_CELLS // len(b)), []
    # Best partners of the right side so far: share, id, common raters and sum of raters.
    held = [np.full((len(b), 0), kind) for kind in (0.0, 0, 0, 0)]
    for at in range(0, len(a), step):
        part = slice(at, at + step)
        both = sum(_incidence(a[part], k) @ _incidence(b, k).T for k in range(0, len(known), RATERS)).astype(np.int64)
        total = a_n[part, None] + b_n[None, :]
        share = np.where(both >= min_both, both / (total - both), -1)
        if alone:
            # Each pair of a block that meets itself counts once, and no product with itself.
            share[np.arange(len(b)) <= at + np.arange(len(share))[:, None]] = -1
        ids = np.broadcast_to(a_ids[part, None], share.shape)
        chosen = best(share)
        take = lambda x: np.take_along_axis(x, chosen, axis=1)
        row, place = np.nonzero(take(share) > 0)
        rows.append((a_ids[part][row], b_ids[chosen][row, place], take(both)[row, place], take(total)[row, place]))
        held = [np.hstack([old, new.T]) for old, new in zip(held, (share, ids, both, total))]
        chosen = best(held[0])
        held = [take(x) for x in held]
    row, place = np.nonzero(held[0] > 0)
    rows.append((b_ids[row], *(x[row, place] for x in held[1:])))
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows)))))


def rated_together(
    pairs: DataFrame, top_n: int = 5, min_both: int = 5, long_history: int = LONG_HISTORY, block_rows: int | None = None
) -> DataFrame:
    """For every product, the ``top_n`` others that share most of its raters.

    ``pairs`` holds ``(user_id, product_id)``; repeated rows count once.  Two
    products are related when at least ``min_both`` users rated both;
    ``similarity`` is the number of those (``n_both``) out of all who rated
    either.  Returns ``(product_id, rank, related_id, n_both, similarity)``,
    ties by the smaller id.  ``long_history`` decides how a user's pairs are
    counted and has no effect on the result.
    """
    if top_n <= 0 or min_both <= 0:
        raise ValueError(f"top_n and min_both must be positive, got {top_n} and {min_both}")
    # A product with fewer raters is related to none.
    rated = cut_lineage(filter_by_support(cut_lineage(pairs.select("user_id", "product_id").dropna().distinct()), "product_id", min_both))
    histories = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    long = cut_lineage(histories.where(F.col("_n") > long_history))
    split = lambda how: salted_join(rated, long.select("user_id"), ["user_id"], how, heavy=long.where(F.col("_n") > ROWS_PER_TASK))

    # There is at most one long history for every ``long_history`` rated pairs.
    long_raters = split("left_semi").groupBy("product_id").agg(F.collect_list("user_id").alias("long_raters"))
    products = cut_lineage(
        rated.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_raters")).join(long_raters, "product_id", "left")
        .select("product_id", "n_raters", F.coalesce("long_raters", F.array().cast("array<int>")).alias("long_raters"))
    )
    lists = split("left_anti").groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("all"))
    written_out = (
        lists.select("all", F.posexplode("all").alias("at", "a"))
        .select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    )
    facts = lambda name: products.select(
        F.col("product_id").alias(name), F.col("n_raters").alias(f"n_{name}"), F.col("long_raters").alias(f"long_{name}")
    )
    counted = written_out.join(facts("a"), "a").join(facts("b"), "b").select(
        "a", "b", (F.col("n") + F.size(F.array_intersect("long_a", "long_b"))).alias("n_both"), (F.col("n_a") + F.col("n_b")).alias("n_sum")
    ).where(F.col("n_both") >= min_both)
    directions = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    counted = counted.select(directions.alias("d"), "n_both", "n_sum").select(
        F.col("d.x").alias("product_id"), F.col("d.y").alias("related_id"), "n_both", "n_sum"
    )

    # These counts leave out other raters.  A pair that has some is in ``counted``, too, with a count at least as high,
    # so it can't keep a better partner out of the best.
    shared = meet_in_blocks(products.where(F.size("long_raters") >= min_both), block_rows).groupBy("i", "j").applyInPandas(
        partial(_share_blocks, top_n=top_n, min_both=min_both), SHARED
    )
    related = counted.unionByName(shared).groupBy("product_id", "related_id").agg(F.max("n_both").alias("n_both"), F.max("n_sum").alias("n_sum"))
    related = related.withColumn("similarity", F.col("n_both") / (F.col("n_sum") - F.col("n_both")))
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.asc("related_id"))
    return related.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n).select(
        "product_id", "rank", "related_id", "n_both", "similarity"
    )
