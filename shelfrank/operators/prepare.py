"""Preparation: raw ratings and raw reviews into clean interaction tables.

Two feeds exist.  The ratings feed is a headed text file whose values are all
strings; it becomes the *rating matrix* (one row per user-product pair, mean
rating).  The reviews feed is semi-structured; it becomes integer-coded
*interactions* after dropping incomplete and repeated rows and a one-pass
support filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.parsing import parse_finite_float, parse_integer
from shelfrank.operators.ordering import dense_codes_by_kind
from shelfrank.operators.skew import ROWS_PER_TASK, heavy_keys, salted_join
from shelfrank.schemas import RATING_COLUMNS
from shelfrank.session import cut_lineage

# Rows of one stretch of arrivals whose keys may be ordered by a single task.
SLICE_ROWS = 1_000_000

# ---------------------------------------------------------------- ratings feed


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip spaces around column names; renames positionally, so dots are harmless."""
    return df.toDF(*[c.strip() for c in df.columns])


def require_columns(df: DataFrame, required: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Keep exactly the required columns, or fail naming the missing ones, sorted."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    positions = {name: i for i, name in enumerate(df.columns)}
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return renamed.select(*[F.col(f"_c{positions[name]}").alias(name) for name in required])


def coerce_ratings(raw: DataFrame) -> DataFrame:
    """Parse every raw row and give the first reason it cannot be used.

    Returns ``raw_user_id, raw_product_id, raw_rating, user_id int,
    product_id int, rating float, reason``; ``reason`` is null for a usable
    row, else ``bad_user_id``, ``bad_product_id`` or ``bad_rating``.
    """
    parsed = raw.select(
        F.col("user_id").alias("raw_user_id"),
        F.col("product_id").alias("raw_product_id"),
        F.col("rating").alias("raw_rating"),
        parse_integer("user_id").alias("user_id"),
        parse_integer("product_id").alias("product_id"),
        parse_finite_float("rating").alias("rating"),
    )
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("product_id").isNull(), F.lit("bad_product_id"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
    )
    return parsed.withColumn("reason", reason)


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Typed ``(user_id int, product_id int, rating float)`` of the usable rows."""
    typed = raw.select(
        parse_integer("user_id").alias("user_id"),
        parse_integer("product_id").alias("product_id"),
        parse_finite_float("rating").alias("rating"),
    )
    return typed.dropna(subset=list(RATING_COLUMNS))


def average_pairs(ratings: DataFrame) -> DataFrame:
    """One row per (user, product): the mean of all its ratings as a float.

    ``avg`` is algebraic, so Spark combines map-side before the shuffle and a
    pair repeated millions of times still reaches the reducer as one partial.
    """
    return ratings.groupBy("user_id", "product_id").agg(
        F.avg("rating").cast("float").alias("rating")
    )


def rating_matrix(raw: DataFrame) -> DataFrame:
    """Raw string ratings to the rating matrix ``(user_id, product_id, rating)``."""
    return average_pairs(valid_ratings(raw))


def seen_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) of usable rows: products a user has rated."""
    return distinct_keys(valid_ratings(raw), ["user_id", "product_id"])


# ---------------------------------------------------------------- reviews feed


def concat_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of input chunks aligned by column name; missing columns become null."""
    if not frames:
        raise ValueError("no input batches")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def select_interactions(
    df: DataFrame, user: str = "reviewerID", product: str = "asin", rating: str = "overall"
) -> DataFrame:
    """Keep three source columns under the names ``user_id, product_id, rating``."""
    return df.select(F.col(user).alias("user_id"), F.col(product).alias("product_id"), F.col(rating).alias("rating"))


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols`` (distinct users, distinct seen pairs, ...)."""
    return df.select(*cols).distinct()


def cap_rows(df: DataFrame, n: int, arrived: str = "loaded_at", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The ``n`` rows that arrived first, exactly; rows without an arrival time come last.

    Nothing is sorted as a whole.  Rows are counted by day, then by hour,
    minute and second of the day where the cap falls, until a slice of at most
    ``slice_rows`` rows is left.  Only its narrow keys are ordered.  Rows of one
    instant go by a hash of their contents, so the outcome does not depend on
    how the table is split into files.
    """
    kind = df.schema[arrived].dataType
    at, text = F.col(arrived), F.col(arrived).cast("string")
    left, part, before = n, df, F.lit(False)
    for width in (len("2014-10-01"), len("2014-10-01 12"), len("2014-10-01 12:30"), len("2014-10-01 12:30:59")):
        counts = (
            part.where(at.isNotNull()).groupBy(F.substring(text, 1, width).alias("slot"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(at).cast("string").alias("first"), F.max(at).cast("string").alias("last"))
            .orderBy("slot").collect()
        )
        chosen = None
        for row in counts:
            if row["n"] >= left:
                chosen = row
                break
            left -= row["n"]
        if chosen is None:
            return df.where(at.isNotNull()).unionByName(df.where(at.isNull()).limit(left))
        first, last = (F.lit(chosen[end]).cast(kind) for end in ("first", "last"))
        before, part = at < first, df.where((at >= first) & (at <= last))
        if chosen["n"] <= slice_rows:
            break
    if left <= 0:
        return df.where(before)
    key = F.struct(text.alias("at"), F.xxhash64(*df.columns).alias("hash"))
    keys = part.select(key.alias("key")).orderBy("key").limit(left)
    bound = keys.agg(F.max("key").alias("key")).first()["key"]
    same = F.struct(F.lit(bound["at"]).alias("at"), F.lit(bound["hash"]).alias("hash"))
    # Rows with the same key are copies of each other; some of them may be over the cap.
    n_same = keys.where(F.col("key") == same).count()
    return df.where(before).unionByName(part.where(key < same)).unionByName(part.where(key == same).limit(n_same))


def review_interactions(reviews: DataFrame) -> DataFrame:
    """Project reviews onto ``(reviewer_id, asin, overall)``."""
    return reviews.select("reviewer_id", "asin", F.col("overall").cast("double").alias("overall"))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (default: all columns)."""
    condition = F.lit(True)
    for c in cols or df.columns:
        condition = condition & F.col(c).isNotNull()
    return df.where(condition)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep one row per distinct value of all columns (exact comparison)."""
    return df.dropDuplicates()


def filter_by_support(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep rows whose ``key`` has at least ``min_rows`` rows in ``df``.

    Counting is a partial aggregation; the membership test is a semi join in
    which the heaviest keys are salted (see ``salted_join``).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    supported = counts.where(F.col("_n") >= min_rows).select(key)
    heavy = counts.where(F.col("_n") > ROWS_PER_TASK)
    return salted_join(df, supported, [key], "left_semi", heavy=heavy).select(*df.columns)


def filter_active_users(df: DataFrame, min_count: int = 5, user_col: str = "user_id") -> DataFrame:
    """Rows of users with at least ``min_count`` rows."""
    return filter_by_support(df, user_col, min_count)


def filter_supported_products(df: DataFrame, min_count: int = 5, product_col: str = "product_id") -> DataFrame:
    """Rows of products with at least ``min_count`` rows (count what is left after the user filter)."""
    return filter_by_support(df, product_col, min_count)


def support_filter(
    triples: DataFrame,
    user_col: str = "reviewer_id",
    product_col: str = "asin",
    min_user: int = 5,
    min_product: int = 5,
) -> DataFrame:
    """One pass: keep active users first, then products supported by what is left.

    Not repeated until stable, so a kept user may end below ``min_user`` rows.
    Each level reads its input twice (count, then filter), so the users' level
    is materialized to the shared checkpoint folder before the products' level
    counts it; the caller materializes ``triples`` the same way.
    """
    active = cut_lineage(filter_active_users(triples, min_user, user_col))
    return filter_supported_products(active, min_product, product_col)


def clean_reviews(reviews: DataFrame, min_user: int = 5, min_product: int = 5) -> DataFrame:
    """Reviews to complete, distinct, supported ``(reviewer_id, asin, overall)``.

    The raw reviews are scanned once: the distinct triples are materialized
    before the support filter reads them twice.
    """
    triples = cut_lineage(distinct_rows(drop_incomplete(review_interactions(reviews))))
    return support_filter(triples, min_user=min_user, min_product=min_product)


def encode_ids(
    interactions: DataFrame,
    user_col: str = "reviewer_id",
    product_col: str = "asin",
    n_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Dense 0-based codes, in code-point order, for users and for products.

    Both dictionaries come out of one distributed ordering pass.  Returns
    ``(user_codes(key, code), product_codes(key, code))``.
    """
    keys = interactions.select(F.lit("user").alias("kind"), F.col(user_col).alias("key")).unionByName(
        interactions.select(F.lit("product").alias("kind"), F.col(product_col).alias("key"))
    )
    coded = dense_codes_by_kind(keys, n_partitions=n_partitions)
    users = coded.where(F.col("kind") == "user").select("key", "code")
    products = coded.where(F.col("kind") == "product").select("key", "code")
    return users, products


def apply_codes(
    interactions: DataFrame,
    user_codes: DataFrame,
    product_codes: DataFrame,
    user_col: str = "reviewer_id",
    product_col: str = "asin",
    rating_col: str = "overall",
) -> DataFrame:
    """Replace source keys by their codes: ``(user_id int, product_id int, rating double)``.

    Both dictionaries are one row per key; the heaviest users and products are
    salted so a hot key does not pin one task.
    """
    u = user_codes.select(F.col("key").alias(user_col), F.col("code").alias("user_id"))
    p = product_codes.select(F.col("key").alias(product_col), F.col("code").alias("product_id"))
    with_user = salted_join(interactions, u, [user_col])
    with_both = salted_join(with_user, p, [product_col], heavy=heavy_keys(interactions, [product_col]))
    return with_both.select("user_id", "product_id", F.col(rating_col).cast("double").alias("rating"))
