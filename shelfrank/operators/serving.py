"""Serving queries over stored recommendation documents, answered in batch.

The serving store holds one document per insert: ``_id`` (increasing with
insertion), ``user_id``, ``recommendations`` (list of product-score entries,
best first) and ``generated_at``.  A user may have been stored twice.  These
operators answer what the lookup, listing and statistics endpoints answer,
for whole request logs at once, plus the checks run before publishing.

Document order is ``(user_id, _id)``.  Listings and per-request answers use
distributed positions and running sums (see ``ordering``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.functions.parsing import parse_integer
from shelfrank.operators.ordering import sorted_positions
from shelfrank.operators.skew import ROWS_PER_TASK, heavy_keys, salted_join
from shelfrank.session import cut_lineage
from shelfrank.schemas import ENTRY_LIST

LOOKUP_ROUTE = "/recommendations/{user_id}"
LISTING_ROUTE = "/recommendations"
STATS_ROUTE = "/recommendations/stats"
DEFAULT_LIST_LIMIT = 100
DEFAULT_STATS_SAMPLE = 10
# Documents that one task may sort to answer a listing.
MAX_PAGE = 10_000

_POPULAR = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("n_raters", T.LongType()),
    ]
)


def _empty_entries() -> Column:
    return F.array().cast(ENTRY_LIST)


def _length(recs: Column) -> Column:
    """Entries of a list, 0 for a null one; ``size(null)`` depends on the session's settings."""
    return F.when(recs.isNull(), F.lit(0)).otherwise(F.size(recs))


def conformed_entries(recs: Column | str = "recommendations") -> Column:
    """Entries reduced to ``(product_id int, score double)``; a null list becomes []."""
    recs = F.col(recs) if isinstance(recs, str) else recs
    shaped = F.transform(
        recs,
        lambda e: F.struct(
            e["product_id"].cast("int").alias("product_id"), e["score"].cast("double").alias("score")
        ),
    )
    return F.coalesce(shaped, _empty_entries())


def conform_documents(docs: DataFrame) -> DataFrame:
    """Project documents onto the response shape ``(user_id, recommendations)``."""
    return docs.select("user_id", conformed_entries().alias("recommendations"))


def stamp_documents(docs: DataFrame, run_date: str) -> DataFrame:
    """Conformed documents with ``generated_at`` set to ``run_date`` on every row."""
    return conform_documents(docs).withColumn("generated_at", F.to_date(F.lit(run_date)))


def first_documents(docs: DataFrame) -> DataFrame:
    """Each user's first stored document (smallest ``_id``)."""
    return docs.groupBy("user_id").agg(
        F.min_by(F.struct("_id", "recommendations"), "_id").alias("_doc")
    ).select("user_id", "_doc._id", "_doc.recommendations")


def latest_documents(docs: DataFrame) -> DataFrame:
    """Each user's latest stored document (greatest ``_id``)."""
    return docs.groupBy("user_id").agg(
        F.max_by(F.struct("_id", "recommendations"), "_id").alias("_doc")
    ).select("user_id", "_doc._id", "_doc.recommendations")


def superseded_documents(docs: DataFrame) -> DataFrame:
    """Documents that are not their user's latest: the ones publishing sets aside."""
    latest = latest_documents(docs).select("user_id", F.col("_id").alias("_latest"))
    # A user stored many times is a hot key of this join: salt it.
    return salted_join(docs, latest, ["user_id"]).where(F.col("_id") != F.col("_latest")).drop("_latest")


def count_documents(docs: DataFrame) -> DataFrame:
    """``total_users``: the number of stored documents (not distinct users)."""
    return docs.agg(F.count(F.lit(1)).alias("total_users"))


def list_users(docs: DataFrame) -> DataFrame:
    """Every user with a document, and how many documents they have."""
    return docs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_documents"))


def find_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Users stored more than once: count, their ``_id`` values sorted, the kept one.

    Counting is combined map-side; only documents of duplicated users (found by
    a salted semi join) reach the id collection.
    """
    counts = docs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_documents"))
    duplicated = counts.where(F.col("n_documents") > 1)
    heavy = counts.where(F.col("n_documents") > ROWS_PER_TASK).withColumnRenamed("n_documents", "_n")
    dup_docs = salted_join(docs.select("user_id", "_id"), duplicated.select("user_id"), ["user_id"], "left_semi", heavy=heavy)
    ids = dup_docs.groupBy("user_id").agg(F.sort_array(F.collect_list("_id")).alias("doc_ids"))
    return duplicated.join(ids, "user_id").select(
        "user_id", "n_documents", "doc_ids", F.array_max("doc_ids").alias("kept_id")
    )


def document_entries(docs: DataFrame) -> DataFrame:
    """One row per list entry: ``_id, user_id, position (1-based), product_id, score``."""
    return docs.select(
        "_id", "user_id", F.posexplode("recommendations").alias("_pos", "_entry")
    ).select(
        "_id",
        "user_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_entry.product_id").cast("int").alias("product_id"),
        F.col("_entry.score").cast("double").alias("score"),
    )


def lookup_product(docs: DataFrame, product_id: int) -> DataFrame:
    """Entries of any list that recommend ``product_id``: ``_id, user_id, position, score``."""
    return (
        docs.where(F.exists("recommendations", lambda e: e["product_id"] == F.lit(product_id)))
        .transform(document_entries)
        .where(F.col("product_id") == F.lit(product_id))
        .select("_id", "user_id", "position", "score")
    )


def product_reach(docs: DataFrame) -> DataFrame:
    """Per recommended product: distinct users, entries, best position, mean score."""
    return document_entries(docs).groupBy("product_id").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_entries"),
        F.min("position").cast("int").alias("best_position"),
        F.avg("score").alias("mean_score"),
    )


def rank_entries(docs: DataFrame) -> DataFrame:
    """Re-number each list's entries by score (nulls last), then product id, then position.

    Lists are sorted where they lie, so nothing is shuffled.
    """
    keyed = F.transform("recommendations", lambda e, i: F.struct(
        e["score"].isNull().alias("unscored"), (-e["score"].cast("double")).alias("worst"),
        e["product_id"].cast("int").alias("product_id"), i.alias("position"), e["score"].cast("double").alias("score"),
    ))
    return docs.select("_id", "user_id", F.posexplode(F.array_sort(keyed)).alias("_rank", "_entry")).select(
        "_id", "user_id", "_entry.product_id", "_entry.score", (F.col("_rank") + 1).cast("int").alias("rank")
    )


def exclude_seen_entries(docs: DataFrame, seen: DataFrame) -> DataFrame:
    """Entries whose (user, product) was never rated: ``_id, user_id, position, product_id, score``."""
    seen_pairs = seen.select(F.col("user_id").cast("long").alias("user_id"), F.col("product_id").cast("int").alias("product_id"))
    return document_entries(docs).join(seen_pairs, ["user_id", "product_id"], "left_anti").select(
        "_id", "user_id", "position", "product_id", "score"
    )


def due_users(served: DataFrame, seen: DataFrame) -> DataFrame:
    """``(user_id)`` of rated users whose served list is missing, null, empty, or holds a product they rated.

    ``served`` has one ``(user_id, recommendations)`` for each user, ``seen``
    the rated ``(user_id, product_id)``, each once.
    """
    pairs = seen.select(F.col("user_id").cast("long").alias("user_id"), "product_id")
    listed = served.select("user_id", F.explode("recommendations.product_id").alias("product_id"))
    outdated = listed.join(pairs, ["user_id", "product_id"], "left_semi").select("user_id", F.lit(True).alias("outdated"))
    filled = served.where(_length(F.col("recommendations")) > 0).select("user_id", F.lit(True).alias("filled"))
    return (
        pairs.select("user_id").distinct().join(filled, "user_id", "left").join(outdated.distinct(), "user_id", "left")
        .where(F.col("filled").isNull() | F.col("outdated").isNotNull()).select("user_id")
    )


# ---------------------------------------------------------------- prefixes


def _ordered_prefix(docs: DataFrame, n: int) -> DataFrame:
    """The first ``n`` documents in (user_id, _id) order."""
    return docs.orderBy("user_id", "_id").limit(n)


def list_recommendations(docs: DataFrame, limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    """The first ``limit`` documents by user (0 means all): ``position, user_id, recommendations``."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    shaped = docs.select("_id", "user_id", conformed_entries().alias("recommendations"))
    if 0 < limit <= MAX_PAGE:
        # Each task keeps its own first documents, so the others don't move.
        positioned = _ordered_prefix(shaped, limit).withColumn("position", F.row_number().over(Window.orderBy("user_id", "_id")))
    else:
        positioned = sorted_positions(shaped, ["user_id", "_id"])
        if limit:
            positioned = positioned.where(F.col("position") <= limit)
    return positioned.select(F.col("position").cast("int").alias("position"), "user_id", "recommendations")


def _entry_stats(recs: Column) -> tuple[Column, Column]:
    n_entries = _length(recs)
    score_sum = F.aggregate(
        F.coalesce(recs, _empty_entries()),
        F.lit(0.0).cast("double"),
        lambda acc, e: acc + F.coalesce(e["score"].cast("double"), F.lit(0.0)),
    )
    return n_entries, score_sum


def recommendation_stats(docs: DataFrame, sample: int | None = DEFAULT_STATS_SAMPLE) -> DataFrame:
    """``total_users`` (documents) and the pooled mean score of the first ``sample`` documents.

    The mean is the sum of every entry's score (null counts 0) over the number of
    entries, rounded half-even to 2 places; 0.0 with no entry.  ``sample=None``
    pools the whole table.
    """
    picked = docs if sample is None else _ordered_prefix(docs, sample)
    n_entries, score_sum = _entry_stats(F.col("recommendations"))
    pooled = picked.agg(F.sum(n_entries).alias("_n"), F.sum(score_sum).alias("_s"))
    avg = F.coalesce(F.bround(F.try_divide(F.col("_s"), F.col("_n")), 2), F.lit(0.0))
    total = count_documents(docs).scalar()
    return pooled.select(total.alias("total_users"), avg.alias("avg_score_sample"))


# ---------------------------------------------------------------- request log


def lookup_requests(requests: DataFrame, bits: int = 64) -> DataFrame:
    """Distinct lookup requests with a well-formed user id: ``request_id, user_id``."""
    return (
        requests.where(F.col("route") == LOOKUP_ROUTE)
        .select("request_id", parse_integer("user_id", bits).alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .dropDuplicates(["request_id"])
    )


def user_document(served: DataFrame, user_id: int) -> DataFrame:
    """One user's served document: a point lookup the Parquet scan answers.

    The equality filter is pushed into the scan; the served table is sorted by
    ``user_id``, so row-group statistics skip nearly all of it.  An unknown user
    gives no row; a user with nothing to recommend gives one row with ``[]``.
    """
    return served.where(F.col("user_id") == F.lit(user_id)).select(
        "user_id", conformed_entries().alias("recommendations")
    )


def lookup_user(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Each logged lookup's answer: the user's first stored document, [] for an empty list.

    Unknown users and malformed ids get no row.
    """
    first = first_documents(docs).select("user_id", conformed_entries().alias("recommendations"))
    # One user may be requested far more than others: salt the heaviest ids.
    return salted_join(lookup_requests(requests), first, ["user_id"]).select(
        "request_id", "user_id", "recommendations"
    )


def bulk_lookup(requests: DataFrame, served: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The served list of each ``(request_id, user_id)``; requests for unknown users get no row.

    With ``served`` in buckets of users, only the requests move.  Users with
    more than ``rows_per_task`` requests are few; their lists go to every task,
    so their requests stay where they are.
    """
    hot = F.broadcast(cut_lineage(heavy_keys(requests, ["user_id"], rows_per_task).select("user_id")))
    columns = ["request_id", "user_id", "recommendations"]
    of_hot = requests.join(F.broadcast(served.join(hot, "user_id", "left_semi")), "user_id").select(columns)
    return requests.join(hot, "user_id", "left_anti").join(served, "user_id").select(columns).unionByName(of_hot)


def answer_requests(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Outcome and answer size of every distinct logged request.

    Returns ``request_id, route, status, n_documents, n_entries``.  The log is
    deduplicated once and flows through two left joins: lookups meet their
    user's first document, listings and statistics the running entry total of
    the document prefix they read (one table of positions for every prefix).
    """
    distinct = requests.dropDuplicates(["request_id"]).select("request_id", "route", "user_id", "limit_param")
    shaped = docs.select("_id", "user_id", _length(F.col("recommendations")).alias("_len"))
    positioned = sorted_positions(shaped, ["user_id", "_id"], running_sums={"cum_entries": F.col("_len")})
    prefix = positioned.select(F.col("position").alias("_wanted"), F.col("cum_entries"))
    total = docs.agg(F.count(F.lit(1)).alias("n")).scalar()
    first = first_documents(docs).select(
        F.col("user_id").alias("_uid"),
        _length(F.col("recommendations")).cast("long").alias("_first_len"),
    )

    route = F.col("route")
    is_lookup, is_listing, is_stats = route == LOOKUP_ROUTE, route == LISTING_ROUTE, route == STATS_ROUTE
    limit = F.coalesce(F.col("limit_param"), F.lit(DEFAULT_LIST_LIMIT)).cast("long")
    wanted = (
        F.when(is_stats, F.least(F.lit(DEFAULT_STATS_SAMPLE).cast("long"), total))
        .when(is_listing & (limit == 0), total)
        .when(is_listing & (limit > 0), F.least(limit, total))
    )
    # Materialized once: both joins and their hot-key counts read it.
    keyed = cut_lineage(
        distinct.select(
            "request_id",
            "route",
            limit.alias("_limit"),
            F.when(is_lookup, parse_integer("user_id", 64)).alias("_uid"),
            wanted.alias("_wanted"),
        )
    )
    # One user may be requested far more than others, and most listings read
    # the default prefix: both joins salt their heaviest keys.
    with_first = salted_join(keyed, first, ["_uid"], "left")
    joined = salted_join(with_first, prefix, ["_wanted"], "left", heavy=heavy_keys(keyed, ["_wanted"]))

    invalid = (is_lookup & F.col("_uid").isNull()) | (is_listing & (F.col("_limit") < 0))
    status = (
        F.when(~(is_lookup | is_listing | is_stats), F.lit("unknown_route"))
        .when(invalid, F.lit("invalid"))
        .when(is_lookup & F.col("_first_len").isNull(), F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    n_documents = (
        F.when(invalid, F.lit(None))
        .when(is_lookup, F.when(F.col("_first_len").isNull(), F.lit(0)).otherwise(F.lit(1)))
        .when(is_stats, total)
        .when(is_listing, F.col("_wanted"))
    )
    n_entries = (
        F.when(invalid, F.lit(None))
        .when(is_lookup, F.coalesce(F.col("_first_len"), F.lit(0)))
        .when(is_listing | is_stats, F.coalesce(F.col("cum_entries"), F.lit(0)))
    )
    return joined.select(
        "request_id",
        "route",
        status.alias("status"),
        n_documents.cast("long").alias("n_documents"),
        n_entries.cast("long").alias("n_entries"),
    )


def popular_fallback(
    requests: DataFrame, docs: DataFrame, matrix: DataFrame, top_n: int = 5
) -> DataFrame:
    """Most popular products for requested users who have no stored document.

    Popularity is the number of distinct raters per product.  Every cold user
    gets the same ``top_n`` list: ``user_id, rank, product_id, n_raters``.
    """
    cold = (
        lookup_requests(requests)
        .select("user_id")
        .distinct()
        .join(docs.select("user_id").distinct(), "user_id", "left_anti")
    )
    # The matrix holds one row per (user, product), so rows per product are its raters.
    raters = matrix.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_raters"))
    top = raters.orderBy(F.desc("n_raters"), F.asc("product_id")).limit(top_n)
    # The popular list has at most top_n rows; pack it into one array value and
    # attach it to every cold user as a literal-sized column, not a join.
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("n_raters"), F.asc("product_id"))).cast("int").alias("rank"),
        F.col("product_id").cast("int").alias("product_id"),
        "n_raters",
    )
    packed = ranked.agg(F.sort_array(F.collect_list(F.struct("rank", "product_id", "n_raters"))).alias("_top"))
    return cold.select(
        "user_id", F.inline(F.coalesce(packed.scalar(), F.array().cast(T.ArrayType(_POPULAR))))
    )


def audit_recommendations(docs: DataFrame, seen: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One violation count per output rule, over all stored documents.

    Rules: ``duplicate_user``, ``null_list``, ``empty_list``, ``null_score``,
    ``unsorted_list``, ``repeated_product``, ``seen_product``, ``unknown_product``.
    The documents are read once: the projection every rule needs is
    materialized and all counts read it.
    """
    docs = cut_lineage(docs.select("_id", "user_id", "recommendations"))
    recs = F.col("recommendations")
    scores = F.filter(F.transform(recs, lambda e: e["score"]), lambda s: s.isNotNull())
    unsorted = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(scores) - 1, F.lit(1))),
        lambda i: (F.size(scores) > 1) & (F.element_at(scores, i + 1) > F.element_at(scores, i)),
    )
    repeated = F.size(F.array_distinct(F.transform(recs, lambda e: e["product_id"]))) < F.size(recs)
    per_doc = docs.agg(
        F.count_if(recs.isNull()).alias("null_list"),
        F.count_if(F.size(recs) == 0).alias("empty_list"),
        F.coalesce(
            F.sum(F.size(F.filter(F.coalesce(recs, _empty_entries()), lambda e: e["score"].isNull()))), F.lit(0)
        ).cast("long").alias("null_score"),
        F.count_if(F.coalesce(unsorted, F.lit(False))).alias("unsorted_list"),
        F.count_if(F.coalesce(repeated, F.lit(False))).alias("repeated_product"),
    )
    duplicates = list_users(docs).agg(
        F.coalesce(F.sum(F.col("n_documents") - 1), F.lit(0)).cast("long").alias("duplicate_user")
    )
    entries = document_entries(docs).select("user_id", "product_id")
    seen_pairs = seen.select(F.col("user_id").cast("long").alias("user_id"), F.col("product_id").cast("int").alias("product_id"))
    seen_count = entries.join(seen_pairs, ["user_id", "product_id"], "left_semi").agg(
        F.count(F.lit(1)).alias("seen_product")
    )
    known = item_factors.select(F.col("id").cast("int").alias("product_id"))
    # A product listed for most users is a hot key of this anti join.
    unknown_count = salted_join(entries, known.distinct(), ["product_id"], "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_product")
    )
    row = per_doc.select(
        duplicates.scalar().alias("duplicate_user"),
        "null_list",
        "empty_list",
        "null_score",
        "unsorted_list",
        "repeated_product",
        seen_count.scalar().alias("seen_product"),
        unknown_count.scalar().alias("unknown_product"),
    )
    rules = [
        "duplicate_user",
        "null_list",
        "empty_list",
        "null_score",
        "unsorted_list",
        "repeated_product",
        "seen_product",
        "unknown_product",
    ]
    stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
    return row.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, n_violations)").select(
        "rule", F.col("n_violations").cast("long").alias("n_violations")
    )


def recommendation_coverage(docs: DataFrame, item_factors: DataFrame, top: int = 10) -> DataFrame:
    """How much of the catalog the served lists reach, and how concentrated they are.

    One row: ``n_catalog`` products with factors, ``n_recommended`` distinct
    listed products, ``n_in_catalog`` of those with factors, ``coverage``
    (``n_in_catalog / n_catalog``), ``n_entries`` and ``top_share``, the share
    of entries taken by the ``top`` most-listed products.
    """
    per_product = document_entries(docs).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    catalog = item_factors.select(F.col("id").cast("int").alias("product_id")).distinct()
    n_catalog = catalog.agg(F.count(F.lit(1)).alias("n")).scalar()
    in_catalog = per_product.join(catalog, "product_id", "left_semi").agg(F.count(F.lit(1)).alias("n")).scalar()
    top_entries = (
        per_product.orderBy(F.desc("n"), F.asc("product_id")).limit(top).agg(F.sum("n").alias("s")).scalar()
    )
    return per_product.agg(
        F.count(F.lit(1)).alias("n_recommended"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_entries"),
    ).select(
        n_catalog.alias("n_catalog"),
        "n_recommended",
        in_catalog.alias("n_in_catalog"),
        F.try_divide(in_catalog.cast("double"), n_catalog).alias("coverage"),
        "n_entries",
        F.try_divide(F.coalesce(top_entries, F.lit(0)).cast("double"), F.col("n_entries")).alias("top_share"),
    )
