"""End-to-end jobs composed from the operators.

Each job runs inside one Spark application and passes DataFrames between its
stages; files are written only where the job's outputs are meant to be read
by others (ratings file, code dictionaries, summary, exported documents, saved
model, served snapshot).  Only counts and metrics come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import RecommenderConfig
from shelfrank.functions.parsing import parse_finite_float, parse_integer
from shelfrank.operators.model import FactorModel, evaluate_and_refit
from shelfrank.operators.ordering import dense_codes_by_kind
from shelfrank.operators.prepare import (
    apply_codes,
    average_pairs,
    clean_reviews,
    normalize_headers,
    require_columns,
    select_interactions,
    valid_ratings,
)
from shelfrank.operators.profile import dataset_summary
from shelfrank.operators.recommend import (
    documents_for_users,
    keep_all_users,
    nest_recommendations,
    recommend_for_users,
    to_documents,
)
from shelfrank.operators.serving import conformed_entries, due_users
from shelfrank.operators.unify import link_reviews, unify_ratings
from shelfrank.session import cut_lineage, path_exists
from shelfrank.sources.files import (
    summary_figures,
    verify_export,
    write_ratings_csv,
    write_recommendations_json,
    write_summary,
)
from shelfrank.sources.model_store import save_model
from shelfrank.sources.snapshot import publish_snapshot, read_snapshot

# ---------------------------------------------------------------- preparation


@dataclass
class PreparedRatings:
    """The rating matrix (persisted) and the row counts of its preparation."""

    matrix: DataFrame
    n_read: int
    n_valid: int
    n_pairs: int


def prepare_ratings(raw: DataFrame) -> PreparedRatings:
    """Raw string ratings to the persisted rating matrix, with stage counts.

    Rows read and valid rows are counted in the same pass that builds the
    matrix (``observe``), so the input is scanned once.  Fails when no valid
    row remains.
    """
    typed = require_columns(normalize_headers(raw)).select(
        parse_integer("user_id").alias("user_id"),
        parse_integer("product_id").alias("product_id"),
        parse_finite_float("rating").alias("rating"),
    )
    seen = Observation("prepare_ratings")
    valid = typed.observe(
        seen,
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(
            F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("rating").isNotNull()
        ).alias("n_valid"),
    ).dropna()
    matrix = average_pairs(valid).persist(StorageLevel.MEMORY_AND_DISK)
    n_pairs = matrix.count()
    if n_pairs == 0:
        matrix.unpersist()
        raise ValueError("no valid rating row: every row lacks a usable user, product or rating")
    metrics = seen.get
    return PreparedRatings(matrix, int(metrics["n_read"]), int(metrics["n_valid"]), int(n_pairs))


def write_report(spark: SparkSession, path: str, **figures: int) -> None:
    """Write a job's counts as one JSON line, overwriting."""
    schema = ", ".join(f"{name} long" for name in figures)
    spark.createDataFrame([tuple(figures.values())], schema).coalesce(1).write.mode("overwrite").json(path)


@dataclass
class PreparedReviews:
    """Outputs of review preparation."""

    interactions: DataFrame
    ratings_path: str
    user_codes_path: str
    product_codes_path: str
    summary_path: str
    n_rows: int
    columns: str


def prepare_reviews(
    reviews: DataFrame, out_dir: str, min_user: int = 5, min_product: int = 5
) -> PreparedReviews:
    """Clean reviews, code their keys, and write the ratings file and its companions.

    Writes ``ratings/`` (headed CSV), ``codes/kind=user`` and
    ``codes/kind=product`` (Parquet dictionaries, key to code)
    and ``summary/`` (text), then reads the ratings file back to report its
    row count and header.
    """
    spark = reviews.sparkSession
    out = out_dir.rstrip("/")
    cleaned = clean_reviews(reviews, min_user, min_product).persist(StorageLevel.MEMORY_AND_DISK)
    keys = cleaned.select(F.lit("user").alias("kind"), F.col("reviewer_id").alias("key")).unionByName(
        cleaned.select(F.lit("product").alias("kind"), F.col("asin").alias("key"))
    )
    codes = dense_codes_by_kind(keys)
    for kind in ("user", "product"):
        # A folder of its own each, which exists even if no review is left.
        codes.where(F.col("kind") == kind).drop("kind").write.mode("overwrite").parquet(f"{out}/codes/kind={kind}")
    users = spark.read.parquet(f"{out}/codes/kind=user")
    products = spark.read.parquet(f"{out}/codes/kind=product")
    write_ratings_csv(apply_codes(cleaned, users, products), f"{out}/ratings")
    # Codes are a bijection of keys, so the figures of the source-keyed rows
    # are the figures of the written file.
    as_interactions = select_interactions(cleaned, "reviewer_id", "asin", "overall")
    write_summary(summary_figures(dataset_summary(as_interactions)), f"{out}/summary")
    cleaned.unpersist()
    interactions = spark.read.option("header", "true").schema(
        "user_id int, product_id int, rating double"
    ).csv(f"{out}/ratings")
    check = verify_export(spark, f"{out}/ratings").first()
    return PreparedReviews(
        interactions,
        f"{out}/ratings",
        f"{out}/codes/kind=user",
        f"{out}/codes/kind=product",
        f"{out}/summary",
        int(check["n_rows"]),
        check["columns"],
    )


# ---------------------------------------------------------------- training


@dataclass
class TrainingRun:
    """Outputs of one train-and-recommend run."""

    documents: DataFrame
    metrics: DataFrame
    model: FactorModel
    export_path: str
    model_path: str | None
    n_written: int


def train_and_recommend(
    matrix: DataFrame, out_dir: str, config: RecommenderConfig = RecommenderConfig()
) -> TrainingRun:
    """Evaluate, refit on all pairs, recommend unseen top-N, export and save.

    ``matrix`` is a rating matrix ``(user_id, product_id, rating)``.  Writes
    ``recommendations/`` (JSON Lines ordered by user), ``metrics/`` (hold-out
    error and counts, one JSON line) and, unless switched off, ``model/``.
    """
    out = out_dir.rstrip("/")
    final, metrics = evaluate_and_refit(matrix, config)
    metrics.coalesce(1).write.mode("overwrite").json(f"{out}/metrics")
    model = FactorModel.from_als(final)
    docs = documents_for_users(matrix, model.user_factors, model.item_factors, config.top_n)
    export_path = f"{out}/recommendations"
    n_written = write_recommendations_json(docs, export_path)
    model_path = f"{out}/model" if config.save_model else None
    if model_path:
        save_model(final, model_path)
    spark = matrix.sparkSession
    exported = spark.read.schema("user_id int, recommendations array<struct<product_id:int,score:double>>").json(
        export_path
    )
    return TrainingRun(exported, metrics, model, export_path, model_path, n_written)


def run_recommender(
    spark: SparkSession, ratings_path: str, out_dir: str, config: RecommenderConfig = RecommenderConfig()
) -> TrainingRun:
    """Ratings file to exported documents, saved model and metrics in one call.

    Reads the headed CSV at ``ratings_path`` (local path or storage URI),
    prepares the rating matrix and runs ``train_and_recommend``.
    """
    from shelfrank.sources.files import read_ratings_csv

    prepared = prepare_ratings(read_ratings_csv(spark, ratings_path))
    try:
        return train_and_recommend(prepared.matrix, out_dir, config)
    finally:
        prepared.matrix.unpersist()


def refresh_recommendations(
    matrix: DataFrame, model: FactorModel, out_dir: str, top_n: int = 5, root: str | None = None
) -> tuple[DataFrame, int, str]:
    """Rebuild every rated user's document from a saved model and publish it.

    ``root`` is the served table to replace, by default ``served/`` in ``out_dir``.
    Returns the documents, the number of users written and the served version.
    """
    if top_n <= 0:
        raise ValueError(f"top_n must be positive, got {top_n}")
    out = out_dir.rstrip("/")
    docs = documents_for_users(matrix, model.user_factors, model.item_factors, top_n)
    n_written = write_recommendations_json(docs, f"{out}/recommendations")
    spark = matrix.sparkSession
    exported = spark.read.schema("user_id int, recommendations array<struct<product_id:int,score:double>>").json(
        f"{out}/recommendations"
    )
    version = publish_snapshot(exported, root or f"{out}/served")
    write_report(spark, f"{out}/report", n_written=n_written)
    return exported, n_written, version


def refresh_stale_documents(
    seen: DataFrame, model: FactorModel, root: str, top_n: int = 5, report_path: str | None = None
) -> tuple[DataFrame, int, int]:
    """Bring the served table at ``root`` up to date after new ratings.

    Only users who are due (see ``due_users``) are scored; every other list
    is taken over as it is, a null one as ``[]``.  The whole table is replaced at the same place in one step.
    Running the job again changes no list.  Returns ``(user_id,
    recommendations, refreshed)`` and how many users were refreshed and kept.
    """
    spark = seen.sparkSession
    served = read_snapshot(spark, root)
    due = cut_lineage(due_users(served, seen))
    ranked = recommend_for_users(due, seen, model.user_factors, model.item_factors, top_n)
    ranked = ranked.withColumn("user_id", F.col("user_id").cast("long"))
    fresh = to_documents(keep_all_users(due, nest_recommendations(ranked))).withColumn("refreshed", F.lit(True))
    kept = served.join(due, "user_id", "left_anti").select(
        "user_id", conformed_entries().alias("recommendations"), F.lit(False).alias("refreshed")
    )
    result = cut_lineage(fresh.unionByName(kept))
    publish_snapshot(result, root)
    counts = result.agg(F.count_if("refreshed"), F.count_if(~F.col("refreshed"))).first()
    if report_path:
        write_report(spark, report_path, n_refreshed=counts[0], n_kept=counts[1])
    return result, int(counts[0]), int(counts[1])


@dataclass
class UnifiedRatings:
    """The common rating matrix, and where the reviews without a known key went."""

    matrix: DataFrame
    quarantine_path: str


def unify_sources(
    reviews: DataFrame, raw_ratings: DataFrame, reviewer_users: DataFrame, asin_products: DataFrame, out_dir: str
) -> UnifiedRatings:
    """Merge cleaned reviews and the raw ratings feed into one matrix under numeric ids.

    Reviews pass the same cleaning as in ``prepare_reviews``; a rating that is
    not a number counts as missing.  Those whose reviewer or product has no
    numeric id are written to ``unlinked/`` with their own keys.
    """
    overall = F.nanvl(F.col("overall").cast("double"), F.lit(None).cast("double"))
    cleaned = cut_lineage(clean_reviews(reviews.withColumn("overall", overall)))
    linked = cut_lineage(link_reviews(cleaned, reviewer_users, asin_products))
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    path = f"{out_dir.rstrip('/')}/unlinked"
    linked.where(~known).select("reviewer_id", "asin", "overall").write.mode("overwrite").parquet(path)
    return UnifiedRatings(unify_ratings(linked.where(known), valid_ratings(raw_ratings)), path)


def run_end_to_end(
    reviews: DataFrame, out_dir: str, config: RecommenderConfig = RecommenderConfig(), root: str | None = None
) -> tuple[DataFrame, DataFrame, str]:
    """Clean reviews, train, recommend, export, check the export, publish.

    ``root`` is the served table to replace, by default ``served/`` in ``out_dir``.
    Returns the published documents, the evaluation metrics and the served
    version's path.
    """
    out = out_dir.rstrip("/")
    prepared = prepare_reviews(reviews, f"{out}/prepared")
    matrix = average_pairs(prepared.interactions).persist(StorageLevel.MEMORY_AND_DISK)
    run = train_and_recommend(matrix, f"{out}/training", config)
    spark = reviews.sparkSession
    if not path_exists(spark, f"{run.export_path}/_SUCCESS"):
        raise RuntimeError(f"exported documents missing at {run.export_path}")
    version = publish_snapshot(run.documents, root or f"{out}/served")
    return spark.read.parquet(version), run.metrics, version

