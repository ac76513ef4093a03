"""Structured Streaming jobs: incremental review ingest and rating-matrix upkeep.

Both jobs keep their running result in Spark's fault-tolerant state store
(a streaming aggregation keyed by the output key, checkpointed with the source
offsets) and emit, per micro-batch, only the keys whose value changed
(``update`` output mode).  ``foreachBatch`` appends those rows to the table
folder ``batch_id=<n>``.  A batch replayed after a crash carries the same
offsets and state, so it can only add identical copies of rows already there,
and a failed attempt leaves nothing visible (files appear at job commit).
Readers merge the change log by key, keeping each key's latest batch (or its
earliest time), so copies collapse: no batch counts twice and none is skipped,
and the result equals a full rebuild.

Table layout: ``changes/batch_id=<n>/`` (one folder per micro-batch) and
``compacted/v=<n>/`` (the merged state up to batch ``n``, written by
``compact_*`` and committed with ``_SUCCESS``).  Readers start from the newest
committed snapshot and merge only the batches after it, which partition
pruning selects, so reading stays proportional to the table, not its history.

No watermark is set: late rows (arriving long after their event time) must
never be dropped, so state is kept for every key, as a distinct or a keyed
running mean over all time requires.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.parsing import parse_finite_float, parse_integer
from shelfrank.session import path_exists
from shelfrank.sources.snapshot import committed_versions

REVIEW_KEY = ["reviewer_id", "asin", "overall"]
PAIR_KEY = ["user_id", "product_id"]
# By default Spark skips files much older than the newest one; late files count here.
ANY_AGE = "36500d"
# Keeps the state on local disk with checkpoints, so it may outgrow an executor's memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _batch_writer(table_dir: str):
    root = table_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replay appends identical rows under the same batch id; readers
        # collapse them, so nothing written earlier is ever deleted.
        batch.write.mode("append").parquet(f"{root}/changes/batch_id={batch_id}")

    return write


def _state_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest committed snapshot plus the change rows of later batches."""
    root = table_dir.rstrip("/")
    versions = committed_versions(spark, f"{root}/compacted")
    changes = spark.read.parquet(f"{root}/changes")
    if not versions:
        return changes
    snap = spark.read.parquet(f"{root}/compacted/{versions[-1]}")
    through = _snapshot_batch(versions[-1])
    return snap.unionByName(changes.where(F.col("batch_id") > F.lit(through)))


def _snapshot_batch(version: str) -> int:
    return int(version.split("=", 1)[1].split("-", 1)[0])


def _compact(spark: SparkSession, table_dir: str, merged: DataFrame) -> str | None:
    """Write ``merged`` (the state up to the last batch) as a new snapshot.

    Each attempt writes its own uniquely named folder; an existing committed
    snapshot of the same batch is reused, and nothing is ever overwritten.
    """
    root = table_dir.rstrip("/")
    if not path_exists(spark, f"{root}/changes"):
        return None
    last = int(spark.read.parquet(f"{root}/changes").agg(F.max("batch_id")).first()[0])
    for version in committed_versions(spark, f"{root}/compacted"):
        if _snapshot_batch(version) == last:
            return f"{root}/compacted/{version}"
    path = f"{root}/compacted/v={last:012d}-{uuid.uuid4().hex[:8]}"
    merged.withColumn("batch_id", F.lit(last).cast("int")).write.mode("errorifexists").parquet(path)
    return path


def _start(
    changes: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool, name: str
) -> StreamingQuery:
    changes.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .foreachBatch(_batch_writer(table_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_per_key(spark: SparkSession, table_dir: str, key: list[str]) -> DataFrame:
    log = _state_rows(spark, table_dir)
    latest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch_id")


# ---------------------------------------------------------------- reviews


def review_triples(reviews: DataFrame) -> DataFrame:
    """Complete ``(reviewer_id, asin, overall)`` with the earliest ``loaded_at``, per batch or stream."""
    return (
        reviews.select("reviewer_id", "asin", F.col("overall").cast("double").alias("overall"), "loaded_at")
        .where(F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull() & F.col("overall").isNotNull())
        .groupBy(*REVIEW_KEY)
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )


def start_review_ingest(
    spark: SparkSession,
    source_dir: str,
    schema,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting review files from ``source_dir`` into ``table_dir``.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    With ``available_now`` the query processes what is there and stops; a
    later start with the same ``checkpoint_dir`` resumes after the last
    committed batch.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(source_dir)
    )
    return _start(review_triples(stream), table_dir, checkpoint_dir, available_now, "review_ingest")


def read_ingested_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table: one row per distinct triple with its earliest arrival."""
    log = _state_rows(spark, table_dir)
    return log.groupBy(*REVIEW_KEY).agg(F.min("first_loaded_at").alias("first_loaded_at"))


def compact_ingested_reviews(spark: SparkSession, table_dir: str) -> str | None:
    """Snapshot the ingested table so later reads skip the batches before it."""
    return _compact(spark, table_dir, read_ingested_reviews(spark, table_dir))


# ---------------------------------------------------------------- ratings


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Per pair of valid rows: running rating sum and row count."""
    valid = ratings.select(
        parse_integer("user_id").alias("user_id"),
        parse_integer("product_id").alias("product_id"),
        parse_finite_float("rating").alias("rating"),
    ).dropna()
    return valid.groupBy(*PAIR_KEY).agg(
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def start_rating_upsert(
    spark: SparkSession,
    source_dir: str,
    schema,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging ratings-feed files from ``source_dir`` into the matrix at ``table_dir``."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(source_dir)
    )
    return _start(rating_sums(stream), table_dir, checkpoint_dir, available_now, "rating_upsert")


def read_rating_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """The persisted matrix: ``user_id, product_id, rating (mean, float), n_rows``."""
    latest = _latest_per_key(spark, table_dir, PAIR_KEY)
    return latest.select(
        "user_id",
        "product_id",
        (F.col("rating_sum") / F.col("n_rows")).cast("float").alias("rating"),
        "n_rows",
    )


def compact_rating_matrix(spark: SparkSession, table_dir: str) -> str | None:
    """Snapshot the persisted matrix (sums and counts) so later reads skip older batches."""
    merged = _latest_per_key(spark, table_dir, PAIR_KEY)
    return _compact(spark, table_dir, merged)


def run_to_completion(query: StreamingQuery) -> None:
    """Block until an available-now query has drained its input; re-raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
