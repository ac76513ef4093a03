"""The served recommendations table: versioned, atomically switched snapshots.

Publishing never deletes and rewrites the live table in place.  Each refresh
writes a complete new version folder ``v=<stamp>-<id>`` under the table root;
Spark's commit protocol writes ``_SUCCESS`` only once every task has
committed.  Readers pick the newest version that has ``_SUCCESS``, so they see
either the previous snapshot or the new one, never an empty or partial table.
Rows are range-partitioned and sorted by ``user_id``, so Parquet min/max
statistics let a single-user lookup skip almost every row group.  A version may
instead lie in buckets of users, each sorted, which joins on ``user_id`` read
without moving them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import list_dirs, path_exists

_VERSION_PREFIX = "v="


def _new_version() -> str:
    return f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of the table at ``root``, oldest first."""
    root = root.rstrip("/")
    return [
        name
        for name in list_dirs(spark, root)
        if name.startswith(_VERSION_PREFIX) and path_exists(spark, f"{root}/{name}/_SUCCESS")
    ]


def check_one_document_per_user(docs: DataFrame) -> None:
    """Raise ``ValueError`` when some user has more than one document."""
    dup = docs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not dup.isEmpty():
        raise ValueError("more than one document for some user; deduplicate before publishing")


def publish_snapshot(docs: DataFrame, root: str, buckets: int | None = None) -> str:
    """Write ``(user_id, recommendations)`` as a new served version; return its path.

    The caller's documents must hold one row per user (checked first).  With
    ``buckets``, the version lies in so many buckets of users.
    """
    check_one_document_per_user(docs)
    path = f"{root.rstrip('/')}/{_new_version()}"
    rows = docs.select("user_id", "recommendations")
    if not buckets:
        rows.repartitionByRange("user_id").sortWithinPartitions("user_id").write.mode("errorifexists").parquet(path)
        return path
    # Only tables can have buckets.  This one is dropped at once; its files stay, as they lie outside the warehouse.
    path += f"-in-{buckets}"
    name = f"published_{uuid.uuid4().hex}"
    written = rows.repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id")
    written.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    docs.sparkSession.sql(f"DROP TABLE {name}")
    return path


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The served table: the newest committed version under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no published snapshot under {root}")
    path = f"{root.rstrip('/')}/{versions[-1]}"
    files = spark.read.parquet(path)
    if "-in-" not in path:
        return files
    name, buckets = "served_" + versions[-1].split("-")[1], int(path.rsplit("-", 1)[1])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
        f" CLUSTERED BY (user_id) SORTED BY (user_id) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)
