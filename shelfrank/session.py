"""Session-level helpers: shared work folders, lineage cuts and file listing.

Jobs never invent machine-local folders.  Intermediate tables and job outputs
that have no caller-given path go under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder backs ``DataFrame.checkpoint``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named in ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach"
        )
    return path.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the shared folder."""
    path = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def served_root(spark: SparkSession) -> str:
    """Where the served recommendations table lies; every publication replaces the one before."""
    return f"{shared_dir(spark)}/served-recommendations"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (survives lost executors) and cut its lineage.

    Uses ``DataFrame.checkpoint`` on the shared checkpoint folder; never a
    local checkpoint, whose blocks die with their executor.
    """
    enable_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def is_remote(path: str) -> bool:
    """A storage URI such as ``s3a://`` or ``hdfs://`` rather than a local path."""
    return "://" in path and not path.startswith("file://")
