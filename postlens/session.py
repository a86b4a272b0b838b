"""Session helpers: the shared work folder and settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write stage tables and streaming checkpoints below it, so the folder must be
    visible to every executor.  When the setting is missing on a local session (unit
    tests, a laptop) a fresh temporary folder is made and registered; on a cluster a
    missing setting is an error, because a machine-local folder would lose data when an
    executor goes away.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="postlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/postlens/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_partitioned(df, key: str, num_partitions: int | None = None):
    """Hash-partition ``df`` on ``key`` once, store it in the checkpoint folder, reload it.

    The reloaded frame remembers its partitioning, so later aggregations and joins on
    ``key`` reuse it instead of shuffling again, and a lost executor re-reads stored
    partitions.  The materialising job runs with adaptive execution switched off for the
    duration of the call: an adaptive plan does not report its partitioning before it
    has run, and the checkpoint would otherwise forget it.  The partition count is
    ``num_partitions``, or the larger of ``spark.sql.shuffle.partitions`` and the input's
    number of scan splits, so partitions stay about the size of an input split however
    large the input grows.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(n, key).checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
