"""Spark session settings the library relies on.

All timestamps are UTC instants; local-time logic always names its timezone
explicitly, so the session clock must be UTC for wall-clock arithmetic on
shifted timestamps to be exact.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# SQL settings the jobs rely on: a UTC session clock, and JSON objects whose
# repeated keys keep the last value (as standard JSON readers do) instead of
# failing the parse or the query.
UTC_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hitlake") -> SparkSession:
    """A session configured the way the jobs expect (UTC clock, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("HITLAKE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on (UTC clock, last-wins JSON keys)."""
    for key, value in UTC_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session may lack the setting: a private temporary folder is
    then created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = sc.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="hitlake-ckpt-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/hitlake/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str):
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` (a lost executor re-reads the
    table instead of recomputing the plan) but stores columnar, compressed
    files, which is much cheaper to write and read than checkpointed rows.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Results of ``jobs``, which Spark plans and runs at the same time; an error of any is raised once all have ended.

    For independent jobs that are too small to fill the cluster, or take as long to plan as to run.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
