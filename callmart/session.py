"""Spark session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in `spark.checkpoint.dir`, which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps in UTC, adaptive
# execution to coalesce small shuffles and split skewed join partitions,
# and a disk-backed store for stream state.
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream state (one row per delivered version in de-duplication) lives in
    # RocksDB on local disk, not in executor memory; a restart keeps the
    # store its checkpoint was written with.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Methods above 8000 bytes of bytecode are never JIT-compiled by the JVM;
    # fall back to per-operator code for them instead of interpreting them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for k, v in JOB_CONFIG.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "callmart",
                  checkpoint_dir: str | None = None, memory: str = "8g") -> SparkSession:
    """A local-mode session for development and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", memory)
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for k, v in JOB_CONFIG.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not checkpoint_root(spark):
        set_checkpoint_root(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by spark.checkpoint.dir, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def set_checkpoint_root(spark: SparkSession, path: str) -> None:
    """Name a checkpoint folder for a session that has none (local runs, tests)."""
    spark.sparkContext.setCheckpointDir(path)


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of job under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return f"{root.rstrip('/')}/callmart/{job}/{uuid.uuid4().hex}"
