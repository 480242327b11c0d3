"""Session settings the warehouse jobs rely on, and where they keep their files.

Every job interprets business times in UTC and renders them into row hashes, so the
session time zone is pinned to UTC. Adaptive execution stays on so that joins on a
skewed key (one partner store places a large share of all orders; one product holds
a large share of all lines) are split at run time instead of landing in one task.

Jobs store tables and streaming checkpoints under a shared folder. On a cluster that
folder comes from the session: ``spark.starling.workdir`` when set, otherwise the
SQL warehouse directory, which clusters point at shared storage. Lineage is cut with
``DataFrame.checkpoint`` into ``spark.checkpoint.dir``; a checkpoint folder is only
set here when the session has none (as in local tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
# Adaptive execution merges small shuffle partitions up to this size. The sorts and joins of a task
# hold many times as much in memory, so it is kept below Spark's 64 MB unless the session has its own.
PARTITION_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")


def build_session(app_name: str = "starling", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session and make sure a checkpoint
    folder exists."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    if not spark.conf.get(PARTITION_SIZE[0], None):
        spark.conf.set(*PARTITION_SIZE)
    ensure_checkpoint_dir(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs keep their tables: the one set for this library, the cluster's
    checkpoint folder or, where neither is set, the warehouse."""
    explicit = spark.conf.get("spark.starling.workdir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starling"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run, so runs never see each other's tables."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one under the work root only
    when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (work_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
