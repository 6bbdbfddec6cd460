"""Session helpers: settings the jobs rely on and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for. ANSI mode stays on: every division that can
# meet a zero goes through try_divide or an explicit guard.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SHUFFLE_BYTES_PER_PARTITION = 128 << 20


def recommended_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for an input volume and a cluster's total cores.

    Shuffle partitions aim at about 128 MB each and at least two waves of
    tasks; input splits stay at 256 MB so wide Parquet scans need few tasks.
    Adaptive execution then coalesces small partitions and splits skewed ones.
    """
    partitions = max(2 * total_cores, -(-input_bytes // SHUFFLE_BYTES_PER_PARTITION))
    return {**RECOMMENDED_CONF,
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.files.maxPartitionBytes": str(256 << 20)}


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply runtime SQL settings to a session (cluster-level ones need a restart)."""
    for key, value in settings.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="coilwise-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """Folder under the session's warehouse where the marts are written."""
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return base.rstrip("/") + "/coilwise"
