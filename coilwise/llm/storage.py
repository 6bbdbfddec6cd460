"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from coilwise.session import checkpoint_dir


#: Most bytes that one Arrow batch takes to a Python worker.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
#: For tables whose rows take megabytes each: writers and readers hold whole row groups.
LARGE_ROWS = {"parquet.block.row.count.limit": 4}


def stored(df: DataFrame, batch_bytes: int | None = None, large_rows: bool = False) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it from there.

    This cuts lineage like a checkpoint does, but compressed and by column. The
    files stay with the session's other checkpoints. ``batch_bytes`` bounds the Arrow
    batches of this write, for rows so large that Spark's usual batch takes too much.
    With ``large_rows``, few rows are held at a time when they are written and read.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    usual = spark.conf.get(BATCH_LIMIT)
    try:
        if batch_bytes:
            spark.conf.set(BATCH_LIMIT, str(batch_bytes))
        df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    finally:
        spark.conf.set(BATCH_LIMIT, usual)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of tables that are stored by now.

    Spark deletes them once its driver has collected the plans as garbage, which can
    otherwise take half an hour. The first round frees what held the plans.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
