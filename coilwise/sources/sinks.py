"""Sinks: replace a table, append a batch, export CSV, and write upsert snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with the frame and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_batch(df: DataFrame, path: str) -> None:
    """Append rows to a dataset, creating it when missing. Nothing is deduplicated."""
    df.write.mode("append").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write one headed CSV dataset, replacing any previous one.

    NULL is written as an empty field and an empty string as a quoted empty
    field, so the two stay distinct; text holding separators, quotes or line
    breaks is quoted.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("quoteAll", False).option("escape", '"')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV dataset written by :func:`export_csv` with a declared schema."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", "").option("emptyValue", "")
            .csv(path))


def continue_ids(existing: DataFrame, batch: DataFrame, id_col: str, order: list,
                 new_col: str) -> DataFrame:
    """Number batch rows consecutively after the greatest existing id.

    The maximum is one aggregated row, broadcast to the numbered batch; the
    numbering itself is a distributed global row number.
    """
    from coilwise.operators.ordering import global_row_number

    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_base"))
    numbered = global_row_number(batch, order, "_pos")
    return (numbered.crossJoin(F.broadcast(top))
            .withColumn(new_col, F.col("_base") + F.col("_pos")).drop("_base", "_pos"))


def new_snapshot_path(root: str, label: str | None = None) -> str:
    """A fresh snapshot folder under ``root``; snapshots are never overwritten."""
    return f"{root.rstrip('/')}/snapshot={label or uuid.uuid4().hex}"
