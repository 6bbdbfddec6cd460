"""Ordering operators that stay distributed at any size.

A window with no PARTITION BY sends every row to one task, so global row
numbers, equal-count buckets and medians over large groups are built here from
range partitioning, per-partition counts and a small broadcast of offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwise.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first whole row per key under ``order`` (a deduplication).

    Planned as a hash exchange on the keys followed by a window group limit, so
    only the winning row of each key survives past the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
            .filter(F.col("_pick") == 1).drop("_pick"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Append a 1-based row number over a total order without a single-task window.

    The frame is range-partitioned on the order and sorted within partitions;
    ``monotonically_increasing_id`` then gives each row its partition index and
    its position inside the partition. The result is checkpointed so that the
    partition contents are fixed, the partition sizes are counted (one row per
    partition) and the running offsets are broadcast back. ``order`` must be a
    total order (end it with a unique key) for the numbering to be repeatable.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input before the checkpoint reads it; keeping
    # the input for just these two passes computes it once. It is released as
    # soon as the checkpoint is written.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (kept.repartitionByRange(parts, *order)
                  .sortWithinPartitions(*order)
                  .withColumn("__grn_mid", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    finally:
        kept.unpersist()
    ranged = (ranged.withColumn("__grn_part", F.shiftright("__grn_mid", _POSITION_BITS))
              .withColumn("__grn_pos", F.col("__grn_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    sizes = ranged.groupBy("__grn_part").agg(F.count(F.lit(1)).alias("__grn_size"))
    # One row per partition: a window over it is tiny by construction.
    offsets = sizes.select(
        "__grn_part",
        F.coalesce(F.sum("__grn_size").over(Window.orderBy("__grn_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__grn_offset"))
    return (ranged.join(F.broadcast(offsets), "__grn_part")
            .withColumn(name, F.col("__grn_offset") + F.col("__grn_pos") + F.lit(1))
            .drop("__grn_mid", "__grn_part", "__grn_pos", "__grn_offset"))


def ntile_of(row_number: Column, total: Column, buckets: int) -> Column:
    """NTILE from a 1-based row number over ``total`` rows.

    With q = total div buckets and r = total mod buckets the first r buckets
    hold q + 1 rows, exactly as the SQL window function assigns them.
    """
    q = F.floor(total / F.lit(buckets)).cast("long")
    r = (total % F.lit(buckets)).cast("long")
    big = r * (q + 1)
    return F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((row_number - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], buckets: int, name: str) -> DataFrame:
    """Equal-count buckets over a total order; earlier buckets take the remainder."""
    numbered = global_row_number(df, order, "_rn")
    total = numbered.agg(F.count(F.lit(1)).alias("_total"))
    return (numbered.crossJoin(F.broadcast(total))
            .withColumn(name, ntile_of(F.col("_rn"), F.col("_total"), buckets))
            .drop("_rn", "_total"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact, interpolated median of ``value`` per group, safe for groups of any size.

    All values are numbered in one global (keys, value) order. Each group's first number
    and size give its one or two middle positions, which are joined back on the row
    number, so no group is ever gathered into one task. NULL values are ignored; groups
    with no value give no row.
    """
    vals = df.select(*keys, value).filter(F.col(value).isNotNull())
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    numbered = global_row_number(vals, order, "_rn")
    groups = numbered.groupBy(*keys).agg(F.min("_rn").alias("_first"),
                                         F.count(F.lit(1)).alias("_n"))
    middle = groups.select(
        *keys,
        F.explode(F.array_distinct(F.array(
            (F.col("_first") + F.floor((F.col("_n") - 1) / 2)).cast("long"),
            (F.col("_first") + F.floor(F.col("_n") / 2)).cast("long")))).alias("_rn"))
    picked = numbered.select("_rn", F.col(value).alias("_v")).join(middle, "_rn")
    return picked.groupBy(*keys).agg(F.avg(F.col("_v").cast("double")).alias(name))


def ordered_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Row number over a whole frame known to be small (for example one row per
    segment combination). Callers use it only where the row count is bounded."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def rank_columns(df: DataFrame, ranks: dict[str, Sequence[Column]]) -> DataFrame:
    """Add several independent 1-based row numbers, one per named total order."""
    for name, order in ranks.items():
        df = global_row_number(df, order, name)
    return df
