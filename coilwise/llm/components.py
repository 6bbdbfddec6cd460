"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwise.session import checkpoint_dir


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on the least node around it.

    ``larger_only`` moves the neighbours above the node (links read both ways),
    otherwise the node and its neighbours below it.
    """
    if larger_only:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low")) \
            .select("a", F.least("a", "low").alias("low"))
        moved = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(least)
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node that has a link the least node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter. Returns ``node`` and ``root``. The number
    of rounds grows with the logarithm of the largest component; each round ends in
    a checkpoint, so lost executors cost one round at most.
    """
    checkpoint_dir(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                        F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = _towards_least(_towards_least(now, True), False).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(now.select("b", "b")).distinct()
