"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint takes each bit's majority over the hashes of its word
shingles. Fingerprints within a few bits are found with bit masks built so that
any such pair agrees on all bits of at least one mask: bit positions carry
vectors over GF(2), a mask holds the positions whose vector is not orthogonal to
the mask's own, and for up to r positions some mask's vector is orthogonal to all.
No pair is missed, and only equal masked values are ever compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from coilwise.llm.batches import add_text_columns
from coilwise.llm.components import connected_components
from coilwise.session import checkpoint_dir

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
HASH_SEED = 42
#: Buckets with more fingerprints than this are split by finer masks before comparing.
BUCKET = 64


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit majority fingerprint of a text's word shingles, as a signed number.

    ASCII letters are lower-cased and words end at ASCII white space. Repeated
    shingles count each time; a text with fewer words is one shingle and a text
    without words has the fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    n = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED)
                       for a, b in zip(starts[:n], ends[min(shingle, len(words)) - 1:])], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
        .sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def add_simhash(docs: DataFrame, shingle: int, text_col: str = "text",
                name: str = "simhash") -> DataFrame:
    """Add every text's fingerprint as a bigint; a column of that name is replaced."""
    return add_text_columns(docs, text_col, StructType([StructField(name, LongType())]),
                            lambda: lambda texts: [[simhash(t, shingle) for t in texts]])


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """2^(radius+1) - 1 masks over ``bits``; up to ``radius`` bits all lie outside one of them."""
    units = [1 << i for i in range(radius + 1)]
    vectors = units + [v for v in range(1, 2 << radius) if v not in units]
    return [sum(1 << b for i, b in enumerate(bits) if (vectors[i % len(vectors)] & v).bit_count() & 1)
            for v in vectors]


def _column(mask: int):
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def close_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has one column ``fp`` of distinct bigints. A bucket that more than
    ``BUCKET`` fingerprints share is dealt again by masks that cover its remaining
    bits, which again miss no pair; each such step leaves fewer bits in which a
    bucket's fingerprints can differ, so no task gets all pairs of a crowd. A
    fingerprint has a bounded number of neighbours (2,080 for two bits), hence the
    pairs grow with the fingerprints.
    """
    found = []
    rows, parents = prints.withColumn("mask", F.lit(0).cast("long")), [0]
    while parents:
        finer = F.create_map(*[x for m in parents for x in (_column(m).cast("long"), F.array(*[
            _column(m | f).cast("long")
            for f in covering_masks([b for b in range(64) if not m >> b & 1], radius)]))])
        keyed = rows.select("fp", F.explode(finer[F.col("mask")]).alias("mask")) \
            .withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        if found:
            keyed = keyed.distinct()  # two masks can have a finer one in common
        crowded = keyed.groupBy("mask", "key").count().filter(F.col("count") > BUCKET) \
            .select("mask", "key").checkpoint()
        # At most seven masks more for each mask of the step before.
        parents = [r.mask % (1 << 64) for r in crowded.select("mask").distinct().collect()]
        small = keyed
        if parents:
            small = keyed.join(crowded, ["mask", "key"], "left_anti")
            rows = keyed.join(crowded, ["mask", "key"], "left_semi").select("fp", "mask").distinct().checkpoint()
        left, right = small.withColumnRenamed("fp", "a"), small.withColumnRenamed("fp", "b")
        found.append(left.join(right, ["mask", "key"]).filter(
            (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
            .select("a", "b"))
    return reduce(DataFrame.union, found).distinct()


def near_copy_groups(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document with its fingerprint and its group.

    Returns ``id_col``, ``text_hash``, ``simhash`` (bigint) and ``first``: the
    struct (``no_id``, ``id``, ``text_hash``) of the group's first document, the one
    with the smallest id. Documents are in one group if a chain of fingerprints, each
    at most ``radius`` bits from the next, joins them. Equal fingerprints are linked
    as one node, so a group of any number of copies costs one row. Null texts count
    as empty and documents without an id come last; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    rows = add_simhash(rows, shingle).drop("text").checkpoint()
    nodes = rows.groupBy(F.col("simhash").alias("fp")).agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("own")).checkpoint()
    roots = connected_components(close_pairs(nodes.select("fp"), radius)) \
        .select(F.col("node").alias("fp"), "root")
    linked = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")).checkpoint()
    first = linked.groupBy("root").agg(F.min("own").alias("first"))
    groups = linked.join(first, "root").select(F.col("fp").alias("simhash"), "first")
    return rows.join(groups, "simhash").select(F.col("id").alias(id_col), "text_hash", "simhash", "first")


def keep_first_copies(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents, with one left of each group of near copies: that of the smallest id.

    Of repeated rows one stays. Columns are unchanged.
    """
    groups = near_copy_groups(docs, shingle, radius, id_col, text_col)
    kept = groups.select("first").distinct().select(
        F.col("first.id").alias("__id"), F.col("first.text_hash").alias("__hash"))
    rows = docs.withColumn("__text", F.xxhash64(text_col))
    rows = rows.join(kept, (rows["__text"] == kept["__hash"]) & rows[id_col].eqNullSafe(kept["__id"]), "left_semi")
    once = Window.partitionBy("__text", id_col).orderBy(F.lit(1))
    return rows.withColumn("__copy", F.row_number().over(once)).filter("__copy = 1") \
        .drop("__text", "__copy")
