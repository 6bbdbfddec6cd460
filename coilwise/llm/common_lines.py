"""Removal of lines that many documents share.

Every distinct line of the corpus is counted once, by its hash. The hashes are dealt
into shards, and a minimal perfect hash function over each shard points into two
compact arrays: a fingerprint and a count for each line. Documents send the hashes of
their lines to the shards and get back those that are common; no line is joined with
another. A shard that many documents ask for (one very common line is enough) is
copied, so that its questions are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from coilwise.llm.batches import text_slices, without
from coilwise.llm.storage import stored

#: What is stripped from both ends of a line before it is compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Distinct lines in a shard, on average.
SHARD_LINES = 4096
#: Bits that a level of the perfect hash has for each line it is given.
ROOM = 1.5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = hashes + _MIX * np.uint64(level + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class LineIndex:
    """Counts of distinct 64-bit hashes behind a minimal perfect hash function.

    Level by level, a hash that is alone in its slot settles there and the others go
    on to the next level. A hash's place in the arrays is the number of taken slots
    before its own.
    """

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, counts: np.ndarray):
        self.levels, self.prints, self.counts = levels, prints, counts
        taken = np.concatenate(levels) if levels else np.zeros(0, bool)
        self.before = np.concatenate(([0], np.cumsum(taken)))
        self.start = np.concatenate(([0], np.cumsum([len(x) for x in levels]))).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray, most: int) -> LineIndex:
        """Index distinct hashes; counts above ``most`` are kept as ``most``."""
        levels, left = [], hashes
        while len(left):
            size = int(ROOM * len(left)) + 1
            slots = _slots(left, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[slots]]
        index = cls(levels, np.zeros(len(hashes), np.uint16),
                    np.zeros(len(hashes), np.min_scalar_type(most)))
        place = index.places(hashes)
        index.prints[place] = hashes >> np.uint64(48)
        index.counts[place] = np.minimum(counts, most)
        return index

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands in the arrays; -1 for some of those that aren't indexed."""
        found = np.full(len(hashes), -1)
        open_ = np.arange(len(hashes))
        for level, taken in enumerate(self.levels):
            slots = _slots(hashes[open_], level, len(taken))
            here = taken[slots]
            found[open_[here]] = self.before[self.start[level] + slots[here]]
            open_ = open_[~here]
        return found

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """The stored count of each hash, 0 where the fingerprint differs."""
        if not len(self.counts):
            return np.zeros(len(hashes), np.int64)
        place = self.places(hashes)
        known = (place >= 0) & (self.prints[place] == (hashes >> np.uint64(48)))
        return np.where(known, self.counts[place], 0)

    def pack(self) -> dict[str, object]:
        taken = np.concatenate([*self.levels, np.zeros(0, bool)])
        return {"sizes": [len(x) for x in self.levels], "taken": np.packbits(taken).tobytes(),
                "prints": self.prints.tobytes(), "counts": self.counts.tobytes(),
                "width": self.counts.dtype.itemsize}

    @classmethod
    def unpack(cls, row: dict) -> LineIndex:
        taken = np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(row["sizes"])).astype(bool)
        levels = np.split(taken, np.cumsum(row["sizes"])[:-1]) if row["sizes"] else []
        return cls(levels, np.frombuffer(row["prints"], np.uint16),
                   np.frombuffer(row["counts"], f"u{row['width']}"))


INDEX = "struct<sizes: array<long>, taken: binary, prints: binary, counts: binary, width: long>"
_PACKED = pa.struct([("sizes", pa.list_(pa.int64())), ("taken", pa.binary()), ("prints", pa.binary()),
                     ("counts", pa.binary()), ("width", pa.int64())])


def line_hashes(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every line without its outer white space and case, and whether it is long enough."""
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=WHITE_SPACE))
    long_enough = pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, keys.to_pylist()), np.uint64, len(keys)), long_enough


def _row_key(id_col: str, text_col: str) -> Column:
    """A key for a document; should two share one, both ask for the lines of both, which is harmless."""
    return F.xxhash64(id_col, text_col)


def _own_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each document's distinct line hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1):
                lines = pc.split_pattern(batch.column(1).fill_null(""), "\n")
                hashes, fits = line_hashes(lines.flatten(), min_chars)
                row, own = pc.list_parent_indices(lines).to_numpy()[fits], hashes[fits].view(np.int64)
                order = np.lexsort((own, row))
                row, own = row[order], own[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (own[1:] != own[:-1])
                ends = np.searchsorted(row[new], np.arange(len(batch) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(ends, own[new])], ["doc", "hashes"])

    return docs.mapInArrow(run, "doc long, hashes array<long>")


def index_lines(lines: DataFrame, shards: int, most: int) -> DataFrame:
    """Build the shards of the line index: ``shard``, ``asked`` (documents' questions) and ``index``."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = table["documents"].to_numpy()
        index = LineIndex.build(table["hash"].to_numpy().view(np.uint64), counts, most)
        return pa.table({"shard": [key[0].as_py()], "asked": [int(counts.sum())], "index": pa.array([index.pack()], _PACKED)})

    counted = lines.groupBy("hash").agg(F.count("*").alias("documents"))
    return counted.groupBy(F.pmod("hash", F.lit(shards)).alias("shard")) \
        .applyInArrow(run, f"shard long, asked long, index {INDEX}")


def _ask(questions: DataFrame, shards: DataFrame, at_least: int) -> DataFrame:
    """The questions whose line stands in at least so many documents.

    Each task streams one shard's arrays and then its questions, so it holds one
    shard at a time, however many questions there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            packed = batch.column(4)
            asked = batch.column(3).to_numpy(zero_copy_only=False).astype(np.int64, copy=False) \
                if packed.null_count else np.zeros(len(batch), np.int64)
            common = np.zeros(len(batch), bool)
            new = np.flatnonzero(packed.is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip([0, *(new + 1)], [*new, len(batch)]):
                if start:
                    index = LineIndex.unpack(packed[start - 1].as_py())
                if start < end:
                    common[start:end] = index.count(asked[start:end].view(np.uint64)) >= at_least
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(3)], ["doc", "hash"]) \
                .filter(pa.array(common))

    arrays = shards.select("shard", "copy", F.lit(0).cast("long").alias("doc"),
                           F.lit(0).cast("long").alias("hash"), "index")
    asked = questions.select("shard", "copy", "doc", "hash", F.lit(None).cast(INDEX).alias("index"))
    return arrays.union(asked).repartition("shard", "copy") \
        .sortWithinPartitions("shard", "copy", F.col("index").isNull()) \
        .mapInArrow(run, "doc long, hash long")


def drop_common_lines(docs: DataFrame, at_least: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Drop every line that stands in ``at_least`` documents or more, wherever it stands.

    Lines are compared without the white space at their ends and without the case of
    A-Z; those of fewer than ``min_chars`` characters always stay. Adds ``n_lines``,
    ``n_dropped`` and ``kept`` (the text that is left); columns already called so are
    replaced. A null or empty text has one empty line. Repeated rows count as documents
    of their own; null ids are allowed.
    """
    spark = docs.sparkSession
    docs = without(docs, ["n_lines", "n_dropped", "kept"])
    lines = stored(_own_lines(docs.select(_row_key(id_col, text_col), text_col), min_chars))
    total = lines.agg(F.sum(F.size("hashes"))).first()[0] or 0
    n_shards = max(1, total // SHARD_LINES)
    each = lines.select("doc", F.explode("hashes").alias("hash"))
    shards = stored(index_lines(each, n_shards, at_least))

    # Copies of a shard follow its share of all questions. Shards with more than a quarter
    # of a task's share are fewer than four times the tasks, so their table has a bound.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, total // (4 * tasks))
    copies = F.ceil(F.col("asked") / share)
    busy = shards.filter(F.col("asked") > share).select("shard", copies.alias("copies"))
    questions = each.withColumn("shard", F.pmod("hash", F.lit(n_shards))) \
        .join(F.broadcast(busy), "shard", "left") \
        .withColumn("copy", F.pmod(F.xxhash64("doc"), F.coalesce("copies", F.lit(1))))
    placed = shards.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    common = _ask(questions, placed, at_least).groupBy(F.col("doc").alias("__doc")) \
        .agg(F.collect_set("hash").alias("__common"))

    names = docs.columns
    at = names.index(text_col)
    made = StructType([StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
                       StructField("kept", StringType())])
    schema = StructType([*docs.schema.fields, *made.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, at):
                lines = pc.split_pattern(batch.column(at).fill_null(""), "\n")
                ends, flat = lines.offsets.to_numpy(), lines.flatten()
                hashes, fits = line_hashes(flat, min_chars)
                wanted = batch.column(len(names))
                drop = np.zeros(len(flat), bool)
                for i in np.flatnonzero(wanted.is_valid().to_numpy(zero_copy_only=False)):
                    own = slice(ends[i], ends[i + 1])
                    drop[own] = fits[own] & np.isin(hashes[own], wanted[i].values.to_numpy().view(np.uint64))
                dropped = np.concatenate(([0], np.cumsum(drop)))
                kept, n_dropped = batch.column(at).fill_null("").to_pylist(), dropped[ends[1:]] - dropped[ends[:-1]]
                for i in np.flatnonzero(n_dropped):
                    kept[i] = "\n".join(compress(kept[i].split("\n"), ~drop[ends[i]:ends[i + 1]]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(names)], pa.array(np.diff(ends).astype(np.int64)),
                     pa.array(n_dropped.astype(np.int64)), pa.array(kept, pa.string())], schema.names)

    return docs.withColumn("__doc", _row_key(id_col, text_col)).join(common, "__doc", "left") \
        .drop("__doc").mapInArrow(run, schema)
