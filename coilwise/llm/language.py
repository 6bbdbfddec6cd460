"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier per bit, built from letter
trigrams, says how strongly a text leans to the languages whose bit is 1. The
languages are then compared by the loss that the classifiers' margins have
against their codewords: a few wrong bits do not change the nearest codeword, and
a runner-up of nearly the same loss marks the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from coilwise.llm.batches import SMALL_BATCH_BYTES, add_text_columns, text_slices

BUCKETS = 1 << 16
#: Trigram weights of a model at most; with many languages trigrams share buckets.
MODEL_WEIGHTS = 1 << 24
UNKNOWN = "und"
#: Gain from a text's mean log odds to the margin that the loss sees.
GAIN = 6.0
_LETTER = regex.compile(r"\p{L}")
#: ASCII letters and all bytes of other alphabets stay; anything else parts words.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per class; no column is constant.

    Up to six classes get every possible split of the classes; more get rows of a
    Hadamard matrix, any two of which differ in half of all columns.
    """
    if n < 2:
        return np.ones((n, 0), int)
    if n <= 6:
        splits = np.arange(1, 1 << (n - 1))
        bits = splits[None, :] >> np.arange(n)[:, None] & 1
    else:
        size = 2 << (n - 1).bit_length()
        columns = np.arange(1, size)
        bits = np.stack([np.bitwise_count(i & columns) & 1 for i in range(n)])
    code = 2 * bits.astype(np.int8) - 1
    return code[:, np.ptp(code, axis=0) > 0]


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, one after the other, and where each text's begin."""
    data = [b" " + t.lower().encode().translate(_LETTERS) + b"  " for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    b = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) \
        ^ (b[2:] * np.uint32(0xC2B2AE3D))
    found = (mixed >> np.uint32(16)).astype(np.int64)
    return np.append(found, [0, 0]), np.concatenate(([0], np.cumsum(sizes)[:-1]))


@dataclass
class LanguageModel:
    """``weights`` has a row of trigram log odds for each bit of the codewords."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        known = [bool(t and self.languages and _LETTER.search(t)) for t in texts]
        some = [t for t, k in zip(texts, known) if k]
        answers = iter(self._decode(some) if some else ())
        rows = [next(answers) if k else (UNKNOWN, 0.0, True) for k in known]
        return tuple(map(list, zip(*rows))) if rows else ([], [], [])

    def _decode(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        found, starts = trigram_buckets(texts)
        found %= self.weights.shape[1]
        sizes = np.diff(starts, append=len(found))
        margins = np.empty((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            margins[:, bit] = np.add.reduceat(weights[found], starts, dtype=np.float64) / sizes
        # Logistic losses of a bit and its opposite differ by the margin: one product compares all languages.
        lean = GAIN / 2 * margins @ self.code.T
        chance = np.exp(lean - lean.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        score = chance[np.arange(len(best)), best]
        return [(self.languages[b], float(s), bool(s < 0.5)) for b, s in zip(best, score)]


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    most: int = MODEL_WEIGHTS) -> LanguageModel:
    """Learn from every row that has a text and a label.

    Trigrams are counted on the executors and summed by label and bucket. Every label
    is learned, however rare. Buckets get fewer as labels get more, so the model has
    about ``most`` weights. Without any labelled row the model answers ``und`` only.
    """
    rows = docs.select(F.col(lang_col).alias("label"), F.col(text_col).alias("text")).dropna()
    kept = sorted(r.label for r in rows.select("label").distinct().collect())
    code = codewords(len(kept))
    buckets = BUCKETS
    while buckets > 1 and buckets * code.shape[1] > most:
        buckets //= 2

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in text_slices(whole, 1, SMALL_BATCH_BYTES):
                labels, texts = (c.to_pylist() for c in batch.columns)
                for label in set(labels):
                    found, _ = trigram_buckets([t for t, x in zip(texts, labels) if x == label])
                    sums.setdefault(label, np.zeros(buckets, np.int64))
                    sums[label] += np.bincount(found % buckets, minlength=buckets)
        for label, n in sums.items():
            there = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(there), pa.string()), pa.array(there, pa.int64()),
                 pa.array(n[there], pa.int64())], ["label", "bucket", "n"])

    counts = np.zeros((len(kept), buckets))
    if kept:
        found = (rows.mapInArrow(count, "label string, bucket long, n long")
                 .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
        at = pc.index_in(found["label"], pa.array(kept, found["label"].type)).to_numpy()
        counts[at, found["bucket"].to_numpy()] = found["n"].to_numpy()
    # Half a trigram a bucket, but no more than a tenth of a rare label's own text.
    counts += np.minimum(0.5, np.maximum(counts.sum(axis=1, keepdims=True), 1) / (10 * buckets))
    share = counts / counts.sum(axis=1, keepdims=True)
    weights = [np.log((bit > 0) @ share / (bit > 0).sum()) - np.log((bit < 0) @ share / (bit < 0).sum())
               for bit in code.T]
    return LanguageModel(kept, code, np.array(weights, np.float32).reshape(len(weights), buckets))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row.

    Texts that are null or have no letter get ``und``, a score of 0 and are
    ambiguous. Only the text is looked at. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("ambiguous", BooleanType())])
    return add_text_columns(docs, text_col, fields, lambda: shared.value.predict, SMALL_BATCH_BYTES)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by checksum, that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
