"""Shared plumbing for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Text handed to one call of an operator's kernel; bounds what a Python worker holds.
BATCH_BYTES = 8 << 20
#: The same for kernels that need many times the text's own size.
SMALL_BATCH_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, text: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes at most."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns that would clash with ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def add_text_columns(df: DataFrame, text_col: str, fields: StructType,
                     start: Callable[[], Callable[[list], list]], most: int = BATCH_BYTES) -> DataFrame:
    """Append ``fields``, worked out from each whole text, to every row.

    ``start`` runs once in each task and returns the kernel: a function of a
    list of texts (with None for null) that gives one list or Arrow array per
    field. It gets texts of about ``most`` bytes at once. Columns of ``df`` named like
    a field are replaced.
    """
    df = without(df, fields.names)
    at = df.columns.index(text_col)
    schema = StructType([*df.schema.fields, *fields.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in fields.fields]
        kernel = start()
        for whole in batches:
            for batch in text_slices(whole, at, most):
                made = kernel(batch.column(at).to_pylist())
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                        for x, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *made], names)

    return df.mapInArrow(run, schema)


def broadcast_file(spark: SparkSession, path: str):
    """A tokenizer's file (a few megabytes) as a broadcast of its bytes.

    The file has to lie on the machine that plans the job only.
    """
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
