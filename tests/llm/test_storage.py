"""Intermediate tables in the shared folder."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coilwise.llm.storage import stored


def test_large_rows_are_written_in_small_row_groups(spark):
    rows = spark.range(0, 60, 1, 1).select("id", F.expr("repeat(uuid(), 40000)").alias("body"))
    table = stored(rows, large_rows=True)
    file = pq.ParquetFile(table.inputFiles()[0].removeprefix("file://")).metadata
    assert max(file.row_group(i).num_rows for i in range(file.num_row_groups)) <= 4
    assert table.count() == 60
