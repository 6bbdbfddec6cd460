"""Typed loading of headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, IntegerType, LongType, ShortType, StringType, StructType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def load_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed CSV into declared types; empty fields become NULL.

    Every field is read as text first (quoted fields may span lines), then cast.
    Integers are cast by way of a decimal, so a value written as ``3.0`` is read
    as 3 instead of silently turning into NULL; text that is no number still
    fails loudly under ANSI casting.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .schema(StructType([f.__class__(f.name, StringType(), True) for f in schema.fields]))
           .csv(path))
    cols = []
    for f in schema.fields:
        v = F.nullif(F.col(f.name), F.lit(""))
        if isinstance(f.dataType, _INTEGRAL):
            cols.append(v.cast(DecimalType(38, 10)).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f.name).alias(f.name))
        else:
            cols.append(v.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
