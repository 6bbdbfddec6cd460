"""Typed reads of the raw tables and the after-load row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coilwise.sources.schemas import PLANNING_TABLE_DDL, RAW_TABLES, raw_schema


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    stored_types = {f.name.lower(): f.dataType for f in stored.fields}
    for field in declared.fields:
        found = stored_types.get(field.name.lower())
        if found is None:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, checked against its declared schema.

    Only the Parquet footer is read for the check; the scan itself keeps column
    pruning and filter pushdown because the declared columns are selected by name.
    """
    declared = raw_schema(name)
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether Spark finds the table, on whatever file system the folder lies."""
    try:
        spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class Tables:
    """Lazy, cached handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in (*RAW_TABLES, *PLANNING_TABLE_DDL):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked with UNION ALL."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw table present in the folder; absent tables give no row."""
    present = {n: read_table(spark, data_dir, n) for n in RAW_TABLES if table_exists(spark, data_dir, n)}
    if not present:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return count_rows(present)
