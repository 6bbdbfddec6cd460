"""Audits of the raw tables: missing invoice numbers, column profiles and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from coilwise.functions.columns import same_label, strip_space
from coilwise.operators.ordering import global_row_number
from coilwise.plans.staging import current_service_calls

#: Placeholders that stand for a value nobody entered.
PLACEHOLDERS = ("n/a", "null", "none", "unknown", "tbd")


def invoice_number_gaps(invoices: DataFrame) -> DataFrame:
    """Every unbroken run of whole numbers that no invoice carries.

    A missing number after a present one opens a run, and one before a present one
    closes it. Numbered in order, the k-th opening belongs to the k-th closing, where
    the closing before the smallest id has number 0 and no partner.
    """
    beside = F.explode(F.array(*[F.struct((F.col("invoice_id") + step).alias("id"), F.lit(step).alias("step"))
                                 for step in (-1, 0, 1)]))
    edges = (invoices.filter(F.col("invoice_id").isNotNull()).select(beside.alias("e")).select("e.*")
             .groupBy("id").agg(F.max(F.col("step") == 0).alias("_used"), F.max("step").alias("_most"),
                                F.min("step").alias("_least"))
             .filter(~F.col("_used")))
    opened = global_row_number(edges.filter("_most = 1").select(F.col("id").alias("first_missing")),
                               [F.col("first_missing")], "_run")
    closed = global_row_number(edges.filter("_least = -1").select(F.col("id").alias("last_missing")),
                               [F.col("last_missing")], "_run")
    return (opened.join(closed.withColumn("_run", F.col("_run") - 1), "_run")
            .select("first_missing", "last_missing",
                    (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_count")))


def _column_values(name: str, table: DataFrame) -> DataFrame:
    """One row per stored value of each column, as text."""
    def text(field):
        value = F.col(f"`{field.name}`")
        return F.to_json(value) if isinstance(field.dataType, ArrayType) else value.cast("string")

    cells = F.array(*[F.struct(F.lit(f.name.lower()).alias("column_name"), text(f).alias("value"))
                      for f in table.schema.fields])
    return table.select(F.lit(name).alias("table_name"), F.explode(cells).alias("c")).select("table_name", "c.*")


def profile_raw_tables(tables: Mapping[str, DataFrame], forbidden: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Counts of every column, and which of the checks on its values fail.

    Equal values are counted together before anything else, so a value that fills most
    of a column travels as one row per task.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame(
        [(name, f.name.lower(), isinstance(f.dataType, StringType)) for name, t in tables.items()
         for f in t.schema.fields], "table_name string, column_name string, _text boolean")
    values = reduce(DataFrame.unionAll, [_column_values(n, t) for n, t in tables.items()]) \
        .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    bare = F.lower(strip_space("value"))
    rows = lambda which: F.sum(F.when(which, F.col("_n")).otherwise(0))
    counted = values.groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("row_count"), rows(F.col("value").isNull()).alias("null_count"),
        F.count("value").alias("distinct_count"), rows(bare == "").alias("blank_count"),
        rows(bare.isin([f.lower() for f in forbidden])).alias("forbidden_count"))
    numbers = ("row_count", "null_count", "distinct_count", "blank_count", "forbidden_count")
    failed = F.array_compact(F.array(
        F.when(F.col("distinct_count") == 0, "at_least_one"), F.when(F.col("distinct_count") == 1, "not_constant"),
        F.when(F.col("blank_count") > 0, "not_empty_string"),
        F.when(F.col("forbidden_count") > 0, "not_accepted_values")))
    return (columns.join(counted, ["table_name", "column_name"], "left").fillna(0, list(numbers))
            .withColumns({c: F.when(F.col("_text"), F.col(c)) for c in ("blank_count", "forbidden_count")})
            .select("table_name", "column_name", *numbers, failed.alias("failed_checks")))


def reconcile_call_records(calls: DataFrame, feedback: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare feedback and invoices with their calls, by rows and by how often values occur."""
    current = current_service_calls(calls)
    completed = current.agg(F.count_if(same_label("status", "Completed")).alias("right_rows"))

    def fewer(name: str, left: DataFrame) -> DataFrame:
        more = F.col("left_rows") - F.col("right_rows")
        return left.crossJoin(completed).select(
            F.lit(name).alias("check_name"), "left_rows", "right_rows",
            F.when(more > 0, more).when(more == 0, 1).otherwise(0).cast("long").alias("failures"))

    sides = (invoices.select("service_call_id", F.col("customer_id").alias("_billed"))
             .join(current.select("service_call_id", "customer_id"), "service_call_id")
             .select(F.explode(F.array(F.struct(F.col("_billed").alias("value"), F.lit(1).alias("left")),
                                       F.struct(F.col("customer_id").alias("value"), F.lit(0).alias("left"))))
                     .alias("s")).select("s.*"))
    counts = sides.groupBy("value").agg(F.sum("left").alias("_left"), F.sum(1 - F.col("left")).alias("_right"))
    one_sided = F.when(F.col("_left") != F.col("_right"),
                       (F.col("_left") > 0).cast("long") + (F.col("_right") > 0).cast("long")).otherwise(0)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    customers = counts.agg(total("_left").alias("left_rows"), total("_right").alias("right_rows"),
                           total(one_sided).alias("failures")) \
        .select(F.lit("invoice_customers").alias("check_name"), "left_rows", "right_rows", "failures")
    return (fewer("feedback_fewer_than_calls", feedback.agg(F.countDistinct("feedback_id").alias("left_rows")))
            .unionByName(fewer("invoices_fewer_than_calls", invoices.agg(F.count(F.lit(1)).alias("left_rows"))))
            .unionByName(customers)
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))
