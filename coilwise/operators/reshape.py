"""Reshaping operators: pivot, unpivot, union by name, column selection, blank cleanup."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from coilwise.functions.columns import blank_to_null


COMPARISONS = {"=": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le,
               ">": operator.gt, ">=": operator.ge}


def pivot_values(df: DataFrame, keys: Sequence[str], col: str, values: Sequence,
                 agg: str = "sum", then=1, else_=0, prefix: str = "", suffix: str = "",
                 names: Sequence[str] | None = None, cmp: str = "=",
                 distinct: bool = False) -> DataFrame:
    """One conditional aggregate per listed value; an empty cell is ``else_`` (0 by default).

    Unlike ``pivot().count()``, missing combinations give the else value, not NULL.
    ``cmp`` compares the column with each value in another way than ``=``, ``then`` may be
    a column, and ``distinct`` (for count and sum) aggregates each different value once.
    """
    if distinct and agg not in ("count", "sum"):
        raise ValueError("distinct goes with count or sum")
    fn = getattr(F, f"{agg}_distinct" if distinct else agg)
    holds = COMPARISONS[cmp]
    kept = then if isinstance(then, Column) else F.lit(then)
    labels = names or [str(v) for v in values]
    exprs = [fn(F.when(holds(F.col(col), F.lit(v)), kept).otherwise(F.lit(else_)))
             .alias(f"{prefix}{label}{suffix}") for v, label in zip(values, labels)]
    return df.groupBy(*keys).agg(*exprs)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str] | None = None,
                    cast_to: DataType = StringType(), field_name: str = "field_name",
                    value_name: str = "value", remove: Sequence[str] = ()) -> DataFrame:
    """Wide to long in one scan; id columns stay, removed columns are dropped, NULLs kept."""
    cols = [c for c in (columns or df.columns) if c not in ids and c not in remove]
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in cols])
    return casted.unpivot(list(ids), cols, field_name, value_name)


def union_tables(tables: dict[str, DataFrame], source_column: str | None = "_source",
                 include: Sequence[str] | None = None, exclude: Sequence[str] | None = None,
                 column_override: dict[str, DataType] | None = None,
                 where: str | None = None) -> DataFrame:
    """UNION ALL by column name; a column missing on one side is NULL there.

    The first type seen for a column wins unless overridden, and rows can be
    tagged with the name of their table. ``where`` filters each table's own rows
    before the union, so it may use columns that the result leaves out.
    """
    if include and exclude:
        raise ValueError("pass either include or exclude, not both")
    order: list[str] = []
    types: dict[str, DataType] = {}
    for df in tables.values():
        for f in df.schema.fields:
            if include and f.name not in include or exclude and f.name in exclude:
                continue
            if f.name not in types:
                order.append(f.name)
                types[f.name] = (column_override or {}).get(f.name, f.dataType)
    parts = []
    for name, df in tables.items():
        present = set(df.columns)
        cols = [(F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in order]
        if source_column:
            cols.append(F.lit(name).alias(source_column))
        parts.append((df.filter(where) if where else df).select(*cols))
    return reduce(DataFrame.unionByName, parts)


def select_except(df: DataFrame, except_: Sequence[str] = (), prefix: str = "",
                  suffix: str = "") -> DataFrame:
    """All columns but the listed ones (case ignored), optionally renamed."""
    drop = {c.lower() for c in except_}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns
                       if c.lower() not in drop])


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Every string column's exactly-empty values become NULL; nothing is trimmed."""
    return df.select(*[blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f.name) for f in df.schema.fields])


def column_values(df: DataFrame, col: str, max_records: int | None = None,
                  count_name: str = "rows", where: str | None = None,
                  order_by: Sequence[Column] | None = None) -> DataFrame:
    """Distinct values with their counts and position, most frequent first.

    ``where`` filters the rows that are counted. ``order_by`` lists aggregates of a value's
    rows to rank by instead, lowest first (negate one to turn it round), ties by value.
    """
    rows = df.filter(where) if where else df
    keys = [f"_order{i}" for i in range(len(order_by or ()))]
    ranks = [F.count(F.lit(1)).alias(count_name)]
    order = [F.col(count_name).desc(), F.col("value").asc()]
    if order_by:
        ranks += [c.alias(k) for c, k in zip(order_by, keys)]
        order = [*[F.col(k).asc() for k in keys], F.col("value").asc()]
    counts = rows.groupBy(F.col(col).alias("value")).agg(*ranks)
    ordered = counts.orderBy(*order)
    if max_records is not None:
        ordered = ordered.limit(max_records)
    # One row per distinct value of a label column: the window is small.
    return ordered.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")
                              ).drop(*keys)
