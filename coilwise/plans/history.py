"""How calls went over time: their states, callbacks after repairs, and quarterly margins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwise.functions.columns import SERVICE_TYPES, date_lit, same_label
from coilwise.plans.staging import DEFAULT_AS_OF, stage_service_calls

ALL_TYPES = "All"


def call_status_history(calls: DataFrame) -> DataFrame:
    """Every version of every call with the time it was valid; repeated deliveries count once."""
    versions = Window.partitionBy("service_call_id").orderBy("valid_from")
    seconds = (F.col("valid_to") - F.col("valid_from")).cast("interval second").cast("decimal(18,6)")
    return (calls.withColumnRenamed("updated_at", "valid_from")
            .dropDuplicates(["service_call_id", "valid_from"])
            .select("service_call_id", F.row_number().over(versions).alias("version"), "status",
                    "technician_id", "service_date", "valid_from",
                    F.lead("valid_from").over(versions).alias("valid_to"))
            .withColumns({"is_current": F.col("valid_to").isNull(),
                          "hours_in_state": seconds.cast("double") / 3600}))


def first_time_fix_rate(technicians: DataFrame, calls: DataFrame,
                        as_of: dt.date | str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Share of each technician's repairs that no other repair of the same unit followed soon.

    Only repairs that had their full ``days`` by ``as_of`` are judged; the next repair
    counts whoever made it.
    """
    unit = Window.partitionBy("customer_id", "equipment_id").orderBy("service_date", "service_call_id")
    repairs = stage_service_calls(calls).filter(
        F.col("service_type").isin("Repair", "Emergency") & F.col("equipment_id").isNotNull())
    judged = (repairs.withColumn("_next", F.lead("service_date").over(unit))
              .filter(F.col("service_date") <= F.date_sub(date_lit(as_of), days))
              .groupBy("technician_id").agg(
                  F.count(F.lit(1)).alias("repairs"),
                  F.count_if(F.datediff("_next", "service_date") <= days).alias("callbacks")))
    return (technicians.select("technician_id", "technician_name").join(judged, "technician_id", "left")
            .fillna(0, ["repairs", "callbacks"])
            .withColumn("first_time_fix_rate", F.try_divide(
                (F.col("repairs") - F.col("callbacks")).cast("double"), F.col("repairs").cast("double"))))


def _sum(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)").alias(name)


def quarterly_profitability(calls: DataFrame, invoices: DataFrame) -> DataFrame:
    """Revenue before tax, cost and margin per quarter and service type, with quarter totals.

    A call's invoices all add revenue in the quarter of its service; quarters without
    calls are kept, so growth always compares neighbours.
    """
    billed = (invoices.filter(~F.coalesce(same_label("status", "Cancelled"), F.lit(False)))
              .groupBy("service_call_id").agg(F.sum("subtotal").alias("revenue")))
    sums = [F.sum("calls").alias("calls"), _sum("revenue"), _sum("cost")]
    by_type = (stage_service_calls(calls).filter(F.col("service_date").isNotNull())
               .select("service_call_id", F.trunc("service_date", "quarter").alias("quarter_start"),
                       "service_type", F.lit(1).cast("long").alias("calls"), F.col("total_cost").alias("cost"))
               .join(billed, "service_call_id", "left")
               .groupBy("quarter_start", "service_type").agg(*sums))
    totals = by_type.groupBy("quarter_start").agg(*sums).withColumn("service_type", F.lit(ALL_TYPES))
    types = F.array(*[F.lit(t) for t in (*SERVICE_TYPES, ALL_TYPES)])
    grid = (by_type.agg(F.min("quarter_start").alias("_from"), F.max("quarter_start").alias("_to"))
            .filter(F.col("_from").isNotNull())
            .select(F.explode(F.expr("sequence(_from, _to, interval 3 months)")).alias("quarter_start"))
            .select("quarter_start", F.explode(types).alias("service_type")))
    before = F.lag("revenue").over(Window.partitionBy("service_type").orderBy("quarter_start"))
    ratio = lambda a, b: F.try_divide(a.cast("double"), b.cast("double"))
    money = {c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)") for c in ("revenue", "cost")}
    return (grid.join(by_type.unionByName(totals), ["quarter_start", "service_type"], "left")
            .withColumns(money | {"calls": F.coalesce("calls", F.lit(0)).cast("long")})
            .withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(20,2)"))
            .select("quarter_start", "service_type", "calls", "revenue", "cost", "margin",
                    ratio(F.col("margin"), F.col("revenue")).alias("margin_share"),
                    (ratio(F.col("revenue"), before) - 1).alias("revenue_growth")))
