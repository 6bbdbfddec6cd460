"""Lists for the back office: open balances, contract renewals, workload and usual fixes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, same_label
from coilwise.plans.notes import extract_note_fields, note_rows
from coilwise.plans.staging import DEFAULT_AS_OF, current_service_calls

#: Balance column, and the ages in days that it covers.
AGE_BUCKETS = (("balance_0_30", 0, 30), ("balance_31_60", 31, 60), ("balance_61_90", 61, 90),
               ("balance_over_90", 91, None))


def _money(value: Column) -> Column:
    return F.coalesce(value, F.lit(Decimal("0.00"))).cast("decimal(20,2)")


def payment_aging(invoices: DataFrame, payments: DataFrame,
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Open balance per customer by the age of its invoices.

    Payments on an invoice id that several invoices carry can't be attributed; they
    reduce no balance, and ``shared_id_invoices`` counts the open invoices concerned.
    """
    day = date_lit(as_of)
    carriers = invoices.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_carriers"))
    paid = (payments.filter(same_label("status", "Completed")
                            & (F.col("payment_date").isNull() | (F.col("payment_date") <= day)))
            .groupBy("invoice_id").agg(F.sum("amount").alias("_paid")))
    still_open = invoices.filter((F.col("issue_date") <= day) & ~same_label("status", "Paid")
                                 & ~same_label("status", "Cancelled"))
    shared = F.coalesce(F.col("_carriers"), F.lit(0)) > 1
    left = F.greatest(F.col("total_amount") - F.when(shared, 0).otherwise(
        F.coalesce("_paid", F.lit(0))), F.lit(0)).cast("decimal(20,2)")
    aged = (still_open.select("invoice_id", "customer_id", "issue_date", "total_amount")
            .join(carriers, "invoice_id", "left").join(paid, "invoice_id", "left")
            .select("customer_id", F.datediff(day, "issue_date").alias("_age"), left.alias("_left"),
                    shared.alias("_shared")))
    buckets = [_money(F.sum(F.when((F.col("_age") >= low) & (F.lit(high is None) | (
        F.col("_age") <= F.lit(high))), F.col("_left")))).alias(name) for name, low, high in AGE_BUCKETS]
    return aged.groupBy("customer_id").agg(
        *buckets, _money(F.sum("_left")).alias("total_balance"),
        F.count_if("_shared").alias("shared_id_invoices")).filter(F.col("total_balance") > 0)


def subscription_renewals(subscriptions: DataFrame, segments: DataFrame, satisfaction: DataFrame,
                          as_of: dt.date | str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Running contracts that end within ``days``, with the customer's segment and satisfaction."""
    day = date_lit(as_of)
    end = F.coalesce("end_date", F.date_add("start_date", F.col("contract_months") * 30))
    ending = (subscriptions.withColumn("end_date", end)
              .filter(F.col("end_date").between(day, F.date_add(day, days))
                      & ~F.coalesce(same_label("status", "Cancelled") | same_label("status", "Expired"),
                                    F.lit(False))))
    return (ending.join(segments.select("customer_id", "customer_name", "segment_name"), "customer_id", "left")
            .join(satisfaction.select("customer_id", "avg_satisfaction"), "customer_id", "left")
            .select("subscription_id", "customer_id", "customer_name", "service_plan", "end_date",
                    F.datediff("end_date", day).alias("days_until_end"), "auto_renewal", "segment_name",
                    F.col("avg_satisfaction").cast("double").alias("avg_satisfaction")))


def technician_utilization(technicians: DataFrame, calls: DataFrame, shifts: DataFrame) -> DataFrame:
    """Booked against rostered hours per technician and week, which starts on Monday."""
    def working(df: DataFrame) -> DataFrame:
        return df.filter(~F.coalesce(same_label("status", "Cancelled"), F.lit(False)))

    booked = (working(current_service_calls(calls))
              .groupBy("technician_id", F.trunc("service_date", "week").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("booked_calls"), F.sum("estimated_hours").alias("_booked")))
    rostered = (working(shifts)
                .groupBy("technician_id", F.trunc("shift_date", "week").alias("week_start"))
                .agg(F.sum("planned_hours").alias("_working")))
    hours = {"booked_hours": _money(F.col("_booked")), "working_hours": _money(F.col("_working"))}
    return (booked.join(rostered, ["technician_id", "week_start"], "full")
            .join(technicians.select("technician_id").distinct(), "technician_id", "left_semi")
            .filter(F.col("week_start").isNotNull())
            .withColumns(hours)
            .select("technician_id", "week_start",
                    F.coalesce("booked_calls", F.lit(0)).cast("long").alias("booked_calls"),
                    "booked_hours", "working_hours",
                    F.try_divide(F.col("booked_hours").cast("double"), F.col("working_hours").cast("double"))
                    .alias("utilization"),
                    (F.col("booked_hours") > F.col("working_hours")).alias("overloaded")))


def recurring_fault_fixes(calls: DataFrame, least: int = 2) -> DataFrame:
    """The parts that technicians most often name for a fault that recurs on a model.

    Ties go to fewer parts, then to the list that sorts first as text.
    """
    faults = extract_note_fields(note_rows(calls), kept=["equipment_id"]).filter(
        F.col("service_call_id").isNotNull() & F.col("equipment_id").isNotNull()
        & F.col("primary_issue").isNotNull())
    fixes = faults.groupBy("equipment_id", "primary_issue", "parts_mentioned").agg(
        F.count(F.lit(1)).alias("_notes"))
    named = F.size("parts_mentioned") > 0
    best = F.min(F.when(named, F.struct(
        (-F.col("_notes")).alias("rank"), F.size("parts_mentioned").alias("parts"),
        F.array_join("parts_mentioned", ",").alias("text"), F.col("parts_mentioned").alias("fix"))))
    return (fixes.groupBy("equipment_id", "primary_issue")
            .agg(F.sum("_notes").alias("occurrences"), best.alias("_best"))
            .filter(F.col("occurrences") >= least)
            .select("equipment_id", "primary_issue", "occurrences", F.col("_best.fix").alias("usual_fix"),
                    F.coalesce(-F.col("_best.rank"), F.lit(0)).cast("long").alias("fix_count"))
            .withColumn("fix_share", F.col("fix_count") / F.col("occurrences")))
