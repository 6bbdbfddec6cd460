"""What service plans and parts of a visit do to visits, costs and satisfaction."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, same_label
from coilwise.plans.staging import (
    DEFAULT_AS_OF, RATING_COLUMNS, STAGE_SERVICE_CALLS_SQL, distinct_feedback, stage_service_calls,
)

PLANS_FROM = dt.date(2022, 1, 1)
NO_PLAN = "No plan"
DRIVERS = ("technician_rating", "timeliness_rating", "quality_rating", "value_rating", "duration_hours")


# ---------------------------------------------------------------- service plans


def plan_spans(subscriptions: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Each customer's plan over time: ``customer_id``, ``day``, ``until`` (excluded), ``service_plan``.

    Where subscriptions overlap, the one that started last counts, then the highest id.
    A customer has at most one span per day of the period, however many subscriptions.
    """
    ends = F.coalesce("end_date", F.date_add("start_date", F.col("contract_months") * 30))
    terms = (subscriptions.filter(~same_label("status", "Cancelled"))
             .withColumn("a", F.greatest("start_date", date_lit(start)))
             .withColumn("b", F.least(F.date_add(ends, 1), date_lit(end))).filter("a < b")
             .groupBy("customer_id", "start_date", "a", "b")
             .agg(F.max(F.struct("subscription_id", "service_plan")).alias("top")))
    edges = terms.select("customer_id", F.explode(F.array("a", "b")).alias("day")).distinct()
    spans = edges.withColumn("until", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")))
    return (spans.filter(F.col("until").isNotNull()).join(terms, "customer_id")
            .filter((F.col("a") <= F.col("day")) & (F.col("day") < F.col("b")))
            .groupBy("customer_id", "day", "until").agg(F.max(F.struct("start_date", "top")).alias("best"))
            .select("customer_id", "day", "until", F.col("best.top.service_plan").alias("service_plan")))


def plan_effects(customers: DataFrame, subscriptions: DataFrame, calls: DataFrame,
                 start: dt.date | str = PLANS_FROM, end: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Calls, emergencies and cost per customer and year under each plan and without one.

    Days are counted from spans, not row by row; days without a plan are what is left of
    all customers' days. Calls are summed per customer and day before they meet the plans.
    """
    period = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days
    ids = customers.select("customer_id")
    spans = plan_spans(subscriptions.join(ids, "customer_id", "left_semi"), start, end)
    visits = (stage_service_calls(calls)
              .filter((F.col("service_date") >= date_lit(start)) & (F.col("service_date") < date_lit(end)))
              .join(ids, "customer_id", "left_semi").groupBy("customer_id", "service_date")
              .agg(F.count("*").alias("calls"), F.count_if(F.col("service_type") == "Emergency").alias("urgent"),
                   F.sum("total_cost").alias("cost")))
    v, s = visits.alias("v"), spans.alias("s")
    placed = v.join(s, (F.col("v.customer_id") == F.col("s.customer_id"))
                    & (F.col("service_date") >= F.col("day")) & (F.col("service_date") < F.col("until")), "left")
    none = F.lit(0)
    covered = spans.groupBy("service_plan").agg(F.sum(F.datediff("until", "day")).alias("days"))
    free = covered.select(F.lit(NO_PLAN), -F.col("days")).union(
        ids.agg(F.count("*") * max(period, 0)).select(F.lit(NO_PLAN), "*"))
    parts = (covered.union(free).select("service_plan", "days", none.alias("calls"), none.alias("urgent"),
                                        none.alias("cost"))
             .union(placed.select(F.coalesce("service_plan", F.lit(NO_PLAN)), none, "calls", "urgent", "cost")))
    sums = parts.groupBy("service_plan").agg(
        F.sum("days").alias("customer_days"), F.sum("calls").alias("calls"),
        F.sum("urgent").alias("emergency_calls"), F.sum("cost").cast("decimal(20,2)").alias("cost"))
    per_year = lambda c: F.col(c).cast("double") * 365 / F.col("customer_days")
    return sums.filter("customer_days > 0").select(
        "*", per_year("calls").alias("calls_per_year"), per_year("emergency_calls").alias("emergencies_per_year"),
        per_year("cost").alias("cost_per_year"))


# ---------------------------------------------------------------- satisfaction


def least_squares(sums: list[list[int]]) -> list[tuple[float, float]] | None:
    """Effects of all but the first and last variable on the last, with an intercept.

    ``sums`` are the sums of products of every two variables, the first being 1. Returns
    each effect, also in standard deviations, or None if the fit isn't unique or the last
    variable never varies. Whole numbers keep that decision exact.
    """
    n, size = sums[0][0], len(sums)
    spread = [[Fraction(n * sums[i][j] - sums[0][i] * sums[0][j]) for j in range(1, size)] for i in range(1, size)]
    *rows, last = [list(r) for r in spread]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None or not last[-1]:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [(float(r[-1]), float(r[-1]) * math.sqrt(spread[i][i] / last[-1])) for i, r in enumerate(rows)]


def satisfaction_drivers(calls: DataFrame, feedback: DataFrame) -> DataFrame:
    """How much each rating and the visit's length move overall satisfaction, per service type.

    Spark sums the products of every two columns; each group's fit then needs only those
    few sums, so a service type of any size is fitted exactly.
    """
    rated = distinct_feedback(feedback)
    for c in RATING_COLUMNS:
        rated = rated.filter(F.col(c).between(1, 10))
    answers = rated.join(stage_service_calls(calls).select("service_call_id", "service_type", "duration_hours"),
                         "service_call_id")
    hundredths = lambda c: (F.col(c) * 100).cast("long") if c == "duration_hours" else F.col(c).cast("long")
    values = [F.lit(1), *map(hundredths, DRIVERS), F.col("overall_satisfaction").cast("long")]
    size = len(values)
    names = {(i, j): f"s{i}_{j}" for i in range(size) for j in range(i, size)}
    by_type = answers.groupBy("service_type").agg(
        *[F.sum((values[i] * values[j]).cast("decimal(18,0)")).alias(name) for (i, j), name in names.items()])
    total = by_type.agg(*[F.sum(name).alias(name) for name in names.values()]).filter("s0_0 > 0")
    groups = by_type.union(total.select(F.lit("All").alias("service_type"), "*"))

    @F.udf("array<struct<effect: double, relative_effect: double>>")
    def fit(sums):
        table = dict(zip(names, map(int, sums)))
        return least_squares([[table[min(i, j), max(i, j)] for j in range(size)] for i in range(size)])

    fitted = groups.withColumn("fit", fit(F.array(*names.values())))
    return fitted.select("service_type", F.col("s0_0").cast("long").alias("responses"), "fit",
                         F.posexplode(F.array(*map(F.lit, DRIVERS))).alias("at", "driver")).select(
        "service_type", "driver", "responses",
        (F.get("fit.effect", "at") * F.when(F.col("driver") == "duration_hours", 100).otherwise(1)).alias("effect"),
        F.get("fit.relative_effect", "at").alias("relative_effect"))


PLAN_EFFECTS_SQL = f"""
WITH d AS (SELECT customer_id, CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31',
                  INTERVAL 1 DAY)) AS DATE) AS day FROM customers),
s AS (SELECT *, coalesce(end_date, start_date + CAST(contract_months * 30 AS INTEGER)) AS ends
      FROM subscriptions WHERE lower(trim(status)) <> 'cancelled'),
p AS (SELECT d.customer_id, d.day, coalesce(arg_max(service_plan, (start_date, subscription_id)),
                                            'No plan') AS service_plan
      FROM d LEFT JOIN s ON s.customer_id = d.customer_id AND day BETWEEN start_date AND ends GROUP BY 1, 2),
c AS ({STAGE_SERVICE_CALLS_SQL}),
v AS (SELECT customer_id, service_date AS day, count(*) AS n, sum(total_cost) AS cost,
             count(*) FILTER (service_type = 'Emergency') AS e FROM c GROUP BY 1, 2)
SELECT service_plan, count(*) AS customer_days, CAST(coalesce(sum(n), 0) AS BIGINT) AS calls,
       CAST(coalesce(sum(e), 0) AS BIGINT) AS emergency_calls,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(20,2)) AS cost, coalesce(sum(n), 0) * 365.0 / count(*) AS calls_per_year,
       coalesce(sum(e), 0) * 365.0 / count(*) AS emergencies_per_year,
       CAST(coalesce(sum(cost), 0) AS DOUBLE) * 365 / count(*) AS cost_per_year
FROM p LEFT JOIN v USING (customer_id, day) GROUP BY 1
"""
