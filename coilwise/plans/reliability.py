"""Recurring faults: patterns per equipment model and issue, trends, alerts, repeat visits.

The mean gap between consecutive calls of a pattern telescopes to
(last − first) ÷ (calls − 1), so patterns are one partially combined
aggregation rather than a window over each (equipment, issue) group, which
could hold a large share of all calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, half_up_ratio
from coilwise.operators.ordering import global_row_number
from coilwise.plans.staging import DEFAULT_AS_OF


def issue_patterns(staged_calls: DataFrame) -> DataFrame:
    """Frequency, mean gap, predicted next date and risk per equipment model and issue."""
    agg = (staged_calls.filter(F.col("equipment_id").isNotNull())
           .groupBy("equipment_id", F.col("service_type").alias("issue"))
           .agg(F.count(F.lit(1)).alias("issue_frequency"),
                F.min("service_date").alias("_first"),
                F.max("service_date").alias("last_service_date"))
           .filter(F.col("issue_frequency") >= 2))
    span = F.datediff("last_service_date", "_first")
    gaps = F.col("issue_frequency") - 1
    mean_gap = span / gaps
    return agg.select(
        "equipment_id", "issue", "issue_frequency",
        mean_gap.cast("double").alias("avg_days_between_issues"),
        "last_service_date",
        F.date_add("last_service_date", half_up_ratio(span, gaps, 0, 0, 10).cast("int"))
        .alias("predicted_next_issue_date"),
        F.when(span < gaps * 90, "High Risk").when(span < gaps * 365, "Medium Risk")
        .otherwise("Low Risk").alias("equipment_risk_level"))


def trending_issues(staged_calls: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issue counts over the last 30 days, the prior 30 days, and the growth figure.

    Growth compares each issue with the next rarer one, ordered by recent count
    then issue. The result has one row per issue, so its window is small.
    """
    asof = date_lit(as_of)
    d = F.col("service_date")
    recent = (d >= F.date_sub(asof, 30)) & (d < asof)
    prior = (d >= F.date_sub(asof, 60)) & (d < F.date_sub(asof, 30))
    counts = (staged_calls.groupBy(F.col("service_type").alias("issue"))
              .agg(F.count(F.when(recent, 1)).alias("recent_count"),
                   F.count(F.when(prior, 1)).alias("prior_count"))
              .filter(F.col("recent_count") > 0))
    w = Window.orderBy(F.col("recent_count").asc(), F.col("issue").asc())
    return counts.select(
        "issue", "recent_count", "prior_count",
        F.row_number().over(w).cast("int").alias("position"),
        (F.col("recent_count") / F.lag("recent_count").over(w) - 1).alias("growth"))


def maintenance_alerts(patterns: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                       horizon_days: int = 30) -> DataFrame:
    """High-risk patterns due within the horizon, overdue ones included."""
    asof = date_lit(as_of)
    due = patterns.filter((F.col("equipment_risk_level") == "High Risk")
                          & (F.col("predicted_next_issue_date") <= F.date_add(asof, horizon_days)))
    days = F.datediff("predicted_next_issue_date", asof)
    return due.select(
        "equipment_id", "issue", "predicted_next_issue_date", days.alias("days_until_due"),
        F.format_string("Preventive maintenance advised for equipment model %d: %s expected on %s",
                        F.col("equipment_id"), F.lower("issue"),
                        F.col("predicted_next_issue_date").cast("string")).alias("alert_message"))


def outreach_queue(patterns: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One medium-priority outreach message per high- or medium-risk pattern."""
    risky = patterns.filter(F.col("equipment_risk_level").isin("High Risk", "Medium Risk"))
    return risky.select(
        "equipment_id", "issue", "equipment_risk_level", F.lit("Medium").alias("priority"),
        F.date_add(date_lit(as_of), 7).alias("due_date"),
        F.format_string("Owners of equipment model %d see %s visits about every %d days; "
                        "offer a maintenance check before %s.",
                        F.col("equipment_id"), F.lower("issue"),
                        F.round("avg_days_between_issues").cast("long"),
                        F.col("predicted_next_issue_date").cast("string")).alias("message"))


def repeat_visit_gaps(staged_calls: DataFrame) -> DataFrame:
    """Days since the customer's previous visit for every staged call.

    Calls are numbered in one global (customer, date, call) order and joined to
    their neighbours by number, so a customer with a large share of all calls
    never lands in a single task.
    """
    order = [F.col("customer_id").asc_nulls_first(), F.col("service_date").asc(),
             F.col("service_call_id").asc()]
    numbered = global_row_number(
        staged_calls.select("service_call_id", "customer_id", "service_date"), order, "_rn")
    prev = numbered.select((F.col("_rn") + 1).alias("_rn"),
                           F.col("customer_id").alias("_prev_customer"),
                           F.col("service_call_id").alias("_prev_call"),
                           F.col("service_date").alias("_prev_date"))
    nxt = numbered.select((F.col("_rn") - 1).alias("_rn"),
                          F.col("customer_id").alias("_next_customer"),
                          F.lit(True).alias("_has_next"))
    joined = numbered.join(prev, "_rn", "left").join(nxt, "_rn", "left")
    same_prev = F.col("_prev_customer").eqNullSafe(F.col("customer_id"))
    same_next = (F.coalesce(F.col("_has_next"), F.lit(False))
                 & F.col("_next_customer").eqNullSafe(F.col("customer_id")))
    return joined.select(
        "service_call_id", "customer_id", "service_date",
        F.when(same_prev, F.col("_prev_call")).alias("previous_call_id"),
        F.when(same_prev, F.col("_prev_date")).alias("previous_service_date"),
        F.when(same_prev, F.datediff("service_date", "_prev_date")).alias("days_since_previous"),
        (~same_next).alias("is_last"))


def _reliability_sql() -> dict[str, str]:
    from coilwise.functions.sqltext import half_up_sql
    from coilwise.plans.staging import STAGE_SERVICE_CALLS_SQL

    patterns = f"""
WITH sc AS ({STAGE_SERVICE_CALLS_SQL}),
g AS (SELECT equipment_id, service_type AS issue, count(*) AS n, min(service_date) AS first_d,
             max(service_date) AS last_d FROM sc WHERE equipment_id IS NOT NULL
      GROUP BY equipment_id, service_type HAVING count(*) >= 2)
SELECT equipment_id, issue, n AS issue_frequency,
       CAST(last_d - first_d AS DOUBLE) / (n - 1) AS avg_days_between_issues,
       last_d AS last_service_date,
       CAST(last_d + CAST({half_up_sql("last_d - first_d", "n - 1", 0, 0, 10)} AS INTEGER) AS DATE)
           AS predicted_next_issue_date,
       CASE WHEN last_d - first_d < (n - 1) * 90 THEN 'High Risk'
            WHEN last_d - first_d < (n - 1) * 365 THEN 'Medium Risk' ELSE 'Low Risk' END
           AS equipment_risk_level
FROM g"""
    trending = f"""
WITH sc AS ({STAGE_SERVICE_CALLS_SQL}),
c AS (SELECT service_type AS issue,
             count(*) FILTER (WHERE service_date >= DATE '2025-01-01' - 30
                                AND service_date < DATE '2025-01-01') AS recent_count,
             count(*) FILTER (WHERE service_date >= DATE '2025-01-01' - 60
                                AND service_date < DATE '2025-01-01' - 30) AS prior_count
      FROM sc GROUP BY service_type)
SELECT issue, recent_count, prior_count,
       CAST(row_number() OVER (ORDER BY recent_count, issue) AS INTEGER) AS position,
       recent_count::DOUBLE / lag(recent_count) OVER (ORDER BY recent_count, issue) - 1 AS growth
FROM c WHERE recent_count > 0"""
    gaps = f"""
WITH sc AS ({STAGE_SERVICE_CALLS_SQL}),
o AS (SELECT service_call_id, customer_id, service_date,
             lag(service_call_id) OVER w AS previous_call_id,
             lag(service_date) OVER w AS previous_service_date,
             lead(service_call_id) OVER w IS NULL AS is_last
      FROM sc WINDOW w AS (PARTITION BY customer_id ORDER BY service_date, service_call_id))
SELECT service_call_id, customer_id, service_date, previous_call_id, previous_service_date,
       CAST(service_date - previous_service_date AS INTEGER) AS days_since_previous, is_last
FROM o"""
    return {"issue_patterns": patterns, "trending_issues": trending, "repeat_visit_gaps": gaps}


RELIABILITY_SQL = _reliability_sql()


def _messages_sql() -> dict[str, str]:
    patterns = RELIABILITY_SQL["issue_patterns"]
    return {
        "maintenance_alerts": f"""
WITH p AS ({patterns})
SELECT equipment_id, issue, predicted_next_issue_date,
       CAST(predicted_next_issue_date - DATE '2025-01-01' AS INTEGER) AS days_until_due,
       printf('Preventive maintenance advised for equipment model %d: %s expected on %s',
              equipment_id, lower(issue), strftime(predicted_next_issue_date, '%Y-%m-%d'))
           AS alert_message
FROM p WHERE equipment_risk_level = 'High Risk'
  AND predicted_next_issue_date <= DATE '2025-01-31'""",
        "outreach_queue": f"""
WITH p AS ({patterns})
SELECT equipment_id, issue, equipment_risk_level, 'Medium' AS priority,
       DATE '2025-01-08' AS due_date,
       printf('Owners of equipment model %d see %s visits about every %d days; '
              || 'offer a maintenance check before %s.', equipment_id, lower(issue),
              CAST(round(avg_days_between_issues) AS BIGINT),
              strftime(predicted_next_issue_date, '%Y-%m-%d')) AS message
FROM p WHERE equipment_risk_level IN ('High Risk', 'Medium Risk')""",
    }


RELIABILITY_SQL.update(_messages_sql())
