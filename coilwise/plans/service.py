"""Service marts: per-call performance and the technician scorecard.

The scorecard aggregates the per-call rows by technician *before* joining the
technician profile, so the join is one row per technician on each side and the
aggregation is partially combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, half_up_ratio, mean_half_up, same_label, settled
from coilwise.functions.sqltext import half_up_sql, mean_half_up_sql
from coilwise.operators.ordering import rank_columns
from coilwise.plans.staging import (
    DEFAULT_AS_OF, current_service_calls, stage_feedback, stage_service_calls, stage_technicians,
)

SPEED_POINTS = {"Fast": 8, "Normal": 6, "Slow": 4}
COST_POINTS = {"Efficient": 8, "Standard": 6, "Expensive": 4}


def _points(c: str, table: dict[str, int]) -> Column:
    out = None
    for label, pts in table.items():
        cond = F.col(c) == label
        out = F.when(cond, pts) if out is None else out.when(cond, pts)
    return out


def service_performance(staged_calls: DataFrame, staged_feedback: DataFrame) -> DataFrame:
    """Each staged call with each of its rated responses, scored and tiered.

    A call with several responses yields several rows; a call without one keeps
    a single row with NULL feedback columns.
    """
    fb = staged_feedback.select(
        "service_call_id", "overall_satisfaction", "technician_rating", "timeliness_rating",
        "quality_rating", "value_rating", "satisfaction_category", "nps_category",
        "composite_service_score", "would_recommend", "requires_attention")
    joined = staged_calls.join(fb, "service_call_id", "left")
    x = ((F.col("composite_service_score") * 10).cast("long") * 4
         + (_points("service_speed_category", SPEED_POINTS)
            + _points("cost_efficiency_category", COST_POINTS)) * 30)
    score = half_up_ratio(x, F.lit(100), 1, 0, 3)
    return joined.select(
        "service_call_id", "technician_id", "customer_id", "equipment_id", "service_date",
        "service_type", "priority_level", "duration_hours", "total_cost", "cost_per_hour",
        "service_speed_category", "cost_efficiency_category", "overall_satisfaction",
        "technician_rating", "timeliness_rating", "quality_rating", "value_rating",
        "satisfaction_category", "nps_category", "composite_service_score",
        "would_recommend", "requires_attention",
        score.alias("overall_performance_score"),
    ).withColumns({
        "performance_tier": F.when(F.col("overall_performance_score") >= 8, "Excellent")
        .when(F.col("overall_performance_score") >= 6, "Good")
        .when(F.col("overall_performance_score") >= 4, "Fair")
        .when(F.col("overall_performance_score").isNotNull(), "Poor")
        .otherwise("No Feedback"),
        "high_value_service": F.col("total_cost") >= 500,
        "service_month": F.trunc("service_date", "month"),
    })


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def technician_activity(performance: DataFrame) -> DataFrame:
    """Per-technician volumes, means and counts over the service-performance rows."""
    cat = F.col("satisfaction_category")
    return performance.groupBy("technician_id").agg(
        F.count(F.lit(1)).alias("total_service_calls"),
        _count_if(F.col("service_type") == "Emergency").alias("emergency_calls"),
        _count_if(F.col("high_value_service")).alias("high_value_services"),
        F.count("overall_satisfaction").alias("feedback_received"),
        mean_half_up("overall_satisfaction", 1, 0, 3).alias("avg_satisfaction_score"),
        mean_half_up("composite_service_score", 1, 1, 3).alias("avg_composite_score"),
        _count_if(cat == "Excellent").alias("excellent_reviews"),
        _count_if(cat == "Good").alias("good_reviews"),
        _count_if(cat.isin("Fair", "Poor", "Very Poor")).alias("poor_reviews"),
        mean_half_up("duration_hours", 1, 2, 3).alias("avg_service_duration"),
        mean_half_up("cost_per_hour", 2, 2, 10).alias("avg_cost_per_hour"),
        mean_half_up("total_cost", 2, 2, 10).alias("avg_service_value"),
        _count_if(F.col("would_recommend")).alias("recommendations"),
        _count_if(F.col("requires_attention")).alias("issues_requiring_attention"),
        mean_half_up("overall_performance_score", 1, 1, 3).alias("avg_performance_score"),
    )


COUNT_COLUMNS = (
    "total_service_calls", "emergency_calls", "high_value_services", "feedback_received",
    "excellent_reviews", "good_reviews", "poor_reviews", "recommendations",
    "issues_requiring_attention",
)

SCORECARD_COLUMNS = (
    "technician_id", "technician_name", "technician_level", "experience_category",
    "hourly_rate", "rate_category", "avg_skill_level", "technical_skill_avg",
    "customer_service_skill", "years_experience", "tenure_months", "total_service_calls",
    "emergency_calls", "high_value_services", "feedback_received", "avg_satisfaction_score",
    "avg_composite_score", "excellent_reviews", "good_reviews", "poor_reviews",
    "avg_service_duration", "avg_cost_per_hour", "avg_service_value", "recommendations",
    "issues_requiring_attention", "avg_performance_score", "excellent_review_rate",
    "recommendation_rate", "feedback_response_rate", "performance_rank", "satisfaction_rank",
    "efficiency_rank", "performance_grade", "management_insight",
)


def technician_scorecard(staged_technicians: DataFrame, performance: DataFrame) -> DataFrame:
    """One row per technician, idle ones included, with KPIs, ranks, grade and insight."""
    activity = technician_activity(performance)
    profile = staged_technicians.select(
        "technician_id", "technician_name", "technician_level", "experience_category",
        "hourly_rate", "rate_category", "avg_skill_level", "technical_skill_avg",
        "customer_service_skill", "years_experience", "tenure_months")
    card = profile.join(activity, "technician_id", "left")
    card = card.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_COLUMNS})
    fr, calls = F.col("feedback_received"), F.col("total_service_calls")
    card = card.withColumns({
        "excellent_review_rate": half_up_ratio(F.col("excellent_reviews") * 100, fr, 1, 0, 4),
        "recommendation_rate": half_up_ratio(F.col("recommendations") * 100, fr, 1, 0, 4),
        "feedback_response_rate": half_up_ratio(fr * 100, calls, 1, 0, 4),
    })
    score, rate = F.col("avg_performance_score"), F.col("excellent_review_rate")
    card = card.withColumns({
        "performance_grade": F.when((score >= 8) & (rate >= 60), "A+")
        .when((score >= 7) & (rate >= 50), "A")
        .when((score >= 6) & (rate >= 40), "B+")
        .when((score >= 5) & (rate >= 30), "B")
        .when(score >= 4, "C").when(score.isNotNull(), "D").otherwise("No Data"),
        "management_insight": F.when(calls == 0, "no_activity")
        .when(F.col("feedback_response_rate") < 30, "low_feedback")
        .when(score >= 8, "top_performer")
        .when(score <= 4, "needs_improvement")
        .when(F.col("issues_requiring_attention") * 5 > calls, "high_issue_rate")
        .otherwise("steady"),
    })
    tie = F.col("technician_id").asc()
    card = rank_columns(card, {
        "performance_rank": [score.desc_nulls_last(), tie],
        "satisfaction_rank": [F.col("avg_satisfaction_score").desc_nulls_last(), tie],
        "efficiency_rank": [F.col("avg_cost_per_hour").asc_nulls_last(), tie],
    })
    return card.withColumns({c: F.col(c).cast("int") for c in
                             ("performance_rank", "satisfaction_rank", "efficiency_rank")}
                            ).select(*SCORECARD_COLUMNS)


def scorecard_order(card: DataFrame) -> DataFrame:
    """The scorecard as stored: best score first, then most calls."""
    return card.orderBy(F.col("avg_performance_score").desc_nulls_last(),
                        F.col("total_service_calls").desc(), F.col("technician_id").asc())


def technician_simple_score(staged_technicians: DataFrame, performance: DataFrame) -> DataFrame:
    """Earlier one-number score: mean of satisfaction, 10 − hours and
    (200 − hourly cost) ÷ 20, with a recommendation rate over all joined rows."""
    per_tech = performance.filter(F.col("technician_id").isNotNull()).groupBy("technician_id").agg(
        F.count(F.lit(1)).alias("total_service_calls"),
        F.avg("overall_satisfaction").alias("avg_satisfaction"),
        F.avg(F.col("duration_hours").cast("double")).alias("avg_duration"),
        F.avg(F.col("cost_per_hour").cast("double")).alias("avg_cost_per_hour"),
        _count_if(F.col("would_recommend")).alias("_recommend"),
    )
    score = (F.col("avg_satisfaction") + (10 - F.col("avg_duration"))
             + (200 - F.col("avg_cost_per_hour")) / 20) / 3
    scored = per_tech.withColumns({
        "simple_score": F.round(settled(score), 1).cast("decimal(4,1)"),
        "recommendation_rate": half_up_ratio(F.col("_recommend") * 100,
                                             F.col("total_service_calls"), 1, 0, 4),
    })
    names = staged_technicians.select("technician_id", "technician_name")
    return scored.join(names, "technician_id").select(
        "technician_id", "technician_name", "total_service_calls", "avg_satisfaction",
        "avg_duration", "avg_cost_per_hour", "simple_score", "recommendation_rate")


def fact_service_calls(calls: DataFrame, customers: DataFrame, technicians: DataFrame) -> DataFrame:
    """Star fact of current calls with the customer type and technician level attached."""
    cur = current_service_calls(calls).select(
        "service_call_id", "customer_id", "technician_id", "service_date", "service_type",
        "duration_hours", "total_cost")
    cust = customers.select("customer_id", F.lower(F.trim("customer_type")).alias("customer_type"))
    tech = technicians.select("technician_id", "technician_level")
    return cur.join(cust, "customer_id", "left").join(tech, "technician_id", "left").select(
        "service_call_id", "customer_id", "technician_id", "service_date", "service_type",
        "duration_hours", "total_cost", "customer_type", "technician_level")


def technician_scoped_calls(calls: DataFrame, role: str | None,
                            user_technician_id: int | None = None) -> DataFrame:
    """Row-scoped extract of current calls: managers and dispatchers see every call,
    a technician only their own, any other role nothing."""
    cur = current_service_calls(calls).select(
        "service_call_id", "customer_id", "technician_id", "service_date", "service_type",
        "status", "total_cost")
    r = (role or "").strip().upper()
    if r in ("MANAGER", "DISPATCHER"):
        return cur
    if r == "TECHNICIAN" and user_technician_id is not None:
        return cur.filter(F.col("technician_id") == F.lit(int(user_technician_id)))
    return cur.filter(F.lit(False))


DEFAULT_DAY = dt.date(2024, 12, 20)


def daily_technician_workload(technicians: DataFrame, calls: DataFrame,
                              day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Calls per technician on a day, idle technicians kept at zero."""
    cur = current_service_calls(calls)
    todays = (cur.filter((F.col("service_date") == date_lit(day))
                         & ~same_label("status", "Cancelled")
                         & F.col("technician_id").isNotNull())
              .groupBy("technician_id").agg(F.count(F.lit(1)).alias("calls_that_day")))
    return (technicians.select("technician_id", "technician_name")
            .join(todays, "technician_id", "left")
            .select("technician_id", "technician_name",
                    F.coalesce("calls_that_day", F.lit(0)).cast("long").alias("calls_that_day")))


def build_scorecard(technicians: DataFrame, calls: DataFrame, feedback: DataFrame,
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Scorecard from the raw tables."""
    perf = service_performance(stage_service_calls(calls), stage_feedback(feedback))
    return technician_scorecard(stage_technicians(technicians, as_of), perf)


# ---------------------------------------------------------------- SQL statements of the results

def _service_performance_sql() -> str:
    from coilwise.plans.staging import STAGE_FEEDBACK_SQL, STAGE_SERVICE_CALLS_SQL

    pts = ("(CASE service_speed_category WHEN 'Fast' THEN 8 WHEN 'Normal' THEN 6 ELSE 4 END"
           " + CASE cost_efficiency_category WHEN 'Efficient' THEN 8 WHEN 'Standard' THEN 6"
           " ELSE 4 END)")
    score = half_up_sql(f"CAST(composite_service_score * 10 AS BIGINT) * 4 + {pts} * 30",
                        "100", 1, 0, 3)
    return f"""
WITH sc AS ({STAGE_SERVICE_CALLS_SQL}), sf AS ({STAGE_FEEDBACK_SQL}),
j AS (
  SELECT sc.service_call_id, sc.technician_id, sc.customer_id, sc.equipment_id, sc.service_date,
         sc.service_type, sc.priority_level, sc.duration_hours, sc.total_cost, sc.cost_per_hour,
         sc.service_speed_category, sc.cost_efficiency_category, sf.overall_satisfaction,
         sf.technician_rating, sf.timeliness_rating, sf.quality_rating, sf.value_rating,
         sf.satisfaction_category, sf.nps_category, sf.composite_service_score,
         sf.would_recommend, sf.requires_attention,
         {score} AS overall_performance_score
  FROM sc LEFT JOIN sf ON sc.service_call_id = sf.service_call_id)
SELECT *,
       CASE WHEN overall_performance_score >= 8 THEN 'Excellent'
            WHEN overall_performance_score >= 6 THEN 'Good'
            WHEN overall_performance_score >= 4 THEN 'Fair'
            WHEN overall_performance_score IS NOT NULL THEN 'Poor'
            ELSE 'No Feedback' END AS performance_tier,
       total_cost >= 500 AS high_value_service,
       date_trunc('month', service_date)::DATE AS service_month
FROM j
"""


def _scorecard_sql() -> str:
    from coilwise.plans.staging import STAGE_TECHNICIANS_SQL

    def cnt(cond: str) -> str:
        return f"count(CASE WHEN {cond} THEN 1 END)"

    return f"""
WITH perf AS ({SERVICE_PERFORMANCE_SQL}), st AS ({STAGE_TECHNICIANS_SQL}),
act AS (
  SELECT technician_id, count(*) AS total_service_calls,
         {cnt("service_type = 'Emergency'")} AS emergency_calls,
         {cnt("high_value_service")} AS high_value_services,
         count(overall_satisfaction) AS feedback_received,
         {mean_half_up_sql("overall_satisfaction", 1, 0, 3)} AS avg_satisfaction_score,
         {mean_half_up_sql("composite_service_score", 1, 1, 3)} AS avg_composite_score,
         {cnt("satisfaction_category = 'Excellent'")} AS excellent_reviews,
         {cnt("satisfaction_category = 'Good'")} AS good_reviews,
         {cnt("satisfaction_category IN ('Fair', 'Poor', 'Very Poor')")} AS poor_reviews,
         {mean_half_up_sql("duration_hours", 1, 2, 3)} AS avg_service_duration,
         {mean_half_up_sql("cost_per_hour", 2, 2, 10)} AS avg_cost_per_hour,
         {mean_half_up_sql("total_cost", 2, 2, 10)} AS avg_service_value,
         {cnt("would_recommend")} AS recommendations,
         {cnt("requires_attention")} AS issues_requiring_attention,
         {mean_half_up_sql("overall_performance_score", 1, 1, 3)} AS avg_performance_score
  FROM perf GROUP BY technician_id),
card AS (
  SELECT st.technician_id, technician_name, technician_level, experience_category, hourly_rate,
         rate_category, avg_skill_level, technical_skill_avg, customer_service_skill,
         years_experience, tenure_months,
         coalesce(total_service_calls, 0)::BIGINT AS total_service_calls,
         coalesce(emergency_calls, 0)::BIGINT AS emergency_calls,
         coalesce(high_value_services, 0)::BIGINT AS high_value_services,
         coalesce(feedback_received, 0)::BIGINT AS feedback_received,
         avg_satisfaction_score, avg_composite_score,
         coalesce(excellent_reviews, 0)::BIGINT AS excellent_reviews,
         coalesce(good_reviews, 0)::BIGINT AS good_reviews,
         coalesce(poor_reviews, 0)::BIGINT AS poor_reviews,
         avg_service_duration, avg_cost_per_hour, avg_service_value,
         coalesce(recommendations, 0)::BIGINT AS recommendations,
         coalesce(issues_requiring_attention, 0)::BIGINT AS issues_requiring_attention,
         avg_performance_score
  FROM st LEFT JOIN act ON st.technician_id = act.technician_id),
rated AS (
  SELECT *,
         {half_up_sql("excellent_reviews * 100", "feedback_received", 1, 0, 4)} AS excellent_review_rate,
         {half_up_sql("recommendations * 100", "feedback_received", 1, 0, 4)} AS recommendation_rate,
         {half_up_sql("feedback_received * 100", "total_service_calls", 1, 0, 4)} AS feedback_response_rate
  FROM card)
SELECT *,
       CAST(row_number() OVER (ORDER BY avg_performance_score DESC NULLS LAST, technician_id) AS INTEGER)
           AS performance_rank,
       CAST(row_number() OVER (ORDER BY avg_satisfaction_score DESC NULLS LAST, technician_id) AS INTEGER)
           AS satisfaction_rank,
       CAST(row_number() OVER (ORDER BY avg_cost_per_hour ASC NULLS LAST, technician_id) AS INTEGER)
           AS efficiency_rank,
       CASE WHEN avg_performance_score >= 8 AND excellent_review_rate >= 60 THEN 'A+'
            WHEN avg_performance_score >= 7 AND excellent_review_rate >= 50 THEN 'A'
            WHEN avg_performance_score >= 6 AND excellent_review_rate >= 40 THEN 'B+'
            WHEN avg_performance_score >= 5 AND excellent_review_rate >= 30 THEN 'B'
            WHEN avg_performance_score >= 4 THEN 'C'
            WHEN avg_performance_score IS NOT NULL THEN 'D' ELSE 'No Data' END AS performance_grade,
       CASE WHEN total_service_calls = 0 THEN 'no_activity'
            WHEN feedback_response_rate < 30 THEN 'low_feedback'
            WHEN avg_performance_score >= 8 THEN 'top_performer'
            WHEN avg_performance_score <= 4 THEN 'needs_improvement'
            WHEN issues_requiring_attention * 5 > total_service_calls THEN 'high_issue_rate'
            ELSE 'steady' END AS management_insight
FROM rated
"""


SERVICE_PERFORMANCE_SQL = _service_performance_sql()
TECHNICIAN_SCORECARD_SQL = _scorecard_sql()


def _more_service_sql() -> dict[str, str]:
    from coilwise.functions.sqltext import current_calls_sql

    fact = f"""
SELECT c.service_call_id, c.customer_id, c.technician_id, c.service_date, c.service_type,
       c.duration_hours, c.total_cost, lower(trim(cu.customer_type)) AS customer_type,
       t.technician_level
FROM {current_calls_sql()} AS c
LEFT JOIN customers cu ON cu.customer_id = c.customer_id
LEFT JOIN technicians t ON t.technician_id = c.technician_id"""
    workload = f"""
WITH d AS (SELECT technician_id, count(*) AS n FROM {current_calls_sql()} AS c
           WHERE service_date = DATE '2024-12-20' AND lower(trim(status)) <> 'cancelled'
             AND technician_id IS NOT NULL GROUP BY technician_id)
SELECT t.technician_id, t.technician_name, coalesce(d.n, 0) AS calls_that_day
FROM technicians t LEFT JOIN d ON d.technician_id = t.technician_id"""
    scoped = f"""
SELECT service_call_id, customer_id, technician_id, service_date, service_type, status, total_cost
FROM {current_calls_sql()} AS c"""
    simple = f"""
WITH perf AS ({SERVICE_PERFORMANCE_SQL}),
a AS (SELECT technician_id, count(*) AS n, avg(overall_satisfaction) AS avg_satisfaction,
             avg(duration_hours::DOUBLE) AS avg_duration, avg(cost_per_hour::DOUBLE) AS avg_cost_per_hour,
             sum(overall_satisfaction) AS s, count(overall_satisfaction) AS ns,
             sum(CAST(duration_hours * 100 AS BIGINT)) AS h, sum(CAST(cost_per_hour * 100 AS BIGINT)) AS c,
             count(*) FILTER (WHERE would_recommend) AS rec
      FROM perf WHERE technician_id IS NOT NULL GROUP BY technician_id)
SELECT a.technician_id, t.technician_name, n AS total_service_calls, avg_satisfaction, avg_duration,
       avg_cost_per_hour,
       {half_up_sql("s * n * 2000 + ns * n * 40000 - h * ns * 20 - c * ns", "ns * n * 6000", 1, 0, 4)}
           AS simple_score,
       {half_up_sql("rec * 100", "n", 1, 0, 4)} AS recommendation_rate
FROM a JOIN technicians t ON t.technician_id = a.technician_id"""
    return {"fact_service_calls": fact, "daily_technician_workload": workload,
            "technician_scoped_calls": scoped, "technician_simple_score": simple}


SERVICE_MORE_SQL = _more_service_sql()
